"""Lines of texts as sets of words, ordered from rare to frequent.

Words are counted by the bucket of their hash, in a table of fixed size, so
the order can be sent to every task whatever the vocabulary.  Any fixed order
gives exact joins; rarity makes them cheap.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

BUCKETS = 1 << 18
#: The part of a word's hash that doesn't tell its bucket.
LOWER_BITS = 63 - 18
#: Word hashes that a process remembers, some 40 MB.
REMEMBERED = 250_000

#: Texts are taken together up to so many characters.
GROUP_CHARS = 1 << 20
#: Bytes that words are made of: all but white space.
IN_WORD = np.array([chr(k) not in " \t\n\r\x0b\x0c" for k in range(256)])
#: By number: a mask for so many of eight bytes.
FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
#: Multipliers that mix the bits of hashes.
ODD = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)
#: Words of more bytes are hashed one by one.
LONG = 64


class WordHashes(dict):
    """Hashes of words, of 63 bits."""

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh3_64_intdigest(word) >> 1
        if len(self) < REMEMBERED:
            self[word] = found
        return found


HASHES = WordHashes()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(HASHES.__getitem__, words), np.int64, len(words))


def groups_of(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, null ones as empty, so many at a time as have some
    characters together: enough for work on whole arrays, few enough for memory."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def words_of(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text begins, and its hash of 63 bits."""
    data = np.frombuffer(raw, np.uint8)
    edges = np.flatnonzero(np.diff(IN_WORD[data], prepend=False, append=False))
    starts, sizes = edges[::2], np.diff(edges)[::2]
    eights = np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=(1,))  # the eight bytes from each place on
    hashes = sizes.astype(np.uint64) * ODD[0]
    some = slice(None)
    for at in range(0, min(int(sizes.max(initial=0)), LONG), 8):
        some = np.flatnonzero(sizes > at) if at else some
        eight = eights[starts[some] + at] & FIRST_BYTES[np.minimum(sizes[some] - at, 8)]
        mixed = (hashes[some] ^ eight) * ODD[1]
        hashes[some] = (mixed ^ mixed >> np.uint64(32)) * ODD[2]
    for k in np.flatnonzero(sizes > LONG):
        hashes[k] = xxhash.xxh3_64_intdigest(raw[starts[k] : starts[k] + sizes[k]])
    return starts, ((hashes ^ hashes >> np.uint64(29)) >> np.uint64(1)).view(np.int64)


def count_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words per bucket in the texts of a task, as pieces of the whole table."""
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for texts in groups_of(batch.column(0)):
            counts += np.bincount(words_of("\n".join(texts).lower().encode())[1] >> LOWER_BITS, minlength=BUCKETS)
    full = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(full, pa.int64()), pa.array(counts[full])], names=["bucket", "n"])


class LineRanks:
    """Where each bucket stands from rare to frequent."""

    def __init__(self, counts: np.ndarray):
        self.rank = np.empty(BUCKETS, np.int64)
        self.rank[np.argsort(counts, kind="stable")] = np.arange(BUCKETS)

    def lines(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Of the lines with a word: the places of their texts in the list,
        their numbers in the text, the number of different words of each, the
        words of all, each line's from rare to frequent, a digest of each
        line's set of words in two numbers, and two more in which every word of
        a line sets a bit."""
        raw = "\n".join(texts).lower().encode()
        starts, hashes = words_of(raw)
        breaks = np.flatnonzero(np.frombuffer(raw, np.uint8) == ord("\n"))
        of_line = np.searchsorted(breaks, starts).astype(np.min_scalar_type(len(breaks)))
        order = self.rank[hashes >> LOWER_BITS] << LOWER_BITS | hashes & ((1 << LOWER_BITS) - 1)
        place = np.argsort(order)
        place = place[np.argsort(of_line[place], kind="stable")]
        order, of_line, hashes = order[place], of_line[place].astype(np.int64), hashes[place]
        first = np.ones(len(order), bool)
        first[1:] = (order[1:] != order[:-1]) | (of_line[1:] != of_line[:-1])
        order, of_line, hashes = order[first], of_line[first], hashes[first]
        starts = np.flatnonzero(np.diff(of_line, prepend=-1))
        found = np.diff(starts, append=len(order))
        mixed = (hashes ^ hashes >> 31) * np.int64(0x1B873593CC9E2D51)
        bit = np.left_shift(np.int64(1), order & 63)
        columns = [(np.add, hashes), (np.add, mixed ^ mixed >> 29), *[(np.bitwise_or, np.where(order & 64 == half, bit, 0)) for half in (0, 64)]]
        per_text = np.array([text.count("\n") + 1 for text in texts], np.int64)
        of_text = np.repeat(np.arange(len(texts)), per_text)[of_line[starts]]
        numbers = of_line[starts] - (np.cumsum(per_text) - per_text)[of_text]
        return of_text, numbers, found, order, *[how.reduceat(column, starts) if len(order) else order for how, column in columns]
