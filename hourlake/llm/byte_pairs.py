"""Byte-level BPE by a table over prefixes.

A byte string has exactly one encoding, and so has each of its prefixes.  The
encoder stores for every prefix just the last token of its encoding: the one
vocabulary entry that ends there and may follow the last token of the shorter
prefix before it.  Appending a byte adds one entry; after an edit only entries
near it are computed again; the encoding is read from the end backwards.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex

#: Texts are split by this pattern before encoding; the published GPT-2 pattern.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The characters with Unicode's White_Space property.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Cuts a text only where the split pattern cuts too, at the edges of white space.
CHUNKS = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+").findall
#: What a process remembers: encoded chunks, last tokens of prefixes, and pairs of tokens that were compared.
#: Frequent chunks come early; remembering more spares less and less time for the memory.
REMEMBERED = 150_000
KNOWN_PREFIXES = 100_000
KNOWN_PAIRS = 200_000
#: The length up to which a chunk is worth remembering.
SHORT = 48
ENDLESS = 1 << 62


class Vocabulary:
    """Tokens by rank, and which of them may stand next to each other.

    BPE merges the neighbours whose union has the lowest rank first.  So while
    two tokens are built, the parts that meet at their border change over
    time.  The tokens stay apart if no two parts that meet there form a token
    which would have been merged before one of them grew to the other side.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks), default=0)
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._apart: dict[int, bool] = {}
        # Every ending of a token, with its own rank or -1 if it is no token that merges reach.
        self._endings = {token[k:]: -1 for token in ranks for k in range(len(token))}
        self._endings |= {token: rank for token, rank in ranks.items() if self.reachable(rank)}

    @classmethod
    def from_rank_file(cls, content: bytes) -> Vocabulary:
        """From lines of a base64 token and its rank."""
        pairs = (line.split() for line in content.splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens that the last merge of a token joins; None for a
        single byte, and for an entry that no merge ever reaches."""
        if token not in self._halves:
            text, found = self.tokens[token], None
            for k in range(1, len(text)):
                left, right = self.ranks.get(text[:k]), self.ranks.get(text[k:])
                if left is not None and right is not None and max(left, right) < token:
                    if self.reachable(left) and self.reachable(right) and self._stay_apart(left, right, token):
                        found = (left, right)
                        break
            self._halves[token] = found
        return self._halves[token]

    def reachable(self, token: int) -> bool:
        return len(self.tokens[token]) == 1 or self.halves(token) is not None

    def last_token(self, data: bytes, end: int, last: list[int]) -> int:
        """The last token of the encoding of ``data[:end]``, given those of
        all shorter prefixes."""
        endings, apart = self._endings, self._apart
        for start in range(end - 1, -1, -1):
            token = endings.get(data[start:end])
            if token is None:
                break
            if token >= 0:
                if start == 0:
                    return token
                pair = last[start - 1] << 32 | token
                fits = apart.get(pair)
                if fits is None:
                    if len(apart) >= KNOWN_PAIRS:
                        apart.clear()
                    fits = apart[pair] = self._stay_apart(last[start - 1], token, ENDLESS)
                if fits:
                    return token
        raise ValueError(f"no token ends at byte {end}: the vocabulary lacks single bytes")

    def read_back(self, data: bytes, last: list[int]) -> list[int]:
        """The encoding, from the last tokens of all prefixes."""
        found, end = [], len(data)
        while end:
            found.append(last[end - 1])
            end -= len(self.tokens[found[-1]])
        return found[::-1]

    def _stay_apart(self, left: int, right: int, until: int) -> bool:
        """As ``may_follow``, with the merges of ranks below ``until`` only."""
        left_grows = right_grows = until
        while True:
            union = self.ranks.get(self.tokens[left] + self.tokens[right])
            # Of equal merges the one further left comes first.
            if union is not None and union < left_grows and union <= right_grows and union < until:
                return False
            # Go back in time: undo the younger of the two border parts.
            younger_left = len(self.tokens[left]) > 1 and (len(self.tokens[right]) == 1 or left > right)
            if younger_left:
                left_grows, left = left, self.halves(left)[1]
            elif len(self.tokens[right]) > 1:
                right_grows, right = right, self.halves(right)[0]
            else:
                return True


class PrefixEncoder:
    """The encoding of a byte string that can grow and be edited."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = []
        self.append(data)

    def append(self, data: bytes) -> None:
        self.data += data
        for end in range(len(self.last) + 1, len(self.data) + 1):
            self.last.append(self.vocabulary.last_token(self.data, end, self.last))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in place of the bytes from start to end.

        Returns how many entries were computed: those of the new bytes, then
        on until as many in a row as the longest token has bytes are as before.
        """
        after, rest = self.last[end:], self.data[end:]
        self.data, self.last = self.data[:start], self.last[:start]
        self.append(new)
        edited, self.data, same = len(self.data), self.data + rest, 0
        for k, old in enumerate(after):
            if same >= self.vocabulary.longest:
                self.last += after[k:]
                return len(new) + k
            self.last.append(self.vocabulary.last_token(self.data, edited + k + 1, self.last))
            same = same + 1 if self.last[-1] == old else 0
        return len(new) + len(rest)

    def ids(self) -> list[int]:
        return self.vocabulary.read_back(self.data, self.last)


class _Prefixes(dict):
    """Last tokens by prefix, shared by all short pieces: a new word takes
    over what is known of its beginning from the words before it."""

    piece = b""

    def __getitem__(self, k: int) -> int:
        return self.get(self.piece[: k + 1])

    def encode(self, vocabulary: Vocabulary, piece: bytes) -> list[int]:
        if len(self) >= KNOWN_PREFIXES:
            self.clear()
        self.piece, known = piece, len(piece)
        while known and piece[:known] not in self:
            known -= 1
        for end in range(known + 1, len(piece) + 1):
            self[piece[:end]] = vocabulary.last_token(piece, end, self)
        return vocabulary.read_back(piece, self)


class _Chunks(dict):
    """Ids of chunks of text as little-endian 32-bit numbers."""

    def __init__(self, vocabulary: Vocabulary, split: Callable[[str], list[str]]):
        super().__init__()
        self.vocabulary = vocabulary
        self.split = split
        self.prefixes = _Prefixes()
        self.as_bytes = [k.to_bytes(4, "little") for k in range(len(vocabulary.tokens))]

    def __missing__(self, chunk: str) -> bytes:
        ids = []
        for piece in self.split(chunk):
            raw = piece.encode()
            short = len(raw) <= SHORT
            ids += self.prefixes.encode(self.vocabulary, raw) if short else PrefixEncoder(self.vocabulary, raw).ids()
        found = b"".join([self.as_bytes[k] for k in ids])
        if len(ids) <= SHORT and len(self) < REMEMBERED:  # the frequent ones come early
            self[chunk] = found
        return found


class TextCodec:
    """Encodes whole texts piece by piece, and decodes ids to bytes."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self.vocabulary = vocabulary
        self._chunks = _Chunks(vocabulary, regex.compile(pattern).findall)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; none for a null or empty one."""
        return np.frombuffer(b"".join(map(self._chunks.__getitem__, CHUNKS(text or ""))), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> TextCodec:
    """One codec per process for the content of a rank file."""
    return TextCodec(Vocabulary.from_rank_file(rank_file))
