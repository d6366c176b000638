"""Score texts by a hierarchical Pitman-Yor language model of the corpus.

Texts are read once into blocks of numbered words.  Every word seen in training
is a context with a restaurant of its own.  Blocks hold what they know of pairs
of a context and a word; to sum it up, each sends sorted lists of keys and
values to the parts of the keys' range, where equal keys of all blocks meet, and
gets the sums back in the same order.  So pairs are counted once, and in each
sweep the tables of every word.  What the sweeps after the first predict is
averaged.  Neither a task nor the driver holds the model.

Chance depends on the pair and the sweep alone, so blocks that share a pair
draw the same tables for it, and scores don't depend on how rows are dealt.

Defined results for odd input: a null or empty text is scored as its end
alone; rows without an id count as training text; repeated rows are scored
alike; an empty table, or one without training text, gives uniform scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.llm.joins import kept
from hourlake.llm.line_tokens import hash_words
from hourlake.llm.seating import House, keyed_tables, mixed
from hourlake.sources.tables import read_table

END = -1
#: A block is closed at so many tokens; a longer text is a block of its own.
BLOCK_TOKENS = 4_000_000
SWEEPS = 3
BURN_IN = 1
#: So many keys of all blocks meet in one part.
PART_KEYS = 2_000_000

LETTERS = "part int, block bigint, size int, keys binary, values array<binary>"
ANSWERS = "part int, block bigint, size int, values array<binary>, totals array<double>"
SEATS = "block bigint, words binary, n_words int, pairs binary, n binary, n_pairs int, by_word array<binary>"


def packed(values: np.ndarray) -> bytes:
    """Compressed by the place of bytes in a value, as the upper ones hardly differ."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), codec="zstd", asbytes=True)


def unpacked(blob: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    raw = np.frombuffer(pa.decompress(blob, size * width, codec="zstd"), np.uint8)
    return np.ascontiguousarray(raw.reshape(width, size).T).view(kind).reshape(size)


def token_hashes(texts: pa.Array) -> list[np.ndarray]:
    """Hashes of each text's lower-cased words and of its end."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat = words.flatten().dictionary_encode()
    known = flat.dictionary.cast(pa.binary()).to_pylist()
    hashes = hash_words(known)
    place = flat.indices.to_numpy()
    full = np.array([word != b"" for word in known], bool)[place]
    ends = np.append(0, np.cumsum(full))[words.offsets.to_numpy()[1:]]
    sizes = np.diff(ends, prepend=0)
    found = np.full(len(texts) + full.sum(), END, np.int64)
    found[np.arange(full.sum()) + np.repeat(np.arange(len(texts)), sizes)] = hashes[place[full]]
    return np.split(found, (ends + np.arange(1, len(texts) + 1))[:-1])


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts from rows (id, held_out, text)."""

    def block(ids: list, held: list, texts: list[np.ndarray]) -> pa.RecordBatch:
        words, tokens = np.unique(np.concatenate(texts), return_inverse=True)
        row = {
            "ids": ids, "held": held, "ends": np.cumsum([len(t) for t in texts]).tolist(),
            "words": pa.scalar(words.tolist(), pa.list_(pa.int64())), "tokens": packed(tokens.astype(np.int32)),
        }
        kinds = (pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], names=list(row))

    ids, held, texts, size = [], [], [], 0
    for batch in batches:
        for doc, out, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), token_hashes(batch.column(2))):
            ids.append(doc)
            held.append(bool(out))
            texts.append(text)
            size += len(text)
            if size >= BLOCK_TOKENS:
                yield block(ids, held, texts)
                ids, held, texts, size = [], [], [], 0
    if ids:
        yield block(ids, held, texts)


class Block:
    """A row of blocks, unpacked."""

    def __init__(self, row: dict):
        self.ids, self.held, self.ends = row["ids"], np.array(row["held"]), np.array(row["ends"])
        self.words = np.array(row["words"], np.int64)
        self.tokens = unpacked(row["tokens"], int(self.ends[-1]), np.int32)
        self.sizes = np.diff(self.ends, prepend=0)
        self.training = ~np.repeat(self.held, self.sizes)

    def pairs(self) -> np.ndarray:
        """A number for each token and the word before it.  Before a text stands
        an end, which is also the last token of the text before and word 0."""
        return np.append(0, self.tokens[:-1]).astype(np.int64) * len(self.words) + self.tokens

    def counted_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The different pairs, ascending, and how often each stands in training texts."""
        marked = np.sort(self.pairs() * 2 + self.training)
        first = np.flatnonzero(np.diff(marked >> 1, prepend=-1))
        return marked[first] >> 1, np.add.reduceat(marked & 1, first)


def blocks_in(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield Block({name: batch.column(name)[k].as_py() for name in ("ids", "held", "ends", "words", "tokens")})


def letters(block: int, parts: int, keys: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    """Ascending keys of a block and values of each, for every part of the keys' range."""
    cuts = np.searchsorted(keys, np.arange(1, parts, dtype=np.int64) * ((2**63 - 1) // parts))
    edges = [0, *cuts.tolist(), len(keys)]
    rows = [
        {
            "part": part, "block": block, "size": end - start, "keys": packed(np.diff(keys[start:end], prepend=0)),
            "values": [packed(v[start:end].astype(float)) for v in values],
        }
        for part, (start, end) in enumerate(zip(edges, edges[1:])) if end > start
    ]
    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.binary())]
    return pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(("part", "block", "size", "keys", "values"), kinds))))


def answered(sent: DataFrame, answer: Callable[..., tuple[list[np.ndarray], list[float]]]) -> DataFrame:
    """What each block gets back for its letters, and totals, which stand on one row of each part.

    ``answer`` gets the different keys of a part, the place of each letter's keys
    among them and their values; it returns values for the letters' keys and totals."""

    def meet(part: pa.Table) -> pa.Table:
        part = part.sort_by("block")
        sizes = part["size"].to_pylist()
        keys = np.concatenate([np.cumsum(unpacked(k.as_py(), n, np.int64)) for k, n in zip(part["keys"], sizes)])
        values = [np.concatenate(column) for column in zip(*[[unpacked(v, n, float) for v in row.as_py()] for row, n in zip(part["values"], sizes)])]
        keys, place = np.unique(keys, return_inverse=True)
        found, totals = answer(keys, place, *values)
        ends = np.cumsum(sizes).tolist()
        back = [[packed(v[end - n : end]) for v in found] for end, n in zip(ends, sizes)]
        first = [[float(t) for t in totals], *[None] * (len(sizes) - 1)]
        return pa.table([part["part"], part["block"], part["size"], pa.array(back, pa.list_(pa.binary())), pa.array(first, pa.list_(pa.float64()))], ["part", "block", "size", "values", "totals"])

    return kept(sent.groupBy("part").applyInArrow(meet, ANSWERS))


def summed(answers: DataFrame, size: int) -> list[float]:
    """Totals over all parts."""
    return [x or 0.0 for x in answers.agg(*[F.sum(F.col("totals")[k]) for k in range(size)]).first()]


def in_order(answers: pa.Table) -> list[np.ndarray]:
    """The values that a block got back, in the order of its keys."""
    rows = answers.select(["part", "size", "values"]).sort_by("part").to_pylist()
    return [np.concatenate(column) for column in zip(*[[unpacked(v, row["size"], float) for v in row["values"]] for row in rows])]


def pair_keys(words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """One hash for both words of each pair."""
    context, word = np.divmod(pairs, len(words))
    return (mixed(mixed(words.view(np.uint64))[context] + words.view(np.uint64)[word]) >> np.uint64(1)).view(np.int64)


def count_pairs(blocks: DataFrame, parts: int) -> DataFrame:
    """For every block the training counts, over all blocks, of its different
    pairs by their keys.  They are negative but in the first block that trains on
    the pair.  The totals are the pairs seen once and twice."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, block in zip(batch.column("block").to_pylist(), blocks_in([batch]), strict=True):
                pairs, n = block.counted_pairs()
                keys = pair_keys(block.words, pairs)
                order = np.argsort(keys)
                yield letters(number, parts, keys[order], n[order])

    def answer(keys: np.ndarray, place: np.ndarray, n: np.ndarray) -> tuple[list[np.ndarray], list[float]]:
        total = np.bincount(place, n, len(keys))
        trains = np.flatnonzero(n)[::-1]
        owner = np.full(len(keys), -1)
        owner[place[trains]] = trains
        return [np.where(owner[place] == np.arange(len(place)), 1, -1) * total[place]], [(total == 1).sum(), (total == 2).sum()]

    return answered(blocks.mapInArrow(count, LETTERS), answer)


def by_pair(block: Block, pairs: np.ndarray, counts: pa.Table) -> np.ndarray:
    """The answers of ``count_pairs`` in the order of the block's pairs."""
    n = np.empty(len(pairs))
    n[np.argsort(pair_keys(block.words, pairs))] = in_order(counts)[0]
    return n


def seats_of(number: int, words: np.ndarray, pairs: np.ndarray, n: np.ndarray) -> pa.Table:
    """A block's pairs that are seen more than once, and for each word its tables
    in pairs seen once, which have one table in every seating, and its customers."""
    context, word = np.divmod(pairs, len(words))
    lone, more, mine = n == 1, np.abs(n) > 1, np.maximum(n, 0)
    by_word = [np.bincount(at, weight, len(words)) for weight in (lone, mine) for at in (context, word)]
    row = {
        "block": number, "words": packed(words), "n_words": len(words), "pairs": packed(np.diff(pairs[more], prepend=0)), "n": packed(n[more]),
        "n_pairs": int(more.sum()), "by_word": [packed(v) for v in by_word],
    }
    kinds = (pa.int64(), pa.binary(), pa.int32(), pa.binary(), pa.binary(), pa.int32(), pa.list_(pa.binary()))
    return pa.table([pa.array([v], k) for v, k in zip(row.values(), kinds)], names=list(row))


def share_of_one(one: int, two: int) -> float:
    """The discount that follows from how many counts are one and two."""
    return min(0.95, max(0.05, one / (one + 2 * two))) if one else 0.5


def tables_of(words: np.ndarray, pairs: np.ndarray, n: np.ndarray, state: list[np.ndarray], house: House, sweep: int) -> np.ndarray:
    """Tables of pairs that a sweep draws, given the tables of words before it."""
    context, word = np.divmod(pairs, len(words))
    after, before, at_root = state[:3]
    opens = (house.strength + house.discount * after)[context] * house.root_probability(before, at_root)[word]
    return keyed_tables(np.abs(n), opens, house.discount, pair_keys(words, pairs), sweep)


def sample(seats: DataFrame, parts: int, one: float, two: float) -> tuple[DataFrame, list[House], float]:
    """The tables of words at first, when every pair has one, and after each sweep
    (column ``sweep``), for every block; the house at each of these times; and the
    number of training tokens.  The values are tables where the word is the context,
    tables where it follows one, those at the root and, at first only, customers of the first two kinds."""
    discount = share_of_one(one, two)

    def sums(seat: pa.Table, draw: Callable[..., np.ndarray], first: bool = False) -> pa.Table:
        row = seat.to_pylist()[0]
        size = row["n_words"]
        words, pairs, n = unpacked(row["words"], size, np.int64), np.cumsum(unpacked(row["pairs"], row["n_pairs"], np.int64)), unpacked(row["n"], row["n_pairs"], float)
        pairs, n = pairs[n > 0], n[n > 0]  # those of other blocks are summed there
        tables = draw(words, pairs, n)
        lone, customers = np.split(np.array([unpacked(v, size, float) for v in row["by_word"]]), 2)
        tables = [alone + np.bincount(at, tables, size) for alone, at in zip(lone, np.divmod(pairs, size))]
        return pa.Table.from_batches([letters(row["block"], parts, words, *tables, *(customers if first else ()))])

    def seated(sent: DataFrame, at_root: Callable[..., np.ndarray]) -> DataFrame:
        def answer(keys: np.ndarray, place: np.ndarray, *values: np.ndarray) -> tuple[list[np.ndarray], list[float]]:
            after, before, *customers = (np.bincount(place, v, len(keys)) for v in values)
            root = at_root(before, keys)
            totals = [before.sum(), root.sum(), (before > 0).sum(), (before == 1).sum(), (before == 2).sum(), *(n.sum() for n in customers)]
            return [v[place] for v in (after, before, root, *customers)], totals

        return answered(sent, answer)

    def swept(state: DataFrame, house: House, sweep: int) -> DataFrame:
        def draw(seat: pa.Table, answers: pa.Table) -> pa.Table:
            now = in_order(answers)
            return sums(seat, lambda words, pairs, n: tables_of(words, pairs, n, now, house, sweep))

        def at_root(before: np.ndarray, words: np.ndarray) -> np.ndarray:
            return keyed_tables(before, np.full(len(before), house.new_root_table), house.root_discount, words, sweep)

        return seated(seats.groupBy("block").cogroup(state.groupBy("block")).applyInArrow(draw, LETTERS), at_root)

    first = seats.groupBy("block").applyInArrow(lambda seat: sums(seat, lambda words, pairs, n: np.ones(len(n)), first=True), LETTERS)
    state = seated(first, lambda before, words: np.minimum(before, 1))
    customers, tables, size, root_one, root_two, total = summed(state, 6)
    root_discount = share_of_one(root_one, root_two)
    houses, states = [House(customers, tables, discount, root_discount, int(size))], state.withColumn("sweep", F.lit(0))
    for sweep in range(SWEEPS):
        state = swept(state, houses[-1], sweep)
        customers, tables = summed(state, 2)
        houses.append(House(customers, tables, discount, root_discount, int(size)))
        states = states.unionByName(state.withColumn("sweep", F.lit(sweep + 1)))
    return states, houses, total


def states_in(answers: pa.Table) -> list[list[np.ndarray]]:
    """The tables of a block's words at first and after each sweep."""
    sweeps = answers["sweep"].to_numpy()
    return [in_order(answers.filter(pa.array(sweeps == k))) for k in range(SWEEPS + 1)]


def customers_left(words: np.ndarray, pairs: np.ndarray, n: np.ndarray, states: list, houses: list[House]) -> np.ndarray:
    """The mean number of customers that are left to each pair after discounts."""
    n, more = np.abs(n), np.abs(n) > 1
    tables = np.minimum(n, 1)
    tables[more] = sum(tables_of(words, pairs[more], n[more], states[k], houses[k], k) for k in range(BURN_IN, SWEEPS)) / (SWEEPS - BURN_IN)
    return n - houses[0].discount * tables


def train(pairs: DataFrame) -> tuple[DataFrame, DataFrame, list[House]]:
    """From different pairs (context, word, n) that were counted elsewhere: pairs
    with the mean number of customers that are left to each after discounts
    (``own``), words with their customers and, for each sweep that counts, their
    probability at the root (``root_0``, ...) and that of ordering from there
    (``fallback_0``, ...), and the houses of these sweeps."""

    def seat(part: pa.Table) -> pa.Table:
        context, word = part["context"].to_numpy(), part["word"].to_numpy()
        words, place = np.unique(np.concatenate([context, word]), return_inverse=True)
        return seats_of(part["block"][0].as_py(), words, place[: len(word)] * len(words) + place[len(word) :], part["n"].to_numpy().astype(float))

    one, two, size = pairs.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2), F.count("*")).first()
    parts = 1 + size // PART_KEYS
    dealt = kept(pairs.select("context", "word", "n", F.pmod(F.xxhash64("context", "word"), F.lit(parts)).alias("block")))
    states, houses, _ = sample(kept(dealt.groupBy("block").applyInArrow(seat, SEATS)), parts, one, two)
    counted = houses[BURN_IN + 1 :]
    predicted = [f"{part}_{k}" for k in range(len(counted)) for part in ("root", "fallback")]

    def own(part: pa.Table, answers: pa.Table) -> pa.Table:
        context, word = part["context"].to_numpy(), part["word"].to_numpy()
        words, place = np.unique(np.concatenate([context, word]), return_inverse=True)
        left = customers_left(words, place[: len(word)] * len(words) + place[len(word) :], part["n"].to_numpy().astype(float), states_in(answers), houses)
        return pa.table({"context": context, "word": word, "own": left})

    def describe(part: pa.Table, answers: pa.Table) -> pa.Table:
        words = np.unique(np.concatenate([part["context"].to_numpy(), part["word"].to_numpy()]))
        found = states_in(answers)
        columns = {"word": words, "n_after": found[0][3], "n_before": found[0][4]}
        for k, (house, state) in enumerate(zip(counted, found[BURN_IN + 1 :])):
            columns |= {f"root_{k}": house.root_probability(state[1], state[2]), f"fallback_{k}": house.fallback(found[0][3], state[0])}
        return pa.table(columns)

    both = dealt.groupBy("block").cogroup(states.groupBy("block"))
    kinds = ", ".join(f"{name} double" for name in ("n_after", "n_before", *predicted))
    return (
        both.applyInArrow(own, "context bigint, word bigint, own double"),
        both.applyInArrow(describe, f"word bigint, {kinds}").dropDuplicates(["word"]),
        counted,
    )


def score_texts(docs: DataFrame, doc_id: str, text: str, held_out: Column) -> DataFrame:
    """Rows (doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score); scores are log10 probabilities of whole texts."""
    rows = docs.select(F.col(f"`{doc_id}`").cast("long"), F.coalesce(held_out, F.lit(False)), F.coalesce(F.col(f"`{text}`"), F.lit("")))
    blocks = rows.mapInArrow(
        read_blocks, "ids array<bigint>, held array<boolean>, ends array<bigint>, words array<bigint>, tokens binary"
    )
    blocks = kept(blocks.withColumn("block", F.monotonically_increasing_id()))
    n_tokens, n_words = blocks.agg(F.sum(F.element_at("ends", -1)), F.sum(F.size("words"))).first()
    counts = count_pairs(blocks, 1 + (n_tokens or 0) // PART_KEYS)

    def seat(asked: pa.Table, answers: pa.Table) -> pa.Table:
        block = next(blocks_in(asked.to_batches()))
        pairs, _ = block.counted_pairs()
        return seats_of(asked["block"][0].as_py(), block.words, pairs, by_pair(block, pairs, answers))

    seats = kept(blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(seat, SEATS))
    states, houses, total = sample(seats, 1 + (n_words or 0) // PART_KEYS, *summed(counts, 2))

    def score(asked: pa.Table, answers: pa.Table) -> pa.Table:
        block = next(blocks_in(asked.to_batches()))
        pairs, place = np.unique(block.pairs(), return_inverse=True)
        context, word = np.divmod(pairs, len(block.words))
        states = states_in(answers)
        n = states[0][4]
        left = customers_left(block.words, pairs, by_pair(block, pairs, answers.filter(pa.array(answers["sweep"].to_numpy() < 0))), states, houses)
        likely = left / (houses[0].strength + n[context])
        counted = list(zip(houses, states))[BURN_IN + 1 :]
        for house, (after, before, at_root) in counted:
            likely += house.fallback(n, after)[context] * house.root_probability(before, at_root)[word] / len(counted)
        base = np.log10((n + 1) / (total + houses[0].words + 1))
        starts = block.ends - block.sizes
        sums = [np.add.reduceat(x, starts) for x in ((n > 0).astype(float)[block.tokens], base[block.tokens], np.log10(likely)[place])]
        return pa.table(
            {
                "doc_id": pa.array(block.ids, pa.int64()), "held_out": pa.array(block.held), "n_tokens": pa.array(block.sizes),
                "n_known": pa.array(sums[0].astype(np.int64)), "train_tokens": pa.array(np.full(len(starts), int(total))),
                "base_score": pa.array(sums[1]), "score": pa.array(sums[2]),
            }
        )

    answers = states.unionByName(counts.withColumn("sweep", F.lit(-1)))
    return (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(
            score,
            "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
        )
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document; one in seven is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(docs, "doc_id", "text", F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
