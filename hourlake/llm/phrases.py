"""Find the phrases of each language whose words keep company more than others do.

Counting every run of words exactly would shuffle nearly the whole text, since
most runs occur once.  So runs are first summarised (Misra and Gries, 1982;
merging after Agarwal et al., 2012): the space of their hashes is cut into
partitions, and each partition keeps a summary whose capacity exceeds the
occurrences seen, divided by the threshold, so every frequent run survives.
Words and pairs come first; longer runs are looked at only where all their
pairs survived.  A last pass over the text counts the survivors exactly.

Defined results for odd input: a null or empty text has no words; a null
language is ``und``; repeated rows count as often as they occur; an empty table
gives an empty result.  Texts are read whole, however long.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourlake.llm.bit_tables import BitTable
from hourlake.llm.joins import kept
from hourlake.llm.line_tokens import hash_words
from hourlake.sources.tables import read_table

#: The characters that end a piece of text; no phrase reaches across them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
TO_LINES = bytes.maketrans(BREAKS, b"\n" * len(BREAKS))
LONGEST = 4
#: Words that a task summarises at once, and different phrases that it counts before it passes them on.
CHUNK_WORDS = 1_000_000
COUNTED = 500_000
#: Bytes of text for which one partition of the hashes is made; a summary then takes some tens of MB.
PART_BYTES = 128 << 20
FEWEST_PARTS = 64


@dataclass(frozen=True)
class PhraseRules:
    """min_count: occurrences of a phrase that is looked at.
    covered_percent: a phrase goes if a longer one around it has that share of its occurrences.
    top: phrases reported for each language."""

    min_count: int = 30
    covered_percent: int = 80
    top: int = 2000


def words_of(text: bytes) -> tuple[list[bytes], list[int]]:
    """The lower-cased words of a text, and how many each piece has."""
    pieces = [piece.split() for piece in text.lower().translate(TO_LINES).split(b"\n")]
    return list(chain.from_iterable(pieces)), list(map(len, pieces))


def run_hashes(words: np.ndarray, pieces: np.ndarray, seeds: np.ndarray, longest: int = LONGEST) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1 to ``longest``: where runs of so many words start
    within a piece, and their hashes.  Seeds keep languages apart."""
    left = np.repeat(np.cumsum(pieces), pieces) - np.arange(len(words))  # words to the end of the piece
    at, hashes = np.arange(len(words)), seeds
    found = []
    for length in range(1, longest + 1):
        longer = left[at] >= length
        at = at[longer]
        hashes = (hashes[longer] ^ words[at + length - 1]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        found.append((at, hashes * np.uint64(0xBF58476D1CE4E5B9)))
    return found


def readable(docs: DataFrame) -> DataFrame:
    """Rows (lang, text) with the text as bytes and no nulls."""
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def chunks(batches: Iterable[pa.RecordBatch], longest: int) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Hashes of the runs in so many words of a task."""
    words, pieces, seeds, size = [], [], [], 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found, lengths = words_of(text.as_py())
            words.append(hash_words(found).view(np.uint64))
            pieces.append(np.array(lengths))
            seeds.append(np.full(len(found), xxhash.xxh3_64_intdigest(lang), np.uint64))
            size += len(found)
            if size >= CHUNK_WORDS:
                yield run_hashes(*map(np.concatenate, (words, pieces, seeds)), longest)
                words, pieces, seeds, size = [], [], [], 0
    if size:
        yield run_hashes(*map(np.concatenate, (words, pieces, seeds)), longest)


class Summary:
    """Counts of the frequent hashes of one partition, too low by ``missing`` at most."""

    def __init__(self, threshold: int):
        self.threshold = threshold
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.n_waiting = self.mass = self.missing = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.n_waiting += len(keys)
        self.mass += int(counts.sum())
        if self.n_waiting > max(len(self.keys), 100_000):
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.keys, place = np.unique(keys, return_inverse=True)
        self.counts = np.bincount(place, counts, len(self.keys)).astype(np.int64)
        self.waiting, self.n_waiting = [], 0
        capacity = 4 * self.mass // self.threshold + 1
        if len(self.keys) > capacity:
            less = int(np.partition(self.counts, -capacity - 1)[-capacity - 1])
            if self.missing + less < self.threshold:  # else every frequent hash would not be sure to stay
                stay = self.counts > less
                self.keys, self.counts = self.keys[stay], self.counts[stay] - less
                self.missing += less

    def frequent(self) -> np.ndarray:
        """All hashes that may have reached the threshold."""
        self.merge()
        return self.keys[self.counts + self.missing >= self.threshold]


def frequent_runs(texts: DataFrame, lengths: range, threshold: int, parts: int, pairs: BitTable | None = None) -> BitTable:
    """The runs of the given lengths that may occur so often, by their hashes.

    With a table of ``pairs``, only runs made of those are looked at.
    """
    spark = texts.sparkSession
    known = spark.sparkContext.broadcast(pairs)
    part_bits = np.uint64(parts.bit_length() - 1)

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in chunks(batches, lengths[-1]):
            if known.value:
                linked = np.zeros(len(runs[0][0]) + LONGEST, bool)
                linked[runs[1][0][known.value.has(runs[1][1])]] = True
            found = []
            for length in lengths:
                at, hashes = runs[length - 1]
                if known.value:
                    hashes = hashes[np.logical_and.reduce([linked[at + k] for k in range(length - 1)])]
                found.append(hashes)
            # A partition's number and 32 more bits are enough to tell its hashes apart.
            keys, counts = np.unique(np.concatenate(found) >> (np.uint64(32) - part_bits), return_counts=True)
            edges = np.searchsorted(keys, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32))
            keys, counts = keys.astype(np.uint32), np.minimum(counts, threshold).astype(np.uint32)
            rows = [(part, a, b) for part, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())) if a < b]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part for part, _, _ in rows], pa.int64()),
                    *[pa.array([column[a:b].tobytes() for _, a, b in rows], pa.binary()) for column in (keys, counts)],
                ],
                names=["part", "keys", "counts"],
            )

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[int, Summary] = defaultdict(lambda: Summary(threshold))
        for batch in batches:
            for part, keys, counts in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                summaries[part].add(*(np.frombuffer(column.as_py(), np.uint32).astype(kind) for column, kind in ((keys, np.uint64), (counts, np.int64))))
        for part, summary in summaries.items():
            hashes = (summary.frequent() | np.uint64(part << 32)) << (np.uint64(32) - part_bits)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], names=["hash"])

    summaries = texts.mapInArrow(summarise, "part bigint, keys binary, counts binary").repartition(parts, "part")
    return BitTable.of(summaries.mapInArrow(merge, "hash bigint"), F.col("hash"))


def count_runs(texts: DataFrame, known: BitTable, parts: int) -> DataFrame:
    """Rows (lang, phrase, size, n): occurrences of all runs in the table, and
    those of all words of a language under an empty phrase.

    Tasks pass on their counts in sorted lists, one for each language and
    partition, which take far less room than a row for each phrase.
    """
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def lists(counts: dict[str, Counter]) -> pa.RecordBatch:
        rows = []
        for lang, found in counts.items():
            of_part: dict[int, list[bytes]] = defaultdict(list)
            for phrase in found:
                of_part[zlib.crc32(phrase) % parts].append(phrase)
            for part, phrases in of_part.items():
                phrases.sort()
                rows.append((part, lang, b"\n".join(phrases), np.fromiter(map(found.__getitem__, phrases), np.int64).tobytes()))
        kinds = {"part": pa.int64(), "lang": pa.string(), "phrases": pa.binary(), "counts": pa.binary()}
        columns = zip(*rows) if rows else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds.values())], names=list(kinds))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words, pieces = words_of(text.as_py())
                if not words:
                    continue
                seeds = np.full(len(words), xxhash.xxh3_64_intdigest(lang), np.uint64)
                runs = run_hashes(hash_words(words).view(np.uint64), np.array(pieces), seeds)
                found = counts[lang]
                found[b""] += len(words)
                for length, (at, hashes) in enumerate(runs, 1):
                    starts = at[shared.value.has(hashes)].tolist()
                    found.update([b" ".join(words[k : k + length]) for k in starts] if length > 1 else [words[k] for k in starts])
                if sum(map(len, counts.values())) > COUNTED:
                    yield lists(counts)
                    counts.clear()
        yield lists(counts)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, phrases, n in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
                found = counts[lang]
                for phrase, more in zip(phrases.as_py().split(b"\n"), np.frombuffer(n.as_py(), np.int64).tolist()):
                    found[phrase] += more
        for lang, found in counts.items():
            phrases = pa.array(list(found), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), phrases, pa.array(list(found.values()))], names=["lang", "phrase", "n"])

    packed = texts.mapInArrow(count, "part bigint, lang string, phrases binary, counts binary").repartition(parts, "part")
    return packed.mapInArrow(add, "lang string, phrase string, n bigint").withColumn("size", F.size(F.split("phrase", " ")))


def without_covered(phrases: DataFrame, percent: int) -> DataFrame:
    """The phrases (lang, phrase, size, n) that no longer one around them mostly accounts for."""
    inside = F.expr(
        "flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> array_join(slice(split(phrase, ' '), i, k), ' '))))"
    )
    longer = (
        phrases.filter("size > 2")
        .select("lang", F.explode(inside).alias("phrase"), F.col("n").alias("around"))
        .groupBy("lang", "phrase")
        .agg(F.max("around").alias("around"))
    )
    exact = "decimal(25,0)"
    covered = 100 * F.col("around").cast(exact) >= percent * F.col("n").cast(exact)
    return phrases.join(longer, ["lang", "phrase"], "left").filter(~F.coalesce(covered, F.lit(False))).drop("around")


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """The phrases with the cut (l, r) that speaks most against them, and its score."""
    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", "n", words.alias("words"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "n", "k",
        F.array_join(F.expr("slice(words, 1, k)"), " ").alias("first"), F.array_join(F.expr("slice(words, k + 1, size(words))"), " ").alias("rest"),
    )
    first = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    score = F.expr("(2000000 * cast(n as decimal(25,0))) div (cast(l as decimal(25,0)) + r)")
    return (
        cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
        .groupBy("lang", "phrase")
        .agg(F.first("n").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )


def find_phrases(docs: DataFrame, rules: PhraseRules = PhraseRules()) -> DataFrame:
    """Rows (lang, rank, phrase, a, l, r, n, score) from rows (lang, text): each
    language's phrases by score.  a, l and r count the phrase and both sides of
    its weakest cut, n all words of the language."""
    texts = readable(docs)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 << (max(FEWEST_PARTS, size // PART_BYTES) - 1).bit_length()
    short = frequent_runs(texts, range(1, 3), rules.min_count, parts)
    known = short | frequent_runs(texts, range(3, LONGEST + 1), rules.min_count, parts, short)
    counts = kept(count_runs(texts, known, parts).filter((F.col("n") >= rules.min_count) | (F.col("phrase") == "")))
    found = scored(without_covered(counts.filter("size > 1"), rules.covered_percent), counts)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language's best are among the best of its slices, so no task sorts a whole language.
    slices = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(parts))).orderBy(*order)
    best = found.withColumn("rank", F.row_number().over(slices)).filter(F.col("rank") <= rules.top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= rules.top)
    totals = counts.filter("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of all documents, by language."""
    return find_phrases(read_table(spark, data_dir, "documents"))
