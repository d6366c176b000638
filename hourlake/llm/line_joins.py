"""Remove lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join (after PPJoin; Xiao et al., 2008).  Lines are sets
of lower-cased words.  Two lines that are similar enough share a word among
the rarest few of both, so lines meet on those prefixes only; lengths and the
places of the shared word rule most meetings out; the Jaccard similarity of
the actual words decides.  Of similar lines the one that comes first, by
document id and line number, stays.

Equal sets are one class before the join, so a line with a million copies
takes part once.

Defined results for odd input: null and empty texts stay as they are, as do
blank lines; a text that only repeats others becomes empty; rows that share an
id are one document; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.llm.joins import kept, sized
from hourlake.llm.line_tokens import BUCKETS, LineRanks, count_buckets, groups_of
from hourlake.sources.tables import read_table

THRESHOLD = 0.8
#: Bits of a word's number that lines needn't share to meet; those left take less room.
SPARED_BITS = 31
#: So many words lead a line to the first line that has them too.
MEETING_WORDS = 3


def word_ranks(docs: DataFrame) -> LineRanks:
    """The order of words by rarity in all texts (column ``text``)."""
    counts = docs.select("text").mapInArrow(count_buckets, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    table, found = np.zeros(BUCKETS, np.int64), counts.toArrow()  # as many rows as buckets at most
    table[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return LineRanks(table)


def line_sets(docs: DataFrame, ranks: LineRanks, threshold: float) -> DataFrame:
    """Of rows (doc, text): every line with a word, with the digest of its
    word set, the set's size and its rarest words."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in groups_of(batch.column(1)):
                of_text, numbers, found, order, *four = shared.value.lines(texts)
                prefix = found - np.ceil(threshold * found - 1e-9).astype(np.int64) + 1
                place = np.arange(len(order)) - np.repeat(np.cumsum(found) - found, found)
                ends = np.concatenate([[0], np.cumsum(prefix)]).astype(np.int32)
                rarest = order[place < np.repeat(prefix, found)] >> SPARED_BITS
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(done + of_text)),
                        pa.array(numbers.astype(np.int32)),
                        pa.array(found.astype(np.int32)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(rarest)),
                        *map(pa.array, four),
                    ],
                    names=["doc", "line", "size", "rarest", "digest", "digest_2", "low", "high"],
                )
                done += len(texts)

    return docs.select("doc", "text").mapInArrow(
        read, "doc bigint, line int, size int, rarest array<bigint>, digest bigint, digest_2 bigint, low bigint, high bigint"
    )


def may_share(x: str, y: str, threshold: float) -> Column:
    """Whether sizes and bits of two lines leave it open that they are similar."""
    sizes = F.col(f"{x}.size"), F.col(f"{y}.size")

    def lacking(one: str, other: str) -> Column:
        """So many words of one line at least are not in the other, by the bits that it lacks."""
        halves = [F.bit_count(F.col(f"{one}.{h}").bitwiseAND(F.bitwise_not(F.col(f"{other}.{h}")))) for h in ("low", "high")]
        return halves[0] + halves[1]

    needed = common_words(*sizes, threshold)
    return (
        (F.least(*sizes) >= threshold * F.greatest(*sizes) - 1e-9)
        & (sizes[0] - lacking(x, y) >= needed)
        & (sizes[1] - lacking(y, x) >= needed)
    )


def common_words(size: Column, other: Column, threshold: float) -> Column:
    """Words that similar lines of these sizes have in common at least."""
    return F.ceil(threshold / (1 + threshold) * (size + other) - 1e-9)


def first_meetings(classes: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of a line and the first of all lines that share one of a few
    words with it.  They settle most lines of a large group of near copies,
    which would else all meet each other.  The words are the most frequent of
    the line's rarest ones: the very rarest are often what sets copies apart."""
    last = F.slice("rarest", F.greatest(F.size("rarest") - MEETING_WORDS + 1, F.lit(1)), MEETING_WORDS)
    few = classes.select("first", "size", "low", "high", F.explode(last).alias("word"))
    earliest = few.groupBy("word").agg(F.min(F.struct("first", "size", "low", "high")).alias("b"))
    met = few.select("word", F.struct("first", "size", "low", "high").alias("a")).join(earliest, "word")
    return met.filter((F.col("b.first") < F.col("a.first")) & may_share("a", "b", threshold)).select(F.col("a.first").alias("a"), F.col("b.first").alias("b")).distinct()


def candidate_pairs(later: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of a class of ``later`` and an earlier one of ``classes``
    that may be similar, from rows (first, size, rarest, low, high); ``later``
    is a part of ``classes``.

    Both sides of the join are the same rows, so they are shuffled once.  For
    that the other classes are not left out of one side but have the places of
    their words counted down from -1."""
    others = classes.select("first").join(later.select("first"), "first", "left_anti")
    marked = classes.join(sized(others.withColumn("other", F.lit(True))), "first", "left")
    at = F.when(F.col("other"), -1 - F.col("at")).otherwise(F.col("at")).alias("at")
    words = marked.select("first", "size", "low", "high", "other", F.posexplode("rarest").alias("at", "word")).select("first", "size", "low", "high", at, "word")
    a, b = words.alias("a"), words.alias("b")
    size_a, size_b, at_a, at_b = F.col("a.size"), F.col("b.size"), F.col("a.at"), F.greatest(F.col("b.at"), -1 - F.col("b.at"))
    most = F.least(at_a, at_b) + F.least(size_a - at_a, size_b - at_b)

    def among_rarest(at: Column, size: Column) -> Column:
        """The shorter line has the shared word among even fewer."""
        return at <= size - common_words(size, size, threshold)

    return (
        a.join(
            b,
            (F.col("a.word") == F.col("b.word"))
            & (F.col("b.first") < F.col("a.first"))
            & F.when(at_a < 0, False).when(size_a < size_b, among_rarest(at_a, size_a)).otherwise(among_rarest(at_b, size_b))
            & (most >= common_words(size_a, size_b, threshold))
            & may_share("a", "b", threshold),
        )
        .select(F.col("a.first").alias("a"), F.col("b.first").alias("b"))
        .distinct()
    )


def similar_pairs(pairs: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose lines have a Jaccard similarity at the threshold."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("first")).distinct()
    by_doc = sized(wanted.groupBy(F.col("first.doc").alias("of")).agg(F.collect_set("first.line").alias("lines")))
    lines = (
        docs.join(by_doc, F.col("doc") == F.col("of"))
        .select("doc", F.split("text", "\n").alias("split"), "lines")
        .select("doc", F.explode(F.transform("lines", lambda i: F.struct(i.alias("line"), F.col("split")[i].alias("text")))).alias("l"))
        .dropDuplicates(["doc", "l"])
        .select(
            F.struct("doc", F.col("l.line").alias("line")).alias("first"),
            F.array_distinct(F.filter(F.split(F.lower("l.text"), r"[\x20\t-\r]+"), lambda w: w != "")).alias("words"),
        )
    )
    one = lines.select(F.col("first").alias("a"), F.col("words").alias("words_a"))
    two = lines.select(F.col("first").alias("b"), F.col("words").alias("words_b"))
    common = F.size(F.array_intersect("words_a", "words_b"))
    return (
        pairs.join(one, "a").join(two, "b")
        .filter(common >= threshold * (F.size("words_a") + F.size("words_b") - common) - 1e-9)
        .select("a", "b")
    )


def remove_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """Rows (doc, n_lines, n_removed, text, row): the text without lines
    that repeat earlier ones, and the document as it came."""
    narrow = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text"))
    ranks = word_ranks(narrow)
    classes = kept(
        line_sets(narrow, ranks, threshold)
        .groupBy("digest", "digest_2")
        .agg(F.min(F.struct("doc", "line")).alias("first"), F.first("size").alias("size"), *[F.first(c).alias(c) for c in ("rarest", "low", "high")])
        .drop("digest", "digest_2")
    )
    repeats = sized(similar_pairs(kept(first_meetings(classes, threshold)), narrow, threshold).select(F.col("a").alias("first")).distinct())
    open_ = classes.join(repeats, "first", "left_anti")
    similar = similar_pairs(kept(candidate_pairs(open_, classes, threshold)), narrow, threshold)
    later = sized(repeats.unionByName(similar.select(F.col("a").alias("first")).distinct()))
    stay = (
        classes.select("first").join(later, "first", "left_anti")
        .groupBy(F.col("first.doc").alias("of"))
        .agg(F.collect_set("first.line").alias("stay"))
    )
    blank = r"^[\x20\t-\r]*$"
    whole = docs.select(
        F.col(f"`{doc_id}`").cast("long").alias("doc"),
        F.col(f"`{text}`").alias("text"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row"),
    )
    lines = F.split("text", "\n")
    left = F.filter(
        "lines", lambda line, i: F.coalesce(F.array_contains("stay", i), F.lit(False)) | line.rlike(blank)
    )
    return (
        whole.join(stay, F.col("doc").eqNullSafe(F.col("of")), "left")
        .select("doc", "text", "row", "stay", lines.alias("lines"))
        .select("doc", "text", "row", F.size("lines").alias("n_lines"), F.when(F.size("lines") == F.size("stay"), F.col("lines")).otherwise(left).alias("left"))
        .select(
            "doc",
            F.when(F.col("text").isNull(), 0).otherwise(F.col("n_lines")).cast("long").alias("n_lines"),
            F.when(F.col("text").isNull(), 0).otherwise(F.col("n_lines") - F.size("left")).cast("long").alias("n_removed"),
            F.array_join("left", "\n").alias("text"),
            "row",
        )
    )


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select(F.col("doc").alias("doc_id"), "text", "n_lines", "n_removed")
