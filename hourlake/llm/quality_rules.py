"""Quality rules whose limits depend on how a document's host behaves.

Every text is counted once (``quality_counts``).  Failures of the rules are
summed by host, and each host's failure rate is shrunk towards the rate of all
hosts by a beta prior fitted to the hosts themselves, so that a host with two
bad pages isn't judged like one with two thousand.  A host is poor if it then
still fails far more often than all hosts together.  The verdict on the host is
joined back to its documents: on a poor host the strict limits hold, elsewhere
the ordinary ones.  A document without any symptom is kept on every host.

Defined results for odd input: a null or blank text has zero words and is
rejected; documents without a host share one host of their own; repeated rows
are judged each for themselves, alike; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourlake.llm.joins import kept, sized
from hourlake.llm.quality_counts import TextCounts, count_text
from hourlake.sources.tables import read_table

COUNT_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in TextCounts._fields])


@dataclass(frozen=True)
class Limits:
    """Largest shares that a document may show and still be kept."""

    symbols_per_word: float
    duplicate_lines: float


@dataclass(frozen=True)
class HostRules:
    """min_words, repeat_percent: the rules that hold on every host.
    poor_odds: a host is poor if the odds of a failure there, by its shrunk rate,
    are more than so many times those of all hosts."""

    min_words: int = 10
    repeat_percent: int = 20
    ordinary: Limits = Limits(symbols_per_word=0.3, duplicate_lines=0.5)
    poor: Limits = Limits(symbols_per_word=0.1, duplicate_lines=0.4)
    poor_odds: float = 2.0


@F.arrow_udf(COUNT_TYPE)
def text_counts(texts: pa.Array) -> pa.Array:
    rows = [count_text(text.as_py()) for text in texts]
    columns = zip(*rows) if rows else [[] for _ in TextCounts._fields]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(TextCounts._fields))


# Else Spark would count each text once more for a filter on its counts.
text_counts = text_counts.asNondeterministic()


def fails_base(counts: Column, rules: HostRules) -> Column:
    return (counts["n_words"] < rules.min_words) | (
        100 * counts["n_repeat_words"] > rules.repeat_percent * counts["n_words"]
    )


def exceeds(counts: Column, limits: Limits) -> Column:
    return (counts["n_symbols"] > limits.symbols_per_word * counts["n_words"]) | (
        counts["n_dup_lines"] > limits.duplicate_lines * counts["n_lines"]
    )


def host_verdicts(judged: DataFrame, rules: HostRules = HostRules()) -> DataFrame:
    """One row per host from rows of (host, failed): documents, failures, the
    shrunk failure rate and whether the host is poor.

    The beta prior's mean and strength come from the mean and the variance of
    the hosts' own rates (method of moments).  Where the rates vary no more
    than chance explains, the prior is as strong as the hosts are large.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    total = hosts.agg(
        F.sum("n_failed").alias("failed"),
        F.sum("n_docs").alias("docs"),
        F.count("*").alias("hosts"),
        F.sum(F.col("n_docs") * rate * rate).alias("squares"),
    ).first()
    mean, strength = beta_prior(total["failed"] or 0, total["docs"] or 0, total["hosts"], total["squares"] or 0.0)
    shrunk = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    poor = F.col("failure_rate") * (1 - mean) > rules.poor_odds * mean * (1 - F.col("failure_rate"))
    return hosts.withColumn("failure_rate", shrunk).withColumn("poor", poor)


def beta_prior(failed: int, docs: int, hosts: int, squares: float) -> tuple[float, float]:
    """Mean and strength (in documents) of the beta prior over host rates."""
    if not docs:
        return 0.0, 1.0
    mean = failed / docs
    spread = mean * (1 - mean)
    size = docs / hosts
    variance = squares / docs - mean * mean - spread / size  # less what chance adds
    if spread <= 0 or variance <= spread / (size + 1):
        return mean, max(1.0, size)
    return mean, max(1.0, spread / variance - 1)


def keeps(counts: Column, poor: Column, rules: HostRules = HostRules()) -> Column:
    """Whether a document is kept, given its counts and its host's verdict."""
    return ~fails_base(counts, rules) & ~F.when(poor, exceeds(counts, rules.poor)).otherwise(
        exceeds(counts, rules.ordinary)
    )


def keep_good_documents(
    docs: DataFrame, text: str = "text", host: str = "source", rules: HostRules = HostRules()
) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with the columns they came with.

    Texts are counted in two passes, once for the hosts and once for the
    documents, which costs less than storing or shuffling them.
    """
    counts = F.col("counts")
    failed = fails_base(counts, rules) | exceeds(counts, rules.poor)
    counted = docs.select(F.col(host).alias("host"), text_counts(F.col(text)).alias("counts"))
    poor = sized(
        host_verdicts(counted.select("host", failed.alias("failed")), rules)
        .filter("poor")
        .select(F.col("host").alias("poor_host"), F.lit(True).alias("on_poor_host"))
    )
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), text_counts(F.col(text)).alias("counts"))
    return (
        packed.join(poor, F.col("doc")[host].eqNullSafe(F.col("poor_host")), "left")
        .filter(keeps(counts, F.col("on_poor_host").isNotNull(), rules))
        .select("doc.*")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    rules = HostRules()
    docs = read_table(spark, data_dir, "documents")
    counted = kept(docs.select("doc_id", F.col("source").alias("host"), text_counts("text").alias("counts")))
    counts = F.col("counts")
    failed = fails_base(counts, rules) | exceeds(counts, rules.poor)
    verdicts = sized(host_verdicts(counted.select("host", failed.alias("failed")), rules))
    return (
        counted.alias("d")
        .join(verdicts.alias("v"), F.col("d.host").eqNullSafe(F.col("v.host")), "left")
        .select(
            "doc_id",
            *[counts[name].alias(name) for name in TextCounts._fields[:5]],
            fails_base(counts, rules).alias("base_failed"),
            keeps(counts, F.col("poor"), rules).alias("kept"),
            F.col("d.host").alias("host"),
            F.col("failure_rate").alias("host_failure_rate"),
        )
    )
