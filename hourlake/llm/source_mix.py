"""Mix sources to target weights by a temperature on their token shares.

A source's weight is its share of all tokens raised to an exponent between 0
and 1, normalised.  The exponent is found by bisection: the lowest that keeps
within a limit of repetition, or the highest that reaches a target entropy.
The largest source is read once and smaller ones more than once, so that the
weights hold and no document is left out.

The mix is laid out in blocks of equal token budgets.  Every block takes the
same stretch of each source's own random order, and is itself permuted.

Defined results for odd input: a text has one token more than words, for its
end, so empty and null texts count too; documents without a source form one
source; repeated rows are mixed each for themselves; an empty table gives an
empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourlake.llm.joins import kept, sized
from hourlake.sources.tables import read_table

#: Parts of a source's random order whose tokens are summed apart, so that a large source is no single task.
SLICES = 1024
BLOCK_TOKENS = 1_000_000
MAX_REPEATS = 2.0


def token_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\t-\r]+")).cast("long") + 1


def bisect(holds: Callable[[float], bool], good: float, bad: float, steps: int = 24) -> float:
    """The exponent nearest to ``bad`` for which ``holds`` is still true."""
    if holds(bad):
        return bad
    for _ in range(steps):
        middle = (good + bad) / 2
        good, bad = (middle, bad) if holds(middle) else (good, middle)
    return good


def entropy(shares: DataFrame, exponent: float) -> float:
    """Entropy (nats) of the weights that the exponent gives."""
    power = F.pow("share", F.lit(exponent))
    total, logs = shares.agg(F.sum(power), F.sum(power * F.log("share"))).first()
    return math.log(total) - exponent * logs / total


def source_rates(
    sizes: DataFrame, max_repeats: float = MAX_REPEATS, target_entropy: float | None = None
) -> DataFrame:
    """How often each source is read, from rows of (source, tokens)."""
    total, most, least = sizes.agg(F.sum("tokens"), F.max("tokens"), F.min("tokens")).first()
    if not total:
        return sizes.withColumns({"weight": F.lit(0.0), "rate": F.lit(1.0)})
    shares = sizes.withColumn("share", F.col("tokens") / total)
    if target_entropy is None:
        exponent = bisect(lambda e: (most / least) ** (1 - e) <= max_repeats, good=1.0, bad=0.0)
    else:
        exponent = bisect(lambda e: entropy(shares, e) >= target_entropy, good=0.0, bad=1.0)
    norm = shares.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0]
    return shares.select(
        "source",
        "tokens",
        (F.pow("share", F.lit(exponent)) / norm).alias("weight"),
        F.pow(most / F.col("tokens"), F.lit(1 - exponent)).alias("rate"),
    )


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    tokens: Column | None = None,
    max_repeats: float = MAX_REPEATS,
    target_entropy: float | None = None,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """The mixed stream: a struct ``doc`` with the columns of ``docs``, the
    reading (``epoch``) of its source, its ``block`` and the ``place`` there."""
    tokens = token_count(F.col(f"`{text}`")) if tokens is None else tokens
    key, name = F.col(f"`{doc_id}`"), F.col(f"`{source}`")
    small = kept(docs.select(key.alias("id"), name.alias("source"), tokens.alias("tokens")))
    rates = sized(source_rates(kept(small.groupBy("source").agg(F.sum("tokens").alias("tokens"))), max_repeats, target_entropy))
    rates = rates.select(F.col("source").alias("of"), F.col("tokens").alias("of_source"), "rate")
    blocks = max(1, round((rates.agg(F.sum(F.col("of_source") * F.col("rate"))).first()[0] or 0) / block_tokens))

    def readings(rows: DataFrame) -> DataFrame:
        draw = F.xxhash64("id", "epoch")
        return (
            rows.join(rates, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil("rate").cast("int") - 1)))
            .withColumns({"draw": draw, "slice": F.pmod(F.shiftright(draw, 20), F.lit(SLICES))})
        )

    in_order = Window.partitionBy("source", "epoch").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sized(
        readings(small)
        .groupBy("source", "epoch", "slice")
        .agg(F.sum("tokens").alias("in_slice"))
        .select(
            F.struct(F.col("source").alias("s"), F.col("epoch").alias("e"), F.col("slice").alias("p")).alias("part"),
            F.coalesce(F.sum("in_slice").over(in_order), F.lit(0)).alias("before_slice"),
        )
    )
    before = Window.partitionBy("source", "epoch", "slice").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    packed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), key.alias("id"), name.alias("source"), tokens.alias("tokens")
    )
    rows = readings(packed).withColumn("in_slice", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    at = F.col("epoch") + (F.col("before_slice") + F.col("in_slice")) / F.col("of_source")
    return (
        rows.join(
            starts,
            F.col("source").eqNullSafe(F.col("part.s")) & (F.col("epoch") == F.col("part.e")) & (F.col("slice") == F.col("part.p")),
        )
        .filter(at < F.col("rate"))
        .select(
            "doc", "epoch", "tokens", F.floor(at / F.col("rate") * blocks).alias("block"), F.xxhash64("draw", F.lit(1)).alias("place")
        )
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixed stream with the columns of ``docs``, each block whole and in
    its order in one partition."""
    return mix_sources(docs).repartition("block").sortWithinPartitions("block", "place").select("doc.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document stands in the mix of all sources."""
    docs = read_table(spark, data_dir, "documents")
    narrow = kept(docs.select("doc_id", "source", token_count(F.col("text")).alias("tokens")))
    mixed = mix_sources(narrow, tokens=F.col("tokens"))
    return mixed.select("doc.doc_id", "doc.source", "tokens", "epoch", "block", "place")
