"""Find statements of known licences anywhere in texts.

For a licence wording of m shingles, a text is covered by windows of 2m
shingles that start every m, so any passage of m shingles lies whole in one of
them.  A window whose MinHash agrees with the wording's in one band at least is
a candidate; the share of the wording's shingles that the window holds then
decides exactly.  There are so many bands that a passage at the threshold
is missed with a probability of one in ten thousand at most.

Only windows that hold the wording's minimal shingle of some band can agree in
that band, so MinHash values are computed for those windows alone.

Defined results for odd input: null, empty and clean texts give no row; a
licence stated several times gives one row with the first place; an empty
table gives an empty result.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.llm.fingerprints import SHINGLE_WORDS, shingle_hashes
from hourlake.llm.license_texts import LICENSE_TEXTS
from hourlake.sources.tables import read_table

THRESHOLD = 0.8
MISSED = 1e-4
#: White space and punctuation part the words of a licence.
BETWEEN_WORDS = r"[^\p{L}\p{N}]+"


def bands_needed(threshold: float = THRESHOLD, missed: float = MISSED) -> int:
    """Bands of one MinHash value each, by the Jaccard similarity that a
    window has at least if it holds this share of a wording."""
    least = threshold / (3 - threshold)
    return math.ceil(math.log(missed) / math.log(1 - least))


def minima(shingles: Column, bands: int) -> Column:
    """The lowest (hash, shingle) of each band."""
    seeds = F.array(*[F.lit(b) for b in range(bands)])
    return F.transform(
        seeds, lambda b: F.array_min(F.transform(shingles, lambda s: F.struct(F.xxhash64(s, b).alias("h"), s.alias("s"))))
    )


def find_licenses(
    docs: DataFrame, wordings: dict[str, str], doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """One row per document and licence wording found in it: the number of
    the word where the first window with it starts, and the largest share of
    its shingles found in one window.  ``wordings`` is a short table; those of
    fewer than five words are looked for by shorter shingles."""
    by_length: dict[int, dict[str, str]] = {}
    for name, wording in wordings.items():
        length = min(SHINGLE_WORDS, len(re.findall(r"[^\W_]+", wording)))
        by_length.setdefault(length, {})[name] = wording
    return reduce(DataFrame.unionByName, [find_wordings(docs, some, length, doc_id, text, threshold) for length, some in by_length.items()])


def find_wordings(docs: DataFrame, wordings: dict[str, str], length: int, doc_id: str, text: str, threshold: float) -> DataFrame:
    """``find_licenses`` by shingles of so many words."""
    spark = docs.sparkSession
    bands = bands_needed(threshold)
    templates = (
        spark.createDataFrame(sorted(wordings.items()), "license string, wording string")
        .select("license", F.array_distinct(shingle_hashes(F.col("wording"), BETWEEN_WORDS, length)).alias("wanted"))
        .select("license", "wanted", F.size("wanted").alias("m"), minima(F.col("wanted"), bands).alias("lowest"))
    )
    telling = sorted({low["s"] for row in templates.select("lowest").collect() for low in row["lowest"]})
    keys = templates.select("*", F.explode(F.array_distinct(F.transform("lowest", lambda low: low["s"]))).alias("shingle"))
    places = F.filter(
        F.transform("shingles", lambda s, i: F.struct(s.alias("shingle"), i.alias("at"))),
        lambda place: place["shingle"].isin(telling),
    )
    found = (
        docs.select(F.col(f"`{doc_id}`").alias("doc_id"), shingle_hashes(F.col(f"`{text}`"), BETWEEN_WORDS, length).alias("shingles"))
        .filter(F.exists("shingles", lambda s: s.isin(telling)))
        .select("doc_id", "shingles", F.explode(places).alias("place"))
        .join(F.broadcast(keys), F.col("place.shingle") == F.col("shingle"))
        .withColumn("last", F.floor(F.col("place.at") / F.col("m")).cast("int"))
        .withColumn("window", F.explode(F.array_distinct(F.array(F.greatest(F.col("last") - 1, F.lit(0)), F.col("last")))))
        .withColumn("start", F.col("window") * F.col("m"))
        .withColumn("held", F.slice("shingles", F.col("start") + 1, 2 * F.col("m")))
        .select("doc_id", "license", "start", "m", "wanted", "lowest", "held")
    )
    agrees = F.exists(F.zip_with("lowest", minima(F.col("held"), bands), lambda a, b: a["h"] == b["h"]), lambda same: same)
    return (
        found.filter(agrees)
        .withColumn("share", F.size(F.array_intersect("wanted", "held")) / F.col("m"))
        .filter(F.col("share") >= threshold)
        .groupBy("doc_id", "license")
        .agg(F.min("start").cast("long").alias("first_word"), F.max("share").alias("containment"))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences stated in every document."""
    return find_licenses(read_table(spark, data_dir, "documents"), LICENSE_TEXTS)
