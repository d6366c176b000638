"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Only toxic examples are trusted.  The other side are texts drawn from the whole
corpus, whatever a label says of them.  The non-negative positive-unlabelled
risk corrects for the toxic texts among those by the share of toxic texts in
the corpus (Kiryo et al., 2017), which is taken to be that among all labelled
texts.  Features are the words whose frequency in toxic
texts stands out, so a long clean text gathers no score by its length.

Defined results for odd input: a null or empty text is scored as a text
without telling words; without any toxic example all texts score 0; repeated
rows score alike; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourlake.llm.joins import kept
from hourlake.sources.tables import read_table

words_of = re.compile(r"[^\W\d_]+").findall


@dataclass(frozen=True)
class Training:
    """max_examples: confirmed toxic texts, and as many of the whole corpus, drawn at
    random, that the classifiers are fitted on.
    min_surprise: standard errors by which a word must be more frequent in toxic texts.
    max_words: the most telling words, which are looked at; further ones make clean texts look worse.
    classifiers: how many are averaged; each sees another half of the unlabelled texts."""

    max_examples: int = 15_000
    min_surprise: float = 4.0
    max_words: int = 500
    classifiers: int = 4
    steps: int = 250
    rate: float = 0.1
    penalty: float = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    words: dict[str, int]
    weights: np.ndarray  # (classifiers, words + 1), the last one for every text

    def score(self, text: str | None) -> float:
        if not self.words:
            return 0.0
        found = [self.words[w] for w in set(words_of((text or "").lower())) if w in self.words]
        margins = self.weights[:, found].sum(axis=1) + self.weights[:, -1]
        return float((1 / (1 + np.exp(-margins))).mean())


def surprise(in_toxic, in_all, n_toxic: int, n_all: int):
    """Standard errors by which a word is more frequent in toxic texts than in
    all; for arrays and for columns."""
    share = (in_toxic + in_all + 1) / (n_toxic + n_all + 2)
    error = (share * (1 - share) * (1 / n_toxic + 1 / n_all)) ** 0.5
    return (in_toxic / n_toxic - in_all / n_all) / error


def presence(texts: list[set[str]], words: dict[str, int]) -> np.ndarray:
    rows = np.zeros((len(texts), len(words) + 1), np.float32)
    rows[:, -1] = 1
    for row, text in zip(rows, texts, strict=True):
        row[[words[w] for w in text if w in words]] = 1
    return rows


def fit_classifier(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, how: Training) -> np.ndarray:
    """Logistic weights that minimise the non-negative risk, by Adam.

    risk = prior * loss(toxic as 1) + max(0, loss(unlabelled as 0) - prior * loss(toxic as 0));
    where the bracket falls below zero, the step goes against it.
    """
    weights = np.zeros(toxic.shape[1], np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, how.steps + 1):
        of_toxic, of_rest = toxic @ weights, unlabelled @ weights
        p, q = 1 / (1 + np.exp(-of_toxic)), 1 / (1 + np.exp(-of_rest))
        clean_risk = np.logaddexp(0, of_rest).mean() - prior * np.logaddexp(0, of_toxic).mean()
        clean_slope = unlabelled.T @ q / len(q) - prior * (toxic.T @ p) / len(p)
        slope = prior * (toxic.T @ (p - 1)) / len(p) + clean_slope if clean_risk >= 0 else -clean_slope
        slope[:-1] += how.penalty * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= np.float32(how.rate) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def fit_sets(toxic: list[set[str]], unlabelled: list[set[str]], words: dict[str, int], prior: float, how: Training) -> ToxicityModel:
    """A model from the words of confirmed toxic texts and of texts of all kinds."""
    positive, rest = presence(toxic, words), presence(unlabelled, words)
    draw = np.random.default_rng(0)
    halves = [draw.permutation(len(rest))[: max(1, len(rest) // 2)] for _ in range(how.classifiers)]
    return ToxicityModel(words, np.array([fit_classifier(positive, rest[half], prior, how) for half in halves]))


@F.arrow_udf(T.ArrayType(T.StringType()))
def word_sets(texts: pa.Array) -> pa.Array:
    return pa.array([sorted(set(words_of((text.as_py() or "").lower()))) for text in texts], pa.list_(pa.string()))


def training_texts(docs: DataFrame, labels: DataFrame, how: Training) -> DataFrame:
    """Rows (toxic, text): confirmed toxic texts and texts of the whole corpus.

    Both are drawn by their ids, so copies of a text are thinned like all
    others, and only drawn texts leave the place where they lie.
    """
    order = F.xxhash64("doc_id")
    confirmed = labels.filter("toxic = 1").select("doc_id").distinct().orderBy(order).limit(how.max_examples)
    toxic = docs.join(F.broadcast(confirmed), "doc_id").select(F.lit(1).alias("toxic"), "text")
    share = min(1.0, how.max_examples / max(1, docs.count()))
    drawn = docs.filter(F.pmod(order, F.lit(1_000_000)) < 1_000_000 * share)
    return toxic.unionByName(drawn.select(F.lit(0).alias("toxic"), "text"))


def fit_on(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> ToxicityModel:
    """A model from rows (doc_id, text) and (doc_id, toxic)."""
    nothing = ToxicityModel({}, np.zeros((1, 1)))
    prior = labels.agg(F.avg("toxic")).first()[0]
    rows = kept(training_texts(docs, labels, how).select("toxic", word_sets("text").alias("words")))
    n_toxic, n_all = rows.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not n_toxic or not n_all:
        return nothing
    counts = rows.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("n"))
    stands_out = surprise(F.col("bad"), F.col("n"), n_toxic, n_all)
    best = counts.select("word", stands_out.alias("s")).filter(F.col("s") >= how.min_surprise).orderBy(F.desc("s"), "word")
    words = {row["word"]: place for place, row in enumerate(best.limit(how.max_words).collect())}
    if not words:
        return nothing
    found = rows.select("toxic", F.array_intersect("words", F.array(*map(F.lit, words))).alias("words")).collect()
    sides = [[set(row["words"]) for row in found if row["toxic"] == side] for side in (1, 0)]
    return fit_sets(*sides, words, min(0.5, max(0.001, prior)), how)


def toxicity(spark: SparkSession, model: ToxicityModel):
    """A function of a text column that gives its scores, from 0 to 1."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(text.as_py()) for text in texts], pa.float64())

    return score


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; one in five is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    score = toxicity(spark, fit_on(docs.filter(~held_out), labels.filter(~held_out & F.col("toxic").isNotNull())))
    return docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
