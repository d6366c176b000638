"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it left, and its result is
written and read again, so a lost executor costs part of one stage at most.

Defined results for odd input: documents whose text is null, empty or blank go
in the first stage; repeated rows are near copies of each other, so one stays;
a null source is a source of its own; texts are worked on whole, however long;
further columns, whatever their names, are passed on; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.llm.document_joins import without_near_copies
from hourlake.llm.line_joins import remove_repeated_lines
from hourlake.llm.quality_rules import keep_good_documents
from hourlake.llm.source_mix import mixed_documents
from hourlake.llm.tokens import encode_documents, rank_file
from hourlake.session import brief_shuffles, fresh_path
from hourlake.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones; those of which nothing is left go."""
    found = remove_repeated_lines(docs)
    own = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    columns = [(own[name] if name in own else F.col("row")[name]).alias(name) for name in docs.columns]
    return found.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\t-\r]")).select(*columns)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources mixed to their target weights, small ones repeated."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of the texts."""
    return encode_documents(docs, rank_file())


STAGES = [
    ("quality_rules", quality),
    ("line_dedup", lines),
    ("ngram_jaccard_join", near_copies),
    ("source_mixing", mix),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name)
        result = stage(spark, docs, sf_dir)
        with brief_shuffles(spark):
            result.write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
