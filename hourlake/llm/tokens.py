"""Encoding documents into byte-level BPE ids, and back.

Defined results for odd input: a null or empty text has no ids; very long
texts are encoded whole, in time that grows with their length; repeated rows
get the same ids; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.llm.byte_pairs import codec
from hourlake.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"


def rank_file(folder: str | None = None) -> str:
    """The rank file in a folder of vocabularies, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encoded(spark: SparkSession, text: Column, ranks: str) -> Column:
    """The ids of each text by the rank file at the path ``ranks``."""
    shared = spark.sparkContext.broadcast(Path(ranks).read_bytes())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, ends = bytearray(), [0]  # one buffer for the whole batch, which Arrow takes as it is
        for text in texts:
            ids += codec(shared.value).encode(text.as_py()).data
            ends.append(len(ids) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))

    return encode(text)


def decoded(spark: SparkSession, ids: Column, ranks: str) -> Column:
    """The bytes that each array of ids stands for; none for a null array."""
    shared = spark.sparkContext.broadcast(Path(ranks).read_bytes())

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array([codec(shared.value).decode(np.array(row.as_py() or [], np.int64)) for row in rows], pa.binary())

    return decode(ids)


def encode_documents(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """The documents with their ids in place of the text column: as ``ids``, or
    with underscores behind it if the documents have such a column already."""
    others = [c for c in docs.columns if c != text]
    name = "ids"
    while name in others:
        name += "_"
    return docs.select(*[F.col(f"`{c}`") for c in others], encoded(docs.sparkSession, F.col(f"`{text}`"), ranks).alias(name))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the bytes they decode to."""
    shared = spark.sparkContext.broadcast(Path(rank_file()).read_bytes())

    @F.arrow_udf("struct<n:bigint,ids:string,text:string>")
    def digest(texts: pa.Array) -> pa.Array:
        words = codec(shared.value)
        rows = []
        for text in texts:
            ids = words.encode(text.as_py())
            rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(words.decode(ids)).hexdigest()))
        n, of_ids, of_text = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
            names=["n", "ids", "text"],
        )

    docs = read_table(spark, data_dir, "documents").select("doc_id", digest("text").alias("d"))
    return docs.select(
        "doc_id", F.col("d.n").alias("n_tokens"), F.col("d.ids").alias("ids_sha256"), F.col("d.text").alias("decoded_sha256")
    )
