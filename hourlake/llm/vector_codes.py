"""Compress vectors into short codes by one small codebook for each part of them.

Vectors are scaled to whole numbers, so that results don't depend on the order
of sums.  The nearest entry of a codebook is found by Orchard's search (1991):
every entry has a list of the others by distance; a search walks the list of
the best entry so far, changes to the list of a better one when it meets it,
and stops where the list is beyond twice the distance to the best.

Defined results for odd input: vectors that are null, hold null or non-finite
numbers, or differ in length from the first kept one are left out; numbers may
be as large as floats go; rows that share an id are coded each for themselves,
but one of them, the smallest vector, can start the codebooks; fewer vectors
than entries give smaller codebooks; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.llm.joins import kept, sized
from hourlake.sources.tables import read_table


@dataclass(frozen=True)
class CodeRules:
    scale: int = 4096
    parts: int = 8
    entries: int = 16
    rounds: int = 6


#: Scaled numbers up to here have squared distances that fit 64 bits; larger ones are computed as Python integers.
LARGEST = 1 << 26


def scaled(values: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of every number, exactly."""
    found = np.floor(values.astype(np.float64) * scale)
    if not len(found) or np.abs(found).max() < LARGEST:
        return found.astype(np.int64)
    return np.array([math.floor(Fraction(x) * scale) for x in values.ravel().tolist()], object).reshape(values.shape)


class Codebook:
    """The entries for one part of the vectors, with their neighbour lists."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.between = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self.lists = np.argsort(self.between, axis=1, kind="stable")

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, the first of equals, and its squared distance."""
        best = np.zeros(len(points), np.int64)
        least = ((points - self.entries[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(points), len(self.entries)), bool)
        visited[:, 0] = True
        step = np.zeros(len(points), np.int64)
        on = np.arange(len(points))  # the points whose search goes on
        while True:
            on = on[step[on] < len(self.entries)]
            there = self.lists[best[on], step[on]]
            # Whatever is further from the best entry than twice the distance to it is further from the point.
            within = (self.between[best[on], there] <= 4 * least[on]).astype(bool)
            on, there = on[within], there[within]
            if not len(on):
                return best, least
            step[on] += 1
            new = ~visited[on, there]
            fresh, there = on[new], there[new]
            visited[fresh, there] = True
            distance = ((points[fresh] - self.entries[there]) ** 2).sum(axis=1)
            better = ((distance < least[fresh]) | ((distance == least[fresh]) & (there < best[fresh]))).astype(bool)
            fresh = fresh[better]
            best[fresh], least[fresh], step[fresh] = there[better], distance[better], 0


def whole_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has numbers only."""
    largest = F.lit(float("inf"))
    return rows.filter(F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < largest, F.lit(False))))


def matrix(vectors: pa.Array, scale: int) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return scaled(flat.reshape(len(vectors), -1), scale)


def first_codebooks(rows: DataFrame, rules: CodeRules) -> list[Codebook]:
    """Codebooks that hold the vectors with the smallest ids."""
    one_each = rows.filter(F.col("id").isNotNull()).groupBy("id").agg(F.min("vector").alias("vector"))
    first = one_each.orderBy("id").limit(rules.entries).toArrow()
    if not first.num_rows:
        return []
    entries = matrix(first["vector"].combine_chunks(), rules.scale)
    return [Codebook(part) for part in np.split(entries, rules.parts, axis=1)]


def improved(rows: DataFrame, books: list[Codebook], rules: CodeRules) -> list[Codebook]:
    """Codebooks whose entries are the means of the parts nearest to them."""
    shared = rows.sparkSession.sparkContext.broadcast(books)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], list] = {}
        for batch in batches:
            points = matrix(batch.column(0), rules.scale)
            for k, (book, part) in enumerate(zip(shared.value, np.split(points, rules.parts, axis=1))):
                codes = book.nearest(part)[0]
                for entry in np.unique(codes).tolist():
                    mine = part[codes == entry]
                    total = sums.setdefault((k, entry), [0, [0] * part.shape[1]])
                    total[0] += len(mine)
                    total[1] = [a + int(b) for a, b in zip(total[1], mine.sum(axis=0).tolist())]
        rows = [(k, entry, at, str(value), n) for (k, entry), (n, total) in sums.items() for at, value in enumerate(total)]
        columns = list(zip(*rows)) if rows else [[]] * 5
        kinds = [pa.int32(), pa.int32(), pa.int32(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["part", "entry", "at", "total", "n"])

    # One row per number of the codebooks and task; whole numbers of any size add up on the driver.
    entries = [book.entries.astype(object) for book in books]
    totals = rows.select("vector").mapInArrow(add, "part int, entry int, at int, total string, n bigint")
    found = totals.groupBy("part", "entry", "at").agg(F.collect_list("total").alias("totals"), F.sum("n").alias("n"))
    for row in found.collect():
        entries[row["part"]][row["entry"], row["at"]] = sum(map(int, row["totals"])) // row["n"]
    return [Codebook(narrow(part)) for part in entries]


def narrow(entries: np.ndarray) -> np.ndarray:
    return entries if any(abs(x) >= LARGEST for x in entries.ravel().tolist()) else entries.astype(np.int64)


def train(rows: DataFrame, rules: CodeRules = CodeRules()) -> list[Codebook]:
    """Codebooks for rows (id, vector)."""
    books = first_codebooks(rows, rules)
    for _ in range(rules.rounds if books else 0):
        books = improved(rows, books, rules)
    return books


def digest(books: list[Codebook]) -> str:
    """A digest of all numbers in the codebooks."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.entries.ravel().tolist()).encode()).hexdigest()


def coded(rows: DataFrame, books: list[Codebook], rules: CodeRules = CodeRules()) -> DataFrame:
    """The rows (.., vector) with the vector's code and squared error in its place."""
    shared = rows.sparkSession.sparkContext.broadcast(books)

    @F.arrow_udf("struct<code:string,error:decimal(38,0)>")
    def code(vectors: pa.Array) -> pa.Array:
        points = matrix(vectors, rules.scale)
        found = [book.nearest(part) for book, part in zip(shared.value, np.split(points, rules.parts, axis=1))]
        codes = np.array([codes for codes, _ in found], np.uint8).T.tobytes().hex()
        width = 2 * rules.parts
        errors = sum(error.astype(object) for _, error in found).tolist()
        return pa.StructArray.from_arrays(
            [pa.array([codes[k : k + width] for k in range(0, len(codes), width)], pa.string()), pa.array(errors, pa.decimal128(38))],
            names=["code", "error"],
        )

    return rows.withColumn("coded", code("vector")).select(*[c for c in rows.columns if c != "vector"], "coded.*")


def compress(vectors: DataFrame, vector_id: str, vector: str, label: str, rules: CodeRules = CodeRules()) -> DataFrame:
    """Rows (id, code, error, label_error, codebooks) for every whole vector;
    errors are squared distances, that of a label is the sum over its vectors."""
    rows = whole_vectors(vectors.select(*[F.col(f"`{c}`").alias(name) for c, name in ((vector_id, "id"), (vector, "vector"), (label, "label"))]), "vector")
    usable = rows.filter((F.size("vector") > 0) & (F.size("vector") % rules.parts == 0))
    length = usable.agg(F.min_by(F.size("vector"), F.struct(F.col("id").isNull(), "id", "vector"))).first()[0]
    rows = usable.filter(F.size("vector") == F.lit(length))
    books = train(rows.select("id", "vector"), rules)
    found = kept(coded(rows, books, rules))
    of_label = sized(found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return found.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select("id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The codes of all embeddings."""
    found = compress(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label")
    return found.select(
        F.col("id").alias("vec_id"), "code", F.col("error").cast("long").alias("error"), F.col("label_error").cast("long").alias("label_error"),
        F.col("codebooks").alias("codebooks_sha256"),
    )
