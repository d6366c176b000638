"""Join documents whose sets of five-word shingles are similar.

Documents meet under bands of MinHash values, near copies together in one
group.  Each meeting compares the values step by step and ends as soon as it
is improbable that the similarity reaches the threshold (BayesLSH; Satuluri and Parthasarathy, 2012).  What is
left is decided by the exact Jaccard similarity of the shingles.

Documents with equal sets are one class before the join, so copies are never
paired with each other.  Tasks count links and return only edges enough to
connect them, so results do not grow with the square of a group.

Defined results for odd input: null, empty and blank texts are similar to
nothing; a text under five words is one shingle; rows that share an id are one
document; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourlake.llm.components import components
from hourlake.llm.joins import kept, sized
from hourlake.llm.min_hashes import most_differences, shingles, sign
from hourlake.sources.tables import read_table

THRESHOLD = 0.8
TOLERANCE = 1e-4
#: Shingles that a task holds at once, on average, to compare documents with.
BLOCK_SHINGLES = 1_000_000
SIGNATURE = T.StructType(
    [
        T.StructField("digest", T.BinaryType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
        T.StructField("bits", T.ArrayType(T.LongType())),
    ]
)


@F.arrow_udf(SIGNATURE)
def signatures(texts: pa.Array) -> pa.Array:
    found = [sign(text.as_py()) or (None,) * 4 for text in texts]
    columns = list(zip(*found)) if found else [[]] * 4
    kinds = (pa.binary(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()))
    return pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=SIGNATURE.names)


def meeting_groups(classes: DataFrame) -> DataFrame:
    """Rows (id, hub) of documents that share a band with others, from (id, bands).

    Documents under one band key meet at the lowest of them.  If that one also
    meets a lower one, all go there instead, so near copies meet in one or two
    groups and not once for every key.  Two documents with a key in common have
    a hub in common.
    """
    key = Window.partitionBy("key")
    met = (
        classes.select("id", F.explode("bands").alias("key"))
        .select("id", F.min("id").over(key).alias("hub"), F.max("id").over(key).alias("last"))
        .filter("hub < last")
        .select("id", "hub")
        .distinct()
    )
    met = kept(met)
    lower = met.groupBy(F.col("id").alias("hub")).agg(F.min("hub").alias("lowest"))
    return met.join(lower, "hub").select("id", F.col("lowest").alias("hub")).distinct()


def meeting_blocks(groups: DataFrame, classes: DataFrame) -> DataFrame:
    """Rows (hub, block, held, of, hubs, bits, copies): each group is dealt into
    blocks that a task can hold, and every document of the group visits each."""
    groups = kept(groups)
    sized_groups = groups.join(classes.select("id", "size"), "id").groupBy("hub")
    blocks = sized_groups.agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    hubs = groups.groupBy("id").agg(F.collect_set("hub").alias("hubs"))  # no more than a document has bands
    visits = groups.join(blocks, "hub").select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    held = F.pmod(F.xxhash64("id"), "blocks") == F.col("block")
    return visits.join(hubs, "id").join(classes.select("id", "bits", "copies"), "id").select(
        "hub", "block", held.alias("held"), F.col("id").alias("of"), "hubs", "bits", "copies"
    )


class Document(NamedTuple):
    hub: int
    block: int
    held: bool
    id: int
    hubs: list[int]
    bits: np.ndarray
    copies: int
    shingles: np.ndarray


class Block:
    """Documents held to be compared with others, all at once."""

    def __init__(self, held: list[Document], threshold: float, tolerance: float):
        self.threshold, self.most = threshold, most_differences(threshold, tolerance)
        self.ids = np.array([d.id for d in held])
        self.copies = np.array([d.copies for d in held])
        self.bits = np.array([d.bits for d in held])
        self.sizes = np.array([len(d.shingles) for d in held])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.all, self.places = np.unique(np.concatenate([d.shingles for d in held]), return_inverse=True)
        self.marks = np.zeros(len(self.all), bool)
        self.joined = np.arange(len(held))
        self.lower = defaultdict(list)
        for i, d in enumerate(held):
            for hub in d.hubs:
                if hub < d.hub:
                    self.lower[hub].append(i)

    def likely(self, other: Document) -> np.ndarray:
        """Held documents that comparing more and more MinHash bits leaves likely."""
        size = len(other.shingles)
        left = np.flatnonzero((self.sizes >= self.threshold * size) & (size >= self.threshold * self.sizes))
        differences = np.zeros(len(left), np.int64)
        for k, most in enumerate(self.most):
            differences += np.bitwise_count(self.bits[left, k] ^ other.bits[k])
            stay = differences <= most
            left, differences = left[stay], differences[stay]
        return left

    def similar(self, other: Document) -> np.ndarray:
        """Held documents whose exact Jaccard similarity reaches the threshold."""
        left = self.likely(other)
        if not len(left):
            return left
        at = np.minimum(np.searchsorted(self.all, other.shingles), len(self.all) - 1)
        at = at[self.all[at] == other.shingles]
        self.marks[at] = True
        sizes = self.sizes[left]
        starts = np.cumsum(sizes) - sizes
        of_left = np.arange(sizes.sum()) + np.repeat(self.starts[left] - starts, sizes)
        common = np.add.reduceat(self.marks[self.places[of_left]], starts, dtype=np.int64)
        self.marks[at] = False
        return left[common / (sizes + len(other.shingles) - common) >= self.threshold]

    def links(self, other: Document) -> tuple[int, int, list[int]]:
        """The document, how many others it is similar to, and one of each set
        of held documents that were not joined by earlier links."""
        hits = self.similar(other)
        sets, first = np.unique(self.joined[hits], return_index=True)
        if len(sets) > 1:
            self.joined[np.isin(self.joined, sets)] = sets[0]
        counted = self.ids != other.id
        for hub in other.hubs:
            if hub < other.hub:  # pairs that meet there too are counted there
                counted[self.lower.get(hub, [])] = False
        return other.id, int(self.copies[hits[counted[hits]]].sum()), self.ids[hits[first]].tolist()


def similar_documents(blocks: DataFrame, docs: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Rows (id, others, edges): similar documents counted with their copies,
    and edges enough to connect all that are similar."""
    met = docs.join(sized(blocks), F.col("id") == F.col("of"))
    met = met.select("hub", "block", "held", "id", "hubs", "bits", "copies", "text").repartition("hub", "block")

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Document]:
        last = None
        for batch in batches:
            *columns, texts = batch.columns
            for hub, block, held, doc, hubs, bits, copies, text in zip(*[c.to_pylist() for c in columns], texts):
                if last != (last := (hub, block, doc)) and len(found := shingles(text.as_py())):
                    yield Document(hub, block, held, doc, hubs, np.array(bits).view(np.uint32), copies, found)

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, int, list[int]]]:
        for _, group in groupby(documents(batches), lambda d: (d.hub, d.block)):
            held, block = [], None
            for held_now, part in groupby(group, lambda d: d.held):
                if held_now:
                    held = list(part)
                    block = Block(held, threshold, tolerance)
                    yield from map(block.links, held)
                elif block:
                    yield from map(block.links, part)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched((found for found in links(batches) if found[2] not in ([], [found[0]]) or found[1]), 10_000):
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*some), kinds)], names=["id", "others", "edges"])

    ordered = met.sortWithinPartitions("hub", "block", F.desc("held"), "id", "text")
    return ordered.mapInArrow(compare, "id bigint, others bigint, edges array<bigint>")


def join_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD, tolerance: float = TOLERANCE
) -> tuple[DataFrame, DataFrame]:
    """The links (id, others, edges) of representatives of equal sets, and the
    members (id, representative, copies) of all documents with words."""
    narrow = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    signed = narrow.filter(F.col("id").isNotNull()).select("id", signatures("text").alias("s")).filter(F.col("s.digest").isNotNull())
    signed = kept(signed.select("id", "s.*"))
    classes = kept(signed.groupBy("digest").agg(F.min("id").alias("id"), F.count_distinct("id").alias("copies")))
    firsts = signed.join(classes, ["digest", "id"]).dropDuplicates(["id"])
    blocks = meeting_blocks(meeting_groups(firsts), firsts)
    links = kept(similar_documents(blocks, narrow, threshold, tolerance))
    members = signed.select("id", "digest").join(
        classes.select("digest", F.col("id").alias("representative"), "copies"), "digest"
    )
    return links, members.select("id", "representative", "copies").dropDuplicates(["id"])


def classes_and_links(links: DataFrame, members: DataFrame) -> DataFrame:
    """Rows (id, class_id, n_links): the lowest id that a chain of links leads
    to, and the number of other documents that the document is similar to."""
    linked = links.groupBy(F.col("id").alias("representative")).agg(F.sum("others").alias("others"))
    found = components(links.select(F.col("id").alias("a"), F.explode("edges").alias("b")))
    found = found.select(F.col("node").alias("representative"), "root")
    more = sized(linked.join(found, "representative", "full_outer"))
    return members.join(more, "representative", "left").select(
        "id",
        F.coalesce("root", "representative").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
    )


def without_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that are similar to one of a lower id's class."""
    found = classes_and_links(*join_documents(docs, doc_id, text))
    copies = sized(found.filter("id <> class_id").select(F.col("id").alias("copy_id")))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return whole.join(copies, F.col("doc")[doc_id] == F.col("copy_id"), "left_anti").select("doc.*")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies and the number of links of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = classes_and_links(*join_documents(docs))
    return docs.select("doc_id").join(found, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
