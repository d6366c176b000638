"""Find secrets in texts, scanning every content once per version of the rules.

Texts are addressed by their content.  A ledger, a folder of Parquet files,
holds what was found in each content by each version of the rules.  A run scans
only pairs of content and rules that the ledger lacks, however many documents,
paths or earlier versions share a content, and then joins the findings back to
all of them.

Most contents belong to one document and are scanned where they lie.  Only
texts that may repeat or may be in the ledger are shuffled, one copy of each
from a task.

Defined results for odd input: a null text counts as an empty one; both have no
findings; repeated rows and ids have the same findings each; an empty table
gives an empty result.  Texts are read whole, however long.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.llm.bit_tables import BitTable
from hourlake.llm.joins import kept, sized
from hourlake.session import fresh_path, path_exists
from hourlake.sources.tables import read_table

FINDINGS = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A pattern, and how many characters a group of its matches must have."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0
    any_case: bool = False

    def finder(self) -> Callable[[str], Iterator[tuple[int, int]]]:
        found = re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0)).finditer

        def spans(text: str) -> Iterator[tuple[int, int]]:
            return (m.span() for m in found(text) if m.end(self.group) - m.start(self.group) >= self.min_chars)

        return spans


#: A value given to a name that tells of a secret; keys of a cloud account; long hexadecimal numbers.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
)
#: Secrets that show by their form: private keys, signed web tokens, tokens of code hosts and chats, keys of web services.
FORM_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("code_host", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_service", r"AIza[A-Za-z0-9_-]{35}"),
)
RULES = BASE_RULES + FORM_RULES


def version(rules: tuple[Rule, ...]) -> str:
    """A name that changes with any rule."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def findings(rules: tuple[Rule, ...]):
    """A function of a text column: all matches by start, then in the order of the rules."""

    @F.arrow_udf(FINDINGS)
    def find(texts: pa.Array) -> pa.Array:
        finders = [rule.finder() for rule in rules]
        found, ends = [], [0]
        for text in texts:
            content = text.as_py() or ""
            found += sorted((start, k, end) for k, spans in enumerate(finders) for start, end in spans(content))
            ends.append(len(found))
        starts, kinds, stops = zip(*found) if found else ([], [], [])
        spans = pa.StructArray.from_arrays(
            [pa.array([rules[k].kind for k in kinds], pa.string()), pa.array(starts, pa.int32()), pa.array(stops, pa.int32())],
            names=["kind", "start", "end"],
        )
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)

    return find


class Ledger:
    """Findings (blob, findings) by version of the rules, in a folder.  One run at a time may add to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self, rules: tuple[Rule, ...]) -> DataFrame:
        folder = f"{self.path}/rules={version(rules)}"
        if path_exists(self.spark, folder):
            return self.spark.read.schema(f"blob binary, findings {FINDINGS}").parquet(folder)
        return self.spark.createDataFrame([], f"blob binary, findings {FINDINGS}")

    def add(self, rules: tuple[Rule, ...], found: DataFrame) -> None:
        found.select("blob", "findings").write.mode("append").parquet(f"{self.path}/rules={version(rules)}")


def address(text: Column) -> Column:
    """The digest by which a content is known."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def as_number(blob: Column) -> Column:
    """64 bits of a digest."""
    return F.xxhash64(blob)


def unseen_findings(texts: DataFrame, ledger: Ledger, rules: tuple[Rule, ...]) -> DataFrame:
    """Findings (blob, findings) of every content in rows (blob, text) that the ledger lacks, each scanned once."""
    known = ledger.read(rules).select("blob")
    repeated = texts.groupBy("blob").agg(F.count("*").alias("n")).filter("n > 1").select("blob")
    shared = texts.sparkSession.sparkContext.broadcast(BitTable.of(repeated.unionByName(known), as_number(F.col("blob"))))

    @F.arrow_udf("boolean")
    def may_repeat(numbers: pa.Array) -> pa.Array:
        return pa.array(shared.value.has(np.ascontiguousarray(numbers.to_numpy(zero_copy_only=False))))

    flagged = texts.withColumn("again", may_repeat(as_number(F.col("blob"))))
    alone = flagged.filter("not again").select("blob", "text")
    others = flagged.filter("again").select("blob", "text").dropDuplicates(["blob"]).join(known, "blob", "left_anti")
    find = findings(rules)
    return alone.unionByName(others).select("blob", find("text").alias("findings"))


def scan(docs: DataFrame, ledger: Ledger, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` as a struct ``doc`` without the text, each with its findings."""
    addressed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("doc"), address(F.col(f"`{text}`")).alias("blob"), F.col(f"`{text}`").alias("text")
    )
    ledger.add(rules, unseen_findings(addressed.select("blob", "text"), ledger, rules))
    found = sized(ledger.read(rules).filter(F.size("findings") > 0).dropDuplicates(["blob"]))
    none = F.expr(f"cast(array() as {FINDINGS})")
    return addressed.select("doc", "blob").join(found, "blob", "left").select("doc", F.coalesce("findings", none).alias("findings"))


def as_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets of all documents, by a new ledger or the one in the folder ``ledger``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan(docs, Ledger(spark, ledger or fresh_path(spark, "secret-ledger")))
    spans = F.col("findings")

    def of(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc.doc_id",
        *[F.size(of(rule.kind)).cast("long").alias(f"n_{rule.kind}") for rule in BASE_RULES],
        F.sha2(as_text(of(*[rule.kind for rule in BASE_RULES])).cast("binary"), 256).alias("base_sha256"),
        as_text(spans).alias("spans"),
    )
