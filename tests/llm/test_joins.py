"""Frames that are computed once, and joins of a frame with itself."""

from __future__ import annotations

from pyspark.sql import functions as F

from hourlake.llm.joins import kept
from hourlake.llm.line_joins import candidate_pairs


def shuffle_files(spark) -> set[str]:
    found = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (found.apply(k).getName() for k in range(found.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_a_kept_frame_leaves_no_shuffle_files(spark):
    setting = spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
    before = shuffle_files(spark)
    frame = kept(spark.range(1000).repartition(3, "id"))
    assert not shuffle_files(spark) - before
    assert frame.agg(F.count("*"), F.sum("id")).first()[:] == (1000, 499500)
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == setting


def test_both_sides_of_the_line_join_share_one_shuffle(spark):
    rows = [((k, 0), 4, [k % 5, 7], -1, -1) for k in range(20)]
    classes = kept(spark.createDataFrame(rows, "first struct<doc: bigint, line: int>, size int, rarest array<bigint>, low bigint, high bigint"))
    later = classes.filter("first.doc >= 10")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = candidate_pairs(later, classes, 0.5)
        found = {(r["a"]["doc"], r["b"]["doc"]) for r in pairs.collect()}
        assert "ReusedExchange" in pairs._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found == {(a, b) for a in range(10, 20) for b in range(a)}
