"""Data-quality audits: duplicate keys, missing percentages, summaries.

Each audit aggregates before it shuffles and returns a small
DataFrame that can be printed before and after a merge or load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.schemas import KEY


def _pct(nulls, rows):
    return F.bround(F.try_divide(nulls * F.lit(100.0), rows), 2)


def _unpivot(wide: DataFrame, ids: Sequence[str], columns: Sequence[str], value_prefix: str) -> DataFrame:
    """Rows ``(column_name, value)`` for columns stored as ``<prefix><i>``."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"{value_prefix}{i}").alias("v")) for i, c in enumerate(columns)]
    return wide.select(*ids, F.inline(F.array(*pairs)))


def nan_as_null(df: DataFrame) -> DataFrame:
    """The table with NULL for NaN."""
    floats = [name for name, kind in df.dtypes if kind in ("float", "double")]
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in floats})


def duplicate_count(df: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Rows, distinct keys and surplus rows (three rows on a key count two)."""
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
    ).withColumn("duplicate_rows", F.col("rows") - F.col("distinct_keys"))


def missing_profile(df: DataFrame) -> DataFrame:
    """Percent NULL per column (rounded half-even to 2 places), listing only
    columns above zero after rounding.  An empty table gives no rows."""
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    )
    long = _unpivot(wide, ["_rows"], cols, "_n")
    return long.select("column_name", _pct(F.col("v"), F.col("_rows")).alias("missing_pct")).where(
        F.col("missing_pct") > 0
    )


def dataset_summary(df: DataFrame, station_col: str = "location_id", time_col: str = "datetime") -> DataFrame:
    """Row and column counts, exact distinct stations, first and last time."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.count_distinct(station_col).alias("station_count"),
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
    )


def quality_report(df: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Per column of ``df`` in table order: missing percent, plus table-wide
    rows, columns, stations, time range and surplus duplicate keys.

    NULLs are counted in one global aggregate, which leaves one row per task
    to shuffle; only the key columns are grouped to find repeated keys.
    """
    cols = df.columns
    keys = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    distinct = keys.agg(F.struct(F.count(F.lit(1)).alias("keys"), F.count_distinct("location_id").alias("stations")).alias("_d"))
    wide = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("datetime").alias("first_time"),
        F.max("datetime").alias("last_time"),
        *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)],
    ).withColumn("_d", distinct.scalar())
    wide = wide.withColumns({"_keys": F.col("_d.keys"), "station_count": F.col("_d.stations")})
    ids = ["row_count", "_keys", "station_count", "first_time", "last_time"]
    long = _unpivot(wide, ids, cols, "_m")
    return long.select(
        "column_name",
        _pct(F.col("v"), F.col("row_count")).alias("missing_pct"),
        "row_count",
        F.lit(len(cols)).cast("int").alias("column_count"),
        "station_count",
        "first_time",
        "last_time",
        (F.col("row_count") - F.col("_keys")).alias("duplicate_keys"),
    )


def print_report(name: str, df: DataFrame) -> None:
    """Print the quality report of a table, as the jobs do around each load."""
    rows = quality_report(df).collect()  # one row per column
    if rows:
        head = rows[0]
        print(
            f"{name}: {head['row_count']} rows, {head['column_count']} columns, {head['station_count']} stations, "
            f"{head['first_time']} to {head['last_time']}, {head['duplicate_keys']} surplus duplicate keys"
        )
    missing = {r["column_name"]: r["missing_pct"] for r in rows if r["missing_pct"]}
    print(f"{name}: missing percent {missing}")
