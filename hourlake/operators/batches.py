"""Staged poll batches before they are merged into the serving table.

Each poll re-reads a trailing window, so batches overlap the stored table
and each other, and carry forecast hours after the poll time.  Arrival
order is ``(batch_seq, row_seq)``; pandas-style "first"/"last" row order
does not exist in Spark, so every choice is made on those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.schemas import KEY

ARRIVAL = ["batch_seq", "row_seq"]


def distinct_arrivals(batches: DataFrame) -> DataFrame:
    """Exact repeated staged rows (same ``row_seq``) count once."""
    return batches.dropDuplicates(["row_seq"])


def drop_future(batches: DataFrame) -> DataFrame:
    """Rows at or before the time they were polled; forecast hours go."""
    return distinct_arrivals(batches).where(F.col("datetime") <= F.col("polled_at"))


def pick_by_arrival(batches: DataFrame, last: bool) -> DataFrame:
    """One row per KEY: the last (or first) arrived, returned unchanged.

    A grouped ``max_by``/``min_by`` on ``(batch_seq, row_seq)``: it combines
    map-side, so a KEY polled many times never gathers all its rows in one
    place before reduction.
    """
    cols = batches.columns
    pick = F.max_by if last else F.min_by
    chosen = batches.groupBy(*KEY).agg(pick(F.struct(*cols), F.struct(*ARRIVAL)).alias("_r"))
    return chosen.select(*[F.col("_r." + c).alias(c) for c in cols])


def keys_not_stored(batches: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch rows whose KEY is not in the stored table."""
    return batches.join(stored.select(*KEY), KEY, "left_anti").select(*batches.columns)


def load_metrics(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Counts around a merge, taken before the stored table changes."""
    old = stored.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_old"))
    new = drop_future(batches).groupBy(*KEY).agg(F.count(F.lit(1)).alias("_new"))
    is_old, is_new = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    return old.join(new, KEY, "full_outer").agg(
        F.coalesce(F.sum("_old"), F.lit(0)).alias("stored_rows"),
        F.coalesce(F.sum("_new"), F.lit(0)).alias("batch_rows"),
        F.count_if(is_new).alias("batch_keys"),
        F.count_if(is_new & ~is_old).alias("inserted_rows"),
        F.count_if(is_new & is_old).alias("replaced_rows"),
    )
