"""Joins with a side whose size is known only at run time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.session import brief_shuffles, work_root

#: Rows of ids, counts or short names up to which a side is sent to every executor (some tens of MB).
BROADCAST_ROWS = 400_000


def kept(frame: DataFrame) -> DataFrame:
    """The frame computed once, its rows in the cluster's checkpoint folder.

    What was shuffled for it is removed; only the rows stay."""
    work_root(frame.sparkSession)
    with brief_shuffles(frame.sparkSession):
        return frame.select("*").checkpoint()


def sized(frame: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The frame computed once and marked for broadcast if it is small.

    A larger one is left for Spark to join by shuffling.  Use it for narrow
    rows only, beside a side that is too wide to shuffle for nothing.
    """
    frame = kept(frame)
    return F.broadcast(frame) if frame.count() <= max_rows else frame
