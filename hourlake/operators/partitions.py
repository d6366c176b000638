"""How many partitions a step needs that holds or sorts the rows of a task."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that a task may get; with working copies they take some hundreds of MB.
ROWS_PER_TASK = 500_000


def dealt(rows: DataFrame, *keys: str, in_order: bool = False, count: int | None = None) -> DataFrame:
    """The rows dealt to tasks by their keys, or in the order of the keys.

    Usually Spark's own number of partitions will do.  Where that would leave a
    task with too many rows there are more, so that a task's memory doesn't
    grow with the table.  Without ``count`` the rows are counted first.
    """
    needed = -(-(rows.count() if count is None else count) // ROWS_PER_TASK)
    number = [needed] if needed > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    return rows.repartitionByRange(*number, *keys) if in_order else rows.repartition(*number, *keys)
