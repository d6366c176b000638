"""Steps that hold or sort a task's rows get more partitions as tables grow."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hourlake.operators import partitions
from hourlake.operators.gap_fill import complete_hours


@pytest.fixture
def few_rows_per_task(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 50)


def test_series_get_partitions_by_their_number(spark, few_rows_per_task):
    means = spark.range(600).select((F.col("id") % 60).alias("location_id"), (F.col("id") * 3_600_000_000).alias("at"), F.lit(1.0).alias("measured"))
    found = complete_hours(means)
    assert found.rdd.getNumPartitions() == 12
    assert found.count() == 60 * (9 * 60 + 1)


def test_ordered_rows_get_partitions_by_their_number(spark, few_rows_per_task):
    assert partitions.dealt(spark.range(1000), "id", in_order=True).rdd.getNumPartitions() == 20
    assert partitions.dealt(spark.range(100), "id").rdd.getNumPartitions() <= 8
