"""The day-ahead forecast against what happened, and the audit of the merge."""

from __future__ import annotations

from pyspark.sql import functions as F

from hourlake.operators.forecast import forecast_day_ahead, forecast_errors
from hourlake.sources.tables import read_table


def test_forecast_beats_the_latest_value_and_looks_back_only(spark, sf001):
    table = read_table(spark, sf001, "observations")
    found = forecast_day_ahead(table).cache()
    errors = found.transform(forecast_errors).first()
    assert errors["forecast_mae"] <= errors["persistence_mae"]
    assert found.where("forecast is null or isnan(forecast) or forecast < 0").count() == 0
    # Values of the last day are made up here: earlier forecasts must not change.
    last = table.where("pm2_5_cams is not null and not isnan(pm2_5_cams)").groupBy("location_id").agg(F.max("datetime").alias("last"))
    late = F.col("datetime") > F.col("last") - F.expr("INTERVAL 24 HOURS")
    changed = table.join(last, "location_id").withColumn(
        "pm2_5_cams", F.when(late & F.col("pm2_5_cams").isNotNull(), F.lit(999.0)).otherwise(F.col("pm2_5_cams"))
    )
    again = forecast_day_ahead(changed).join(last, "location_id").where(F.col("datetime") <= F.col("last"))
    both = found.alias("a").join(again.alias("b"), ["location_id", "datetime"])
    assert both.count() > 0
    assert both.where("abs(a.forecast - b.forecast) > 1e-9").count() == 0
