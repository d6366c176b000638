"""File outputs: CSV exports and one output per station or half-year.

Per-station outputs are range-partitioned before the partitioned write:
each task receives a contiguous slice of (station, ...) keys, so it writes
to few output folders, and a station holding a third of all rows is split
over many tasks instead of landing in one.  ``maxRecordsPerFile`` bounds
the file size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.functions.time import render_wall_clock, semester_label
from hourlake.operators.partitions import dealt
from hourlake.operators.readings import archive_folder, with_archive_folder
from hourlake.schemas import AIR_MEASURES, LOCAL_OFFSET_HOURS, WEATHER_MEASURES
from hourlake.session import write_small_file

BOM = "\ufeff"

# Field order of the exported serving table.
EXPORT_COLUMNS = ["datetime"] + AIR_MEASURES + ["location_id"] + WEATHER_MEASURES + ["lat", "lon"]

MAX_RECORDS_PER_FILE = 5_000_000


def fixed_decimals(x: Column, places: int = 6) -> Column:
    """A number as text with exactly ``places`` decimals, rounded half-even;
    NULL stays NULL (written as an empty field)."""
    return F.when(x.isNotNull(), F.format_string(f"%.{places}f", F.bround(x.cast("double"), places)))


def write_csv(df: DataFrame, path: str, timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSSxxx") -> None:
    """Overwrite ``path`` with headered UTF-8 CSV parts, each starting with a
    byte-order mark.  Quotes are doubled, outer spaces kept, NULL empty,
    timestamps written in UTC with their offset."""
    first = df.columns[0]
    (
        df.withColumnRenamed(first, BOM + first)
        .write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timeZone", "UTC")
        .option("timestampFormat", timestamp_format)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .csv(path)
    )


def export_lines(observations: DataFrame) -> DataFrame:
    """Serving rows as export text fields: time at UTC+7 with its offset,
    the station id as an integer, other numbers with six decimals."""
    fields = []
    for c in EXPORT_COLUMNS:
        if c == "datetime":
            fields.append(render_wall_clock(F.col(c), LOCAL_OFFSET_HOURS, with_offset=True).alias(c))
        elif c == "location_id":
            fields.append(F.col(c).cast("string").alias(c))
        else:
            fields.append(fixed_decimals(F.col(c)).alias(c))
    return observations.select(*fields)


def export_csv(observations: DataFrame, path: str) -> None:
    """Export the serving table as CSV, overwriting any previous export.

    The header, with a byte-order mark, is a file of its own whose name sorts
    before the parts, so the files joined in the order of their names are one
    CSV file."""
    export_lines(observations).write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).csv(path)
    header = BOM + ",".join(EXPORT_COLUMNS) + "\n"
    write_small_file(observations.sparkSession, f"{path}/header.csv", header.encode())


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of an export with their station id and time text."""
    header = "^" + BOM + "?" + EXPORT_COLUMNS[0] + ","
    lines = spark.read.text(path).where(~F.col("value").rlike(header))
    parts = F.split(F.col("value"), ",")
    return lines.select(
        F.get(parts, EXPORT_COLUMNS.index("location_id")).cast("bigint").alias("location_id"),
        F.get(parts, 0).alias("datetime_text"),
        F.col("value").alias("line"),
    )


def write_per_station(df: DataFrame, path: str, key: str = "location_id") -> None:
    """One output folder per station; rewriting replaces those stations'
    folders (dynamic partition overwrite) and leaves the others."""
    (
        dealt(df, key, *[c for c in ("datetime",) if c in df.columns], in_order=True)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(key)
        .parquet(path)
    )


def write_per_semester(readings: DataFrame, path: str) -> None:
    """Readings written as one output per station and half-year of their
    archive folder (``locationid=/year=/semester=``, all from the object
    key); half-years without rows produce no output."""
    folder_station = archive_folder(F.col("file_key"))[0]
    foldered = (
        with_archive_folder(readings)
        .withColumns({"locationid": folder_station, "semester": semester_label(F.col("month"))})
        .drop("month")
    )
    (
        dealt(foldered, "locationid", "year", "semester", "file_key", in_order=True)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("locationid", "year", "semester")
        .parquet(path)
    )


def output_extent(spark: SparkSession, path: str) -> DataFrame:
    """What each station's output holds: rows and first and last hour."""
    written = spark.read.parquet(path).withColumn("location_id", F.col("location_id").cast("bigint"))
    return written.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("datetime").alias("first_time"), F.max("datetime").alias("last_time")
    )


def semester_outputs(spark: SparkSession, path: str) -> DataFrame:
    """Rows per written station and half-year output."""
    written = spark.read.parquet(path).select(
        F.col("locationid").cast("bigint").alias("location_id"), F.col("year").cast("int").alias("year"), "semester"
    )
    return written.groupBy("location_id", "year", "semester").agg(F.count(F.lit(1)).alias("rows"))
