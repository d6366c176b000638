"""The keyed serving table: one row per station and hour.

Readers see a view in the session catalog.  Behind it stands a Parquet table
partitioned by UTC month (``yyyy-MM``).  Spark does not enforce keys on file
tables, so the table's promises (non-NULL keys, a unique KEY) are declared in
its properties and enforced here on every write.

Every write makes a new table: the months it wrote, plus the others as
partitions at the places where they already lie.  Replacing the view then
switches readers in one step, so a run that stops anywhere leaves the old
table or the new one, never a part of both.

* ``load`` (backfill) replaces all months.
* ``insert_if_absent`` (first write wins) adds only KEYs not yet stored;
  stored rows never change.
* ``upsert_keep_last`` (last write wins) replaces the rows of touched KEYs.

The merges read and write only the months that the batch touches.  Months
that a handle wrote and then replaced are removed, so read a table again after
a write rather than keep an older DataFrame of it.

A backfill is range-partitioned on (month, station): each task writes a
contiguous slice, so files stay few and sorted by KEY, and a month or
station that holds a large share of the rows is split across tasks.  A
rewrite of the few touched months hash-partitions on (month, station); a
station-month holds at most 744 hours, so no task can be overloaded and no
sampling pass is needed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hourlake.functions.time import utc_month_text
from hourlake.operators.batches import drop_future, pick_by_arrival
from hourlake.schemas import KEY, SERVING_SCHEMA
from hourlake.session import remove_folder

MONTH = "month"

#: When the poll of a streamed row landed; NULL for all other rows.
ARRIVAL = "arrival"

#: Property of the view that names the table behind it.
ROWS_IN = "rows_in"

# Table comment of the serving table.
SERVING_COMMENT = "Hourly weather and modelled air quality per station; key (location_id, datetime)"


class KeyViolation(RuntimeError):
    """A write would store a NULL key or a KEY twice."""


def conform(df: DataFrame) -> DataFrame:
    """Rows in serving-table shape: its columns and types (measures as the
    nearest float), plus arrival and the month partition column."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in SERVING_SCHEMA.fields]
    arrival = F.col(ARRIVAL) if ARRIVAL in df.columns else F.lit(None)
    return df.select(*cols, arrival.cast("timestamp").alias(ARRIVAL), utc_month_text(F.col("datetime")).alias(MONTH))


def key_problems(df: DataFrame) -> DataFrame:
    """One row: rows with a NULL key part, and KEYs stored more than once."""
    per_key = df.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("location_id").isNull() | F.col("datetime").isNull(), F.col("n"))), F.lit(0)).alias(
            "null_keys"
        ),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
    )


def _sql_type(dtype) -> str:
    return dtype.simpleString().upper()


@dataclass
class ServingTable:
    """Handle on the serving table: the view's name and a storage folder."""

    spark: SparkSession
    name: str
    root: str
    column_order: list[str] = field(default_factory=lambda: list(SERVING_SCHEMA.names))
    _made: set[str] = field(default_factory=set, repr=False)

    @classmethod
    def create(cls, spark: SparkSession, name: str, root: str, column_order: list[str] | None = None) -> "ServingTable":
        """Drop any previous table of that name and create it empty."""
        table = cls(spark, name, root, column_order or list(SERVING_SCHEMA.names))
        if spark.catalog.tableExists(name):
            spark.sql(f"DROP TABLE IF EXISTS {table._behind()}")
            spark.sql(f"DROP VIEW {name}")
        table._publish(uuid.uuid4().hex[:12], {})
        return table

    def _behind(self) -> str:
        """The table that holds the rows now."""
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())[ROWS_IN]

    def describe(self) -> DataFrame:
        """One row per column in table order: position, name, type, nullable."""
        props = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self._behind()}").collect())
        rows = [
            (at, f.name, f.dataType.simpleString(), f.name not in props["not_null"].split(","))
            for at, f in enumerate(self.spark.table(self.name).schema.fields, 1)
        ]
        return self.spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")

    def comment(self) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").where("col_name = 'Comment'").collect()
        return rows[0]["data_type"] if rows else ""

    def month_folders(self) -> dict[str, str]:
        """The folder that holds each stored month; local ones as plain paths."""
        return {month: place.removeprefix("file:") for month, place in self._places().items()}

    def _places(self) -> dict[str, str]:
        table = self._behind()
        months = [r[0].split("=")[1] for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()]
        about = {month: self.spark.sql(f"DESCRIBE TABLE EXTENDED {table} PARTITION ({MONTH} = '{month}')") for month in months}
        return {month: rows.where("col_name = 'Location'").first()["data_type"] for month, rows in about.items()}

    def _stored(self, months: list[str]) -> DataFrame:
        return self.spark.table(self._behind()).where(F.col(MONTH).isin(months))

    def read(self) -> DataFrame:
        """The stored rows in serving-table column order."""
        return self.spark.table(self.name).select(*SERVING_SCHEMA.names)

    def _stage(self, rows: DataFrame) -> str:
        """Write rows to a new folder and return its id.

        A NULL key or a repeated KEY raises :class:`KeyViolation`, and the
        folder is removed.
        """
        write = uuid.uuid4().hex[:12]
        path = self._folder(write)
        self._made.add(write)
        rows.sortWithinPartitions(MONTH, *KEY).write.partitionBy(MONTH).parquet(path)
        problems = key_problems(self.spark.read.schema(SERVING_SCHEMA).parquet(path)).first()
        if problems["null_keys"] or problems["repeated_keys"]:
            remove_folder(self.spark, path)
            raise KeyViolation(
                f"write to {self.name} rejected: {problems['null_keys']} rows with NULL keys, "
                f"{problems['repeated_keys']} repeated keys; the table was left unchanged"
            )
        return write

    def _folder(self, write: str) -> str:
        return f"{self.root}/write={write}"

    def _publish(self, write: str, others: dict[str, str]) -> None:
        """Show readers the months in a write's folder and ``others``, months by their folders."""
        fields = {f.name: f for f in SERVING_SCHEMA.fields}
        columns = ", ".join(f"{c} {_sql_type(fields[c].dataType)}{'' if fields[c].nullable else ' NOT NULL'}" for c in self.column_order)
        table = f"{self.name}_{write}"
        self.spark.sql(
            f"CREATE TABLE {table} ({columns}, {ARRIVAL} TIMESTAMP, {MONTH} STRING) USING parquet PARTITIONED BY ({MONTH}) "
            f"LOCATION '{self._folder(write)}' TBLPROPERTIES ('key' = 'location_id,datetime', 'not_null' = 'location_id,datetime')"
        )
        if write in self._made:
            self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        if others:
            places = " ".join(f"PARTITION ({MONTH} = '{month}') LOCATION '{path}'" for month, path in others.items())
            self.spark.sql(f"ALTER TABLE {table} ADD {places}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} COMMENT '{SERVING_COMMENT}' TBLPROPERTIES ('{ROWS_IN}' = '{table}') "
            f"AS SELECT {', '.join(self.column_order)} FROM {table}"
        )

    def _switch(self, write: str, keep_others: bool) -> None:
        """Put a write in place of the months it holds, or of all, and drop what it replaced."""
        old, before = self._behind(), self._places()
        written = self.spark.read.schema(f"{MONTH} string").parquet(self._folder(write)).distinct()
        touched = {r[MONTH] for r in written.collect()} if keep_others else set(before)
        self._publish(write, {month: path for month, path in before.items() if month not in touched})
        self.spark.sql(f"DROP TABLE {old}")
        for month in touched & set(before):
            if before[month].rsplit("/", 2)[1].removeprefix("write=") in self._made:
                remove_folder(self.spark, before[month])

    def load(self, rows: DataFrame) -> int:
        """Backfill: store every row exactly once in place of the table's
        rows, or nothing.  Returns the number of rows loaded."""
        counted = Observation("staged")
        spread = conform(rows).repartitionByRange(MONTH, "location_id")
        self._switch(self._stage(spread.observe(counted, F.count(F.lit(1)).alias("rows"))), keep_others=False)
        return int(counted.get["rows"])

    def insert_if_absent(self, batches: DataFrame) -> int:
        """First write wins: insert, for each KEY not yet stored, the batch
        row that arrived first.  Stored rows never change, even where they
        hold NULLs.  Forecast hours are dropped first.  Replaying the same
        batches inserts nothing.  Returns the number of rows inserted.
        """
        return self.merge(pick_by_arrival(drop_future(batches), last=False), replaces=F.lit(False))

    def upsert_keep_last(self, batches: DataFrame) -> int:
        """Last write wins: each touched KEY takes its last-arrived batch row
        whole, so a NULL replaces a stored value; untouched KEYs keep their
        row.  Applying the same batches again gives the same table.  Returns
        net rows added.
        """
        return self.merge(pick_by_arrival(drop_future(batches), last=True), replaces=F.lit(True))

    def merge(self, rows: DataFrame, replaces: Column) -> int:
        """Add the rows (one per KEY) whose KEY is not stored; the others
        replace the stored row where ``replaces``, a condition on the stored
        row ``old``, holds.  Returns the number of rows added."""
        incoming = conform(rows).persist()
        try:
            found = incoming.groupBy(MONTH).agg(F.count_if(F.col("location_id").isNull() | F.col("datetime").isNull()).alias("null_keys"))
            months = found.collect()  # one row per month
            if nulls := sum(r["null_keys"] for r in months):
                raise KeyViolation(f"write to {self.name} rejected: {nulls} rows with NULL keys; the table was left unchanged")
            if not months:
                return 0
            columns = incoming.columns
            old = self._stored([r[MONTH] for r in months]).select(*KEY, F.struct(*columns).alias("old"))
            new = incoming.select(*KEY, F.struct(*columns).alias("new"))
            taken = F.col("new").isNotNull() & (F.col("old").isNull() | replaces)
            counted = Observation("merged")
            merged = (
                old.join(new, KEY, "full_outer")
                .select(F.when(taken, F.col("new")).otherwise(F.col("old")).alias("row"), taken.alias("taken"), F.col("old").isNull().alias("added"))
                .observe(counted, F.count_if("taken").alias("taken"), F.count_if("added").alias("added"))
                .select("row.*")
                .repartition(MONTH, "location_id")
            )
            write = self._stage(merged)
            if counted.get["taken"]:
                self._switch(write, keep_others=True)
            else:
                remove_folder(self.spark, self._folder(write))
            return int(counted.get["added"])
        finally:
            incoming.unpersist()
