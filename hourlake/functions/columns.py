"""Column-name repair and presence checks for landed tables.

Landed files name the same thing differently (``time`` or ``datetime``,
``id`` or ``station_id``).  Names are resolved through an alias table,
case-insensitively, before any column is used; required columns are then
checked on the schema alone, which runs no Spark job.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

# Canonical column names and the aliases they may arrive under, canonical first.
COLUMN_ALIASES: dict[str, list[str]] = {
    "datetime": ["datetime", "time"],
    "location_id": ["location_id", "station_id", "id"],
    "lat": ["lat", "latitude"],
    "lon": ["lon", "longitude", "long"],
}


class MissingColumnsError(ValueError):
    """A table lacks required columns; lists the missing and the present ones."""

    def __init__(self, table: str, missing: list[str], present: list[str]):
        super().__init__(f"{table}: missing columns {missing}; present columns {present}")
        self.table = table
        self.missing = missing
        self.present = present


def resolve_aliases(columns: Sequence[str], aliases: dict[str, list[str]] = COLUMN_ALIASES) -> list[str]:
    """New names for ``columns``: for each canonical name, the first alias
    (in list order) that matches a column ignoring case is renamed to it."""
    names = list(columns)
    lowered = [c.lower() for c in names]
    for canonical, options in aliases.items():
        for alias in options:
            if alias.lower() in lowered:
                names[lowered.index(alias.lower())] = canonical
                break
    return names


def standardize_columns(df: DataFrame, aliases: dict[str, list[str]] = COLUMN_ALIASES) -> DataFrame:
    """Rename columns to canonical names through the alias table."""
    return df.toDF(*resolve_aliases(df.columns, aliases))


def column_presence(columns: Iterable[str], required: Sequence[str]) -> list[tuple[str, bool]]:
    have = set(columns)
    return [(c, c in have) for c in required]


def require_columns(df: DataFrame, required: Sequence[str], table: str) -> DataFrame:
    """Return ``df`` unchanged, or raise listing missing and present columns."""
    missing = [c for c, ok in column_presence(df.columns, required) if not ok]
    if missing:
        raise MissingColumnsError(table, missing, list(df.columns))
    return df


def canonical_select(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """The listed columns that exist, in list order; absent ones are not added."""
    have = set(df.columns)
    return df.select(*[c for c in order if c in have])


def widen_numerics(df: DataFrame, keep: Sequence[str] = ("location_id",)) -> DataFrame:
    """Every numeric column as double, except the id columns in ``keep``,
    which stay integers (an id exported as ``2539.0`` is not wanted)."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import NumericType

    cols = [
        F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, NumericType) and f.name not in keep else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)
