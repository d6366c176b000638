"""Time parsing and rendering that does not depend on the session zone.

Instants are stored as Spark TIMESTAMP (UTC microseconds).  Text is parsed
by appending an explicit offset when it has none, so the result never
depends on ``spark.sql.session.timeZone``; rendering at a fixed offset is
done with integer arithmetic on epoch microseconds for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that already names its zone: a time of day followed by Z or a numeric
# offset (a date alone, such as 2024-01-15, carries no zone).
_HAS_OFFSET = r"(?i)[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?\s*(z|[+-][0-9]{2}(:?[0-9]{2})?)$"

# Text without a date would be read as a time of the current day.
_HAS_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"

# Offset appended to zone-less text read as UTC, and as study-area wall time.
UTC_NAIVE_OFFSET = "Z"
LOCAL_NAIVE_OFFSET = "+07:00"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def parse_instant(text: Column, naive_offset: str = "Z") -> Column:
    """ISO-8601 text to an instant; NULL when absent or unparseable.

    Text with ``Z`` or an offset keeps its instant.  Text without one is read
    as wall-clock time at ``naive_offset`` (``"Z"`` for UTC, ``"+07:00"``
    for local time in the study area).  A time of day alone is no instant.
    """
    trimmed = F.trim(text)
    with_zone = F.when(trimmed.rlike(_HAS_OFFSET), trimmed).otherwise(F.concat(trimmed, F.lit(naive_offset)))
    return F.when(trimmed.rlike(_HAS_DATE), with_zone.try_cast("timestamp"))


def offset_micros(hours: int) -> int:
    return hours * _MICROS_PER_HOUR


def render_wall_clock(ts: Column, offset_hours: int, with_offset: bool = False) -> Column:
    """The instant's wall-clock time at a fixed UTC offset, as text.

    Format ``yyyy-MM-dd HH:mm:ss``; with ``with_offset`` the offset is
    appended as ``+HH:MM``.  Independent of the session zone.
    """
    local = F.unix_micros(ts) + F.lit(offset_micros(offset_hours))
    day = F.floor(local / F.lit(_MICROS_PER_DAY))
    in_day = local - day * F.lit(_MICROS_PER_DAY)
    secs = F.floor(in_day / F.lit(1_000_000))
    date_text = F.date_from_unix_date(day.cast("int")).cast("string")
    text = F.format_string(
        "%s %02d:%02d:%02d",
        date_text,
        F.floor(secs / 3600).cast("int"),
        F.floor((secs % 3600) / 60).cast("int"),
        (secs % 60).cast("int"),
    )
    if with_offset:
        sign = "+" if offset_hours >= 0 else "-"
        text = F.concat(text, F.lit(f"{sign}{abs(offset_hours):02d}:00"))
    return F.when(ts.isNotNull(), text)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_midnight(ts: Column) -> Column:
    """The UTC midnight at or before an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)) * F.lit(_MICROS_PER_DAY))


def plus_days(ts: Column, days: int) -> Column:
    """The instant ``days`` times 24 hours later, whatever the session zone's clock changes."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(days * _MICROS_PER_DAY))


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts: Column) -> Column:
    return F.month(utc_date(ts))


def utc_month_start(ts: Column) -> Column:
    """First day (a date) of the instant's UTC month."""
    return F.trunc(utc_date(ts), "month")


def date_to_instant(d: Column) -> Column:
    """UTC midnight of a calendar date as an instant."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(_MICROS_PER_DAY))


def semester_label(month: Column) -> Column:
    """Half-year of a month number: H1 for 1-6, H2 for 7-12."""
    return F.when(month <= 6, F.lit("H1")).otherwise(F.lit("H2"))


def utc_month_text(ts: Column) -> Column:
    """The UTC month of an instant as ``yyyy-MM``."""
    return F.substring(utc_date(ts).cast("string"), 1, 7)
