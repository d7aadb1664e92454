"""Helpers for weeks, timestamp arithmetic and dated table names, all independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000

_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def day_of(moment: ColumnOrName) -> Column:
    """Return the calendar date of a local timestamp."""
    return as_column(moment).cast("date")


def week_start(moment: ColumnOrName) -> Column:
    """Return the Monday on or before a date or local timestamp."""
    return F.trunc(day_of(moment), "week")


def monday_of(day: dt.date) -> dt.date:
    """Return the Monday on or before a run date; the Python equivalent of ``week_start``."""
    return dt.date.fromisocalendar(*day.isocalendar()[:2], 1)


def written_day(text: ColumnOrName) -> Column:
    """Parse a date formatted like ``4 Mar, 2021`` or ``Mar 4, 2021``. Return null for invalid dates or other formats."""
    text = as_column(text)
    month_pattern = f"(?:{'|'.join(_MONTHS)})"
    matches_format = text.rlike(
        rf"\A(?:[0-9]{{1,2}} {month_pattern}|{month_pattern} [0-9]{{1,2}}), (?!0000)[0-9]{{4}}\z"
    )
    month_number = F.array_position(
        F.lit(_MONTHS), F.regexp_extract(text, month_pattern, 0)
    )
    iso_date = F.concat_ws(
        "-",
        F.right(text, F.lit(4)),
        month_number.cast("string"),
        F.regexp_extract(text, "[0-9]+", 0),
    )
    return F.when(matches_format, iso_date.try_cast("date"))


def clock_micros(moment: ColumnOrName) -> Column:
    """Convert a local timestamp to microseconds since 1970-01-01, ignoring daylight saving time."""
    elapsed = as_column(moment) - F.lit("1970-01-01").cast("timestamp_ntz")
    return (elapsed.cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def dated_table_name(prefix: str, day: dt.date) -> str:
    """The name of the table that holds one day's load, such as ``stats_all_2025_01_13``."""
    return f"{prefix}_{day:%Y_%m_%d}"


def dated_table_name_column(prefix: str, day: ColumnOrName) -> Column:
    """Build the same name as ``dated_table_name`` from a date column."""
    return F.concat(F.lit(f"{prefix}_"), F.date_format(day, "yyyy_MM_dd"))
