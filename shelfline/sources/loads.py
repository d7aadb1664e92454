"""Split a landed table into daily loads, so that incremental jobs can skip those already processed."""

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EXTENT_SEPARATOR = "_rows_to_"


@dataclass(frozen=True, eq=False)
class Load:
    """The rows matching ``condition``. Their ``extent`` (row count and maximum ID) changes when late rows arrive."""

    day: dt.date
    extent: str
    condition: Column

    @property
    def name(self) -> str:
        """The load's ISO date, used as its key in a job's progress metadata."""
        return self.day.isoformat()


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR in a balanced tree, which stays shallow even for years of daily loads."""
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )


def in_any_load(loads: Sequence[Load]) -> Column:
    """Build a predicate that matches rows in any of ``loads``, which must not be empty."""
    return _any_of([load.condition for load in loads])


def split_into_loads(
    df: DataFrame, day: Column, id_column: str, summary_df: DataFrame | None = None
) -> list[Load]:
    """Return one load per value of the date expression ``day``, oldest first, scanning only two columns.

    A filter on a computed date can't be pushed down to Parquet. But rows land roughly in ``id_column``
    order, so each condition also includes the load's ID range, which enables data skipping.
    If given, ``summary_df`` replaces the scan with partial aggregates: ``rows`` and the ``first`` and ``last`` ID.
    """
    if summary_df is None:
        daily_stats = (
            df.groupBy(day)
            .agg(F.count("*"), F.min(id_column), F.max(id_column))
            .collect()
        )
    else:
        daily_stats = (
            summary_df.groupBy(day)
            .agg(F.sum("rows"), F.min("first"), F.max("last"))
            .collect()
        )
    return [
        Load(
            date,
            f"{row_count}{_EXTENT_SEPARATOR}{max_id}",
            F.col(id_column).between(min_id, max_id) & (day == date),
        )
        for date, row_count, min_id, max_id in sorted(daily_stats)
    ]


def extents_to_progress(loads: Sequence[Load], prefix: str = "") -> dict[str, str]:
    """Build the progress entries that mark ``loads`` as processed. Use ``prefix`` to namespace them by table."""
    return {prefix + load.name: load.extent for load in loads}


def find_pending_loads(
    loads: Sequence[Load], progress: Mapping[str, object], prefix: str = ""
) -> list[Load]:
    """Return the loads that are missing from ``progress`` or whose extent has changed."""
    return [load for load in loads if progress.get(prefix + load.name) != load.extent]


def late_rows(
    df: DataFrame, loads: Sequence[Load], progress: Mapping[str, str], id_column: str
) -> DataFrame:
    """Return the rows added to ``loads``, which must not be empty, since their extents were recorded.

    These are the rows above each load's high-water mark. If they don't account for the change, return the whole load.
    """
    if not any(load.name in progress for load in loads):
        return df.filter(in_any_load(loads))
    saved_extents = [
        [
            *map(
                int,
                progress.get(load.name, f"0{_EXTENT_SEPARATOR}0").split(
                    _EXTENT_SEPARATOR
                ),
            )
        ]
        for load in loads
    ]
    processed_conditions = [
        load.condition & (F.col(id_column) <= max_id)
        for load, (_, max_id) in zip(loads, saved_extents)
    ]
    counts = (
        df.filter(in_any_load(loads))
        .agg(*map(F.count_if, processed_conditions))
        .first()
    )
    late_conditions = [
        (
            load.condition & (F.col(id_column) > max_id)
            if count == saved_count
            else load.condition
        )
        for load, (saved_count, max_id), count in zip(loads, saved_extents, counts)
    ]
    return df.filter(_any_of(late_conditions))
