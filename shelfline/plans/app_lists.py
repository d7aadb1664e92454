"""Read and write the daily app lists, which the stats feed produces and the details feed consumes."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfline.feeds.app_lists import (
    ENTRY_ORDER,
    LIST_KEY,
    snapshot_list_key,
    prepare_lists_for_storage,
)
from shelfline.operators.joins import without
from shelfline.sources.lake import Lake
from shelfline.sources.scratch import materialize
from shelfline.sources.tables import read_tables


class MissingAppListError(FileNotFoundError):
    """Raised when the details job is started for a day on which the stats job has not run."""


def write_lists(snapshots: DataFrame, lake: Lake, days: Sequence[dt.date]) -> None:
    """Overwrite the app lists for ``days`` from their stats snapshots. An empty snapshot produces an empty list."""
    lists = prepare_lists_for_storage(
        snapshots.select(*snapshot_list_key(), *ENTRY_ORDER)
    )
    lake.app_lists().replace_days(
        lists, days, {day.isoformat(): "listed" for day in days}
    )


def read_day_lists(lake: Lake, day: dt.date) -> DataFrame:
    """Read the app lists written for ``day``."""
    table = lake.app_lists()
    if day.isoformat() not in table.progress and day not in table.days():
        raise MissingAppListError(
            f"{table.root} has no app list of {day}: run the stats job for that day first"
        )
    return table.read_days([day])


def build_missing_lists(stats: DataFrame, known_lists: DataFrame, lake: Lake) -> None:
    """Append an app list for each stats snapshot that has none in either ``known_lists`` or the lake."""
    table = lake.app_lists()
    existing_keys = materialize(
        known_lists.select(*LIST_KEY).union(table.read().select(*LIST_KEY)).distinct()
    )
    table.append(
        prepare_lists_for_storage(
            without(
                stats.select(*snapshot_list_key(), *ENTRY_ORDER),
                existing_keys,
                LIST_KEY,
            )
        )
    )


def app_list_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the missing sorted app lists from the stats history and return them as stored."""
    lake = Lake.scratch(spark)
    build_missing_lists(*read_tables(spark, data_dir, "app_stats", "app_lists"), lake)
    return lake.app_lists().read()
