"""Current-state tables with one row per app, maintained by incremental upserts.

A merge keeps the greatest row under a total order and the minimum or maximum of a date, so it is
idempotent and independent of load order. Each commit records the extent of its load, so a restart skips
merged loads but picks up any that have since received late-arriving rows. A load reads and rewrites
only the hash buckets that contain its apps.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.feeds.catalog import RECENCY_ORDER, is_stub, with_appid
from shelfline.functions.dates import week_start
from shelfline.operators.latest import aggregate_latest
from shelfline.schemas import (
    BIGINT,
    DATE,
    DETAIL_FIELDS,
    BOOLEAN,
    STATS_FIELDS,
    struct_of,
)
from shelfline.sources.lake import Lake
from shelfline.sources.loads import (
    extents_to_progress,
    late_rows,
    find_pending_loads,
    split_into_loads,
)
from shelfline.sources.scratch import materialize, release
from shelfline.sources.tables import read_table
from shelfline.sources.versioned import Part

CURRENT_STATS_SCHEMA = struct_of(
    STATS_FIELDS, record_id=BIGINT, snapshot_date=DATE, first_seen=DATE
)
CURRENT_DETAILS_SCHEMA = struct_of(
    struct_of(
        appid=BIGINT,
        record_id=BIGINT,
        snapshot_date=DATE,
        last_checked=DATE,
        is_stub=BOOLEAN,
    ),
    DETAIL_FIELDS,
)


def _aggregate_latest_stats(df: DataFrame, *extra_keys: str) -> DataFrame:
    return aggregate_latest(
        df, ["appid", *extra_keys], RECENCY_ORDER, first_seen=F.min("first_seen")
    )


def upsert_stats(stats: DataFrame, lake: Lake) -> DataFrame:
    """Upsert stats rows into ``current_stats``, one ``written_at`` week at a time, and return the table.

    A newer row replaces an app's entire stored row. All pending loads are first deduplicated by app in a
    single scan, so catching up on many weeks doesn't rescan the history for each one.
    """
    table = lake.bucketed("current_stats", CURRENT_STATS_SCHEMA, "appid")
    week = week_start("written_at")
    loads = find_pending_loads(
        split_into_loads(stats, week, "record_id"), table.progress
    )
    if loads:
        pending_rows = late_rows(stats, loads, table.progress, "record_id").filter(
            F.isnotnull("appid")
        )
        pending_rows = pending_rows.withColumn(
            "first_seen", F.col("snapshot_date")
        ).select(*CURRENT_STATS_SCHEMA.names, week.alias("week"))
        weekly_stats = materialize(
            _aggregate_latest_stats(pending_rows, "week"), "week"
        )
        buckets_by_week = dict(
            weekly_stats.groupBy("week").agg(F.collect_set(table.part())).collect()
        )
        for load in loads:
            buckets = set(map(Part.named, buckets_by_week.get(load.day, [])))
            updates = weekly_stats.filter(F.col("week") == load.day).drop("week")
            table.replace_parts(
                _aggregate_latest_stats(table.read_parts(buckets).unionByName(updates)),
                buckets,
                extents_to_progress([load]),
            )
        release(weekly_stats)
    return table.read()


def merge_details(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return each app's latest record. A stub can only replace a stub, so failed requests never overwrite real data."""
    updates = with_appid(snapshot).withColumns(
        {"last_checked": F.col("snapshot_date"), "is_stub": is_stub()}
    )
    combined = current.union(updates.select(*CURRENT_DETAILS_SCHEMA.names)).withColumn(
        "is_real", ~F.col("is_stub")
    )
    return aggregate_latest(
        combined,
        ["appid"],
        ["is_real", *RECENCY_ORDER],
        last_checked=F.max("last_checked"),
    ).drop("is_real")


def upsert_details(details: DataFrame, lake: Lake) -> DataFrame:
    """Upsert details rows into ``current_details``, one snapshot at a time, and return the table."""
    table = lake.bucketed("current_details", CURRENT_DETAILS_SCHEMA, "appid")
    for load in find_pending_loads(
        split_into_loads(details, F.col("snapshot_date"), "record_id"), table.progress
    ):
        updates = late_rows(details, [load], table.progress, "record_id")
        buckets = table.parts_of(with_appid(updates))
        table.replace_parts(
            merge_details(table.read_parts(buckets), updates),
            buckets,
            extents_to_progress([load]),
        )
    return table.read()


def stats_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's current stats, upserted incrementally from the history."""
    return upsert_stats(read_table(spark, data_dir, "app_stats"), Lake.scratch(spark))


def details_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's current details record, upserted from the weekly snapshots."""
    current = upsert_details(
        read_table(spark, data_dir, "app_details"), Lake.scratch(spark)
    )
    return current.select(
        "appid",
        "record_id",
        "snapshot_date",
        "last_checked",
        "is_stub",
        "type",
        "name",
        "genres",
        "price_overview",
    )
