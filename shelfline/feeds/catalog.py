"""Catalog views over the snapshots, with one row per app or per app and day, and app attribute expressions.

Snapshots contain repeated apps, corrections and duplicate deliveries. These views deduplicate with partial
aggregation, shuffling only the requested columns. After ``get_daily_stats`` an app has at most one row per day,
so a per-app window is bounded by the number of days regardless of skew in the stored rows.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfline.feeds.children import genre_id
from shelfline.functions.columns import ColumnOrName
from shelfline.functions.literals import parse_literal
from shelfline.functions.nested import parse_strict
from shelfline.functions.text import is_gap, whole_number
from shelfline.operators.latest import latest_per_key
from shelfline.schemas import BIGINT, BOOLEAN, INT, TEXT, struct_of
from shelfline.sources.scratch import materialize

APP_DAY_KEY = ["appid", "snapshot_date"]
RECENCY_ORDER = ["snapshot_date", "record_id"]

_BROADCAST_APP_DAYS = 250_000


def get_daily_stats(stats: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return ``columns`` from the last received stats row for each app and day."""
    projected = stats.filter(F.isnotnull("appid")).select(
        *APP_DAY_KEY, "record_id", *columns
    )
    return latest_per_key(projected, APP_DAY_KEY, ["record_id"]).drop("record_id")


def get_latest_stats(stats: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return ``columns`` from each app's latest stats row, with its date as ``stats_date``."""
    projected = stats.filter(F.isnotnull("appid")).select(
        "appid", *RECENCY_ORDER, *columns
    )
    return (
        latest_per_key(projected, ["appid"], RECENCY_ORDER)
        .drop("record_id")
        .withColumnRenamed("snapshot_date", "stats_date")
    )


def prefilter_to_app_days(stats: DataFrame, app_days: DataFrame) -> DataFrame:
    """Filter ``stats``, without shuffling it, to a superset of the rows matching ``app_days``.

    As many days as fit in one broadcast are filtered to their requested apps. The days with the most requested
    apps pass through unfiltered, as do rows with a null date, so an app keeps either all or none of its rows
    for a day. ``app_days`` is read twice.
    """
    snapshot_date = F.col("snapshot_date")
    daily_counts = (
        app_days.filter(snapshot_date.isNotNull())
        .groupBy(snapshot_date)
        .count()
        .collect()
    )
    sorted_counts = sorted((app_count, date) for date, app_count in daily_counts)
    num_broadcast_days = sum(
        total <= _BROADCAST_APP_DAYS
        for total in accumulate(app_count for app_count, _ in sorted_counts)
    )
    dates = [date for _, date in sorted_counts]
    is_filtered = snapshot_date.isin(dates[:num_broadcast_days])
    is_passthrough = (
        snapshot_date.isin(dates[num_broadcast_days:]) | snapshot_date.isNull()
    )
    matched = stats.filter(is_filtered).join(
        F.broadcast(app_days.filter(is_filtered)), APP_DAY_KEY, "left_semi"
    )
    return stats.filter(is_passthrough).unionByName(matched)


def prefilter_to_latest_days(
    stats: DataFrame, app_days: DataFrame | None = None
) -> DataFrame:
    """Filter ``stats`` to a superset of each app's latest-day rows, preserving the result of ``get_latest_stats``.

    In a large history each task sees only a day or two, so partial aggregation alone would shuffle nearly every row.
    Pass ``app_days`` that include each app's latest day to avoid scanning the history for those dates.
    """
    date_source = stats if app_days is None else app_days
    latest_days = (
        date_source.filter(F.isnotnull("appid"))
        .groupBy("appid")
        .agg(F.max("snapshot_date").alias("snapshot_date"))
    )
    return prefilter_to_app_days(stats, materialize(latest_days))


def app_date_window() -> WindowSpec:
    """Return a window partitioned by app and ordered by date, for DataFrames with one row per app and date."""
    return Window.partitionBy("appid").orderBy("snapshot_date")


def is_stub() -> Column:
    """Check whether a details row is a placeholder for a failed request."""
    return is_gap("type")


def with_appid(details: DataFrame) -> DataFrame:
    """Add the bigint ``appid`` used by the stats feed, dropping details rows without a valid app id."""
    return details.withColumn("appid", whole_number("store_appid")).filter(
        F.isnotnull("appid")
    )


def get_latest_details(details: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return ``columns`` from each app's latest non-stub record. Parse nested text afterwards to skip superseded rows."""
    projected = with_appid(details.filter(~is_stub())).select(
        "appid", *RECENCY_ORDER, *columns
    )
    return latest_per_key(projected, ["appid"], RECENCY_ORDER).drop(*RECENCY_ORDER)


def genre_ids() -> Column:
    """Return a record's distinct genre ids in source order, or an empty array if it has none."""
    genres = parse_strict("genres", ArrayType(struct_of(id=TEXT)))
    return _distinct_values(F.transform(genres, lambda genre: genre_id(genre["id"])))


def category_ids() -> Column:
    """Return a record's distinct category ids in source order, or an empty array if it has none."""
    return _distinct_values(
        parse_strict("categories", ArrayType(struct_of(id=INT)))["id"]
    )


def addon_ids() -> Column:
    """Return an app's distinct add-on ids, excluding its own id, or an empty array if it has none."""
    return F.array_remove(
        _distinct_values(parse_literal("dlc", ArrayType(BIGINT))), F.col("appid")
    )


def _distinct_values(values: Column) -> Column:
    return F.coalesce(
        F.array_distinct(F.filter(values, lambda value: value.isNotNull())), F.array()
    )


def local_price() -> Column:
    """Parse a record's price as ``struct<currency, final>``."""
    return parse_strict("price_overview", struct_of(currency=TEXT, final=INT))


def critic_score() -> Column:
    """Extract a record's critic score."""
    return parse_strict("metacritic", struct_of(score=INT))["score"]


def platforms() -> Column:
    """Parse a record's platforms as ``struct<windows, mac, linux>``."""
    return parse_literal(
        "platforms", struct_of(windows=BOOLEAN, mac=BOOLEAN, linux=BOOLEAN)
    )


def release() -> Column:
    """Parse a record's release as ``struct<coming_soon, date>``, where the date is free text."""
    return parse_literal("release_date", struct_of(coming_soon=BOOLEAN, date=TEXT))


def recommendation_count() -> Column:
    """Extract a record's player recommendation count."""
    return parse_literal("recommendations", struct_of(total=BIGINT))["total"]


def review_count() -> Column:
    """Return a stats row's review count, or null if either total is missing or negative."""
    return F.when(
        (F.col("positive") >= 0) & (F.col("negative") >= 0),
        F.try_add("positive", "negative"),
    )


def positive_share() -> Column:
    """Return the fraction of a stats row's reviews that are positive, or null if it has no reviews."""
    return F.try_divide("positive", review_count())
