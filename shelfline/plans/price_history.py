"""An incrementally updated SCD Type 2 price history, with one row per version of an app's price."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.feeds.catalog import get_daily_stats
from shelfline.functions.text import whole_number
from shelfline.operators.frames import latest_day
from shelfline.schemas import BIGINT, DATE, INT, struct_of
from shelfline.sources.lake import Lake
from shelfline.sources.loads import (
    extents_to_progress,
    late_rows,
    find_pending_loads,
    split_into_loads,
)
from shelfline.sources.scratch import materialize
from shelfline.sources.tables import read_table

log = logging.getLogger(__name__)

_PRICE_COLUMNS = ["price", "initialprice", "discount"]
PRICE_HISTORY_SCHEMA = struct_of(
    appid=BIGINT,
    version_no=INT,
    valid_from=DATE,
    valid_to=DATE,
    **dict.fromkeys(_PRICE_COLUMNS, BIGINT),
    observed_days=BIGINT,
)


def merge_price_versions(versions: DataFrame, stats: DataFrame) -> DataFrame:
    """Merge later days of ``stats`` into ``versions``: close changed versions, extend unchanged ones, open new ones.

    Each app's open version is treated as its first new observation, so the same pass handles both the
    initial load and a daily merge. Closed versions aren't shuffled.
    """
    daily_prices_df = get_daily_stats(
        stats, *[whole_number(name).alias(name) for name in _PRICE_COLUMNS]
    ).dropna(subset=_PRICE_COLUMNS)
    observations_df = daily_prices_df.withColumnRenamed(
        "snapshot_date", "valid_from"
    ).withColumn("observed_days", F.lit(1))
    combined_df = versions.filter(F.isnull("valid_to")).unionByName(
        observations_df, allowMissingColumns=True
    )

    app_window = Window.partitionBy("appid").orderBy("valid_from")
    price_struct = F.struct(*_PRICE_COLUMNS)
    version_increment = F.coalesce(
        "version_no",
        (~price_struct.eqNullSafe(F.lag(price_struct).over(app_window))).cast("int"),
    )
    numbered_df = combined_df.withColumn("step", version_increment).withColumn(
        "version_no", F.sum("step").over(app_window).cast("int")
    )
    merged_df = numbered_df.groupBy("appid", "version_no", *_PRICE_COLUMNS).agg(
        F.min("valid_from").alias("valid_from"),
        F.sum("observed_days").alias("observed_days"),
    )
    return versions.filter(F.isnotnull("valid_to")).unionByName(
        merged_df.withColumn("valid_to", F.lead("valid_from").over(app_window))
    )


def update_price_history(
    stats: DataFrame, lake: Lake, until: dt.date | None = None
) -> DataFrame:
    """Merge new stats, up to and including ``until``, into the ``price_history`` table and return it.

    Days after the watermark extend the existing versions. Apps with late-arriving rows are rebuilt from all
    their rows, so the result doesn't depend on arrival order. The rebuild is deferred with a warning while
    ``stats`` is missing previously merged days, because their versions would be lost.
    """
    table = lake.versioned("price_history", PRICE_HISTORY_SCHEMA)
    date_col = F.col("snapshot_date")
    watermark = dt.date.fromisoformat(
        table.progress.get("last_day", dt.date.min.isoformat())
    )
    source_df = stats.filter(date_col <= max(until, watermark)) if until else stats
    source_loads = split_into_loads(source_df, date_col, "record_id")
    pending_loads = find_pending_loads(source_loads, table.progress)
    if (
        pending_loads
        and pending_loads[0].day <= watermark
        and table.progress.keys() - {"last_day", *extents_to_progress(source_loads)}
    ):
        log.warning(
            "late rows are left out of the price history, because the stats lack days that it covers"
        )
        pending_loads = [load for load in pending_loads if load.day > watermark]
    if pending_loads:
        versions_df = table.read()
        pending_df = (
            source_df.filter(date_col > watermark) if table.version else source_df
        )
        if late_loads := [load for load in pending_loads if load.day <= watermark]:
            affected_apps_df = materialize(
                late_rows(source_df, late_loads, table.progress, "record_id")
                .select("appid")
                .distinct()
            )
            versions_df = versions_df.join(affected_apps_df, "appid", "left_anti")
            pending_df = pending_df.unionByName(
                source_df.filter(date_col <= watermark).join(
                    affected_apps_df, "appid", "left_semi"
                )
            )
        new_watermark = max(pending_loads[-1].day, watermark).isoformat()
        table.overwrite(
            merge_price_versions(versions_df, pending_df),
            {"last_day": new_watermark, **extents_to_progress(pending_loads)},
        )
    return table.read()


def price_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price history for all days except the latest, then merge the latest day incrementally."""
    stats = read_table(spark, data_dir, "app_stats")
    lake = Lake.scratch(spark)
    last_day = latest_day(stats)
    if last_day:
        update_price_history(stats, lake, until=last_day - dt.timedelta(days=1))
    return update_price_history(stats, lake)
