"""Time series metrics per app. All window functions here run over at most one row per app and day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.feeds.catalog import APP_DAY_KEY, app_date_window, get_daily_stats
from shelfline.functions.dates import week_start
from shelfline.functions.text import owners_band
from shelfline.operators.joins import lookup_join
from shelfline.sources.scratch import materialize
from shelfline.sources.tables import Tables, read_table


def unbroken_series(stats: DataFrame) -> DataFrame:
    """Return one row per day from each app's first snapshot to its last, forward-filling missing metrics."""
    metrics = ["positive", "negative", "ccu", "owners"]
    # Forward-fill the observed rows first, then explode each to cover the days until the next observation.
    observed = get_daily_stats(stats, *metrics).select(
        *APP_DAY_KEY,
        F.datediff(
            F.lead("snapshot_date").over(app_date_window()), "snapshot_date"
        ).alias("days_covered"),
        *[
            F.last(name, ignorenulls=True).over(app_date_window()).alias(name)
            for name in metrics
        ],
    )
    day_offsets = F.sequence(F.lit(0), F.coalesce("days_covered", F.lit(1)) - 1)
    return observed.withColumn("days_stale", F.explode(day_offsets)).select(
        "appid",
        F.date_add("snapshot_date", "days_stale").alias("series_date"),
        "days_stale",
        *metrics,
    )


def weekly_review_gains(stats: DataFrame) -> DataFrame:
    """Compute the change in cumulative review counts and the number of days the total fell, per app and week."""
    daily = get_daily_stats(stats, "positive", "negative").filter(
        "positive >= 0 and negative >= 0"
    )
    changes = daily.withColumns(
        {
            f"{name}_change": F.coalesce(
                F.col(name) - F.lag(name).over(app_date_window()), F.lit(0)
            )
            for name in ("positive", "negative")
        }
    )
    return changes.groupBy(
        "appid", week_start("snapshot_date").alias("week_start")
    ).agg(
        F.count("*").alias("observed_days"),
        F.sum("positive_change").alias("positive_gain"),
        F.sum("negative_change").alias("negative_gain"),
        F.count_if(F.col("positive_change") < -F.col("negative_change")).alias(
            "falling_days"
        ),
        F.max_by(F.try_add("positive", "negative"), "snapshot_date").alias(
            "closing_total"
        ),
    )


def player_spikes(
    stats: DataFrame,
    lookback_days: int = 14,
    min_baseline_days: int = 7,
    factor: float = 3.0,
    min_players: int = 50,
) -> DataFrame:
    """Find days on which an app's concurrent player count exceeds ``factor`` times its trailing median."""
    lookback = (
        Window.partitionBy("appid")
        .orderBy(F.unix_date("snapshot_date"))
        .rangeBetween(-lookback_days, -1)
    )
    daily = (
        get_daily_stats(stats, "ccu")
        .filter("ccu >= 0")
        .withColumn("baseline", F.collect_list("ccu").over(lookback))
    )
    baseline_size = F.array_size("baseline")
    eligible = daily.filter(
        (F.col("ccu") >= min_players) & (baseline_size >= min_baseline_days)
    )
    lower, upper = (
        F.get(F.sort_array("baseline"), F.shiftright(index, 1))
        for index in (baseline_size - 1, baseline_size)
    )
    with_baseline = eligible.select(
        *APP_DAY_KEY,
        "ccu",
        baseline_size.cast("bigint").alias("baseline_days"),
        (lower / 2 + upper / 2).alias("baseline_median"),
    )
    spikes = with_baseline.filter(F.col("ccu") > factor * F.col("baseline_median"))
    return spikes.withColumn("spike_ratio", F.try_divide("ccu", "baseline_median"))


def count_owner_band_transitions(stats: DataFrame) -> DataFrame:
    """Count apps for each owner band transition between consecutive weeks."""
    daily = get_daily_stats(stats, owners_band("owners")["low"].alias("low")).filter(
        F.isnotnull("low")
    )
    weekly = daily.groupBy(
        "appid", week_start("snapshot_date").alias("week_start")
    ).agg(F.max_by("low", "snapshot_date").alias("to_low"))
    window = Window.partitionBy("appid").orderBy("week_start")
    is_consecutive = F.datediff("week_start", F.lag("week_start").over(window)) == 7
    transitions = weekly.withColumn(
        "from_low", F.when(is_consecutive, F.lag("to_low").over(window))
    ).dropna(subset="from_low")
    origin_key = ["week_start", "from_low"]
    counts = materialize(
        transitions.groupBy(*origin_key, "to_low").agg(F.count("*").alias("app_count"))
    )
    totals = counts.groupBy(*origin_key).agg(F.sum("app_count").alias("leaving"))
    return lookup_join(counts, totals, origin_key).select(
        *counts.columns, (F.col("app_count") / F.col("leaving")).alias("share")
    )


def stats_gap_fill(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Build a continuous daily series per app by forward-filling gaps from missing pages and null fields."""
    return unbroken_series(read_table(spark, data_dir, "app_stats"))


def review_weekly_growth(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Convert cumulative review counts into weekly gains per app."""
    return weekly_review_gains(read_table(spark, data_dir, "app_stats"))


def player_spike_detection(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Detect days on which an app's concurrent player count spikes above its recent baseline."""
    return player_spikes(read_table(spark, data_dir, "app_stats"))


def owners_band_transitions(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Count week-over-week app transitions between owner bands."""
    return count_owner_band_transitions(read_table(spark, data_dir, "app_stats"))
