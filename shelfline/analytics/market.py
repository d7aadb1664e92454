"""Rankings and breakdowns of the catalog by genre, publisher, playtime and release."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.feeds import catalog
from shelfline.functions.text import owners_band, text_flag, whole_number
from shelfline.operators.frames import small_frame
from shelfline.operators.joins import lookup_join
from shelfline.operators.latest import top_per_group
from shelfline.operators.ordering import exact_median
from shelfline.sources.scratch import materialize, release
from shelfline.sources.tables import Tables, read_table, read_tables

CHARTS = ("two_weeks", "forever", "owned")
CHART_SIZE = 100


def summarize_genre_market(stats: DataFrame, details: DataFrame) -> DataFrame:
    """Compute the app count, owners, median paid price and critic-player score correlation per genre."""
    price = whole_number("price")
    metrics = catalog.get_latest_stats(
        stats, "owners", "price", "positive", "negative"
    ).select(
        "appid",
        owners_band("owners")["low"].alias("owners_low"),
        F.when(price > 0, price).alias("paid_cents"),
        catalog.positive_share().alias("share"),
    )
    metadata = catalog.get_latest_details(details, "genres", "metacritic").withColumn(
        "score", catalog.critic_score()
    )
    by_genre = metrics.join(metadata, "appid").withColumn(
        "genre_id", F.explode(catalog.genre_ids())
    )
    genre_apps = materialize(
        by_genre.select("genre_id", "owners_low", "paid_cents", "share", "score")
    )

    is_rated = F.isnotnull("score") & F.isnotnull("share")
    score = F.when(is_rated, F.col("score"))
    share = F.when(is_rated, F.col("share"))
    has_variance = (F.min(score) < F.max(score)) & (F.min(share) < F.max(share))
    correlation = F.try_divide(
        F.covar_pop(score, share), F.stddev_pop(score) * F.stddev_pop(share)
    )
    totals = genre_apps.groupBy("genre_id").agg(
        F.count("*").alias("app_count"),
        F.sum("owners_low").alias("owners_low_sum"),
        F.count(score).alias("rated_apps"),
        F.when((F.count(score) >= 3) & has_variance, correlation).alias(
            "critic_player_corr"
        ),
    )
    medians = exact_median(genre_apps, ["genre_id"], "paid_cents", "median_paid_cents")
    return totals.join(medians, "genre_id", "left").select(
        "genre_id",
        "app_count",
        "owners_low_sum",
        "median_paid_cents",
        "rated_apps",
        "critic_player_corr",
    )


def compute_publisher_shares(stats: DataFrame) -> DataFrame:
    """Compute each publisher's daily concurrent players, share of the daily total, rank and top app."""
    apps = catalog.get_daily_stats(stats, "publisher", "ccu").withColumn(
        "publisher_key", F.lower(F.trim("publisher"))
    )
    publishers = materialize(
        apps.filter((F.col("ccu") >= 0) & (F.col("publisher_key") != ""))
        .groupBy("snapshot_date", "publisher_key")
        .agg(
            F.count("*").alias("app_count"),
            F.sum("ccu").alias("ccu_sum"),
            F.min_by("appid", F.struct(-F.col("ccu"), "appid")).alias("top_appid"),
        )
    )
    # Rank each day's distinct sums rather than its publishers to bound the window partitions: k distinct sums
    # require at least k(k-1)/2 players, so even ten billion players yield under 150,000 rows per partition.
    day_window = Window.partitionBy("snapshot_date")
    ranks = (
        publishers.groupBy("snapshot_date", "ccu_sum")
        .count()
        .select(
            "snapshot_date",
            "ccu_sum",
            F.try_divide(
                "ccu_sum", F.sum(F.col("ccu_sum") * F.col("count")).over(day_window)
            ).alias("ccu_share"),
            (
                F.sum("count").over(day_window.orderBy(F.desc("ccu_sum")))
                - F.col("count")
                + 1
            ).alias("day_rank"),
        )
    )
    return lookup_join(publishers, ranks, ["snapshot_date", "ccu_sum"], "left").select(
        "snapshot_date",
        "publisher_key",
        "app_count",
        "ccu_sum",
        "ccu_share",
        "day_rank",
        "top_appid",
    )


def _select_chart_metrics(stats: DataFrame) -> DataFrame:
    """Drop rows with a null ``appid`` and add a metric column for each chart."""
    metrics = [
        F.col("average_2weeks"),
        F.col("average_forever"),
        owners_band("owners")["low"],
    ]
    return stats.filter(F.isnotnull("appid")).withColumns(dict(zip(CHARTS, metrics)))


def _ranking_score(chart: str) -> Column:
    """Return a score monotonic in chart order: the metric plus a fractional ``ccu`` tiebreaker.

    The score is null unless the metric is positive.
    """
    return F.when(
        F.col(chart) > 0, F.col(chart) + F.log1p(F.greatest("ccu", F.lit(0))) / 64
    )


def _compute_chart_thresholds(
    df: DataFrame, charts: Sequence[str], k: int
) -> DataFrame:
    """Compute daily score thresholds (``<chart>_bar``) that more than ``k`` apps reach in at least one row.

    Apps are hashed into ``2 * k + 1`` buckets and the threshold is the (k + 1)th largest bucket maximum.
    It is null if too few buckets have a score.
    """
    bucket = F.pmod(F.xxhash64("appid"), F.lit(2 * k + 1))
    maxima = df.groupBy("snapshot_date", bucket).agg(
        *[F.max(_ranking_score(chart)).alias(chart) for chart in charts]
    )
    thresholds = [
        F.get(F.sort_array(F.collect_list(chart), asc=False), k).alias(f"{chart}_bar")
        for chart in charts
    ]
    return maxima.groupBy("snapshot_date").agg(*thresholds)


def _prepare_threshold_lookup(df: DataFrame, size: int) -> DataFrame | None:
    """Return a broadcast lookup of thresholds for top-``size`` charts, or None if no day has a threshold."""
    thresholds = _compute_chart_thresholds(df, CHARTS, 2 * size)
    rows = [row for row in thresholds.collect() if any(row[1:])]
    # Small enough to collect and broadcast: one row per day.
    return (
        F.broadcast(small_frame(df.sparkSession, rows, thresholds.schema))
        if rows
        else None
    )


def _meets_threshold(chart: str) -> Column:
    return _ranking_score(chart) >= F.zeroifnull(f"{chart}_bar")


def _with_chart_day(df: DataFrame, thresholds: DataFrame | None) -> DataFrame:
    """Add ``chart_day``: the snapshot date if the row meets any of that day's thresholds, otherwise null."""
    if thresholds is None:
        return df.withColumn("chart_day", F.lit(None).cast("date"))
    chart_day = F.when(
        reduce(or_, map(_meets_threshold, CHARTS)), F.col("snapshot_date")
    )
    return df.join(thresholds, "snapshot_date", "left").withColumn(
        "chart_day", chart_day
    )


@dataclass(frozen=True)
class AppSummary:
    """Chart thresholds (``bars``) and per-app row counts for a stats history.

    ``app_days`` has one row per app and ``chart_day`` on which it meets a threshold, plus one for the app's
    remaining stats. Each holds the source row count (``rows``) and the latest ``snapshot_date``.
    """

    bars: DataFrame | None
    app_days: DataFrame


def summarize_apps(stats: DataFrame, size: int = CHART_SIZE) -> AppSummary:
    """Compute the thresholds, then find chart candidates and each app's latest date and row count in one scan."""
    metrics = _select_chart_metrics(stats)
    thresholds = _prepare_threshold_lookup(metrics, size)
    app_days = (
        _with_chart_day(metrics, thresholds)
        .groupBy("appid", "chart_day")
        .agg(F.max("snapshot_date").alias("snapshot_date"), F.count("*").alias("rows"))
    )
    return AppSummary(thresholds, materialize(app_days))


def _get_chart_candidates(
    df: DataFrame, size: int, tally: AppSummary | None
) -> DataFrame:
    """Return ``get_daily_stats`` for a superset of each day's top ``size`` apps in every chart.

    Only apps with a row that meets a threshold are shuffled. If ``size`` of them still meet it after
    deduplicating to the last received row, no other app can make the chart. Days on which corrections
    leave fewer candidates fall back to processing all rows.
    """
    columns = ["name", "ccu", *CHARTS]
    thresholds = tally.bars if tally else _prepare_threshold_lookup(df, size)
    if thresholds is None:
        return catalog.get_daily_stats(df, *columns)

    flagged = tally.app_days if tally else _with_chart_day(df, thresholds)
    candidate_keys = flagged.filter(F.isnotnull("chart_day")).select(
        *catalog.APP_DAY_KEY
    )
    app_days = candidate_keys if tally else materialize(candidate_keys.distinct())
    apps = materialize(
        catalog.get_daily_stats(catalog.prefilter_to_app_days(df, app_days), *columns)
    )
    release(app_days)

    has_too_few = [
        F.max(f"{chart}_bar").isNotNull() & (F.count_if(_meets_threshold(chart)) < size)
        for chart in CHARTS
    ]
    checks = (
        apps.join(thresholds, "snapshot_date")
        .groupBy("snapshot_date")
        .agg(reduce(or_, has_too_few))
        .collect()
    )
    fallback_days = [day for day, needs_fallback in checks if needs_fallback]
    if not fallback_days:
        return apps
    is_fallback = F.col("snapshot_date").isin(fallback_days)
    return apps.filter(~is_fallback.eqNullSafe(True)).unionByName(
        catalog.get_daily_stats(df.filter(is_fallback), *columns)
    )


def build_top_charts(
    stats: DataFrame, size: int = CHART_SIZE, tally: AppSummary | None = None
) -> DataFrame:
    """Return each day's top apps by two-week playtime, all-time playtime and owners.

    Passing a precomputed summary of the same stats as ``tally`` saves two of the three scans.
    """
    apps = _get_chart_candidates(_select_chart_metrics(stats), size, tally)
    entries = apps.unpivot(
        [*catalog.APP_DAY_KEY, "name", "ccu"], list(CHARTS), "chart", "chart_value"
    )
    order = [F.desc("chart_value"), F.desc_nulls_last("ccu"), "appid"]
    top_apps = top_per_group(
        entries.filter("chart_value > 0"),
        ["snapshot_date", "chart"],
        order,
        size,
        "chart_pos",
    )
    return top_apps.select(
        "snapshot_date", "chart", "chart_pos", "appid", "name", "chart_value"
    )


def rank_best_reviewed_games(
    stats: DataFrame, details: DataFrame, size: int = 10, min_reviews: int = 50
) -> DataFrame:
    """Return each genre's top games by positive review share, among those with at least ``min_reviews`` reviews."""
    reviewed = catalog.get_latest_stats(
        stats, "name", "positive", "negative"
    ).withColumns(
        {
            "review_count": catalog.review_count(),
            "positive_share": catalog.positive_share(),
        }
    )
    games = catalog.get_latest_details(details, "type", "genres").filter(
        F.col("type") == "game"
    )
    qualified = reviewed.filter(F.col("review_count") >= min_reviews).join(
        games, "appid"
    )
    entries = qualified.withColumn("genre_id", F.explode(catalog.genre_ids()))
    order = [F.desc("positive_share"), F.desc("review_count"), "appid"]
    top_games = top_per_group(entries, ["genre_id"], order, size, "genre_pos")
    return top_games.select(
        "genre_id", "genre_pos", "appid", "name", "review_count", "positive_share"
    )


def build_catalog_cube(details: DataFrame) -> DataFrame:
    """Build a cube of app counts by type, pricing and release year. A null dimension marks a subtotal."""
    apps = catalog.get_latest_details(
        details, "type", "is_free", "release_date", "platforms", "recommendations"
    )
    is_free = text_flag("is_free")
    app_facts = apps.select(
        F.col("type").alias("app_type"),
        F.when(is_free, "free")
        .when(~is_free, "paid")
        .otherwise("unknown")
        .alias("pricing"),
        F.regexp_extract(catalog.release()["date"], "[0-9]{4}", 0).alias("year"),
        catalog.platforms().alias("on"),
        F.coalesce(catalog.recommendation_count(), F.lit(0)).alias("recommended"),
    ).withColumn(
        "release_year", F.when(F.col("year") != "", F.col("year")).otherwise("unknown")
    )
    dimensions = ["app_type", "pricing", "release_year"]
    measures = {
        "app_count": F.count("*"),
        "mac_apps": F.count_if("on.mac"),
        "linux_apps": F.count_if("on.linux"),
        "recommendation_sum": F.sum("recommended"),
    }
    # Pre-aggregate to the finest grain, since the cube expands each input row into eight grouping sets.
    pre_aggregated = app_facts.groupBy(*dimensions).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
    return pre_aggregated.cube(*dimensions).agg(
        *[F.sum(name).alias(name) for name in measures]
    )


def genre_market_summary(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compare genres by app count, owners, median price and critic-player score correlation."""
    return summarize_genre_market(
        *read_tables(spark, data_dir, "app_stats", "app_details")
    )


def publisher_daily_share(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Rank publishers each day by their share of concurrent players."""
    return compute_publisher_shares(read_table(spark, data_dir, "app_stats"))


def daily_top_charts(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the daily top 100 apps by recent playtime, all-time playtime and owners."""
    return build_top_charts(read_table(spark, data_dir, "app_stats"))


def best_reviewed_per_genre(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the ten best-reviewed games in each genre."""
    return rank_best_reviewed_games(
        *read_tables(spark, data_dir, "app_stats", "app_details")
    )


def catalog_cube(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Aggregate the catalog by type, pricing model and release year, with all subtotals for drill-down."""
    return build_catalog_cube(read_table(spark, data_dir, "app_details"))
