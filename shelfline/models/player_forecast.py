"""Forecast concurrent players from a per-app level and catalog-wide weekly seasonality."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.feeds.catalog import get_daily_stats
from shelfline.operators.frames import latest_day
from shelfline.sources.scratch import materialize
from shelfline.sources.tables import Tables, read_table

HORIZON_DAYS = 7
_MIN_OBSERVATIONS = 14
# Trailing window sizes, in observations. An app's level is the mean of its medians over these windows.
# The short window tracks trends, the long one smooths out sales, and both are robust to spikes.
_LEVEL_WINDOWS = (7, 49)


def forecast_players(
    stats: DataFrame, start_date: dt.date | None, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast from ``start_date`` onward using only earlier data. ``true_ccu`` is null where no actual exists."""
    start = F.lit(start_date).cast("date")
    daily_stats = materialize(get_daily_stats(stats, "ccu").filter("ccu >= 0"))
    history = daily_stats.filter(F.col("snapshot_date") < start).withColumns(
        {"players": F.log1p("ccu"), "weekday": F.weekday("snapshot_date")}
    )
    app_window = Window.partitionBy("appid")
    weekday_means = history.groupBy("appid", "weekday").agg(
        F.avg("players").alias("players")
    )
    deviations = weekday_means.withColumn(
        "swing", F.col("players") - F.avg("players").over(app_window)
    )
    weekday_effects = dict(
        deviations.groupBy("weekday").agg(F.round(F.avg("swing"), 6)).collect()
    )
    seasonality = F.lit([weekday_effects.get(weekday, 0.0) for weekday in range(7)])

    adjusted = history.withColumns(
        {
            "level": F.col("players") - seasonality[F.col("weekday")],
            "age": F.row_number().over(app_window.orderBy(F.desc("snapshot_date"))),
        }
    )
    medians = [
        F.median(F.when(F.col("age") <= window_size, F.col("level")))
        for window_size in _LEVEL_WINDOWS
    ]
    levels = adjusted.groupBy("appid").agg(
        (sum(medians) / len(medians)).alias("level"), F.count("*").alias("observed")
    )

    dates = F.explode(F.sequence(start, F.date_add(start, horizon_days - 1)))
    forecast_rows = levels.filter(F.col("observed") >= _MIN_OBSERVATIONS).withColumn(
        "forecast_date", dates
    )
    actuals = daily_stats.filter(F.col("snapshot_date") >= start).toDF(
        "appid", "forecast_date", "true_ccu"
    )
    predicted = F.expm1(
        F.greatest(F.col("level") + seasonality[F.weekday("forecast_date")], F.lit(0.0))
    )
    return forecast_rows.join(actuals, ["appid", "forecast_date"], "left").select(
        *actuals.columns, F.round(predicted, 3).alias("predicted_ccu")
    )


def player_count_forecast(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Backtest each app's concurrent player forecast on the last stored week, returning predictions and actuals."""
    stats = read_table(spark, data_dir, "app_stats")
    last_day = latest_day(stats)
    return forecast_players(
        stats, last_day and last_day - dt.timedelta(days=HORIZON_DAYS - 1)
    )
