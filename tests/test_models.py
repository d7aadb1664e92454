"""Tests for each model against a naive baseline on held-out apps, and on empty or near-empty tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfline.feeds import catalog
from shelfline.functions.text import whole_number
from shelfline.models.critic_scores import critic_score_imputation
from shelfline.models.genres import genre_from_description
from shelfline.models.list_prices import list_price_model
from shelfline.models.player_forecast import forecast_players, player_count_forecast
from shelfline.models.segments import MEASURES, app_engagement_segments, segment_apps
from shelfline.sources.tables import read_tables
from tests.compare import rows, values
from tests.landed import day, details_row, create_df, write_landing_tables, stats_row
from tests.odd_tables import EdgeCaseTableGenerator

MODELS = [
    genre_from_description,
    critic_score_imputation,
    list_price_model,
    player_count_forecast,
    app_engagement_segments,
]


@pytest.fixture(scope="module")
def data(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="module")
def training_apps(spark, data):
    stats_df, details_df = read_tables(spark, data, "app_stats", "app_details")
    latest_details_df = catalog.get_latest_details(details_df, "genres", "metacritic")
    labels = {
        "genre": F.get(catalog.genre_ids(), 0),
        "score": catalog.critic_score(),
        "cents": whole_number("initialprice"),
    }
    apps_df = latest_details_df.join(
        catalog.get_latest_stats(stats_df, "initialprice"), "appid"
    )
    return (
        apps_df.where("appid % 5 != 0").withColumns(labels).select(*labels).toPandas()
    )


def test_genre_classifier_beats_majority_class_baseline(spark, data, training_apps):
    held_out = genre_from_description(spark, data).toPandas().dropna()
    baseline = (held_out.true_genre == training_apps.genre.mode()[0]).mean()
    assert (held_out.true_genre == held_out.predicted_genre).mean() >= baseline + 0.25


def test_critic_score_model_beats_training_mean_baseline(spark, data, training_apps):
    predictions = critic_score_imputation(spark, data).toPandas()
    assert predictions.predicted_score.between(0, 100).all()
    baseline = (
        (predictions.true_score - training_apps.query("0 <= score <= 100").score.mean())
        .abs()
        .mean()
    )
    assert (
        predictions.true_score - predictions.predicted_score
    ).abs().mean() <= 0.85 * baseline


def test_list_price_model_beats_geometric_mean_baseline(spark, data, training_apps):
    log_prices = np.log(list_price_model(spark, data).toPandas())
    baseline = (
        (log_prices.true_cents - np.log(training_apps.query("cents > 0").cents).mean())
        .abs()
        .mean()
    )
    assert (
        log_prices.true_cents - log_prices.predicted_cents
    ).abs().mean() <= 0.9 * baseline


def test_forecast_beats_last_value_baseline(spark, data):
    forecast = player_count_forecast(spark, data).toPandas().dropna()
    daily_df = catalog.get_daily_stats(*read_tables(spark, data, "app_stats"), "ccu")
    history_df = daily_df.where(
        (F.col("ccu") >= 0) & (F.col("snapshot_date") < forecast.forecast_date.min())
    )
    last_values = (
        history_df.groupBy("appid")
        .agg(F.max_by("ccu", "snapshot_date").alias("last_ccu"))
        .toPandas()
    )
    logs = np.log1p(forecast.merge(last_values).drop(columns="forecast_date"))
    assert (logs.true_ccu - logs.predicted_ccu).abs().mean() <= 0.8 * (
        logs.true_ccu - logs.last_ccu
    ).abs().mean()


def test_forecast_does_not_leak_future_data():
    history = [
        stats_row(appid, -lag, ccu=50)
        for appid, days in ((1, 14), (2, 13))
        for lag in range(1, days + 1)
    ]
    forecast_df = forecast_players(
        create_df("app_stats", [*history, stats_row(1, ccu=10**6)]),
        day(0),
        horizon_days=2,
    )
    assert rows(forecast_df) == [(1, day(0), 10**6, 50.0), (1, day(1), None, 50.0)]


def test_segments_have_low_variance_and_are_independent_of_partitioning(
    spark, data, lake
):
    (stats_df,) = read_tables(spark, data, "app_stats")
    segments_df = segment_apps(stats_df, lake)
    apps = segments_df.join(
        catalog.get_latest_stats(stats_df, *MEASURES), "appid"
    ).toPandas()
    log_features = np.log1p(apps[list(MEASURES)])
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    within_cluster_sse = (
        ((scaled - scaled.groupby(apps.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert within_cluster_sse <= 0.25 * (scaled**2).to_numpy().sum()
    assert values(
        spark.read.parquet(lake.path("segment_centres")), "app_count"
    ) == sorted(apps.segment.value_counts())
    assert rows(segment_apps(stats_df.repartition(7), lake)) == rows(segments_df)


@pytest.mark.parametrize("kinds", [1, 3])
def test_one_segment_per_distinct_point_when_fewer_points_than_segments(kinds, lake):
    records = [
        stats_row(appid, **dict.fromkeys(MEASURES, 10 ** (appid // 4)))
        for appid in range(4 * kinds)
    ]
    assigned = {
        (appid // 4, segment)
        for appid, segment in rows(segment_apps(create_df("app_stats", records), lake))
    }
    assert len(assigned) == len({segment for _, segment in assigned}) == kinds


def test_apps_with_identical_features_get_training_mean_score(spark, tmp_path):
    records = [
        details_row(appid, metacritic=repr({"score": 20 * appid}))
        for appid in (1, 2, 5)
    ]
    data = write_landing_tables(
        tmp_path,
        app_details=records,
        app_stats=[stats_row(appid) for appid in (1, 2, 5)],
    )
    assert rows(critic_score_imputation(spark, data)) == [(5, 100, 30.0)]


@pytest.mark.parametrize("model", MODELS)
def test_models_return_finite_values_for_edge_cases_and_no_rows_for_empty_input(
    model, spark, tmp_path
):
    assert model(spark, write_landing_tables(tmp_path)).isEmpty()
    predictions = rows(
        model(
            spark,
            write_landing_tables(tmp_path, **EdgeCaseTableGenerator(seed=4).tables()),
        )
    )
    assert predictions and all(
        math.isfinite(row[-1]) and row[-1] >= 0 for row in predictions
    )


@pytest.mark.parametrize(
    ("model", "label"),
    [
        (genre_from_description, 1),
        (critic_score_imputation, 1.0),
        (list_price_model, 100.0),
    ],
)
def test_models_do_not_train_on_held_out_apps(model, label, spark, tmp_path):
    def write_app_tables(appid: int) -> str:
        record = details_row(
            appid, genres=repr([{"id": appid}]), metacritic=repr({"score": appid})
        )
        return write_landing_tables(
            tmp_path,
            app_details=[record],
            app_stats=[stats_row(appid, initialprice=f"{appid}00")],
        )

    assert [row[-1] for row in rows(model(spark, write_app_tables(5)))] == [None]
    assert [row[-1] for row in rows(model(spark, write_app_tables(1)))] == [label]
