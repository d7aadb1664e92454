"""Tests that joins spread a hot key (a third of the rows) across tasks with broadcast and AQE skew joins disabled."""

from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.analytics import networks, prices
from shelfline.feeds.resume_log import get_latest_checkpoints
from shelfline.operators import graph
from shelfline.operators.joins import salted_lookup
from shelfline.plans import resume
from tests.compare import assert_same_rows
from tests.landed import details_row, create_df, list_entry

HOT_KEY = 7777


@pytest.fixture(autouse=True)
def many_partitions(spark, as_if_large):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 16)
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", False)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    spark.conf.unset("spark.sql.adaptive.skewJoin.enabled")


def capture_joins(monkeypatch, module) -> list[DataFrame]:
    joins = []
    spy = mock.Mock(
        side_effect=lambda *args: joins.append(salted_lookup(*args)) or joins[-1]
    )
    monkeypatch.setattr(module, "salted_lookup", spy)
    return joins


def max_hot_row_fraction(joined_df: DataFrame, hot_key_filter: str) -> float:
    """Return the largest fraction of hot-key rows processed by a single join task."""
    tasks_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .filter(hot_key_filter)
        .groupBy("task")
        .agg(F.count("*"))
    )
    counts = [count for _, count in tasks_df.collect()]
    return max(counts) / sum(counts)


@pytest.fixture
def games():
    records = [
        details_row(appid, dlc=str([HOT_KEY, appid + 1000, appid + 2000]))
        for appid in range(1, 301)
    ]
    return create_df(
        "app_details", [*records, details_row(HOT_KEY, type="dlc", dlc="[9999]")]
    )


def test_salted_lookup_matches_unsalted_result(spark):
    df = spark.range(0, 300, 1, 4).select(
        F.when(F.col("id") % 3 > 0, F.col("id") % 3 * F.col("id") % 2).alias("key")
    )
    lookup_df = create_df("key bigint, value string", [(0, "a"), (0, "b"), (None, "c")])
    counts_df = (
        salted_lookup(df, lookup_df, ["key"], "left").groupBy("key", "value").count()
    )
    assert_same_rows(
        counts_df, [(0, "a", 150), (0, "b", 150), (1, None, 50), (None, "c", 100)]
    )


def test_bundle_costs_spread_hot_addon_across_tasks(games, monkeypatch):
    joins = capture_joins(monkeypatch, prices)
    assert (
        prices.compute_bundle_costs(games)
        .filter("listed_addons = 3 and known_addons = 1")
        .count()
        == 300
    )
    assert max_hot_row_fraction(joins[0], f"addon = {HOT_KEY}") < 0.6


def test_addon_traversal_spreads_hot_addon_across_tasks(games, monkeypatch):
    traversal_joins = capture_joins(monkeypatch, graph)
    detail_joins = capture_joins(monkeypatch, networks)
    assert (
        networks.find_addon_descendants(games)
        .filter("addon_appid = 9999 and depth = 2")
        .count()
        == 300
    )
    assert (
        max(
            max_hot_row_fraction(df, f"node = {HOT_KEY}")
            for df in (traversal_joins[1], detail_joins[0])
        )
        < 0.6
    )


def test_remaining_queue_preaggregates_duplicates_before_join_and_numbers_every_row(
    monkeypatch,
):
    joins = capture_joins(monkeypatch, resume)
    lists_df = create_df(
        "app_lists",
        [list_entry(HOT_KEY if index % 3 == 0 else -index) for index in range(36_000)],
    )
    queue_df = resume.remaining_queue(
        lists_df.repartition(4),
        get_latest_checkpoints(create_df("resume_log", [])),
        create_df("app_details", []),
    )
    hot_key_df = queue_df.filter(f"appid = {HOT_KEY}")
    assert hot_key_df.agg(
        F.count_distinct("queue_pos"), F.min("queue_pos")
    ).first() == (12_000, 24_001)
    assert joins[0].filter(f"appid = {HOT_KEY}").count() == 4
