"""Tests comparing DataFrame operators with plain Python results on skewed data."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfline.operators import layout
from shelfline.operators.concurrency import run_concurrently
from shelfline.operators.joins import lookup_join, without
from shelfline.operators.latest import (
    aggregate_latest,
    latest_per_key,
    top_per_group,
    deduplicate_by_id,
)
from shelfline.operators.ordering import (
    batch_number,
    exact_median,
    with_row_number,
    running_min,
    running_total,
)
from shelfline.operators.unnest import unnest_list
from shelfline.schemas import INT, struct_of
from tests.compare import assert_same_rows, rows, values
from tests.landed import day, evaluate_expression, create_df, stats_row

pytestmark = pytest.mark.usefixtures("as_if_large")


def skewed_rows() -> list[tuple]:
    rng = random.Random(2)
    return [
        (rng.choice([1, 1, 1, 2, 3, None]), rng.choice([7, 7, None, rng.randrange(50)]))
        for _ in range(600)
    ]


def group_by_key(pairs: list[tuple]) -> dict:
    groups = defaultdict(list)
    for group, value in sorted(pairs, key=lambda pair: (pair[1] is None, pair[1])):
        groups[group].append(value)
    return groups


@pytest.mark.parametrize("kind", ["int", "string"])
def test_latest_per_key_returns_entire_row_including_nulls(kind):
    versions_df = create_df(
        "key int, version int, value int",
        [(1, 1, 5), (1, 2, None), (1, 2, None), (None, 1, None)],
    )
    latest_df = latest_per_key(
        versions_df.withColumn("value", F.col("value").cast(kind)), ["key"], ["version"]
    )
    assert_same_rows(latest_df, [(1, 2, None), (None, 1, None)])


def test_aggregate_latest_includes_older_rows_in_aggregates():
    versions_df = create_df("key int, version int, seen int", [(1, 1, 3), (1, 2, 9)])
    assert rows(
        aggregate_latest(versions_df, ["key"], ["version"], seen=F.min("seen"))
    ) == [(1, 2, 3)]


def test_deduplicate_by_id_keeps_identical_payloads_with_different_ids():
    df = create_df("receipt int, text string", [(1, "a")] * 50 + [(2, "a")])
    assert rows(deduplicate_by_id(df, "receipt")) == [(1, "a"), (2, "a")]


def test_top_rows_are_numbered_per_group():
    scores_df = create_df("team int, score int", [(1, 5), (1, 9), (1, 7), (2, 1)])
    assert rows(top_per_group(scores_df, ["team"], [F.desc("score")], 2, "pos")) == [
        (1, 7, 2),
        (1, 9, 1),
        (2, 1, 1),
    ]


def test_lookups_are_null_safe_and_preserve_duplicates():
    left_df = create_df("key int", [(1,), (2,), (2,), (None,)])
    right_df = create_df("key int, note int", [(1, 10), (None, 20)])
    assert values(without(left_df, right_df, ["key"]), "key") == [2, 2]
    assert_same_rows(
        lookup_join(left_df, right_df, ["key"], "left"),
        [(1, 10), (2, None), (2, None), (None, 20)],
    )


def test_row_numbers_match_sort_order_within_each_group():
    pairs = skewed_rows()
    expected = [
        (group, item, pos)
        for group, items in group_by_key(pairs).items()
        for pos, item in enumerate(items, 1)
    ]
    assert_same_rows(
        with_row_number(
            create_df("team int, item int", pairs), ["team"], ["item"], "pos"
        ),
        expected,
    )


def test_row_numbers_are_global_without_group_keys(spark):
    numbered_df = with_row_number(
        spark.range(0, 2000, 2).repartition(5), [], ["id"], "pos"
    )
    assert_same_rows(numbered_df, [(2 * index, index + 1) for index in range(1000)])


def test_running_total_accumulates_across_partitions():
    amounts_df = create_df(
        "team int, step int", [(step % 10 // 9, step) for step in range(300)]
    )
    totals, expected = Counter(), []
    for step in range(300):
        totals[step % 10 // 9] += step
        expected.append((step % 10 // 9, step, totals[step % 10 // 9]))
    assert_same_rows(
        running_total(amounts_df, ["team"], ["step"], "step", "total"), expected
    )


def test_running_min_propagates_across_all_null_partitions():
    steps_df = create_df(
        "step int, value int",
        [(step, {10: 5, 20: 9, 290: 1}.get(step)) for step in range(300)],
    )
    result_df = running_min(steps_df, [], ["step"], "value", "least").orderBy("step")
    assert [row.least for row in result_df.collect()] == [None] * 10 + [5] * 280 + [
        1
    ] * 10


def test_median_is_exact():
    pairs = [*skewed_rows(), (4, 1), (4, 2), (5, 3), (6, None)]
    groups = group_by_key([pair for pair in pairs if pair[1] is not None])
    expected = [
        (group, float(statistics.median(items))) for group, items in groups.items()
    ]
    assert_same_rows(
        exact_median(
            create_df("team int, item int", pairs), ["team"], "item", "median"
        ),
        expected,
    )


def test_batch_numbers_are_one_based():
    expected = {0: 0, 1: 1, 100: 1, 101: 2, 10**17 + 1: 10**15 + 1}
    assert (
        evaluate_expression(
            lambda position: batch_number(position, 100), expected, "bigint"
        )
        == expected
    )


@pytest.mark.parametrize("copies", [3, 10_050])
def test_layout_deduplicates_and_splits_large_daily_partitions(copies):
    large_day = [stats_row(appid) for appid in range(250)]
    null_id_rows = [stats_row(1, on=1, record_id=None)] * 2
    stats_df = create_df("app_stats", large_day + large_day[:1] * copies + null_id_rows)
    daily_layout = layout.DailyLayout(stats_df, rows_per_file=100)
    files = (
        daily_layout.arrange(stats_df)
        .groupBy("snapshot_date", F.spark_partition_id())
        .count()
        .collect()
    )
    assert daily_layout.records_per_day == {day(0): 250, day(1): 2}
    assert Counter(file.snapshot_date for file in files) == {day(0): 3, day(1): 1}
    assert sum(file["count"] for file in files) == 252


@pytest.mark.parametrize("copies, is_flooded", [(3, False), (10_050, True)])
def test_approximate_layout_detects_duplicate_skew_and_deduplicates(
    spark, copies, is_flooded
):
    ids_df = spark.range(-copies, 50_000).select(
        F.greatest("id", F.lit(0)).alias("record_id")
    )
    stats_df = ids_df.withColumn("snapshot_date", F.lit(day(0)))
    daily_layout = layout.DailyLayout(stats_df, exact=False)
    assert (
        daily_layout.records_per_day == {day(0): 50_000 + copies}
        and daily_layout.is_flooded == is_flooded
    )
    assert daily_layout.arrange(stats_df).count() == 50_000


def test_outer_unnest_keeps_rows_without_elements():
    df = create_df("app int, tags string", [(1, "[{'id': 5}]"), (2, "[]"), (3, "nan")])
    assert rows(unnest_list(df, "tags", struct_of(id=INT), ["app"])) == [(1, 5)]
    assert rows(unnest_list(df, "tags", struct_of(id=INT), ["app"], outer=True)) == [
        (1, 5),
        (2, None),
        (3, None),
    ]


def test_run_concurrently_raises_after_remaining_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [0, 1, 2], lambda divisor: results.append(2 // divisor), at_once=1
        )
    assert results == [2, 1]
