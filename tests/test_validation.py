"""Tests that validation shuffles rows once and handles skewed keys, duplicates and null IDs consistently."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import layout
from shelfline.operators.frames import union_by_name
from shelfline.plans.validation import validate_stats, with_failure_reasons
from tests.compare import assert_same_rows, values
from tests.costs import measuring
from tests.landed import MONDAY, create_df, stats_row

NUM_ROWS = 30_000


def generate_daily_stats(
    spark: SparkSession, appid_expr: str, record_id_expr: str = "id"
) -> DataFrame:
    """Generate valid stats rows, deriving ``appid`` and ``record_id`` from SQL expressions over the row index ``id``."""
    ids_df = spark.range(0, NUM_ROWS, 1, 2).selectExpr(
        f"{appid_expr} AS appid", f"{record_id_expr} AS record_id"
    )
    defaults = {
        "snapshot_date": MONDAY,
        "name": "App",
        "owners": "0 .. 9",
        "positive": 1,
        "negative": 1,
        "ccu": 1,
    }
    return union_by_name(
        [
            create_df("app_stats", []),
            ids_df.withColumns(
                {name: F.lit(value) for name, value in defaults.items()}
            ),
        ]
    )


@pytest.fixture(autouse=True)
def several_files_a_day(monkeypatch, as_if_large):
    monkeypatch.setattr(layout, "_FEWEST_ROWS_PER_FILE", 1)


@pytest.mark.parametrize(
    "appid, superseded, shuffles",
    [
        ("id div 2", NUM_ROWS // 2, 1.1),
        ("if(id % 5 = 0, 0, id)", NUM_ROWS // 5 - 1, 1.3),
    ],
)
def test_only_rows_with_skewed_appid_are_shuffled_twice(
    spark, lake, appid, superseded, shuffles
):
    with measuring(spark) as metrics:
        validated = validate_stats(generate_daily_stats(spark, appid), lake)
    assert (validated.clean_count, validated.quarantine_count) == (
        NUM_ROWS - superseded,
        superseded,
    )
    assert metrics.shuffled_rows < shuffles * NUM_ROWS


@pytest.mark.parametrize("crowded", ["0", "null"])
def test_skewed_or_null_appid_is_distributed_across_partitions(spark, crowded):
    checked_df = with_failure_reasons(
        generate_daily_stats(spark, f"if(id % 2 = 0, {crowded}, id)")
    )
    partition_sizes = values(
        checked_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < 0.4 * NUM_ROWS


@pytest.mark.parametrize(
    "record_id, is_flooded", [("id", False), ("least(id, 100)", True)]
)
def test_distinguishes_heavy_duplication_from_appid_skew(spark, record_id, is_flooded):
    stats_df = generate_daily_stats(spark, "least(id, 100)", record_id)
    assert (
        layout.DailyLayout(stats_df, exact=False, key="appid").is_flooded == is_flooded
    )
    expected_count = 101 if is_flooded else NUM_ROWS
    assert with_failure_reasons(stats_df).agg(
        F.count("*"), F.count("reasons")
    ).first() == (expected_count, expected_count - 101)


@pytest.mark.parametrize(
    "harmless_copies",
    [10_000, 6, -10],
    ids=["none crowded", "some crowded", "all crowded"],
)
def test_null_and_duplicate_ids_are_validated_consistently_regardless_of_skew(
    lake, monkeypatch, harmless_copies
):
    monkeypatch.setattr(layout, "_HARMLESS_COPIES", harmless_copies)
    invalid = [
        (2, 1, "superseded"),
        (3, 1, "superseded"),
        (1, None, "appid"),
        (6, None, "appid"),
    ]
    invalid_null_id = [(None, 1, "superseded"), (None, None, "appid")]
    valid = [(4, 1), (5, 2)]
    valid_null_id = [(None, 2), (None, 3)]
    records = [
        stats_row(row[1], record_id=row[0])
        for row in invalid + invalid_null_id + valid + valid_null_id
    ]
    validated = validate_stats(create_df("app_stats", records * 2), lake)
    assert_same_rows(
        validated.quarantine.select("record_id", "appid", "reasons"),
        invalid + invalid_null_id * 2,
    )
    assert_same_rows(
        validated.clean.select("record_id", "appid"), valid + valid_null_id * 2
    )


def test_empty_history_produces_empty_tables(lake):
    validated = validate_stats(create_df("app_stats", []), lake)
    assert (
        validated.clean_count,
        validated.quarantine_count,
        validated.quarantine.count(),
    ) == (0, 0, 0)
