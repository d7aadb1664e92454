"""Tests for the table maintenance jobs: compaction, validation, migration, upserts and marts."""

import pytest

from shelfline.operators.layout import DailyLayout
from shelfline.plans.compaction import compact_history
from shelfline.plans.current_tables import (
    CURRENT_STATS_SCHEMA,
    upsert_details,
    upsert_stats,
)
from shelfline.plans.marts import write_tag_dimensions
from shelfline.plans.migration import migrate_to_json
from shelfline.plans.price_history import update_price_history
from shelfline.plans.validation import validate_stats
from shelfline.schemas import APP_STATS_SCHEMA
from shelfline.sources import files
from shelfline.sources.lake import Lake
from shelfline.sources.warehouse import RowCountMismatchError
from tests.compare import assert_same_rows, rows, values
from tests.landed import (
    day,
    details_row,
    create_df,
    make_timestamp,
    stats_row,
    failed_details_row,
)
from tests.stops import stopping_at


def create_fragmented_history(lake: Lake):
    records = [
        stats_row(1),
        stats_row(1),
        stats_row(None),
        stats_row(2, on=1, ccu=None),
    ]
    history = lake.stats_history()
    for _ in range(3):
        history.append(create_df("app_stats", records).coalesce(1))
    return history, create_df("app_stats", records)


def test_compaction_removes_only_duplicates_and_is_idempotent(lake):
    history, expected_df = create_fragmented_history(lake)
    assert rows(compact_history(history)) == [
        (day(0), 9, 3, 1, 15, 3, 1),
        (day(1), 3, 1, 1, None, 3, 1),
    ]
    assert rows(compact_history(history, [day(1)])) == [(day(1), 1, 1, 1, None, 1, 1)]
    assert rows(lake.stats_history().read(), *APP_STATS_SCHEMA.names) == rows(
        expected_df
    )


def test_compaction_preserves_original_files_on_row_count_mismatch(lake, monkeypatch):
    history, _ = create_fragmented_history(lake)
    monkeypatch.setattr(
        DailyLayout,
        "arrange",
        lambda self, df: df.distinct().filter("appid is not null"),
    )
    with pytest.raises(RowCountMismatchError, match="2025-01-13"):
        compact_history(history)
    assert lake.stats_history().read().count() == 12


def test_validation_reports_all_failed_checks_without_losing_records(lake):
    expected_failures = [
        (stats_row(1), "superseded"),
        (stats_row(1, ccu=-1), "counts"),
        (
            stats_row(None, name=" ", positive=None, owners="9 .. 1", price="1000"),
            "appid,name,counts,owners,price",
        ),
        (stats_row(None), "appid"),
        (stats_row(2, discount=None), "price"),
    ]
    valid_rows = [
        stats_row(3, price=None, initialprice=None, discount=None),
        stats_row(1, on=1, discount="100.0"),
    ]
    validated = validate_stats(
        create_df(
            "app_stats", [*valid_rows, *(row for row, _ in expected_failures)] * 2
        ),
        lake,
    )
    assert dict(rows(validated.quarantine, "record_id", "reasons")) == {
        row["record_id"]: reasons for row, reasons in expected_failures
    }
    assert validated.quarantine.columns == [*APP_STATS_SCHEMA.names, "reasons"]
    assert rows(validated.clean) == rows(create_df("app_stats", valid_rows))
    assert (validated.clean_count, validated.quarantine_count) == (2, 5)


def test_migration_quarantines_unconvertible_text(lake):
    # The truncated list is synthetic test data.
    record = details_row(
        1,
        platforms="{'mac': True}",
        dlc="[1, 2",
        genres="null",
        movies="None",
        name="{'a': 1}",
    )
    migrated_df, unconverted_df = migrate_to_json(
        create_df("app_details", [record, record]), lake
    )
    assert rows(migrated_df, "platforms", "dlc", "movies", "name") == [
        ('{"mac":true}', None, None, "{'a': 1}")
    ]
    assert rows(unconverted_df, "column_name", "text") == [
        ("dlc", "[1, 2"),
        ("genres", "null"),
    ]


def test_upsert_stats_handles_late_rows_interruptions_and_replays(lake):
    def read_table_state():
        table = lake.versioned("current_stats", CURRENT_STATS_SCHEMA)
        return table.version, rows(
            table.read(), "appid", "name", "snapshot_date", "first_seen"
        )

    stats = [stats_row(1), stats_row(2), stats_row(1, on=7, name=None)]
    upsert_stats(create_df("app_stats", stats), lake)
    initial_state = read_table_state()
    assert initial_state == (
        2,
        [(1, None, day(7), day(0)), (2, "App 2", day(0), day(0))],
    )

    with_late_row_df = create_df(
        "app_stats", [*stats, stats_row(1, on=-3, written_at=make_timestamp(on=8))]
    )
    with stopping_at(files, "publish"):
        upsert_stats(with_late_row_df, lake)
    assert read_table_state() == initial_state

    for _ in range(2):
        upsert_stats(with_late_row_df, lake)
        assert read_table_state() == (
            3,
            [(1, None, day(7), day(-3)), (2, "App 2", day(0), day(0))],
        )


def test_stub_never_overwrites_full_record_regardless_of_snapshot_order(lake):
    upsert_details(
        create_df("app_details", [failed_details_row(1, 1), failed_details_row(2, 1)]),
        lake,
    )
    current_df = upsert_details(
        create_df(
            "app_details", [details_row("1.0"), failed_details_row(2), details_row("x")]
        ),
        lake,
    )
    assert rows(current_df, "appid", "is_stub", "snapshot_date", "last_checked") == [
        (1, False, day(0), day(7)),
        (2, True, day(7), day(7)),
    ]


def test_incremental_price_history_matches_full_build(lake, spark):
    prices = {0: "999", 1: "999.0", 2: "499", 3: "free", 5: "499", 6: "999"}
    stats_df = create_df(
        "app_stats",
        [
            stats_row(2),
            *(
                stats_row(1, day_offset, price=price)
                for day_offset, price in prices.items()
            ),
        ],
    )
    for day_offset in prices:
        merged_df = update_price_history(stats_df, lake, until=day(day_offset))
    assert rows(merged_df) == rows(update_price_history(stats_df, Lake.scratch(spark)))
    assert rows(merged_df.drop("initialprice", "discount")) == [
        (1, 1, day(0), day(2), 999, 2),
        (1, 2, day(2), day(6), 499, 2),
        (1, 3, day(6), None, 999, 1),
        (2, 1, day(0), None, 999, 1),
    ]


@pytest.mark.parametrize("arrivals", [[[0, 2], [1], [3]], [[3, 2], [1, 0]]])
def test_price_history_handles_late_rows_in_any_arrival_order(lake, arrivals):
    price_rows = [
        stats_row(1, day_offset, price=price)
        for day_offset, price in [(0, "100"), (1, "70"), (2, "100"), (1, "50")]
    ]
    ingested_rows = [stats_row(2, day_offset) for day_offset in range(3)]
    for batch in arrivals:
        ingested_rows += [price_rows[index] for index in batch]
        merged_df = update_price_history(create_df("app_stats", ingested_rows), lake)
    assert rows(merged_df.drop("initialprice", "discount")) == [
        (1, 1, day(0), day(1), 100, 1),
        (1, 2, day(1), day(2), 50, 1),
        (1, 3, day(2), None, 100, 1),
        (2, 1, day(0), None, 999, 3),
    ]


def test_price_history_skips_rebuild_when_source_days_are_missing(lake, caplog):
    expired_row = stats_row(1, price="100")
    retained_row = stats_row(1, on=1, price="50")
    rows_before = rows(
        update_price_history(create_df("app_stats", [expired_row, retained_row]), lake)
    )
    assert (
        rows(
            update_price_history(
                create_df("app_stats", [retained_row, stats_row(1, on=1)]), lake
            )
        )
        == rows_before
    )
    assert "late rows are left out" in caplog.text


def test_upsert_with_one_new_row_rewrites_one_bucket(lake):
    stats = [stats_row(appid) for appid in range(30)]
    files_before = set(upsert_stats(create_df("app_stats", stats), lake).inputFiles())
    updated_df = upsert_stats(
        create_df("app_stats", [*stats, stats_row(1, name="late")]), lake
    )
    assert (
        len(files_before - set(updated_df.inputFiles())) == 1 < len(files_before)
        and updated_df.filter("name = 'late'").count() == 1
    )


def test_tag_uses_most_frequent_description_ignoring_duplicates(lake):
    def make_genre_row(store_appid: str, description: str, week: int = 0) -> dict:
        return details_row(
            store_appid, week, genres=repr([{"id": "1", "description": description}])
        )

    records = [
        make_genre_row("1", "b"),
        make_genre_row("1.0", "b", 1),
        make_genre_row("x", "c"),
        make_genre_row("2", "c"),
        *[make_genre_row("3", "a")] * 5,
    ]
    dimensions_df = write_tag_dimensions(create_df("app_details", records), lake)
    assert_same_rows(dimensions_df, [("genre", 1, "b", 3, 3, day(0), day(7))])
    assert values(
        write_tag_dimensions(create_df("app_details", records[2:3]), lake),
        "description",
    ) == ["c"]
