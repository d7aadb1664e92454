"""Check reports against hand-computed rows. Every input row is duplicated, and each case includes a tie and a null."""

import datetime as dt

import pytest

from shelfline.analytics import (
    collection,
    market,
    networks,
    prices,
    quality,
    tags,
    trends,
)
from shelfline.plans import marts, migration
from tests.compare import assert_same_rows
from tests.landed import (
    day,
    detail_body,
    detail_response,
    details_row,
    write_landing_tables,
    make_timestamp,
    stats_row,
    failed_details_row,
)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query, **tables: list[dict]):
        return query(
            spark,
            write_landing_tables(
                tmp_path, **{name: rows * 2 for name, rows in tables.items()}
            ),
        )

    return run_report


def ids(*id_values: object) -> str:
    return repr([{"id": id_value} for id_value in id_values])


def price(final_price: int, currency: str = "EUR") -> str:
    return repr({"currency": currency, "final": final_price})


def test_payload_field_profile(report):
    responses = [
        detail_response(1, body=detail_body(1, dlc=[1], Extra=None, is_free=True)),
        detail_response(2, body=detail_body(2, dlc="1", Extra={}, name=None)),
        detail_response(3, body='{"3": {"success": false, "data": {"dlc": 1}}}'),
        detail_response(4, body=None),
    ]
    assert_same_rows(
        report(quality.payload_field_profile, detail_payloads=responses),
        [
            ("type", "string", 2, 1.0, True, False),
            ("store_appid", "number", 2, 1.0, True, False),
            ("is_free", "boolean", 1, 0.5, True, False),
            *[
                ("name", json_type, 1, 0.5, True, False)
                for json_type in ("string", "null")
            ],
            *[
                ("dlc", json_type, 1, 0.5, True, True)
                for json_type in ("array", "string")
            ],
            *[
                ("Extra", json_type, 1, 0.5, False, False)
                for json_type in ("object", "null")
            ],
        ],
    )


def test_feeds_union_profile(report):
    stats = [stats_row(1, name=""), stats_row(None, name=None)]
    profile_df = report(
        quality.feeds_union_profile,
        app_stats=stats,
        app_details=[failed_details_row(1, name="")],
    )
    assert profile_df.count() == 55
    assert_same_rows(
        profile_df.filter(
            "column_name in ('name', 'appid', 'type', 'batch_num', 'written_at')"
        ),
        [
            ("name", "string", "both", 6, 4, 4),
            ("appid", "bigint", "stats", 6, 2, 0),
            ("type", "string", "details", 6, 2, 2),
            ("batch_num", "int", "details", 6, 2, 0),
            ("written_at", "timestamp_ntz", "both", 6, 6, 0),
        ],
    )


def test_snapshot_calendar_audit(report):
    stats = [
        stats_row(None, on=-1, written_at=make_timestamp(-1)),
        stats_row(1, on=-1, written_at=make_timestamp(0)),
    ]
    sunday = (day(-1), day(-7), "stats_all_2025_01_12", "details_raw_2025_01_06")
    monday = (day(0), day(0), "stats_all_2025_01_13", "details_raw_2025_01_13")
    assert_same_rows(
        report(
            collection.snapshot_calendar_audit,
            app_stats=stats,
            app_details=[details_row(1, collector_id=2)],
        ),
        [
            (1, *sunday, 2, 1, 0),
            (1, *monday, 0, 0, 0),
            (2, *sunday, 0, 0, 0),
            (2, *monday, 0, 0, 1),
        ],
    )


def test_catalog_backlog_batches(report):
    stats = [
        *(stats_row(appid) for appid in (None, *range(1, 103))),
        stats_row(2, name=None),
    ]
    details = [details_row("1.0"), failed_details_row(2), details_row(3, -1)]
    assert_same_rows(
        report(
            collection.catalog_backlog_batches, app_stats=stats, app_details=details
        ).filter("appid % 100 < 4"),
        [
            (2, None, 1, 1, 2),
            (3, "App 3", 2, 1, 2),
            (100, "App 100", 99, 1, 2),
            (101, "App 101", 100, 1, 2),
            (102, "App 102", 101, 2, 2),
        ],
    )


def test_nested_text_audit(report):
    # The malformed strings are synthetic test data.
    raw_genres = [
        None,
        "None",
        "[]",
        "{'a': 'None'}",
        "{'a': None}",
        r"['\xa0']",
        "{'a': (1, 2)}",
        "null",
        "[1], 'value': [2]",
    ]
    assert_same_rows(
        report(
            quality.nested_text_audit,
            app_details=[details_row(1, genres=text) for text in raw_genres],
        ),
        [
            (day(0), "genres", 2, 2, 3, 2),
            *[
                (day(0), column, 9, 0, 0, 0)
                for column in ("price_overview", "metacritic", "categories")
            ],
        ],
    )


def test_details_typed_table(report):
    valid_fields = {
        "required_age": "18.0",
        "is_free": "False",
        "recommendations": "{'total': 12}",
    }
    details = [
        details_row(
            "7.0",
            platforms="{'windows': True, 'mac': 1}",
            release_date="{'date': '4 Mar, 2021'}",
            **valid_fields,
        ),
        failed_details_row(
            "7x",
            name="None",
            required_age="18+",
            release_date="{'coming_soon': True, 'date': 'Feb 30, 2021'}",
        ),
    ]
    assert_same_rows(
        report(migration.details_typed_table, app_details=details).drop(
            "record_id", "snapshot_date"
        ),
        [
            (
                7,
                "game",
                "App 7.0",
                18,
                False,
                True,
                None,
                None,
                12,
                None,
                dt.date(2021, 3, 4),
            ),
            (*[None] * 9, True, None),
        ],
    )


def test_feed_coverage_reconciliation(report):
    stats = [
        stats_row(1, name="old"),
        *map(stats_row, (1, 2, 3, None)),
        stats_row(4, on=-1),
        stats_row(5, name=None),
    ]
    details = [
        details_row(1),
        details_row("1.0", name="app 1"),
        failed_details_row(1, 1),
        failed_details_row(2),
        details_row(4),
        details_row(5),
    ]
    assert_same_rows(
        report(
            quality.feed_coverage_reconciliation, app_stats=stats, app_details=details
        ),
        [
            (1, "both", "App 1", "app 1", day(0), False),
            (2, "stub_only", "App 2", None, None, None),
            (3, "stats_only", "App 3", None, None, None),
            (4, "details_only", None, "App 4", day(0), None),
            (5, "both", None, "App 5", day(0), None),
        ],
    )


def test_dlc_bundle_cost(report):
    games = [
        details_row(1, dlc="[1, 2, 2, 3, 4, 9]", price_overview=price(100)),
        details_row(5, dlc="[2, 4]"),
    ]
    addon_prices = [(2, price(99)), (2, price(10)), (3, price(7, "USD")), (4, None)]
    addons = [
        details_row(appid, type="dlc", price_overview=raw_price, dlc="[5]")
        for appid, raw_price in addon_prices
    ]
    assert_same_rows(
        report(
            prices.dlc_bundle_cost,
            app_details=[*games, *addons, details_row(6, dlc="[6]")],
        ),
        [(1, "EUR", 100, 4, 3, 1, 10, 110), (5, None, None, 2, 2, 0, 0, None)],
    )


def test_app_overview_mart(report):
    stats = [
        stats_row(1),
        stats_row(1, publisher="P", positive=3),
        stats_row(2, owners="9 .. 1", price="x", negative=None),
    ]
    detail_fields = {
        "price_overview": price(5),
        "metacritic": "{'score': 80}",
        "genres": ids("10", "2", "2", "x"),
        "categories": "[]",
    }
    assert_same_rows(
        report(
            marts.app_overview_mart,
            app_stats=stats,
            app_details=[
                details_row(1, **detail_fields),
                failed_details_row(1, 1),
                details_row(3),
            ],
        ),
        [
            (
                1,
                "App 1",
                "P",
                day(0),
                5,
                0,
                20_000,
                999,
                0.75,
                "game",
                "EUR",
                5,
                80,
                "2,10",
                None,
            ),
            (2, "App 2", None, day(0), 5, *[None] * 10),
        ],
    )


def test_genre_market_summary(report):
    apps = [
        (1, "100", 1, 90),
        (2, "100", 2, 80),
        (3, "301", 3, 70),
        (4, "500.0", None, 10),
        (5, "0", 0, None),
    ]
    stats = [
        stats_row(
            appid,
            price=raw_price,
            positive=positive,
            negative=4 - (positive or 0),
            owners="10 .. 20" if appid < 5 else None,
        )
        for appid, raw_price, positive, _ in apps
    ]
    details = [
        details_row(
            appid,
            genres=ids("1", "1" if appid < 5 else "2"),
            metacritic=repr({"score": score}),
        )
        for appid, *_, score in apps
    ]
    assert_same_rows(
        report(
            market.genre_market_summary,
            app_stats=stats,
            app_details=[*details, details_row(6, genres=ids("3"))],
        ),
        [(1, 5, 40, 200.5, 3, -1.0), (2, 1, None, None, 0, None)],
    )


def test_daily_top_charts(report):
    metrics = [
        (1, 99, 9),
        (1, 5, None),
        (2, 5, 0),
        (3, 5, 0),
        (4, 6, None),
        (5, 0, 9),
        (6, None, 9),
        (None, 50, 9),
    ]
    stats = [
        stats_row(appid, average_2weeks=minutes, ccu=ccu)
        for appid, minutes, ccu in metrics
    ]
    charts_df = report(
        market.daily_top_charts,
        app_stats=[*stats, stats_row(7, on=1, owners="1,000 .. 2,000", name=None)],
    )
    top_apps = [
        (1, 4, "App 4", 6),
        (2, 2, "App 2", 5),
        (3, 3, "App 3", 5),
        (4, 1, "App 1", 5),
    ]
    assert_same_rows(
        charts_df,
        [
            *((day(0), "two_weeks", *app) for app in top_apps),
            (day(1), "owned", 1, 7, None, 1000),
        ],
    )


def test_best_reviewed_per_genre(report):
    reviews = {
        1: (40, 10),
        2: (40, 10),
        3: (80, 20),
        4: (49, 0),
        5: (90, None),
        6: (99, 0),
    }
    stats = [
        stats_row(appid, positive=positive, negative=negative)
        for appid, (positive, negative) in reviews.items()
    ]
    details = [
        details_row(appid, type="game" if appid < 6 else "dlc", genres=ids("7", "7"))
        for appid in reviews
    ]
    assert_same_rows(
        report(market.best_reviewed_per_genre, app_stats=stats, app_details=details),
        [
            (7, 1, 3, "App 3", 100, 0.8),
            (7, 2, 1, "App 1", 50, 0.8),
            (7, 3, 2, "App 2", 50, 0.8),
        ],
    )


def test_catalog_cube(report):
    detail_fields = {
        "release_date": "{'date': 'Q1 20245'}",
        "platforms": "{'mac': True}",
        "recommendations": "{'total': 4}",
    }
    details = [
        details_row(1, is_free="False"),
        details_row(1, is_free="True", **detail_fields),
        details_row(2, is_free=None),
    ]
    cells = [
        *[
            (*cell, 1, 1, 0, 4)
            for cell in [("free", "2024"), ("free", None), (None, "2024")]
        ],
        *[
            (*cell, 1, 0, 0, 0)
            for cell in [("unknown", "unknown"), ("unknown", None), (None, "unknown")]
        ],
        (None, None, 2, 1, 0, 4),
    ]
    expected = [(app_type, *cell) for app_type in ("game", None) for cell in cells]
    assert_same_rows(
        report(market.catalog_cube, app_details=[*details, failed_details_row(3)]),
        expected,
    )


def test_price_asof_comparison(report):
    stats = [
        *(stats_row(1, day_offset, price="100") for day_offset in (-1, 0, 3)),
        stats_row(2, 3, price="300"),
        stats_row(2, price=None),
    ]
    details = [
        details_row(1, price_overview=raw_price, written_at=make_timestamp(86_399))
        for raw_price in (price(1), price(100), None)
    ]
    details += [
        details_row(2, price_overview=price(100), written_at=make_timestamp(on=2))
    ]
    assert_same_rows(
        report(prices.price_asof_comparison, app_stats=stats, app_details=details),
        [(day(0), "EUR", 1, 1, 1.0, 0), (day(3), "EUR", 2, 1, 0.5, 3)],
    )


def test_genre_category_affinity(report):
    app_tags = [
        (1, ids("9"), ids(9)),
        (1, ids("1", "1"), ids(5, 6)),
        (2, ids("1", "2"), ids(5)),
        (3, ids("1"), None),
    ]
    details = [
        details_row(appid, genres=genres, categories=categories)
        for appid, genres, categories in app_tags
    ]
    assert_same_rows(
        report(tags.genre_category_affinity, app_details=details),
        [
            (1, 5, 2, 2, 2, 1.0, 1.0),
            (1, 6, 1, 2, 1, 0.5, 1.0),
            (2, 5, 1, 1, 2, 1.0, 1.0),
        ],
    )


def test_stats_gap_fill(report):
    stats = [
        stats_row(1, ccu=99),
        stats_row(1, ccu=None, owners="bad"),
        stats_row(1, 2, positive=None, negative=-1, owners=None),
    ]
    assert_same_rows(
        report(trends.stats_gap_fill, app_stats=[*stats, stats_row(None)]),
        [
            (1, day(0), 0, 10, 1, None, "bad"),
            (1, day(1), 1, 10, 1, None, "bad"),
            (1, day(2), 0, 10, -1, 5, "bad"),
        ],
    )


def test_review_weekly_growth(report):
    review_totals = [
        (-1, 10, 5),
        (0, 99, 99),
        (0, 12, 3),
        (1, None, 3),
        (2, 11, 3),
        (3, 50, -1),
        (14, 20, 4),
    ]
    stats = [
        stats_row(1, day_offset, positive=positive, negative=negative)
        for day_offset, positive, negative in review_totals
    ]
    assert_same_rows(
        report(trends.review_weekly_growth, app_stats=stats),
        [
            (1, day(-7), 1, 0, 0, 0, 15),
            (1, day(0), 2, 1, -2, 1, 14),
            (1, day(14), 1, 9, 1, 0, 24),
        ],
    )


def test_discount_campaign_uplift(report):
    daily_metrics = [
        (-8, "0", 99),
        (-7, "0", 10),
        (0, "0", 1),
        (0, "50", 20),
        (1, "0", None),
        (2, "101", 9),
        (4, "75.0", 40),
    ]
    stats = [
        stats_row(1, day_offset, discount=discount, ccu=ccu)
        for day_offset, discount, ccu in [*daily_metrics, (5, "0", 0), (6, "10", 3)]
    ]
    assert_same_rows(
        report(
            prices.discount_campaign_uplift,
            app_stats=[*stats, stats_row(2, discount="5")],
        ),
        [
            (1, day(0), day(4), 2, 75, 30.0, 10.0, 3.0),
            (1, day(6), day(6), 1, 10, 3.0, 0.0, None),
            (2, day(0), day(0), 1, 5, 5.0, None, None),
        ],
    )


def test_owners_band_transitions(report):
    low_band, high_band = "0 .. 10", "10 .. 20"
    initial_stats = [stats_row(appid, -1, owners=low_band) for appid in range(1, 6)]
    band_updates = [
        (1, 0, high_band),
        (1, 0, low_band),
        (2, 0, high_band),
        (2, 6, None),
        (3, 0, low_band),
        (3, 1, high_band),
        (4, 3, high_band),
        (5, 7, high_band),
    ]
    stats = [
        *initial_stats,
        *(
            stats_row(appid, day_offset, owners=band)
            for appid, day_offset, band in band_updates
        ),
    ]
    assert_same_rows(
        report(trends.owners_band_transitions, app_stats=stats),
        [(day(0), 0, 0, 1, 0.25), (day(0), 0, 10, 3, 0.75)],
    )


def test_dlc_family_closure(report):
    games = [
        details_row(1, dlc="[8]"),
        details_row(1, dlc="[2, 3, 3, None]"),
        details_row(5, dlc="[3]"),
        details_row(6),
    ]
    addons = [
        details_row(2, type="dlc", dlc="[1, 4]"),
        details_row(3, type="music", dlc="[4]"),
        failed_details_row(4, dlc="[7]"),
    ]
    assert_same_rows(
        report(networks.dlc_family_closure, app_details=games + addons),
        [
            (1, 2, 1, True),
            (1, 3, 1, True),
            (1, 4, 2, False),
            (5, 3, 1, True),
            (5, 4, 2, False),
        ],
    )


def test_studio_groups(report):
    app_studios = [
        (1, "['X']", "['Z']"),
        (1, "['B', ' c ']", "['b']"),
        (2, "['C']", "['B']"),
        (3, "['c', 'A', None]", None),
    ]
    details = [
        details_row(appid, developers=developers, publishers=publishers)
        for appid, developers, publishers in [*app_studios, (4, "['Z', '']", "[")]
    ]
    assert_same_rows(
        report(networks.studio_groups, app_details=details),
        [*((studio, "a", 3, 3) for studio in "abc"), ("z", "z", 1, 1)],
    )
