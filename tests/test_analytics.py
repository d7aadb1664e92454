"""Tests for report boundary conditions and for the accuracy of estimates against exact results."""

import bisect
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfline.analytics import (
    changes,
    collection,
    market,
    networks,
    prices,
    quality,
    sketches,
    tags,
    trends,
)
from shelfline.analytics.studio_names import resolve_studios
from tests.compare import assert_same_rows, rows, values
from tests.landed import (
    day,
    detail_body,
    detail_response,
    details_row,
    create_df,
    list_entry,
    make_timestamp,
    page_body,
    page_response,
    stats_row,
    failed_details_row,
)


def tag_list(*ids: int) -> str:
    return repr([{"id": tag_id} for tag_id in ids])


def test_finds_crawl_stop_page_and_pages_to_refetch():
    pages = {
        0: page_body(1, 2),
        3: page_body(3),
        9: page_body(4),
        **dict.fromkeys([1, 4, 5, 6, 7, 10], "{}"),
    }
    failed_crawl = page_response(2, None, collector_id=2)
    responses = create_df(
        "stats_pages", [failed_crawl, *(page_response(*page) for page in pages.items())]
    )
    assert rows(collection.find_crawl_stop_pages(responses).drop("snapshot_date")) == [
        (1, 7, 2, 5, 1, 3, 1, 1),
        (2, None, 0, 1, 2, 0, 0, 0),
    ]
    unrequested = [(1, 2, "never_asked"), (1, 8, "never_asked"), (2, 0, "never_asked")]
    failed = [(1, page, "failed") for page in (1, 4, 5, 6, 7)]
    assert_same_rows(
        collection.find_pages_to_refetch(responses).drop("snapshot_date"),
        unrequested + failed,
    )


def test_first_missing_batch_is_bounded_by_list_size():
    batches = {1: [1, 3], 2: [2, 3], 3: [1, 2, 3, 9], 4: []}
    lists = [list_entry(1, collector_id=collector) for collector in batches] * 201
    details = [
        details_row(1, collector_id=collector, batch_num=n)
        for collector in batches
        for n in batches[collector]
    ]
    progress = collection.compute_list_progress(
        create_df("app_lists", lists), create_df("app_details", details)
    )
    assert rows(progress, "collector_id", "first_missing_batch") == [
        (1, 2),
        (2, 1),
        (3, None),
        (4, 1),
    ]


def test_failure_streak_starts_after_last_successful_record():
    healthy = [failed_details_row(3, 0), failed_details_row(3, 1), details_row(3, 1)]
    failing = [
        failed_details_row(1, 0),
        details_row(1, 1),
        failed_details_row(1, 2),
        failed_details_row("1.0", 2),
        failed_details_row(1, 4),
        failed_details_row(2),
    ]
    streaks = collection.find_failing_apps(create_df("app_details", healthy + failing))
    assert rows(streaks) == [(1, day(7), day(14), 2), (2, None, day(0), 1)]


def test_rolling_request_counts_match_brute_force():
    rng = random.Random(5)
    request_times = [rng.randrange(-1200, 1200) / 2 for _ in range(850)]
    counts_by_date = defaultdict(list)
    for end in request_times:
        counts_by_date[make_timestamp(end).date()].append(
            sum(end - 300 < ts <= end for ts in request_times)
        )
    expected = [
        (1, date, len(counts), max(counts), sum(n > 200 for n in counts), 0)
        for date, counts in counts_by_date.items()
    ]
    responses = [detail_response(1, ts) for ts in request_times]
    assert_same_rows(
        collection.compute_rolling_request_counts(
            create_df("detail_payloads", responses * 2)
        ),
        expected,
    )


def test_redirect_counts_ignore_duplicate_responses():
    first, second = (
        detail_response(1, seconds, body=detail_body(1, store_appid=2))
        for seconds in (5, 9)
    )
    responses = create_df(
        "detail_payloads",
        [first, first, second, detail_response(1), detail_response(3, body="")],
    )
    assert rows(quality.find_redirects(responses)) == [
        (1, 2, 2, make_timestamp(5), make_timestamp(9))
    ]


def test_app_missing_from_snapshot_is_reported_as_removed_then_added():
    stats = [
        stats_row(1),
        stats_row(None, 2),
        stats_row(1, 3),
        stats_row(1, 6, name=None),
    ]
    assert rows(changes.detect_catalog_changes(create_df("app_stats", stats))) == [
        (1, day(2), "removed", "App 1", None),
        (1, day(3), "added", None, "App 1"),
        (1, day(6), "renamed", "App 1", None),
    ]


def test_change_detection_ignores_equivalent_null_and_age_formats():
    records = [
        details_row(1, required_age="0"),
        failed_details_row(1, 1),
        details_row(1, 2, required_age="0.0", name="", dlc=""),
    ]
    assert rows(changes.detect_record_changes(create_df("app_details", records))) == [
        (1, day(14), "name", day(0), "App 1", None)
    ]


def test_publishers_with_equal_totals_share_rank():
    apps = [("A", 2), (" a", 2), ("B", 4), ("C", 0), ("D", -1), (" ", 9)]
    stats = create_df(
        "app_stats",
        [
            stats_row(appid, publisher=name, ccu=ccu)
            for appid, (name, ccu) in enumerate(apps)
        ],
    )
    assert rows(market.compute_publisher_shares(stats).drop("snapshot_date")) == [
        ("a", 2, 4, 0.5, 1, 0),
        ("b", 1, 4, 0.5, 1, 2),
        ("c", 1, 0, 0.0, 3, 3),
    ]


def test_spike_requires_seven_baseline_days():
    stats = [
        stats_row(appid, offset, ccu=20)
        for appid, days in ((1, 7), (2, 6), (3, 7))
        for offset in range(days)
    ]
    candidates = [
        stats_row(1, 14, ccu=61),
        stats_row(2, 14, ccu=900),
        stats_row(3, 14, ccu=60),
    ]
    assert rows(trends.player_spikes(create_df("app_stats", stats + candidates))) == [
        (1, day(14), 61, 7, 20.0, 3.05)
    ]


def test_discount_is_measured_against_lowest_price_in_prior_30_days():
    def make_price_history(appid: int, low_price_day: int) -> list[dict]:
        low_price_row = stats_row(appid, low_price_day, price="500", initialprice="500")
        return [
            low_price_row,
            stats_row(appid, -1),
            *(
                stats_row(appid, offset, price="450", discount="55")
                for offset in (0, 1)
            ),
        ]

    inflated = prices.find_inflated_discounts(
        create_df("app_stats", make_price_history(1, -30) + make_price_history(2, -31))
    )
    assert_same_rows(inflated, [(1, day(0), 450, 999, 55, 500, 10.0)])


def test_recovers_only_prices_that_fail_strict_parsing():
    texts = [
        r"{'currency': 'EUR', 'final': 5, 'final_formatted': '5\xa0'}",
        "{'currency': 'USD', 'final': 5}",
        "{'c",
    ]
    recovered = prices.recover_prices(
        create_df(
            "app_details", [details_row(1, price_overview=text) for text in texts]
        )
    )
    assert rows(recovered, "currency", "final", "final_formatted") == [
        ("EUR", 5, "5\xa0")
    ]


@pytest.mark.parametrize(
    ("apps", "expected"), [(100, ["1", "1,10", "10"]), (101, ["1"])]
)
def test_frequent_category_sets_apply_exact_min_support(apps, expected):
    records = [
        details_row(n + 1, categories=tag_list(10, 1, 1) if n < 2 else tag_list(1))
        for n in range(apps)
    ]
    assert (
        values(
            tags.find_frequent_category_sets(create_df("app_details", records)),
            "category_ids",
        )
        == expected
    )


def test_similarity_excludes_non_games_and_distinguishes_genres_from_categories():
    records = [
        details_row(1, genres=tag_list(1), categories=tag_list(2)),
        details_row(2, genres=tag_list(1)),
        details_row(3, genres=tag_list(2), categories=tag_list(1)),
        details_row(4, genres=tag_list(1), type="dlc"),
        details_row(5),
        details_row(6),
    ]
    assert rows(tags.find_similar_games(create_df("app_details", records))) == [
        (1, 2, 1, 0.5),
        (2, 1, 1, 0.5),
    ]


def test_pagerank_excludes_isolated_studios():
    credits = [
        ("['Hub', 'A']", "[' hub ']"),
        ("['B']", "['HUB']"),
        ("['Lone']", "['lone', '']"),
    ]
    records = [
        details_row(n + 1, developers=devs, publishers=pubs)
        for n, (devs, pubs) in enumerate(credits)
    ]
    hub_rank = (0.05 + 0.85) / 1.85
    assert rows(
        networks.compute_studio_pagerank(create_df("app_details", records))
    ) == [
        ("a", 1, pytest.approx((1 - hub_rank) / 2)),
        ("b", 1, pytest.approx((1 - hub_rank) / 2)),
        ("hub", 2, pytest.approx(hub_rank)),
    ]


def test_merges_spelling_variants_but_not_similarly_named_studios():
    # The studio names are fictional.
    credits = {
        1: "Marlowe Cr\xe9ations",
        2: "Marlowe Cr\xe9ations, Quill, Ltd.",
        3: "MARLOWE CREATIONS",
        4: "Marrlowe Créations",
        5: "Tandem Works",
        6: "Tandem Works",
        7: "Random Works",
        8: "Rangom Works",
        9: "Forge II",
        10: "Forge III",
    }
    stats = create_df(
        "app_stats",
        [stats_row(appid, developer=text) for appid, text in credits.items()],
    )
    details = create_df(
        "app_details",
        [details_row(5, publishers="['Tandim Works', 'Quill', '', None]")],
    )
    studios = (
        resolve_studios(stats, details)
        .groupBy("studio_id", "studio_name")
        .agg(F.collect_set("spelling"))
    )
    assert {name: set(spellings) for _, name, spellings in studios.collect()} == {
        "Marlowe Cr\xe9ations": {credits[1], credits[3], credits[4]},
        "Quill": {"Quill", "Quill, Ltd."},
        "Tandem Works": {"Tandem Works", "Tandim Works"},
        **{credits[appid]: {credits[appid]} for appid in (7, 8, 9, 10)},
    }


@pytest.fixture(scope="module")
def many_stats() -> list[dict]:
    rng = random.Random(6)
    top_counts = {
        "huge": 20_000,
        "at the bound": 600,
        "below the bound": 450,
        "": 900,
        None: 900,
    }
    publishers = [
        *Counter(top_counts).elements(),
        *(f"small {rng.randrange(10**5)}" for _ in range(38_950)),
    ]
    rng.shuffle(publishers)
    return [
        stats_row(
            appid,
            rng.choice([0, 6, 7]),
            publisher=name,
            ccu=rng.choice([None, 0, rng.randrange(10**6)]),
        )
        for appid, name in enumerate(publishers)
    ]


def test_distinct_counts_from_merged_summaries_are_within_five_percent(many_stats):
    estimates = sketches.estimate_distinct_counts(
        sketches.daily_summaries(create_df("app_stats", many_stats))
    ).collect()
    periods = {
        "2025-01-13": {day(0), day(6)},
        "2025-01-20": {day(7)},
        "all": {day(0), day(6), day(7)},
    }
    assert sorted(row.period for row in estimates) == sorted(periods)
    for estimate in estimates:
        period_rows = [
            row
            for row in many_stats
            if row["snapshot_date"] in periods[estimate.period]
        ]
        publishers = {row["publisher"] for row in period_rows if row["publisher"]}
        assert (estimate.row_count, estimate.developer_count) == (len(period_rows), 0)
        assert estimate.app_count == pytest.approx(len(period_rows), rel=0.05)
        assert estimate.publisher_count == pytest.approx(len(publishers), rel=0.05)


def test_estimated_quantiles_are_within_rank_error_bound(many_stats):
    estimates = sketches.estimate_playtime_quantiles(
        create_df("app_stats", many_stats)
    ).collect()
    assert sorted(row[:2] for row in estimates) == [
        (day(offset), "ccu") for offset in (0, 6, 7)
    ]
    for estimate in estimates:
        ccus = sorted(
            row["ccu"]
            for row in many_stats
            if row["snapshot_date"] == estimate.snapshot_date and row["ccu"]
        )
        assert estimate.value_count == len(ccus)
        for quantile, value in (
            (0.5, estimate.p50),
            (0.9, estimate.p90),
            (0.99, estimate.p99),
        ):
            assert value in ccus
            assert (
                abs(bisect.bisect_right(ccus, value) - quantile * len(ccus))
                <= 0.002 * len(ccus) + 1
            )


def test_finds_frequent_publishers_when_cardinality_exceeds_sketch_capacity(many_stats):
    assert rows(
        sketches.find_frequent_publishers(create_df("app_stats", many_stats))
    ) == [
        ("at the bound", pytest.approx(600, abs=120), 60_000),
        ("huge", pytest.approx(20_000, abs=120), 60_000),
    ]


@pytest.mark.parametrize("letters", [41, 5000])
def test_merges_typo_variants_regardless_of_word_length(letters):
    word = ("abc" * letters)[:letters]
    stats = create_df(
        "app_stats",
        [
            stats_row(
                1, developer=f"{word} Works", publisher=f"{word[:30]}z{word[31:]} Works"
            )
        ],
    )
    assert rows(
        resolve_studios(stats, create_df("app_details", [])), "spelling_count"
    ) == [(2,), (2,)]
