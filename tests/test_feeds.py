"""Tests for decoding responses, logs and nested columns. All malformed input here is synthetic."""

import datetime as dt
import json

from shelfline.feeds import children, listings
from shelfline.feeds.detail_responses import (
    to_text_records,
    classify_responses,
    get_latest_answers,
)
from shelfline.feeds.resume_log import get_latest_checkpoints
from shelfline.feeds.stats_pages import CrawlRule, decode_crawls
from tests.compare import assert_same_rows, rows, values
from tests.landed import (
    detail_body,
    detail_response,
    details_row,
    create_df,
    log_row,
    page_body,
    page_response,
    failed_details_row,
)


def decoded(*responses: dict, rule: CrawlRule = CrawlRule()):
    return decode_crawls(create_df("stats_pages", responses), rule)


def test_page_uses_latest_valid_response():
    first = page_response(0, page_body(1))
    second = page_response(0, page_body(2))
    failed = [
        page_response(0, page_body(3), http_status=status) for status in (400, None)
    ]
    malformed = [
        page_response(0, body)
        for body in (page_body(4, 5)[:-9], "{}", "[]", "null", "<html>", "", None)
    ]
    assert values(decoded(second, first, second, *failed, *malformed), "appid") == [2]


def test_crawl_stops_at_fifth_empty_page_even_if_not_consecutive():
    empty = [page_response(page, "{}") for page in (1, 1, 3, 4, 20, 22)]
    non_empty = [page_response(page, page_body(page)) for page in (0, 2, 21, 23)]
    other_crawl = [
        page_response(page, page_body(page), collector_id=2)
        for page in (-1, 1000, 1001)
    ]
    assert values(decoded(*empty, *non_empty, *other_crawl), "appid") == [
        0,
        2,
        21,
        1000,
    ]
    assert values(
        decoded(*empty, *non_empty, rule=CrawlRule(first_page=2, empty_page_limit=1)),
        "appid",
    ) == [2]


def test_page_fields_are_parsed_independently():
    entries = {
        "a": {"appid": 1, "ccu": "5", "price": 999, "score_rank": 97, "extra": {}},
        "b": {"appid": 2, "ccu": 5.0, "price": "0", "score_rank": None},
        "c": {"appid": "3", "ccu": 2**53 + 1, "score_rank": ""},
        "d": {},
    }
    expected = [
        (1, None, "999", "97"),
        (2, None, "0", "None"),
        (None, 2**53 + 1, None, ""),
        (None, None, None, "nan"),
    ]
    for non_objects in (
        {},
        {"e": 7, "f": None, "g": [{"appid": 8}], "h": '{"appid": 9}'},
    ):
        page_df = decoded(page_response(0, json.dumps(non_objects | entries)))
        assert_same_rows(
            page_df.select("appid", "ccu", "price", "score_rank"), expected
        )


def test_classifies_every_response():
    stub = (1, "App 1", None, False)
    expected = {
        detail_body(1): ("detail", 1, "Store 1", "game", False),
        detail_body(1, store_appid=2): ("detail", 2, "Store 1", "game", True),
        detail_body(1, store_appid="1", name=5, type=None): (
            "detail",
            None,
            None,
            None,
            False,
        ),
        '{"note": 5, "1": {"data": {}, "success": true}}': (
            "detail",
            None,
            None,
            None,
            False,
        ),
        '{"1": {"success": false}}': ("refused", *stub),
        '{"1": {"data": [], "success": false}}': ("refused", *stub),
        '{"1": {"success": true, "data": []}}': ("unreadable", *stub),
        '{"1": {"success": true, "data": ""}}': ("unreadable", *stub),
        '{"1": {"success": "true", "data": {}}}': ("unreadable", *stub),
        '{"1": {"success": 0}}': ("unreadable", *stub),
        '{"1": null}': ("unreadable", *stub),
        f"[{detail_body(1)}]": ("unreadable", *stub),
        detail_body(2): ("unreadable", *stub),
        detail_body(1)[:-1]: ("unreadable", *stub),
        None: ("unreadable", *stub),
        "null": ("rate_limited", None, None, None, False),
    }
    responses = [
        detail_response(1, body=body, fetch_id=index)
        for index, body in enumerate(expected)
    ]
    classified_df = classify_responses(
        create_df("detail_payloads", responses * 2)
    ).drop("appid")
    assert_same_rows(
        classified_df,
        [(index, *outcome) for index, outcome in enumerate(expected.values())],
    )


def test_latest_weekly_response_ignores_rate_limited_responses():
    responses = [
        detail_response(1, 20, name="earlier receipt"),
        detail_response(1, 20, name="last", body=None),
        detail_response(1, 10, name="earlier time"),
        detail_response(1, 30, name="throttled", body="null"),
        detail_response(1, on=7, name="next week"),
    ]
    assert values(
        get_latest_answers(create_df("detail_payloads", responses)), "name"
    ) == ["last", "next week"]


def test_converts_record_fields_to_strings():
    fields = {
        "name": "true",
        "is_free": True,
        "required_age": 18.0,
        "website": None,
        "dlc": [1, {"a": False}],
    }
    responses = [
        detail_response(1, body=detail_body(1, **fields)),
        detail_response(2, body="", name="false"),
    ]
    records_df = to_text_records(create_df("detail_payloads", responses)).select(
        "store_appid", "reviews", *fields
    )
    assert rows(records_df) == [
        ("1", "nan", "true", "True", "18.0", "None", '[1,{"a":false}]'),
        ("2", "nan", "false", "nan", "nan", "nan", "nan"),
    ]


def test_child_tables_have_one_row_per_record_for_objects_and_per_element_for_lists():
    priced = details_row(
        1,
        price_overview="{'currency': 'USD', 'final': 499, 'discount_percent': 50}",
        categories="{}",
    )
    unparseable = details_row(
        2, price_overview=r"{'currency': 'EUR', 'final': 5, 'final_formatted': '5\xa0'}"
    )
    list_valued = details_row(
        3, price_overview="[{'currency': 'USD'}]", categories="[]"
    )
    details_df = create_df("app_details", [priced, priced, unparseable, list_valued])
    assert rows(
        children.price_table(details_df),
        "store_appid",
        "currency",
        "final",
        "discount_percent",
    ) == [
        *[("1", "USD", 499, 50.0)] * 2,
        ("2", None, None, None),
        ("3", None, None, None),
    ]
    assert (
        rows(children.categories_table(details_df), "store_appid", "categories_id")
        == [("1", None)] * 2
    )


def test_discount_accepts_only_unquoted_numbers():
    records = [
        details_row(1, price_overview=repr({"discount_percent": value}))
        for value in (5, 12.5, "7", "NaN")
    ]
    assert values(
        children.price_table(create_df("app_details", records)), "discount_percent"
    ) == [5.0, 12.5, None, None]


def test_genre_ids_accept_integer_strings():
    ids = ["1", 2, " 3 ", "-4", "x", "5.0", 6.5, "99999999999"]
    details_df = create_df(
        "app_details", [details_row(1, genres=repr([{"id": value} for value in ids]))]
    )
    assert values(children.genres_table(details_df), "genres_id") == [
        -4,
        1,
        2,
        3,
        None,
        None,
        None,
        None,
    ]


def test_checkpoint_uses_only_first_log_line():
    ts = dt.datetime(2025, 3, 9, 2, 30)
    unreadable = ("unreadable", None, None, None)
    expected = {
        " 25-03-09-02:30:00,a/remaining_apps(10).parquet,7\r\n": (
            "stopped",
            ts,
            "a/remaining_apps(10).parquet",
            7,
        ),
        "25-02-30-01:00:00,remaining_apps(0).parquet,09": (
            "finished",
            None,
            "remaining_apps(0).parquet",
            9,
        ),
        "25-03-09-02:30:00,a,b/remaining_apps(1).parquet,7": unreadable,
        "25-03-09-02:30:00,a,1234567890": unreadable,
        "": unreadable,
    }
    first_lines = [
        log_row(line, 3, collector_id=index) for index, line in enumerate(expected)
    ]
    older_lines = [
        row | {"line_no": 4, "line_text": "99-01-01-00:00:00,a,1"}
        for row in first_lines
    ]
    checkpoints_df = get_latest_checkpoints(
        create_df("resume_log", older_lines + first_lines)
    ).drop("snapshot_date")
    assert rows(checkpoints_df) == [
        (index, *state, 2) for index, state in enumerate(expected.values())
    ]


def test_credits_use_latest_valid_record_and_keep_apps_without_credits():
    records = [
        details_row(1, developers="['Old']"),
        details_row(
            "1.0",
            1,
            developers="['', ' A, Ltd. ', 5, 'B', 'A, Ltd.']",
            publishers="'A'",
        ),
        failed_details_row(1, 2),
    ]
    assert rows(listings.extract_app_credits(create_df("app_details", records))) == [
        (1, "developer", 2, "A, Ltd."),
        (1, "developer", 4, "B"),
        (1, "publisher", 0, None),
    ]


def test_offers_preserve_positions_with_malformed_groups():
    offer = {
        "packageid": 5,
        "option_text": "4\xa0x",
        "is_free_license": False,
        "price_in_cents_with_discount": "9",
    }
    groups = [
        None,
        {"name": "a", "subs": {"packageid": 1}},
        {"name": "b", "subs": [7, offer]},
    ]
    offers_df = listings.extract_package_offers(
        create_df("app_details", [details_row(1, package_groups=repr(groups))])
    )
    assert rows(offers_df) == [
        (1, 3, 1, "b", None, None, None, None),
        (1, 3, 2, "b", 5, "4\xa0x", False, None),
    ]


def test_languages_exclude_footnote_and_merge_audio_flags():
    text = "English<strong>*</strong>, French,, English , *<br><strong>*</strong>with audio, of course"
    languages_df = listings.supported_languages(
        create_df("app_details", [details_row(1, supported_languages=text)])
    )
    assert rows(languages_df) == [(1, "English", True), (1, "French", False)]


def test_media_types_share_one_schema():
    movies = repr(
        [
            {"name": "True", "mp4": {"480": "s", "max": "l"}, "highlight": True},
            {"mp4": "none"},
        ]
    )
    record = details_row(
        1, header_image="h", screenshots="{'path_full': 'lone'}", movies=movies
    )
    assert rows(listings.extract_media_assets(create_df("app_details", [record]))) == [
        (1, "header", 1, "h", None, None, None),
        (1, "movie", 1, "l", "s", "True", True),
        (1, "movie", 2, None, None, None, None),
    ]


def test_system_requirements_use_first_valid_size():
    tiers = {
        "minimum": "Memory: lots<li><b>MEMORY:</b> 1.5gb</li> Storage:700 MB Storage: 1 GB",
        "recommended": "",
    }
    record = details_row(
        1,
        pc_requirements=repr(tiers),
        mac_requirements="[]",
        linux_requirements="{'minimum': 4}",
    )
    assert rows(
        listings.extract_system_requirements(create_df("app_details", [record]))
    ) == [
        (1, "pc", "minimum", 1536.0, 700.0),
        (1, "pc", "recommended", None, None),
    ]


def test_content_warnings_are_distinct_integer_ids():
    record = details_row(
        1, content_descriptors="{'ids': [2, 2, '3', None, 5], 'notes': None}"
    )
    assert rows(
        listings.extract_content_warnings(create_df("app_details", [record]))
    ) == [(1, 2, None), (1, 5, None)]
