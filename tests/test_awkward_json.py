"""Parsing tests on synthetic input: duplicate keys, trailing content, numeric precision and rare Python syntax."""

import ast
import json

import pytest
from pyspark.sql.types import ArrayType

from shelfline.analytics.quality import profile_fields
from shelfline.feeds.detail_responses import to_text_records, classify_responses
from shelfline.feeds.stats_pages import decode_crawls
from shelfline.functions.literals import as_canonical_json, parse_literal
from shelfline.functions.nested import is_complete
from shelfline.schemas import BIGINT, TEXT, struct_of
from tests.compare import assert_same_rows, rows, values
from tests.landed import (
    detail_body,
    detail_response,
    evaluate_expression,
    create_df,
    page_body,
    page_response,
)

pytestmark = pytest.mark.usefixtures("plain_session")


def decode_page_bodies(*bodies: str):
    return decode_crawls(
        create_df("stats_pages", [page_response(0, body) for body in bodies])
    )


def create_detail_payloads_df(*records: str):
    bodies = [
        f'{{"{appid}": {{"success": true, "data": {record}}}}}'
        for appid, record in enumerate(records)
    ]
    return create_df(
        "detail_payloads",
        [detail_response(appid, body=body) for appid, body in enumerate(bodies)],
    )


def test_duplicate_key_does_not_drop_page_entries():
    body = r'{"1":{"appid":1,"ccu":1,"ccu":2},"2":{"appid":2},"3":"x","4":"{\"appid\":4}","5":"{}"}'
    assert rows(decode_page_bodies(body), "appid", "ccu") == [(1, 2), (2, None)]


def test_parse_literal_keeps_last_value_of_duplicate_key():
    schema = ArrayType(
        struct_of(name=TEXT, subs=ArrayType(struct_of(packageid=BIGINT)))
    )
    text = "[{'name': 'a', 'name': 'b', 'subs': [{'packageid': 1, 'packageid': 2, 'x': None}]}]"
    assert evaluate_expression(lambda column: parse_literal(column, schema), [text])[
        text
    ] == [("b", [(2,)])]


def test_duplicate_key_in_record_yields_single_field():
    responses = create_detail_payloads_df(
        '{"name": 1, "dlc": {"a": 1, "a": 2}, "name": "last"}'
    )
    assert rows(profile_fields(responses).drop("declared")) == [
        ("dlc", "object", 1, 1.0, False),
        ("name", "string", 1, 1.0, False),
    ]
    assert (
        values(to_text_records(responses), "name")
        == values(classify_responses(responses), "name")
        == ["last"]
    )


def test_numeric_name_is_kept_only_if_json_string():
    responses = create_detail_payloads_df(
        '{"name": "1942", "type": "[x]"}',
        '{"name": 1942, "type": ["x"]}',
        '{"name": 1e400, "type": true}',
    )
    assert rows(classify_responses(responses), "name", "type") == [
        ("1942", "[x]"),
        (None, None),
        (None, None),
    ]


def test_trailing_content_after_complete_value_is_malformed():
    texts = [
        "[1], 'value': [2]",
        '{"a":1},"b":2',
        '[1],"complete":true}',
        '[1]],"k":[2',
        "[1]]",
        "[1],[2]",
    ]
    assert set(
        evaluate_expression(
            lambda text: is_complete(text, single_quotes=True), texts
        ).values()
    ) == {False}
    assert set(evaluate_expression(as_canonical_json, texts).values()) == {None}
    assert values(
        decode_page_bodies(page_body(1), '{"1":{"appid":5}},"2":{"appid":6}'), "appid"
    ) == [1]
    malformed_responses = create_df(
        "detail_payloads", [detail_response(1, body=detail_body(1) + ',"x":1')]
    )
    assert values(classify_responses(malformed_responses), "outcome") == ["unreadable"]


def test_page_string_fields_preserve_number_formatting():
    numeric_fields = '"price": 12345678.5, "discount": 0.0001, "score_rank": 1.50, "ccu": 2.0, "appid": -7'
    entry = f"""{{"name": "v1.50, it's", {numeric_fields}}}"""
    for body in (f'{{"1": {entry}}}', f'{{"1": {entry}, "2": 0.5}}'):
        decoded = rows(
            decode_page_bodies(body),
            "name",
            "price",
            "discount",
            "score_rank",
            "ccu",
            "appid",
        )
        assert decoded == [("v1.50, it's", "12345678.5", "0.0001", "1.50", None, -7)]


def test_details_record_preserves_number_formatting():
    record = '{"store_appid": 10000000.0, "required_age": 1e-7, "dlc": [1.10, -0, 1e400, "2.50"], "name": "3.50]"}'
    assert_same_rows(
        to_text_records(create_detail_payloads_df(record)).select(
            "store_appid", "required_age", "dlc", "name"
        ),
        [("10000000.0", "1e-7", '[1.10,-0,1e400,"2.50"]', "3.50]")],
    )
    assert evaluate_expression(as_canonical_json, ["[-0]", "[1e400]"]) == {
        "[-0]": "[-0]",
        "[1e400]": "[1e400]",
    }


def test_tuples_non_string_keys_and_unicode_prefixes_match_literal_eval():
    texts = [
        "{'a': (1, 2)}",
        "[u'a', U\"(b)\"]",
        '[u"a"]',
        "{'mp4': {480: 'u', 'max': 'v'}}",
        '{1: "a"}',
        "{-1.5: (), None: (1,), True: ('x: 1,)', (2, [3]))}",
        "[(1), ('a'), (None,)]",
    ]
    expected = {
        text: json.dumps(ast.literal_eval(text), separators=(",", ":"))
        for text in texts
    }
    malformed = dict.fromkeys(
        ["[(1, 2]]", "[1, 2)", "[(,)]", "{1-2: 3}", "[u]", "{'a': {1, 2}}"]
    )
    assert (
        evaluate_expression(as_canonical_json, expected | malformed)
        == expected | malformed
    )
