"""Tests for strict and Python-literal parsing of nested text. All malformed input here is synthetic."""

import ast
import json
import random

import pyarrow.parquet as pq
from pyspark.sql.types import ArrayType

from shelfline.functions.literals import as_canonical_json, parse_literal
from shelfline.functions.nested import is_complete, parse_strict
from shelfline.schemas import BIGINT, BOOLEAN, INT, NESTED_COLUMNS, TEXT, struct_of
from tests.landed import evaluate_expression

TAG_SCHEMA = struct_of(id=INT, description=TEXT)
EDGE_CASE_FRAGMENTS = [
    *[
        "'",
        '"',
        "\\",
        "\\x41",
        "\\u0041",
        ",",
        ", ]",
        "{",
        "1.0",
        " ",
        "None",
        "True",
        "False",
        "null",
        "true",
    ],
    *[
        "\n",
        "\t",
        "\x00",
        "\x1f",
        "\x7f",
        "\xa0",
        " ",
        "\xe9",
        "工",
        "\U0001f3b2",
        "\U000e0001",
    ],
]


def random_value(rng: random.Random, depth: int) -> object:
    def random_text() -> str:
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(4)))

    if depth and rng.random() < 0.6:
        items = [random_value(rng, depth - 1) for _ in range(rng.randrange(4))]
        return items if rng.random() < 0.5 else {random_text(): item for item in items}
    return rng.choice(
        [
            random_text(),
            random_text(),
            None,
            True,
            False,
            rng.randint(-5, 5),
            2**70,
            1.0,
            0.25,
            1e-07,
            1e22,
        ]
    )


def canonicalize_in_python(text: str | None) -> str | None:
    for parse in (json.loads, ast.literal_eval):
        try:
            value = parse(text)
        except (ValueError, SyntaxError, TypeError):
            continue
        return (
            json.dumps(value, ensure_ascii=False, separators=(",", ":"))
            if isinstance(value, (list, dict))
            else None
        )
    return None


def test_is_complete_requires_single_valid_json_array_or_object():
    valid = dict.fromkeys(['{"a": [1]}', " [] ", "{}"], True)
    invalid = dict.fromkeys(
        [
            '{"a": [1]',
            '{"a": 1}}',
            "[1] x",
            "[1][2]",
            "{'a': 1}",
            "[NaN]",
            "7",
            "",
            None,
        ],
        False,
    )
    assert evaluate_expression(is_complete, valid | invalid) == valid | invalid


def test_parse_strict_nulls_only_fields_with_type_mismatch():
    expected = {
        "{'id': 1, 'description': \"it's\", 'extra': [1]}": (1, "it's"),
        "{'id': '1', 'description': 'a'}": (None, "a"),
        "{'id': 1.0, 'description': 'a'}": (None, "a"),
        "{'id': 99999999999, 'description': 'a'}": (None, "a"),
        "{'id': {'id': 3}, 'description': 'None'}": (None, "None"),
        "{}": (None, None),
    }
    assert (
        evaluate_expression(lambda text: parse_strict(text, TAG_SCHEMA), expected)
        == expected
    )


def test_parse_strict_returns_null_for_unparseable_text():
    texts = [
        "{'id': 1, 'description': None}",
        "{'id': 1, 'x': True}",
        r"{'id': 1, 'x': '\xa0'}",
        "{'id': 1, 'desc",
    ]
    assert set(
        evaluate_expression(
            lambda text: parse_strict(text, TAG_SCHEMA),
            [*texts, "{'id': 1} x", "nan", None],
        ).values()
    ) == {None}


def test_parse_strict_preserves_array_positions():
    expected = {
        "[{'id': 1}, {'id': 1}]": [(1, None), (1, None)],
        "{'id': 2}": [(2, None)],
        "[null, {'id': 'x', 'description': 'a'}]": [None, (None, "a")],
        """[7, {'id': 1.0}, "{'id': 4}", [], {'id': 3}]""": [
            None,
            (None, None),
            None,
            None,
            (3, None),
        ],
        "[]": [],
        "[{'id': 1}, {'id': 2": None,
    }
    assert (
        evaluate_expression(
            lambda text: parse_strict(text, ArrayType(TAG_SCHEMA)), expected
        )
        == expected
    )


def test_parse_literal_does_not_coerce_types():
    schema = struct_of(n=BIGINT, flag=BOOLEAN, text=TEXT)
    expected = {
        r"{'n': 1, 'flag': True, 'text': 'True\xa0None'}": (1, True, "True\xa0None"),
        '{"n": 1, "flag": false, "text": null}': (1, False, None),
        "{'n': '1', 'flag': 1, 'text': 1}": (None, None, None),
        "{'n': 1.0, 'flag': 'True', 'text': ['a']}": (None, None, None),
        "{'n': 9223372036854775808, 'flag': None, 'text': 'a',}": (None, None, "a"),
        "{'n': 1, 'flag': true}": (None, None, None),
        "{'n': 1, 'flag': Tr": (None, None, None),
        "[{'n': 1}]": (None, None, None),
    }
    assert (
        evaluate_expression(lambda text: parse_literal(text, schema), expected)
        == expected
    )


def test_parse_literal_does_not_coerce_objects_or_scalars_to_arrays():
    expected = {
        "[1, '2', None, 3.0, True, 4]": [1, None, None, None, None, 4],
        "{'a': 1}": None,
        "5": None,
    }
    assert (
        evaluate_expression(
            lambda text: parse_literal(text, ArrayType(BIGINT)), expected
        )
        == expected
    )


def test_canonical_json_matches_python_on_random_and_truncated_input():
    rng = random.Random(1)
    nested = [[random_value(rng, 3)] for _ in range(600)]
    texts = [serialize(value) for value in nested for serialize in (repr, json.dumps)]
    texts += [text[: rng.randrange(len(text))] for text in texts]
    assert evaluate_expression(as_canonical_json, texts) == {
        text: canonicalize_in_python(text) for text in texts
    }


def test_canonical_json_matches_python_on_sample_snapshots(samples):
    table = pq.read_table(
        samples / "sf0.01" / "app_details.parquet", columns=NESTED_COLUMNS
    )
    texts = {text for column in table.columns for text in column.to_pylist()}
    assert evaluate_expression(as_canonical_json, texts) == {
        text: canonicalize_in_python(text) for text in texts
    }


def test_canonical_json_preserves_key_order_and_number_format_and_is_idempotent():
    canonical = '{"b":[1.50,1e3,10000000000000000000000],"a":"\\u001f\\n/"}'
    texts = [r"{'b': [1.50, 1e3, 10000000000000000000000], 'a': '\x1f\n/'}", canonical]
    assert set(evaluate_expression(as_canonical_json, texts).values()) == {canonical}


def test_long_literals_are_converted_without_truncation():
    text = repr([{"note": "it's\xa0True " * 40, "ok": None}] * 1000)
    assert evaluate_expression(as_canonical_json, [text])[
        text
    ] == canonicalize_in_python(text)
