"""Test suffix sorting via prefix-free parsing, and substring deduplication against brute force."""

import re
from random import Random

import numpy as np
import pytest

from shelfline.llm import prefix_free
from shelfline.llm.substrings import remove_repeated_strings, deduplicate_substrings
from tests.compare import assert_same_rows
from tests.llm.texts import documents, generate_text


def brute_force(rows: list[tuple[int, str | None]], length: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def concat_random_excerpts(random: Random, sources: list[str], max_length: int) -> str:
    """Concatenate random excerpts of the sources so that duplicates start and end at arbitrary offsets."""
    excerpt_starts = (
        (source, random.randrange(len(source)))
        for source in random.choices(sources, k=random.randint(0, 5))
    )
    return "".join(
        source[start : start + random.randint(1, max_length)]
        for source, start in excerpt_starts
    )


@pytest.mark.parametrize("width", [9, 14, 54])
def test_prefix_free_parsing_sorts_all_suffixes(width):
    random = Random(width)
    sources = [
        generate_text(random, 60),
        "ab" * 90,
        "\0" * 150,
        "".join(random.choices("ab", k=200)),
    ]
    texts = [concat_random_excerpts(random, sources, 300).encode() for _ in range(25)]
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    suffix_array = prefix_free.sort_suffixes(
        b"".join(texts), np.array([*map(len, texts)]), np.arange(len(suffixes)), width
    )
    assert [suffixes[start] for start in suffix_array] == sorted(suffixes)


@pytest.mark.parametrize("length", [9, 20, 99, 100])
def test_every_substring_of_min_length_contains_a_trigger(length):
    data = generate_text(Random(length), 30_000).encode()
    width = prefix_free.trigger_width(length)
    _, triggers = prefix_free.find_triggers(data, np.array([len(data)]), width)
    assert np.diff(triggers, prepend=-1).max() <= length - width + 1


@pytest.mark.parametrize(
    "length, bucket_bytes", [(12, 2000), (100, 1 << 18), (100, 1500)]
)
def test_removed_bytes_match_brute_force(spark, as_if_large, length, bucket_bytes):
    random = Random(length + bucket_bytes)
    sources = [
        generate_text(random, 400),
        generate_text(random, 80),
        "é" * 300,
        "abc" * 99,
    ]
    passage = generate_text(random, 15)
    texts = [concat_random_excerpts(random, sources, 3 * length) for _ in range(120)]
    texts += [
        generate_text(random, 9) + passage + generate_text(random, 9) for _ in range(60)
    ] + [
        None,
        "",
        "x" * length,
        "y" * (length + 1),
    ]
    rows = list(zip(random.sample(range(-999, 999), len(texts)), texts))
    assert_same_rows(
        remove_repeated_strings(documents(spark, rows), length, bucket_bytes),
        brute_force(rows, length),
    )


def test_handles_very_long_texts(spark):
    half = generate_text(Random(5), 50_000)
    rows = [(1, " " * 300_000), (2, half + half), (3, half[1000:9000] + "!")]
    assert_same_rows(
        remove_repeated_strings(documents(spark, rows)), brute_force(rows, 100)
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_identical_rows_do_not_match_each_other_and_null_ids_sort_last(
    spark, partitions
):
    text = generate_text(Random(6), 90)
    docs = documents(
        spark,
        [
            (None, text),
            (1, text),
            (1, text),
            (2, f"{text}!"),
            (2, f"{text}!"),
            (2, "other"),
        ],
    )
    result_df = remove_repeated_strings(docs.repartition(partitions)).select(
        "doc_id", "kept"
    )
    assert_same_rows(
        result_df,
        [
            (None, b""),
            (1, text.encode()),
            (1, text.encode()),
            (2, b"!"),
            (2, b"!"),
            (2, b"other"),
        ],
    )


def test_deduplication_preserves_utf8_boundaries_and_all_columns(spark):
    passage = generate_text(Random(0), 40)
    schema = "doc_id long, text string, repeats int, row int"
    # In UTF-8, the two characters before the passage share their last byte, and those after it share their first three.
    first_row = (1, f"é{passage}🙂", 1, 2)
    second_row = (2, f"ũ{passage}🙃", 3, 4)
    other_rows = [(None, passage, 5, 6), (3, None, None, None), (4, "", 7, 8)]
    assert_same_rows(
        deduplicate_substrings(
            spark.createDataFrame(
                [first_row, second_row, second_row, *other_rows], schema
            )
        ),
        [
            first_row,
            (2, "ũ🙃", 3, 4),
            (2, "ũ🙃", 3, 4),
            (None, "", 5, 6),
            *other_rows[1:],
        ],
    )
    assert deduplicate_substrings(spark.createDataFrame([], schema)).isEmpty()
