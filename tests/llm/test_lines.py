"""Test winnowing-based line deduplication against a brute-force search over all runs of lines."""

from itertools import combinations
from random import Random

import pytest

from shelfline.llm.lines import find_repeated_lines, winnow
from tests.compare import assert_same_rows
from tests.llm.texts import documents, generate_text


def brute_force(
    rows: list[tuple[int, str]], min_run: int, min_words: int = 50
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start, end in combinations(range(len(nonblank_indices) + 1), 2):
            run = tuple(lines[i].strip() for i in nonblank_indices[start:end])
            if run in seen and (
                len(run) >= min_run or len(" ".join(run).split()) >= min_words
            ):
                removed_indices.update(
                    range(nonblank_indices[start], nonblank_indices[end - 1] + 1)
                    if len(run) <= min_run
                    else nonblank_indices[start:end]
                )
            seen.add(run)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results.append((doc_id, deduplicated_text, sorted(removed_indices)))
    return results


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_removed_lines_match_brute_force(spark, as_if_large, min_run):
    random = Random(min_run)
    lines = ["a", "b", "c", "d", "é", " a\r", "", "\t"]
    rows = [
        (doc_id, "\n".join(random.choices(lines, k=random.randint(0, 25))))
        for doc_id in random.sample(range(999), 80)
    ]
    assert_same_rows(
        find_repeated_lines(documents(spark, rows), min_run), brute_force(rows, min_run)
    )


@pytest.mark.parametrize("min_run, min_words", [(3, 4), (5, 7), (4, 1)])
def test_removal_of_short_runs_meeting_min_words_matches_brute_force(
    spark, as_if_large, min_run, min_words
):
    random = Random(min_words)
    lines = [*"abcdefgh", "a b", "a  \tb", " c d e\r", "f g h i j", ""]
    rows = [
        (doc_id, "\n".join(random.choices(lines, k=random.randint(0, 12))))
        for doc_id in range(60)
    ]
    result_df = find_repeated_lines(documents(spark, rows), min_run, min_words)
    assert_same_rows(result_df, brute_force(rows, min_run, min_words))


def test_removes_duplicate_paragraph_and_keeps_line_below_min_words(spark):
    paragraph, short_line, first_part, second_part = (
        generate_text(Random(num_words), num_words) for num_words in (50, 49, 24, 26)
    )
    original_text = (
        f"{paragraph}\nRead on\n{short_line}\none\n{first_part}\n{second_part}"
    )
    rows = [
        (1, original_text),
        (2, f"two\n{paragraph}\nRead on"),
        (3, f"{short_line}\nRead on"),
        (4, f"{first_part}\n\n{second_part}\nfour"),
    ]
    assert_same_rows(
        find_repeated_lines(documents(spark, rows)),
        [
            (1, original_text, []),
            (2, "two", [1, 2]),
            (3, f"{short_line}\nRead on", []),
            (4, "four", [0, 1, 2]),
        ],
    )


def test_handles_nulls_and_duplicate_rows(spark):
    rows = [
        (None, "a\nb\nc\nx"),
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "a\nb\nc"),
        (2, "a\nb\nc"),
        (2, "y"),
        (3, None),
    ]
    assert_same_rows(
        find_repeated_lines(documents(spark, rows)).drop("removed_lines"),
        [
            (None, "x"),
            (1, "a\nb\nc"),
            (1, "a\nb\nc"),
            (2, ""),
            (2, ""),
            (2, "y"),
            (3, None),
        ],
    )


def test_deduplicates_within_very_long_document(spark):
    half = "\n".join(map(str, range(40_000)))
    assert (
        find_repeated_lines(documents(spark, [(1, f"{half}\n{half}")])).first().text
        == half
    )


def test_fingerprints_are_sparse_and_cover_every_window(spark):
    positions = sorted(
        row.position
        for row in winnow(
            documents(spark, [(1, "\n".join(map(str, range(900))))]), 8
        ).collect()
    )
    assert (
        max(
            current - previous
            for previous, current in zip([-1, *positions], [*positions, 900])
        )
        <= 8
    )
    assert len(positions) < 250
