"""Test the automaton and the contamination report against a brute-force search."""

import re
from random import Random

import numpy as np
import pytest

from shelfline.llm.automaton import UNKNOWN_SYMBOL, build_automaton
from shelfline.llm.decontamination import Rule, find_contamination, without_contaminated
from tests.compare import assert_same_rows, values
from tests.llm.texts import collect_by_doc_id, documents, generate_text

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force(text: str | None, items: list[tuple], ngram_size: int) -> tuple:
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = split_words(item)
        for ngram in (
            item[start : start + ngram_size]
            for start in range(max(len(item) - ngram_size + 1, bool(item)))
        ):
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("seed", range(5))
def test_automaton_reports_each_match_once(seed):
    random = np.random.default_rng(seed)
    symbols = random.integers(3, size=60)
    starts = np.arange(0, 50, 2)
    lengths = random.integers(1, 8, 25)
    text = random.choice([UNKNOWN_SYMBOL, 0, 1, 2], 700, p=[0.04, 0.32, 0.32, 0.32])
    automaton, states = build_automaton(symbols, starts, lengths)
    expected = {
        (offset + length - 1, state)
        for start, length, state in zip(starts, lengths, states)
        for offset in range(len(text))
        if np.array_equal(
            text[offset : offset + length], symbols[start : start + length]
        )
    }
    assert sorted(zip(*automaton.find(text))) == sorted(expected)


@pytest.mark.parametrize(
    "automaton_bytes", [1 << 20, 150], ids=["one pass", "several passes"]
)
def test_counts_and_items_match_brute_force(spark, automaton_bytes):
    random = Random(3)

    def make_text(max_words: int) -> str:
        return "".join(
            random.choice("aAbcé1") + random.choice([" ", "_", ".\n"])
            for _ in range(random.randint(2, max_words))
        )

    items = [
        *((item_id, make_text(9)) for item_id in range(25)),
        (3, make_text(9)),
        (None, "b c 1"),
        (40, None),
        (41, "?!"),
    ]
    rows = [
        *((doc_id, make_text(150)) for doc_id in range(40)),
        (50, None),
        (51, ""),
        (None, "b c 1"),
        (None, "b c 1"),
    ]
    rule = Rule(window_words=4, automaton_bytes=automaton_bytes)
    result_df = find_contamination(
        documents(spark, rows),
        spark.createDataFrame(items + items[:2], BENCHMARK_SCHEMA),
        rule,
    )
    assert_same_rows(
        result_df.drop("spans"),
        [(doc_id, *brute_force(text, items, 4)) for doc_id, text in rows],
    )


def test_spans_index_original_text_and_never_cross_documents(spark):
    # Synthetic benchmark item.
    benchmark_df = spark.createDataFrame(
        [("q1", "Wer trägt den Hut?", "der Bär")], "item_id string, q string, a string"
    )
    texts = ["Größe 🙂 — WER  trägt,\nden hut! Also: Der Bär.", "nur der", "Bär allein"]
    results = collect_by_doc_id(
        find_contamination(
            documents(spark, enumerate(texts)).coalesce(1),
            benchmark_df,
            Rule(["q", "a"]),
        )
    )
    assert [texts[0][start:end] for start, end in results[0].spans] == [
        "WER  trägt,\nden hut",
        "Der Bär",
    ]
    assert results[0]["items"] == ["q1"] and results[1].n_hit == results[2].n_hit == 0


def test_contamination_threshold_is_five_percent_of_words(spark):
    item = " ".join(f"w{i}" for i in range(13))
    docs = documents(
        spark,
        [
            (num_words, f"{generate_text(Random(num_words), num_words - 13)} {item}")
            for num_words in (13, 260, 261, 200_000)
        ],
    )
    assert values(
        without_contaminated(
            docs, spark.createDataFrame([(1, item)], BENCHMARK_SCHEMA)
        ),
        "doc_id",
    ) == [261, 200_000]
    assert (
        without_contaminated(docs, spark.createDataFrame([], BENCHMARK_SCHEMA)).count()
        == 4
    )
