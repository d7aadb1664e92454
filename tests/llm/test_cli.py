"""Tests for the corpus CLI: chaining commands through output directories and persisting models.

The texts, the insult "blorg", the IP address and the secret key are synthetic test data.
"""

import os
import re
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import AnalysisException

from shelfline.llm import cli, language, toxicity
from shelfline.llm.queries import SURROGATE_SECRET_CONFIG_KEY
from shelfline.llm.ragged import SPANS_SCHEMA
from tests.compare import assert_same_rows, rows
from tests.llm.texts import collect_by_doc_id, generate_text

RANDOM = Random(2)
DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
LATIN_DOCS = [(number, generate_text(RANDOM, 60), "aa") for number in range(60)]
CYRILLIC_DOCS = [
    (number, generate_text(RANDOM, 60, ["жи", "ло", "ват", "ну", "ре"]), "bb")
    for number in range(60, 80)
]
TOXIC_DOCS = [
    (number, " blorg ".join(generate_text(RANDOM, 15) for _ in range(4)), "aa")
    for number in range(80, 110)
]


@pytest.fixture
def table(spark, tmp_path):
    """Provide a helper that writes rows to a named Parquet table and returns its path."""

    def write_table(name: str, data: list[tuple], schema: str = DOCUMENT_SCHEMA) -> str:
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def run(tmp_path):
    """Provide a helper that runs a CLI command on a table and returns the output path."""

    def run_command(command: str, input_path: str, *options: str) -> str:
        cli.main(
            [
                command,
                "--input",
                input_path,
                "--output",
                str(tmp_path / command),
                *options,
            ]
        )
        return str(tmp_path / command)

    return run_command


def test_saved_language_model_matches_in_memory_model(spark, table, run):
    path = table("docs", LATIN_DOCS + CYRILLIC_DOCS)
    docs = spark.read.parquet(path)
    model_path = run("train-languages", path)
    predictions = collect_by_doc_id(
        spark.read.parquet(
            run("identify-languages", path, "--model", model_path, "--segments")
        )
    )
    assert predictions == collect_by_doc_id(
        language.identify_languages(
            docs, language.train_language_model(docs), with_segments=True
        )
    )
    assert all(
        predictions[doc_id].lang == lang
        for doc_id, _, lang in LATIN_DOCS + CYRILLIC_DOCS
    )
    with pytest.raises(ValueError, match="no toxicity model"):
        run("score-toxicity", path, "--model", model_path)


def test_saved_toxicity_model_matches_in_memory_model(spark, table, run):
    path = table("docs", LATIN_DOCS + TOXIC_DOCS)
    labels_path = table(
        "labels",
        [(row[0], int(row in TOXIC_DOCS)) for row in LATIN_DOCS + TOXIC_DOCS],
        "doc_id long, toxic int",
    )
    docs = spark.read.parquet(path)
    model_path = run("train-toxicity", path, "--labels", labels_path)
    expected_df = toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, spark.read.parquet(labels_path))
    )
    assert collect_by_doc_id(
        spark.read.parquet(run("score-toxicity", path, "--model", model_path))
    ) == collect_by_doc_id(expected_df)
    assert_same_rows(
        spark.read.parquet(run("drop-toxic", path, "--model", model_path)), LATIN_DOCS
    )


def test_toxicity_model_trains_on_spans_when_labels_are_omitted(spark, table, run):
    annotated_rows = [
        (text, [match.span() for match in re.finditer("blorg", text)])
        for _, text, _ in LATIN_DOCS + TOXIC_DOCS[:20]
    ]
    model_path = run(
        "train-toxicity",
        table("marked", annotated_rows, f"text string, spans {SPANS_SCHEMA}"),
    )
    assert_same_rows(
        spark.read.parquet(
            run(
                "drop-toxic",
                table("docs", LATIN_DOCS + TOXIC_DOCS),
                "--model",
                model_path,
            )
        ),
        LATIN_DOCS,
    )


def test_cleaning_commands_chain_and_preserve_all_columns(spark, table, run):
    passage = generate_text(RANDOM, 30)
    long_text = generate_text(RANDOM, 5000)
    question = generate_text(RANDOM, 14)
    texts = [
        "a\nb\nc",
        "a\nb\nc\nd",
        f"<{passage}>",
        f"({passage})",
        long_text,
        long_text.title(),
        question,
    ]
    benchmark_path = table(
        "benchmark",
        [(1, question, "yes")],
        "item_id long, question string, answer string",
    )
    path = run(
        "drop-near-duplicates",
        table("docs", [(doc_id, text, "aa") for doc_id, text in enumerate(texts)]),
    )
    path = run("drop-repeated-strings", run("drop-repeated-lines", path))
    path = run(
        "drop-contaminated",
        path,
        "--benchmark",
        benchmark_path,
        "--fields",
        "question",
        "answer",
    )
    expected_texts = ["a\nb\nc", "d", f"<{passage}>", "()", long_text]
    sharded_df = spark.read.parquet(run("shard", path, "--shards", "2"))
    assert_same_rows(
        sharded_df.drop("shard"),
        [(doc_id, text, "aa") for doc_id, text in enumerate(expected_texts)],
    )


def test_personal_data_replacement_requires_secret_key(spark, table, run):
    path = table("docs", [(1, "from 192.0.2.17", "aa"), (2, None, "bb")])
    with pytest.raises(SystemExit, match=SURROGATE_SECRET_CONFIG_KEY):
        run("replace-personal-data", path)
    spark.conf.set(SURROGATE_SECRET_CONFIG_KEY, "a key for the tests")
    try:
        replaced_row, unchanged_row = rows(
            spark.read.parquet(run("replace-personal-data", path))
        )
    finally:
        spark.conf.unset(SURROGATE_SECRET_CONFIG_KEY)
    assert replaced_row[1].startswith("from ") and "192.0.2.17" not in replaced_row[1]
    assert (replaced_row[2], unchanged_row) == ("aa", (2, None, "bb"))


def test_encode_decode_round_trips_and_does_not_overwrite_output(spark, table, run):
    tokenizer_args = "--tokenizer", str(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    encoded_path = run("encode", table("docs", CYRILLIC_DOCS), *tokenizer_args)
    assert_same_rows(
        spark.read.parquet(run("decode", encoded_path, *tokenizer_args)),
        [row[:2] for row in CYRILLIC_DOCS],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        run("decode", encoded_path, *tokenizer_args)


def test_find_nearest_accepts_separate_query_table(spark, table, run):
    schema = "vec_id long, embedding array<float>"
    embeddings_path = table(
        "embeddings", [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [-1.0, 0.0])], schema
    )
    output_path = run(
        "find-nearest",
        embeddings_path,
        "--queries",
        table("queries", [(1, [1.0, 0.0])], schema),
        "--top",
        "2",
    )
    assert rows(spark.read.parquet(output_path)) == [(1, 1, 1, 4096), (1, 2, 2, 2048)]
