"""Test that each pipeline stage takes effect, keeps clean documents and handles edge-case rows and columns.

The corpus, the benchmark and the insult "blorg" are synthetic test data.
"""

from hashlib import sha256
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from shelfline.llm import bpe
from shelfline.llm.queries import load_production_vocabulary
from tests.compare import assert_same_rows, rows, values
from tests.llm.texts import documents, generate_text

RANDOM = Random(1)
CLEAN_DOCS = [
    (number, "\n".join(generate_text(RANDOM, 20) for _ in range(5)))
    for number in range(200)
]
TOXIC_DOCS = [
    (number, " blorg ".join(generate_text(RANDOM, 25) for _ in range(4)))
    for number in range(200, 240)
]
LONG = generate_text(RANDOM, 30_000)
OWN = generate_text(RANDOM, 50)
ITEM = generate_text(RANDOM, 30)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "place edition row lines repeats removed_lines copy fingerprint hits items found contaminated a.b".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    injected_docs = [
        (300, CLEAN_DOCS[0][1]),
        (301, f"{CLEAN_DOCS[1][1]}\n{OWN}"),
        (302, LONG),
        (303, f"{LONG} ba"),
        (304, f"de {ITEM}"),
        (305, f"fi go\n{OWN}"),
    ]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(230)]
    tables = {
        "documents": documents(
            spark,
            [*CLEAN_DOCS, *TOXIC_DOCS, *injected_docs, (299, None), CLEAN_DOCS[5]],
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    path = tmp_path_factory.mktemp("corpus") / "two words"
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_encodes_only_clean_deduplicated_documents(spark, folder):
    expected_docs = documents(
        spark, [*CLEAN_DOCS, (299, None), (301, OWN), (302, LONG), (305, "fi go")]
    )
    encoded_rows = rows(
        bpe.encode(expected_docs, load_production_vocabulary(), with_decoded=True)
    )
    expected = [
        (*row[:-1], sha256(row[-1].encode()).hexdigest()) for row in encoded_rows
    ]
    assert_same_rows(corpus_pipeline.run(spark, folder), expected)


def test_failed_run_resumes_after_completed_stages(
    spark, folder, tmp_path, monkeypatch
):
    stages = dict(corpus_pipeline.STAGES)

    def run_with_failing_stages(*stage_names: str) -> dict[str, str]:
        failing_stages = dict.fromkeys(
            stage_names,
            lambda _, docs, __: docs.filter(F.raise_error("stopped").cast("boolean")),
        )
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list((stages | failing_stages).items())
        )
        return corpus_pipeline.run_with_output_dir(spark, folder, str(tmp_path))

    with pytest.raises(PySparkException, match="stopped"):
        run_with_failing_stages("simhash_near_dedup")
    output_dirs = run_with_failing_stages("toxicity", "line_dedup")
    assert list(output_dirs) == list(stages)
    encoded_df = spark.read.parquet(output_dirs["bpe_encoding_and_decoding"])
    assert values(encoded_df, "doc_id") == [*range(len(CLEAN_DOCS)), 299, 301, 302, 305]
    assert run_with_failing_stages(*stages) == output_dirs


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_clean_rows_and_extra_columns(spark, folder, stage):
    docs = documents(spark, [*CLEAN_DOCS[:3], (None, OWN), (7, None)]).withColumns(
        {
            "n_chars": F.length("text").cast("bigint"),
            **{name: F.col("doc_id") + 1 for name in CONFLICTING_COLUMNS},
        }
    )
    result_df = stage(spark, docs, folder)
    assert result_df.dtypes == docs.dtypes and rows(result_df) == rows(docs)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, folder, stage):
    assert stage(spark, documents(spark, []), folder).isEmpty()


def test_recomputes_n_chars_after_line_removal(spark, folder):
    docs = documents(spark, [(1, "a\nb\nc"), (2, "a\nb\nc\nzé")]).withColumn(
        "n_chars", F.length("text")
    )
    assert rows(corpus_pipeline.drop_repeated_lines(spark, docs, folder)) == [
        (1, "a\nb\nc", 5),
        (2, "zé", 2),
    ]
