"""Tests for the corpus queries on sample tables and empty tables."""

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfline.llm import queries, statements
from shelfline.llm.corpus import read_corpus_table
from shelfline.operators.concurrency import run_concurrently
from tests.compare import assert_same_rows

TABLES = ["documents", "labels", "benchmark", "embeddings"]
EXPECTED_SCHEMAS = {
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.repeated_line_removal: "doc_id:bigint,text:string,n_removed_lines:bigint",
    queries.personal_data_replacement: "doc_id:bigint,text:string,n_replaced:bigint,kinds:string",
    queries.token_digests: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.benchmark_contamination: (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean"
    ),
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    queries.near_duplicate_components: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.repeated_string_removal: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.shard_placement: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int"
    ),
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int,n_spans:int",
}
REFERENCE_SQL = {
    queries.repeated_line_removal: statements.REPEATED_LINE_REMOVAL_SQL,
    queries.benchmark_contamination: statements.BENCHMARK_CONTAMINATION_SQL,
    queries.nearest_embeddings: statements.NEAREST_EMBEDDINGS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, samples, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(
                str(samples / "sf0.01" / f"{name}.parquet")
            ).create_view(name)
        expected = connection.sql(REFERENCE_SQL[query])
        result_df = query(spark, str(samples / "sf0.01"))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize(
    "query, table, is_right, needed",
    [
        (queries.document_languages, "documents", "lang_pred = lang", 0.98),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.96),
    ],
)
def test_model_meets_accuracy_threshold_on_held_out_documents(
    spark, samples, query, table, is_right, needed
):
    data_dir = str(samples / "sf0.01")
    held_out_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_corpus_table(spark, data_dir, table), "doc_id")
    )
    assert held_out_df.agg(F.avg(F.expr(is_right).cast("int"))).first()[0] >= needed


def test_empty_tables_return_empty_results_with_expected_schemas(
    spark, samples, tmp_path
):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(samples / "sf0.001" / f"{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )

    def collect_schema_and_rows(query) -> tuple[str, list]:
        result_df = query(spark, str(tmp_path))
        return result_df.schema.simpleString(), result_df.collect()

    assert run_concurrently(spark, EXPECTED_SCHEMAS, collect_schema_and_rows) == [
        (f"struct<{columns}>", []) for columns in EXPECTED_SCHEMAS.values()
    ]
