"""Queries that run each operator with production settings over its full input table in a corpus directory.

Where an operator outputs long texts or token ids, the query returns digests, which are enough to compare runs.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import (
    bpe,
    decontamination,
    language,
    lines,
    pii,
    search,
    sharding,
    simhash,
    substrings,
    toxicity,
)
from shelfline.llm.corpus import is_held_out, read_corpus_table, read_documents
from shelfline.llm.vocabulary import Vocabulary, load_vocabulary

SURROGATE_SECRET_CONFIG_KEY = "spark.shelfline.surrogates.secret"
_DEMO_KEY = "a public key, for trials only"
_TOKENIZER_FILE = "word_bpe_49k.json"
_QUERY_SPACING = 20
_SHARDS = 24


def load_production_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary used to tokenize the corpus. The directory defaults to ``$TOKENIZER_DIR``."""
    return load_vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE)
    )


def train_production_toxicity_model(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.train_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, using a model trained without the held-out set."""
    model = language.train_language_model(
        read_corpus_table(spark, data_dir, "documents").filter(~is_held_out())
    )
    predictions = language.identify_languages(read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of three lines or 50 words, returning each text and its removed line count."""
    cleaned = lines.find_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "text",
        F.size("removed_lines").cast("bigint").alias("n_removed_lines"),
    )


def personal_data_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the count and kinds of its PII replacements.

    The key is read from the session config ``SURROGATE_SECRET_CONFIG_KEY``. If unset, a public demo key is used.
    """
    secret_key = spark.conf.get(SURROGATE_SECRET_CONFIG_KEY, _DEMO_KEY).encode()
    pseudonymized = pii.replace_personal_data(
        read_documents(spark, data_dir), secret_key
    )
    kinds = F.array_join(
        F.sort_array(F.array_distinct("replacements.kind")), ","
    ).alias("kinds")
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("replacements").cast("bigint").alias("n_replaced"),
        kinds,
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_documents(spark, data_dir), load_production_vocabulary(), with_decoded=True
    )
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded.select("doc_id", "n_tokens", *digests)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by benchmark 13-grams, and summarize the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 quantized embeddings by inner product for every twentieth id, excluding self-matches."""
    vectors = search.quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return search.search_top_k(
        search.build_index(vectors),
        vectors.filter(F.col("vec_id") % _QUERY_SPACING == 0),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component (Hamming distance <= 2)."""
    components = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings, returning counts and a digest of each document's remaining text."""
    removed_bytes = F.aggregate(
        "spans", F.lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    return substrings.remove_repeated_strings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards by id alone. Also return its slot and its shard after scaling to 25."""
    manifest = sharding.build_shard_manifest(
        read_corpus_table(spark, data_dir, "documents"),
        sharding.build_uniform_tree(_SHARDS),
    )
    rebalanced_shard = sharding.assign_shard(
        "doc_id", sharding.build_uniform_tree(_SHARDS + 1)
    ).alias("grown_shard")
    return manifest.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_shard,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and number of toxic spans."""
    return toxicity.score_toxicity(
        read_documents(spark, data_dir),
        train_production_toxicity_model(spark, data_dir),
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.size("spans").alias("n_spans"),
    )
