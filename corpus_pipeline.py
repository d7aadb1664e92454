"""Corpus preprocessing pipeline: toxicity filtering, line and near-duplicate removal, decontamination, tokenization.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except
the last preserve their input columns. See the individual operators for how they handle null, empty and
very long texts, null IDs, duplicate rows and empty tables.

When run as a script, it takes the corpus and output directories and resumes after the last completed stage.
"""

import argparse
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import bpe, decontamination, lines, simhash, toxicity
from shelfline.llm.corpus import read_corpus_table, read_documents
from shelfline.llm.queries import (
    train_production_toxicity_model,
    load_production_vocabulary,
)
from shelfline.session import build_session
from shelfline.sources import files
from shelfline.sources.scratch import materialize, release

log = logging.getLogger("shelfline.corpus_pipeline")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.5 or higher by a model trained on the corpus labels. Texts with no words are kept."""
    return toxicity.drop_toxic_documents(
        docs, train_production_toxicity_model(spark, sf_dir)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen spans of three lines or 50 words and recompute ``n_chars``. No rows are dropped."""
    cleaned = lines.remove_repeated_lines(docs)
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (three-word shingles, linked at Hamming distance <= 2).

    Texts with no words, such as those emptied by line deduplication, form a single cluster.
    Duplicate rows are reduced to one.
    """
    return simhash.without_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by 13-grams from the benchmark table."""
    return decontamination.without_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``n_tokens`` and packed ``ids``. A null text has no tokens.

    ``decoded_sha256`` is a checksum of the decoded IDs, which lets a loader verify that it reads them correctly.
    """
    encoded = bpe.encode(docs, load_production_vocabulary(), with_decoded=True)
    return encoded.select(
        "doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding_and_decoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage is checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an executor does not
    recompute completed stages. A checkpoint is deleted once the next one has been written.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous)
    return docs


def run_with_output_dir(
    spark: SparkSession, sf_dir: str, out_dir: str
) -> dict[str, str]:
    """Like ``run``, but persist every stage's output under ``out_dir`` and return the paths by stage name.

    Each stage writes to a new directory, then records its name in the marker file ``<out_dir>/<stage>/finished``.
    An interrupted run resumes at the first stage without a marker, even after an application restart. Nothing is
    deleted and input changes do not invalidate completed stages, so use a separate ``out_dir`` for each corpus.
    """
    docs = read_documents(spark, sf_dir)
    stage_paths = {}
    for name, stage in STAGES:
        stage_dir = f"{out_dir}/{name}"
        if not files.exists(spark, f"{stage_dir}/finished"):
            attempt = f"attempt-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{stage_dir}/{attempt}")
            files.write_text(spark, f"{stage_dir}/_{attempt}", attempt)
            files.publish(spark, f"{stage_dir}/_{attempt}", f"{stage_dir}/finished")
        attempt = files.read_text(spark, f"{stage_dir}/finished")
        stage_paths[name] = f"{stage_dir}/{attempt}"
        docs = spark.read.parquet(stage_paths[name])
        log.info("%s left %d documents in %s", name, docs.count(), stage_paths[name])
    return stage_paths


def main() -> None:
    """Parse the command-line arguments and run or resume the pipeline."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and encode what is left as token ids."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the stages, shared by the executors",
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    run_with_output_dir(
        build_session("shelfline corpus pipeline"), args.data, args.output
    )


if __name__ == "__main__":
    main()
