"""Test helpers for generating synthetic text and building document DataFrames."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()


def generate_text(
    random: Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(
        "".join(random.choices(syllables, k=random.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
