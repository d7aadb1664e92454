"""Corpus table readers and the document conventions shared by the operators.

A *documents* DataFrame has an integer ``doc_id`` and a ``text`` column, both nullable. Operators read no
other columns unless documented, so additional columns may have any name.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.columns import ColumnOrName, as_column
from shelfline.operators.frames import repartition_by_cores
from shelfline.sources import files
from shelfline.sources.tables import table_path

# Composite key that identifies a document and defines its order in the corpus; see ``select_with_doc_key``.
DOC_KEY = ["place", "edition"]
_NULL_ID_SENTINEL = 2**63 - 1
_FOLDS = 5
_BYTES_PER_CORE = 16 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``embeddings`` from a directory of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents for a CPU-intensive step, repartitioning across all cores if the input is a few small files."""
    docs = read_corpus_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    paths = [unquote(uri) for uri in docs.inputFiles()]
    is_small = (
        len(paths) < num_cores
        and files.total_bytes(spark, paths) < num_cores * _BYTES_PER_CORE
    )
    return repartition_by_cores(docs, "doc_id") if is_small else docs


def utf8(text: ColumnOrName = "text") -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(as_column(text).cast("binary"), F.lit(b""))


def is_held_out(doc_id: ColumnOrName = "doc_id") -> Column:
    """Check whether a document is in the 20% holdout set reserved for evaluation. Null ids are always held out."""
    return F.coalesce(
        F.crc32(as_column(doc_id).cast("string")) % _FOLDS == 0, F.lit(True)
    )


def select_with_doc_key(docs: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select each document's ``DOC_KEY`` columns, followed by ``columns``.

    The key orders documents by id, nulls last. Different texts with the same id are distinct documents,
    ordered by text hash. Rows with the same id and text are duplicates of one document.
    """
    sort_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL))
    return docs.select(
        sort_id.alias("place"), F.xxhash64(utf8()).alias("edition"), *columns
    )


def doc_id_from_key() -> Column:
    """Recover the original ``doc_id`` from the document key."""
    return F.nullif(F.col("place"), F.lit(_NULL_ID_SENTINEL)).alias("doc_id")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's internal columns."""
    return F.struct("*").alias("row")
