"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfline.sources.files import resolve_hadoop_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The staging path of each DataFrame materialized by this process. Only these paths are ever deleted.
_STAGING_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfline-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a new scratch folder."""
    return f"{_shared_root(spark)}/shelfline/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, *partition_columns: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it is computed only once.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint``, it also allows column
    pruning on later reads and gives the optimizer an accurate size when it chooses a join strategy.
    """
    path = scratch_folder(frame.sparkSession, "stage")
    frame.write.partitionBy(*partition_columns).parquet(path)
    materialized_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _STAGING_PATHS[materialized_df] = path
    return materialized_df


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(observation, F.count(F.lit(1)).alias("rows"))
    )
    return materialized_df, observation.get["rows"]


def release(*dfs: DataFrame) -> None:
    """Delete the files behind ``materialize`` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _STAGING_PATHS.pop(df, None):
            fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
            fs.delete(hadoop_path, True)


@contextmanager
def discarding_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write in the block instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
