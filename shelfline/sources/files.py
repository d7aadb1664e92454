"""File operations that the DataFrame API lacks, for any Hadoop file system configured on the cluster."""

from collections.abc import Iterable

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def total_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    """Return the total size of the given files in bytes."""
    return sum(
        fs.getFileStatus(hadoop_path).getLen()
        for fs, hadoop_path in (resolve_hadoop_path(spark, path) for path in paths)
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those Spark treats as hidden, or ``[]`` if it is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename the file or folder ``draft`` to ``path``. Fail if the target already exists."""
    fs, target = resolve_hadoop_path(spark, path)
    fs.mkdirs(target.getParent())
    if fs.exists(target):
        raise FileExistsError(path)
    if not fs.rename(resolve_hadoop_path(spark, draft)[1], target):
        raise OSError(f"could not rename {draft} to {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
