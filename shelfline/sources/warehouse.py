"""Sinks for output tables: a folder of Parquet tables, or a relational database over JDBC."""

import os
import re
import uuid
from contextlib import closing, suppress
from dataclasses import dataclass, field
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import DateType, LongType, StructType

from shelfline.sources.scratch import materialize_with_count, release


class RowCountMismatchError(RuntimeError):
    """Raised when the number of rows written differs from the expected count."""


class Warehouse(Protocol):
    """Interface for the sinks into which jobs load their tables."""

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Create or replace the table."""

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read the columns of ``schema`` from a loaded table."""


def validate_table_name(name: str) -> str:
    """Return ``name`` if it is safe in both paths and SQL statements; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", name, re.ASCII):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


@dataclass(frozen=True)
class ParquetWarehouse:
    """A warehouse with one Parquet folder per table under ``root``."""

    spark: SparkSession
    root: str

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Create or replace the table."""
        df.write.mode("overwrite").parquet(f"{self.root}/{validate_table_name(name)}")

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read the columns of ``schema`` from a loaded table."""
        return self.spark.read.schema(schema).parquet(
            f"{self.root}/{validate_table_name(name)}"
        )


@dataclass(frozen=True)
class JdbcWarehouse:
    """A database with standard identifier quoting, such as PostgreSQL, whose JDBC driver is on the classpath.

    ``connections`` limits the number of concurrent connections per table.
    """

    spark: SparkSession
    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    jdbc_class: str | None = None
    connections: int = 16
    batch_size: int = 10_000

    @classmethod
    def from_environment(
        cls, spark: SparkSession, url: str | None = None
    ) -> "JdbcWarehouse":
        """Create a warehouse from ``SHELFLINE_JDBC_*`` environment variables. An explicit ``url`` takes precedence."""
        return cls(
            spark,
            url or os.environ["SHELFLINE_JDBC_URL"],
            user=os.environ.get("SHELFLINE_JDBC_USER"),
            password=os.environ.get("SHELFLINE_JDBC_PASSWORD"),
            jdbc_class=os.environ.get("SHELFLINE_JDBC_CLASS"),
        )

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Load a staging table, verify its row count, and swap it in for the target in one transaction.

        Readers see the old rows until the swap, or if the load fails. Each task commits independently,
        so a task retried after executor loss can insert duplicates. On a row count mismatch, the load
        is retried once from a materialized copy of ``df`` before an error is raised.
        """
        schema, dot, _ = validate_table_name(name).rpartition(".")
        staging_table = f"{schema}{dot}staging_{uuid.uuid4().hex}"
        materialized_df, expected_count = materialize_with_count(df)
        writer = (
            materialized_df.write.format("jdbc")
            .mode("overwrite")
            .options(**self._connection())
        )
        try:
            for _ in range(2):
                writer.save(
                    dbtable=staging_table,
                    numPartitions=self.connections,
                    batchsize=self.batch_size,
                )
                loaded_count = self.row_count(staging_table)
                if loaded_count == expected_count:
                    return self._swap_in(staging_table, name)
            raise RowCountMismatchError(
                f"{loaded_count} rows arrived for {name} in a load of {expected_count}"
            )
        except Exception:
            with suppress(Py4JJavaError):
                self._transact(f"DROP TABLE {staging_table}")
            raise
        finally:
            release(materialized_df)

    def row_count(self, name: str) -> int:
        """Return a table's row count, computed in the database."""
        return (
            self._reader()
            .load(query=f"SELECT COUNT(*) AS n FROM {validate_table_name(name)}")
            .first()[0]
        )

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read the columns of ``schema`` in parallel, partitioning on its first bigint or date column."""
        reader = self._reader().option("dbtable", validate_table_name(name))
        partition_column = next(
            (f.name for f in schema if isinstance(f.dataType, (LongType, DateType))),
            None,
        )
        if partition_column:
            bounds_query = f'SELECT MIN("{partition_column}") AS lowest, MAX("{partition_column}") AS highest FROM {name}'
            lower, upper = self._reader().load(query=bounds_query).first()
            if lower != upper:
                reader.options(
                    partitionColumn=partition_column,
                    lowerBound=lower,
                    upperBound=upper,
                    numPartitions=self.connections,
                )
        return reader.load().select(*schema.names)

    def _swap_in(self, staging_table: str, name: str) -> None:
        rename_sql = (
            "RENAME TABLE {} TO {}"
            if self.url.startswith("jdbc:derby:")
            else "ALTER TABLE {} RENAME TO {}"
        )
        statements = [rename_sql.format(staging_table, name.rpartition(".")[2])]
        with suppress(Py4JJavaError):
            self._transact(f"SELECT 1 FROM {name} WHERE 1 = 0")
            statements.insert(0, f"DROP TABLE {name}")
        self._transact(*statements)

    def _transact(self, *statements: str) -> None:
        """Execute the statements in one transaction, using Spark's JDBC connection factory."""
        jvm_sql = self.spark._jvm.org.apache.spark.sql
        python_utils = self.spark._jvm.PythonUtils
        options = jvm_sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "none", python_utils.toScalaMap(self._connection())
        )
        with closing(
            jvm_sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for sql_text in statements:
                    with closing(connection.createStatement()) as statement:
                        statement.execute(sql_text)
                connection.commit()
            finally:
                connection.rollback()

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            fetchsize=self.batch_size, **self._connection()
        )

    def _connection(self) -> dict[str, str]:
        options = {
            "url": self.url,
            "user": self.user,
            "password": self.password,
            "driver": self.jdbc_class,
        }
        return {name: value for name, value in options.items() if value is not None}


def embedded_warehouse(spark: SparkSession) -> JdbcWarehouse:
    """Return an in-memory Derby warehouse for testing JDBC loads without a server."""
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "executors can't reach an embedded database; load a JdbcWarehouse with an address instead"
        )
    properties = spark._jvm.java.lang.System.getProperties()
    properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return JdbcWarehouse(
        spark, "jdbc:derby:memory:shelfline;create=true", connections=4
    )
