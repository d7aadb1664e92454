"""Test write atomicity and read behavior of stored tables."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfline.schemas import BIGINT, DATE, TEXT, struct_of
from shelfline.sources import files, versioned
from shelfline.sources.increments import IncrementalTable
from shelfline.sources.lake import Lake
from shelfline.sources.loads import split_into_loads
from shelfline.sources.scratch import (
    discarding_shuffles,
    materialize,
    release,
    scratch_folder,
)
from shelfline.sources.snapshots import read_snapshots
from shelfline.sources.tables import read_with_merged_schema
from shelfline.sources.warehouse import (
    JdbcWarehouse,
    RowCountMismatchError,
    embedded_warehouse,
)
from tests.compare import assert_same_rows, rows, values
from tests.landed import day, create_df, stats_row
from tests.stops import stopping_at

NOTES_SCHEMA = struct_of(id=BIGINT, text=TEXT)
SNAPSHOT_SCHEMA = struct_of(id=BIGINT, snapshot_date=DATE)


def test_versioned_table_can_be_overwritten_by_dataframe_that_reads_it(lake):
    table = lake.versioned("notes", NOTES_SCHEMA)
    assert table.read().isEmpty()
    table.append(create_df(NOTES_SCHEMA, [(1, "a")]), {"load": 1})
    table.overwrite(table.read().withColumn("id", F.col("id") + 1))
    reopened = lake.versioned("notes", NOTES_SCHEMA)
    assert (rows(reopened.read()), reopened.progress) == ([(2, "a")], {"load": 1})
    assert len(reopened.unused_folders()) == 1


def test_failed_write_leaves_rows_and_progress_unchanged(lake, spark):
    table = lake.versioned("notes", NOTES_SCHEMA)
    table.overwrite(create_df(NOTES_SCHEMA, [(1, "a")]), {"load": 1})
    with pytest.raises(PySparkException, match="stopped"):
        table.overwrite(
            spark.range(2).withColumn("text", F.raise_error("stopped").cast(TEXT)),
            {"load": 2},
        )
    reopened = lake.versioned("notes", NOTES_SCHEMA)
    assert (rows(reopened.read()), reopened.progress) == ([(1, "a")], {"load": 1})


def test_conflicting_write_fails_without_overwriting_first_commit(lake):
    first_writer = lake.versioned("notes", NOTES_SCHEMA)
    second_writer = lake.versioned("notes", NOTES_SCHEMA)
    first_writer.overwrite(create_df(NOTES_SCHEMA, [(1, "a")]))
    with pytest.raises(FileExistsError):
        second_writer.overwrite(create_df(NOTES_SCHEMA, [(2, "b")]))
    assert values(lake.versioned("notes", NOTES_SCHEMA).read(), "id") == [1]


def test_replace_days_leaves_other_partitions_unchanged(lake):
    table = lake.dated("history", SNAPSHOT_SCHEMA)
    table.overwrite(create_df(SNAPSHOT_SCHEMA, [(1, day(0)), (2, day(1)), (3, day(2))]))
    first_day_files = table.read_days([day(0)]).inputFiles()
    table.replace_days(create_df(SNAPSHOT_SCHEMA, [(4, day(1))]), [day(1), day(2)])
    assert rows(table.read()) == [(1, day(0)), (4, day(1))]
    assert table.read_days([day(0)]).inputFiles() == first_day_files


def test_small_files_are_compacted_without_rewriting_other_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "WRITES_PER_MERGE", 3)
    table = versioned.BucketedTable(
        spark, str(tmp_path), SNAPSHOT_SCHEMA, ["id"], "snapshot_date"
    )
    table.append(create_df(SNAPSHOT_SCHEMA, [(1, day(0))]))
    first_day_files = set(table.read().inputFiles())
    file_counts = []
    for _ in range(10):
        table.append(create_df(SNAPSHOT_SCHEMA, [(1, day(1))]))
        file_counts.append(len(set(table.read().inputFiles()) - first_day_files))
    assert file_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert rows(table.read()) == [(1, day(0))] + [(1, day(1))] * 10


def test_failure_during_compaction_leaves_table_unchanged(lake, monkeypatch):
    monkeypatch.setattr(versioned, "WRITES_PER_MERGE", 2)
    lake.bucketed("notes", NOTES_SCHEMA, "id").append(
        create_df(NOTES_SCHEMA, [(1, "a")]), {"load": 1}
    )
    with stopping_at(versioned.BucketedTable, "_scan"):
        lake.bucketed("notes", NOTES_SCHEMA, "id").append(
            create_df(NOTES_SCHEMA, [(1, "b")]), {"load": 2}
        )
    reopened = lake.bucketed("notes", NOTES_SCHEMA, "id")
    assert (rows(reopened.read()), reopened.progress["load"]) == ([(1, "a")], 1)
    reopened.append(create_df(NOTES_SCHEMA, [(1, "b")]), {"load": 2})
    assert (rows(reopened.read()), len(reopened.read().inputFiles())) == (
        [(1, "a"), (1, "b")],
        1,
    )


def test_incremental_write_is_idempotent(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path / "table"), NOTES_SCHEMA)
    for batch_id in (0, 1, 1):
        table.write(create_df(NOTES_SCHEMA, [(batch_id, "a")]), batch_id)
    assert (values(table.read(), "id"), values(table.read(before=1), "id")) == (
        [0, 1],
        [0],
    )


def test_read_snapshots_matches_columns_by_name_and_ignores_subdirectories(
    spark, tmp_path
):
    create_df("id bigint", [(1,)]).write.parquet(f"{tmp_path}/{day(0)}")
    create_df("extra int, text string, id bigint", [(9, "b", 2)]).write.mode(
        "append"
    ).parquet(f"{tmp_path}/{day(0)}")
    create_df(NOTES_SCHEMA, [(3, "listed")]).write.parquet(
        f"{tmp_path}/{day(0)}/remaining_apps"
    )
    create_df(NOTES_SCHEMA, [(4, "d")]).write.parquet(
        f"{tmp_path}/snapshot_date={day(7)}"
    )
    assert rows(read_snapshots(spark, str(tmp_path), NOTES_SCHEMA)) == [
        (1, None, day(0)),
        (2, "b", day(0)),
        (4, "d", day(7)),
    ]
    assert values(
        read_snapshots(spark, str(tmp_path), NOTES_SCHEMA, until=day(6)), "id"
    ) == [1, 2]
    assert read_snapshots(spark, f"{tmp_path}/missing", NOTES_SCHEMA).isEmpty()


def test_merged_schema_includes_columns_from_all_files(spark, tmp_path):
    create_df("id bigint, text string", [(1, "a"), (1, "a"), (2, None)]).write.parquet(
        f"{tmp_path}/notes.parquet"
    )
    create_df("extra int, id bigint", [(9, 3)]).write.mode("append").parquet(
        f"{tmp_path}/notes.parquet"
    )
    actual = rows(
        read_with_merged_schema(spark, str(tmp_path), "notes"), "id", "text", "extra"
    )
    assert actual == [(1, "a", None), (1, "a", None), (2, None, None), (3, None, 9)]


def test_late_row_changes_only_its_own_load_extent():
    stored_stats = [stats_row(1), stats_row(1, on=1)]
    loads_before, loads_after = (
        split_into_loads(
            create_df("app_stats", stats), F.col("snapshot_date"), "record_id"
        )
        for stats in (stored_stats, [*stored_stats, stats_row(2)])
    )
    assert [
        old.extent == new.extent for old, new in zip(loads_before, loads_after)
    ] == [False, True]


@pytest.mark.parametrize("name", ["", "..", "../other", "a/b", "a; drop table b"])
def test_lake_rejects_unsafe_table_names(lake, name):
    with pytest.raises(ValueError, match="plain table name"):
        lake.path(name)


def test_lake_rejects_root_with_glob_characters(spark):
    with pytest.raises(ValueError, match="pattern"):
        Lake(spark, "lake [1]")


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "stage")


def test_jdbc_overwrite_replaces_table_and_round_trips_values(spark):
    warehouse = embedded_warehouse(spark)
    expected = [
        (2**63 - 1, " a "),
        (-(2**63), ""),
        (None, None),
        (5, "工\U0001f3b2" * 40_000),
        (6, "b"),
        (6, "b"),
    ]
    warehouse.overwrite("notes", create_df(NOTES_SCHEMA, [(1, "earlier")]))
    warehouse.overwrite("notes", create_df(NOTES_SCHEMA, expected))
    assert_same_rows(warehouse.read("notes", NOTES_SCHEMA), expected)


def test_failed_jdbc_overwrite_preserves_rows_and_drops_staging_table(
    spark, monkeypatch
):
    warehouse = embedded_warehouse(spark)
    warehouse.overwrite("kept", create_df(NOTES_SCHEMA, [(1, "old")]))
    table_count = warehouse.row_count("sys.systables")
    # The database does not support NaN, so this load fails during the insert.
    with pytest.raises(Exception, match="outside the range"):
        warehouse.overwrite("kept", create_df("id double", [(1.0,), (float("nan"),)]))
    with monkeypatch.context() as patch, pytest.raises(RowCountMismatchError):
        patch.setattr(JdbcWarehouse, "row_count", lambda self, name: 2)
        warehouse.overwrite("kept", create_df(NOTES_SCHEMA, [(2, "new")]))
    assert (
        rows(warehouse.read("kept", NOTES_SCHEMA)) == [(1, "old")]
        and warehouse.row_count("sys.systables") == table_count
    )


def test_credentials_are_read_from_environment_and_hidden_from_repr(spark, monkeypatch):
    # The URL and password are dummy test values.
    monkeypatch.setenv("SHELFLINE_JDBC_URL", "jdbc:postgresql://db.example/catalog")
    monkeypatch.setenv("SHELFLINE_JDBC_PASSWORD", "made-up")
    warehouse = JdbcWarehouse.from_environment(spark)
    assert warehouse.password == "made-up"
    assert "made-up" not in repr(warehouse) and "db.example" not in repr(warehouse)


def test_release_deletes_only_dataframes_materialized_by_this_process(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    external_df, staged_df, retained_df = spark.read.parquet(
        str(tmp_path / "given")
    ), *map(materialize, [spark.range(3)] * 2)
    staged_files = staged_df.inputFiles()
    release(external_df, staged_df, staged_df, retained_df.select("id"))
    assert (external_df.count(), retained_df.count()) == (3, 3) and not any(
        files.exists(spark, file) for file in staged_files
    )


def test_discarding_shuffles_deletes_shuffle_files_eagerly(spark):
    def list_shuffle_files() -> set:
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    with discarding_shuffles(spark):
        materialize(spark.range(1000).repartition(5, "id"))
    time.sleep(1)
    assert list_shuffle_files() <= files_before
