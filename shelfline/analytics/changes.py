"""Change feeds derived from consecutive snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.feeds.catalog import (
    APP_DAY_KEY,
    app_date_window,
    get_daily_stats,
    is_stub,
    with_appid,
)
from shelfline.functions.text import gap_to_null
from shelfline.operators.frames import distinct_days, small_frame
from shelfline.operators.latest import latest_per_key
from shelfline.schemas import DATE, DETAIL_COLUMNS, struct_of
from shelfline.sources.tables import Tables, read_table

_SNAPSHOT_DAY_SCHEMA = struct_of(snapshot_date=DATE, day_before=DATE, day_after=DATE)


def detect_catalog_changes(stats: DataFrame) -> DataFrame:
    """Return the apps added, removed or renamed between consecutive stored snapshots."""
    days = distinct_days(stats)
    adjacent_days = list(zip(days, [None, *days], [*days[1:], None]))
    # Small enough to broadcast: one row per snapshot date.
    calendar = small_frame(stats.sparkSession, adjacent_days, _SNAPSHOT_DAY_SCHEMA)
    app_history = (
        get_daily_stats(stats, "name")
        .join(F.broadcast(calendar), "snapshot_date")
        .withColumns(
            {
                "is_new": ~F.lag("snapshot_date")
                .over(app_date_window())
                .eqNullSafe(F.col("day_before")),
                "is_leaving": ~F.lead("snapshot_date")
                .over(app_date_window())
                .eqNullSafe(F.col("day_after")),
                "name_before": F.lag("name").over(app_date_window()),
            }
        )
    )

    def build_event(day: str, kind: str, old_name: Column, new_name: Column) -> Column:
        fields = {
            "snapshot_date": F.col(day),
            "change_kind": F.lit(kind),
            "old_name": old_name,
            "new_name": new_name,
        }
        return F.struct(
            *[value.alias(field_name) for field_name, value in fields.items()]
        )

    name = F.col("name")
    prev_name = F.col("name_before")
    null_name = F.lit(None).cast("string")
    added_or_renamed = F.when(
        F.col("is_new"), build_event("snapshot_date", "added", null_name, name)
    ).when(
        F.isnotnull("day_before") & ~name.eqNullSafe(prev_name),
        build_event("snapshot_date", "renamed", prev_name, name),
    )
    removed = F.when(
        F.col("is_leaving"), build_event("day_after", "removed", name, null_name)
    )
    return app_history.select(
        "appid", F.inline(F.array(added_or_renamed, removed))
    ).filter(F.isnotnull("change_kind"))


def detect_record_changes(details: DataFrame) -> DataFrame:
    """Return one row per field changed between an app's consecutive non-stub records. Missing values become null."""
    fields = [name for name in DETAIL_COLUMNS if name != "store_appid"]
    values = {name: gap_to_null(name) for name in fields}
    values["required_age"] = F.regexp_replace(values["required_age"], r"\.0\z", "")
    value_array = F.array(*values.values()).alias("new_value")
    records = with_appid(details.filter(~is_stub())).select(
        *APP_DAY_KEY, "record_id", value_array
    )
    with_previous = latest_per_key(records, APP_DAY_KEY, ["record_id"]).withColumns(
        {
            "previous_date": F.lag("snapshot_date").over(app_date_window()),
            "old_value": F.lag("new_value").over(app_date_window()),
        }
    )
    exploded_fields = F.inline(
        F.arrays_zip(F.lit(fields).alias("field_name"), "old_value", "new_value")
    )
    return (
        with_previous.filter(
            F.isnotnull("previous_date") & (F.col("old_value") != F.col("new_value"))
        )
        .select(*APP_DAY_KEY, "previous_date", exploded_fields)
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(*APP_DAY_KEY, "field_name", "previous_date", "old_value", "new_value")
    )


def catalog_daily_changes(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Build a change feed of the apps added, removed or renamed between daily snapshots."""
    return detect_catalog_changes(read_table(spark, data_dir, "app_stats"))


def details_weekly_changes(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Build a field-level change feed of store records between consecutive weekly snapshots."""
    return detect_record_changes(read_table(spark, data_dir, "app_details"))
