"""Data quality reports: field profiling, parse failures and reconciliation between the two feeds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfline.feeds.catalog import RECENCY_ORDER, get_daily_stats, is_stub, with_appid
from shelfline.feeds.detail_responses import field_json_types, with_identity
from shelfline.functions.literals import literal_to_json
from shelfline.functions.nested import is_complete
from shelfline.functions.text import GAP_TEXTS, is_gap
from shelfline.operators.frames import latest_day, union_by_name
from shelfline.operators.latest import deduplicate_by_id
from shelfline.schemas import DETAIL_COLUMNS, TEXT
from shelfline.sources.scratch import materialize
from shelfline.sources.tables import (
    Tables,
    read_table,
    read_tables,
    read_with_merged_schema,
)

CHILD_COLUMNS = ("price_overview", "metacritic", "categories", "genres")


def profile_fields(responses: DataFrame) -> DataFrame:
    """Count details records by top-level field and JSON type."""
    records = deduplicate_by_id(
        responses.select("fetch_id", "appid", "body"), "fetch_id"
    )
    field_types = F.map_entries(field_json_types())
    # Append a null sentinel to each record so the same pass also yields the total record count.
    fields = records.select(
        F.inline(F.concat(field_types, F.array(F.lit(None)))).alias(
            "field_name", "json_kind"
        )
    )
    counts = materialize(
        fields.groupBy("field_name", "json_kind").agg(
            F.count("*").alias("record_count")
        )
    )
    total_records = (
        counts.filter(F.isnull("field_name")).select("record_count").scalar()
    )
    non_null_type_count = F.count_if(F.col("json_kind") != "null").over(
        Window.partitionBy("field_name")
    )
    return counts.filter(F.isnotnull("field_name")).select(
        "*",
        (F.col("record_count") / total_records).alias("share"),
        F.col("field_name").isin(DETAIL_COLUMNS).alias("declared"),
        (non_null_type_count > 1).alias("mixed"),
    )


def find_redirects(responses: DataFrame) -> DataFrame:
    """Return mismatched pairs of requested and returned app IDs, with response counts and first/last seen times."""
    # The generator blocks predicate pushdown of the filter below, which would evaluate the parse again.
    store_appid = F.explode(F.array("identity.store_appid")).alias("store_appid")
    parsed = with_identity(responses).select(
        "fetch_id", "fetched_at", "appid", store_appid
    )
    return (
        parsed.filter("store_appid != appid")
        .distinct()
        .groupBy("appid", "store_appid")
        .agg(
            F.count("*").alias("response_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def _count_column_values(df: DataFrame, union_schema: StructType) -> DataFrame:
    """Count rows, non-null values and placeholders for each column of ``union_schema`` in one scan of ``df``."""

    def build_column_stats(field: StructField) -> Column:
        is_present = field.name in df.columns
        column = F.col(f"`{field.name}`")
        placeholder_count = (
            F.count_if(column.isin(*GAP_TEXTS))
            if is_present and field.dataType == TEXT
            else F.lit(0)
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            (F.count(column) if is_present else F.lit(None)).alias("values"),
            placeholder_count.alias("gap_texts"),
        )

    totals = df.agg(
        F.count("*").alias("rows"),
        F.array(*map(build_column_stats, union_schema)).alias("columns"),
    )
    return totals.select("rows", F.inline_outer("columns"))


def profile_union(feed_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every column in the union by name of two DataFrames, keyed by feed name.

    The union only supplies the schema. Each DataFrame is aggregated separately to skip null-padded columns.
    """
    union_schema = union_by_name(feed_dfs.values()).schema
    profiles = union_by_name(
        _count_column_values(df, union_schema).withColumn("feed", F.lit(name))
        for name, df in feed_dfs.items()
    )
    return profiles.groupBy("column_name", "data_type").agg(
        F.when(F.count("values") > 1, "both")
        .otherwise(F.max_by("feed", "values"))
        .alias("found_in"),
        F.sum("rows").alias("row_count"),
        F.sum("values").alias("non_null_count"),
        F.sum("gap_texts").alias("gap_text_count"),
    )


def profile_nested_parse_status(
    details: DataFrame, columns: Sequence[str] = CHILD_COLUMNS
) -> DataFrame:
    """Count missing, strictly parseable, recoverable and malformed values per week and nested column."""
    status_names = ("gap", "strict", "literal_only", "broken")
    parse_statuses = F.transform(
        F.array(*columns),
        lambda text: F.when(is_gap(text), "gap")
        .when(is_complete(text, single_quotes=True), "strict")
        .when(literal_to_json(text).isNotNull(), "literal_only")
        .otherwise("broken"),
    )
    records = details.select(
        "record_id", "snapshot_date", parse_statuses.alias("verdicts")
    ).distinct()
    status_by_column = F.explode(
        F.map_from_arrays(F.lit(list(columns)), "verdicts")
    ).alias("column_name", "verdict")
    return (
        records.select("snapshot_date", status_by_column)
        .groupBy("snapshot_date", "column_name")
        .agg(
            *[
                F.count_if(F.col("verdict") == name).alias(f"{name}_count")
                for name in status_names
            ]
        )
    )


def compute_feed_coverage(stats: DataFrame, details: DataFrame) -> DataFrame:
    """Compare feed coverage and names for each app in the latest stats snapshot or any details snapshot."""
    latest_stats = get_daily_stats(
        stats.filter(F.col("snapshot_date") == latest_day(stats)),
        F.col("name").alias("stats_name"),
    )
    non_stub_record = F.when(~is_stub(), F.struct(*RECENCY_ORDER, "name"))
    latest_details = (
        with_appid(details)
        .groupBy("appid")
        .agg(F.max(non_stub_record).alias("record"), F.count("*").alias("rows"))
    )
    coverage = (
        F.when(F.isnull("snapshot_date"), "details_only")
        .when(F.isnotnull("record"), "both")
        .when(F.isnotnull("rows"), "stub_only")
        .otherwise("stats_only")
    )
    return latest_stats.join(latest_details, "appid", "full").select(
        "appid",
        coverage.alias("coverage"),
        "stats_name",
        F.col("record.name").alias("details_name"),
        F.col("record.snapshot_date").alias("details_date"),
        (F.col("stats_name") == F.col("record.name")).alias("names_equal"),
    )


def payload_field_profile(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Profile the details feed's observed fields and types, flagging fields missing from the declared schema."""
    return profile_fields(read_table(spark, data_dir, "detail_payloads"))


def store_redirects(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Find app IDs that the store redirects to another app and that therefore never count as fetched."""
    return find_redirects(read_table(spark, data_dir, "detail_payloads"))


def feeds_union_profile(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Profile the snapshots of both feeds using schemas merged from their files."""
    return profile_union(
        {
            feed: read_with_merged_schema(spark, data_dir, f"app_{feed}")
            for feed in ("stats", "details")
        }
    )


def nested_text_audit(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Report how many nested values the four child tables silently drop and how many are recoverable."""
    return profile_nested_parse_status(read_table(spark, data_dir, "app_details"))


def feed_coverage_reconciliation(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Reconcile the feeds to find missing details, delisted apps and name mismatches."""
    return compute_feed_coverage(
        *read_tables(spark, data_dir, "app_stats", "app_details")
    )
