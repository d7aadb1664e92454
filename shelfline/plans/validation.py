"""Validate stats records before loading and quarantine invalid ones with their failure reasons."""

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.feeds.catalog import APP_DAY_KEY
from shelfline.functions.text import owners_band, whole_number
from shelfline.operators.frames import union_by_name
from shelfline.operators.joins import lookup_join
from shelfline.operators.layout import DailyLayout
from shelfline.sources.lake import Lake
from shelfline.sources.scratch import materialize
from shelfline.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The persisted clean and quarantined records. Each input record is in exactly one of the two."""

    clean: DataFrame
    quarantine: DataFrame
    clean_count: int
    quarantine_count: int


def _validation_checks() -> dict[str, Column]:
    """Return the validation predicates by name, in reporting order. A null result counts as a failure."""
    price, initial_price, discount = map(
        whole_number, ("price", "initialprice", "discount")
    )
    is_unpriced = F.coalesce("price", "initialprice", "discount").isNull()
    return {
        "appid": F.isnotnull("appid"),
        "name": F.trim("name") != "",
        "counts": (F.col("positive") >= 0)
        & (F.col("negative") >= 0)
        & (F.col("ccu") >= 0),
        "owners": owners_band("owners").isNotNull(),
        "price": is_unpriced | ((price <= initial_price) & (discount <= 100)),
        "superseded": F.isnull("last_record")
        | (F.col("record_id") == F.col("last_record")),
    }


def _with_last_record(stats: DataFrame) -> DataFrame:
    """Repartition for a write by date and add ``last_record``, the highest record ID of each duplicated app-day key.

    Records with the same key are co-located in one write task. Only skewed keys, which span tasks, need a join.
    """
    layout = DailyLayout(stats, exact=False, key="appid")
    id_bounds = {"lowest": F.min("record_id"), "highest": F.max("record_id")}
    last_record = F.when(F.col("lowest") < F.col("highest"), F.col("highest"))

    is_skewed = layout.is_crowded & F.isnotnull("appid")
    bounds_df = (
        stats.filter(is_skewed)
        .groupBy(*APP_DAY_KEY)
        .agg(*[bound.alias(name) for name, bound in id_bounds.items()])
    )
    # Materialize the duplicated keys so that Spark knows their size and can broadcast them if they are few.
    duplicate_keys = materialize(
        bounds_df.select(*APP_DAY_KEY, last_record.alias("last_record")).filter(
            F.isnotnull("last_record")
        )
    )
    combined_df = union_by_name(
        [
            stats.filter(~is_skewed),
            lookup_join(stats.filter(is_skewed), duplicate_keys, APP_DAY_KEY, "left"),
        ]
    )
    return layout.arrange(combined_df, **id_bounds).withColumn(
        "last_record", F.coalesce("last_record", last_record)
    )


def with_failure_reasons(stats: DataFrame) -> DataFrame:
    """Repartition for a write by date and add ``reasons``: the comma-separated failed checks, or null if none."""
    failed_checks = F.concat_ws(
        ",",
        *[
            F.when(~check.eqNullSafe(True), name)
            for name, check in _validation_checks().items()
        ]
    )
    checked_df = _with_last_record(stats).select(
        *stats.columns, failed_checks.alias("reasons")
    )
    return checked_df.withColumn("reasons", F.nullif("reasons", F.lit("")))


def validate_stats(stats: DataFrame, lake: Lake) -> ValidationResult:
    """Write each record once, in one pass, to ``validated_stats/verdict=clean`` or ``=quarantine``, by day."""
    checked_df = with_failure_reasons(stats)
    verdict = F.when(F.isnull("reasons"), "clean").otherwise("quarantine")
    stored_df = lake.overwrite(
        "validated_stats",
        checked_df.withColumn("verdict", verdict),
        "verdict",
        "snapshot_date",
    )
    counts = Counter(dict(stored_df.groupBy("verdict").count().collect()))
    log.info(
        "%d records are clean and %d are in quarantine",
        counts["clean"],
        counts["quarantine"],
    )
    return ValidationResult(
        clean=stored_df.filter(F.col("verdict") == "clean").select(*stats.columns),
        quarantine=stored_df.filter(F.col("verdict") == "quarantine").drop("verdict"),
        clean_count=counts["clean"],
        quarantine_count=counts["quarantine"],
    )


def stats_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stats history and list the quarantined records with their reasons."""
    result = validate_stats(
        read_table(spark, data_dir, "app_stats"), Lake.scratch(spark)
    )
    return result.quarantine.select("record_id", "snapshot_date", "appid", "reasons")
