"""A star schema over both feeds: a daily fact table, an SCD Type 2 app dimension, and a genre bridge table."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.feeds import catalog
from shelfline.functions.text import comma_list, whole_number
from shelfline.operators.frames import latest_day, union_by_name
from shelfline.operators.latest import latest_per_key
from shelfline.operators.ordering import with_row_number
from shelfline.schemas import BIGINT, DATE, INT, TEXT, struct_of
from shelfline.sources.lake import Lake
from shelfline.sources.loads import (
    extents_to_progress,
    find_pending_loads,
    split_into_loads,
)
from shelfline.sources.scratch import materialize, release
from shelfline.sources.tables import read_tables
from shelfline.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_ATTRIBUTES = ["name", "publisher", "type", "genre_ids"]
_MEASURES = ["ccu", "usd_cents"]
APP_VERSION_SCHEMA = struct_of(
    app_key=BIGINT,
    appid=BIGINT,
    valid_from=DATE,
    valid_to=DATE,
    **dict.fromkeys(_ATTRIBUTES, TEXT),
)
GENRE_BRIDGE_SCHEMA = struct_of(app_key=BIGINT, genre_id=INT)
DAILY_FACT_SCHEMA = struct_of(
    app_key=BIGINT, snapshot_date=DATE, **dict.fromkeys(_MEASURES, BIGINT)
)


class ReferentialIntegrityError(RuntimeError):
    """Raised when a fact or bridge row doesn't match exactly one dimension row."""


def _get_watermark(table: VersionedTable) -> dt.date:
    return dt.date.fromisoformat(
        table.progress.get("last_day", dt.date.min.isoformat())
    )


def _filter_after_watermark(
    table: VersionedTable, df: DataFrame, date_col: str
) -> DataFrame:
    """Return the rows whose ``date_col`` is after the table's watermark."""
    return df.filter(F.col(date_col) > _get_watermark(table)) if table.version else df


def _join_details_as_of(daily_df: DataFrame, details: DataFrame) -> DataFrame:
    """As-of join each daily row to the type and genres of the app's latest non-stub record, using a forward fill."""
    non_stub_df = catalog.with_appid(details.filter(~catalog.is_stub())).select(
        *catalog.APP_DAY_KEY, "record_id", "type", "genres"
    )
    record_struct = F.struct(
        "type", comma_list(catalog.genre_ids()).alias("genre_ids")
    ).alias("record")
    records_df = latest_per_key(non_stub_df, catalog.APP_DAY_KEY, ["record_id"]).select(
        *catalog.APP_DAY_KEY, record_struct
    )
    timeline_df = union_by_name([records_df, daily_df]).withColumn(
        "is_day", F.isnull("record")
    )
    latest_record = F.last("record", ignorenulls=True).over(
        Window.partitionBy("appid").orderBy("snapshot_date", "is_day")
    )
    return (
        timeline_df.withColumn("record", latest_record)
        .filter("is_day")
        .select(*daily_df.columns, "record.*")
    )


def _merge_open_versions(versions_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Return the open versions, closed where ``daily_df`` changes their attributes, plus new versions with no surrogate key."""
    combined_df = union_by_name(
        [
            versions_df.filter(F.isnull("valid_to")),
            daily_df.withColumnRenamed("snapshot_date", "valid_from"),
        ]
    )
    app_window = Window.partitionBy("appid").orderBy("valid_from")
    attributes = F.struct(*_ATTRIBUTES)
    version_starts_df = combined_df.withColumn(
        "is_same", attributes.eqNullSafe(F.lag(attributes).over(app_window))
    ).filter("not is_same")
    return version_starts_df.withColumn(
        "valid_to", F.lead("valid_from").over(app_window)
    ).select(*APP_VERSION_SCHEMA.names)


class StarSchema:
    """Manages the lake tables ``dim_app``, ``bridge_app_genre`` and ``fact_app_day``.

    Each table tracks its own watermark. They are updated in the order listed, so no row ever
    references a missing dimension version, and a load interrupted between tables can safely be rerun.
    """

    def __init__(self, lake: Lake):
        self.apps = lake.versioned("dim_app", APP_VERSION_SCHEMA)
        self.genres = lake.versioned("bridge_app_genre", GENRE_BRIDGE_SCHEMA)
        self.facts = lake.dated("fact_app_day", DAILY_FACT_SCHEMA)

    def load(
        self, stats: DataFrame, details: DataFrame, until: dt.date = dt.date.max
    ) -> None:
        """Load the days after the watermark, up to and including ``until``, and check referential integrity.

        Surrogate keys and loaded days are immutable, so late-arriving rows only trigger a warning. Use
        ``until`` to defer days that are still expecting data.
        """
        date_col = F.col("snapshot_date")
        watermark = _get_watermark(self.facts)
        pending_loads = find_pending_loads(
            split_into_loads(stats.filter(date_col <= until), date_col, "record_id"),
            self.facts.progress,
        )
        if late_load_names := [
            load.name for load in pending_loads if load.day <= watermark
        ]:
            log.warning(
                "rows have landed for days that are already loaded: %s",
                ", ".join(late_load_names),
            )
        if new_loads := [load for load in pending_loads if load.day > watermark]:
            last_day = new_loads[-1].day
            price = whole_number("price").alias("usd_cents")
            new_stats_df = stats.filter(date_col.between(new_loads[0].day, last_day))
            daily_df = catalog.get_daily_stats(
                new_stats_df, "name", "publisher", "ccu", price
            )
            daily_df = materialize(
                _join_details_as_of(daily_df, details.filter(date_col <= last_day))
            )
            self._extend_dimension(daily_df, last_day)
            self._extend_bridge()
            versions_df = self.apps.read().select(
                "app_key", "appid", "valid_from", "valid_to"
            )
            in_validity_range = (F.col("valid_from") <= date_col) & (
                F.isnull("valid_to") | (date_col < F.col("valid_to"))
            )
            facts_df = (
                daily_df.join(versions_df, "appid")
                .filter(in_validity_range)
                .select(*DAILY_FACT_SCHEMA.names)
            )
            progress = {
                "last_day": last_day.isoformat(),
                **extents_to_progress(new_loads),
            }
            self.facts.append(facts_df.hint("rebalance", "snapshot_date"), progress)
            release(daily_df)
        self.check()

    def check(self) -> None:
        """Raise ``ReferentialIntegrityError`` unless every fact and bridge row matches exactly one dimension row."""
        foreign_keys_df = (
            self.facts.read()
            .select("app_key")
            .union(self.genres.read().select("app_key"))
        )
        all_keys_df = union_by_name(
            [foreign_keys_df, self.apps.read().select("app_key", "appid")]
        )
        if (
            violation := all_keys_df.groupBy("app_key")
            .agg(F.count("appid").alias("versions"))
            .filter("versions != 1")
            .first()
        ):
            raise ReferentialIntegrityError(
                f"app_key {violation.app_key} has {violation.versions} rows in {self.apps.root}"
            )

    def described_facts(self) -> DataFrame:
        """Return all facts joined to their dimension attributes."""
        joined_df = self.facts.read().join(self.apps.read(), "app_key")
        return joined_df.select(
            *catalog.APP_DAY_KEY,
            "app_key",
            "valid_from",
            "valid_to",
            *_ATTRIBUTES,
            *_MEASURES,
        )

    def _extend_dimension(self, daily_df: DataFrame, last_day: dt.date) -> None:
        if last_day <= _get_watermark(self.apps):
            return
        existing_df = self.apps.read()
        merged_df = materialize(
            _merge_open_versions(
                existing_df,
                _filter_after_watermark(self.apps, daily_df, "snapshot_date"),
            )
        )
        new_versions_df = with_row_number(
            merged_df.filter(F.isnull("app_key")),
            ["app_key"],
            ["valid_from", "appid"],
            "number",
        )
        max_key = existing_df.agg(F.max("app_key")).first()[0] or 0
        keyed_df = new_versions_df.withColumn(
            "app_key", F.col("number") + max_key
        ).drop("number")
        version_dfs = [
            existing_df.filter(F.isnotnull("valid_to")),
            merged_df.filter(F.isnotnull("app_key")),
            keyed_df,
        ]
        self.apps.overwrite(
            union_by_name(version_dfs), {"last_day": last_day.isoformat()}
        )
        release(merged_df)

    def _extend_bridge(self) -> None:
        new_versions_df = _filter_after_watermark(
            self.genres, self.apps.read(), "valid_from"
        )
        bridge_df = new_versions_df.select(
            "app_key",
            F.explode(F.split("genre_ids", ",").cast("array<int>")).alias("genre_id"),
        )
        self.genres.append(
            bridge_df, {"last_day": _get_watermark(self.apps).isoformat()}
        )


def warehouse_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all days except the latest into a star schema, then the latest; return the facts with dimension attributes."""
    stats, details = read_tables(spark, data_dir, "app_stats", "app_details")
    star_schema = StarSchema(Lake.scratch(spark))
    if last_day := latest_day(stats):
        star_schema.load(stats, details, until=last_day - dt.timedelta(days=1))
        star_schema.load(stats, details)
    return star_schema.described_facts()
