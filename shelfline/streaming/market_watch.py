"""Streaming views of the stats feed: publisher totals and record low price alerts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfline.feeds.catalog import (
    APP_DAY_KEY,
    RECENCY_ORDER,
    app_date_window,
    get_daily_stats,
)
from shelfline.functions.text import whole_number
from shelfline.operators.frames import union_by_name
from shelfline.operators.latest import latest_per_key
from shelfline.schemas import BIGINT, DATE, TEXT, struct_of
from shelfline.sources.scratch import materialize, release
from shelfline.sources.versioned import BucketedTable, Part
from shelfline.streaming.job import (
    StreamJob,
    append_idempotently,
    increment_progress,
    has_applied,
    replay,
)

_SUM_COLUMNS = ("ccu", "positive", "negative")
_CURRENT_APP_SCHEMA = struct_of(
    appid=BIGINT,
    snapshot_date=DATE,
    record_id=BIGINT,
    publisher=TEXT,
    **dict.fromkeys(_SUM_COLUMNS, BIGINT),
)
_SUMS_SCHEMA = struct_of(
    app_count=BIGINT, **{f"{name}_sum": BIGINT for name in _SUM_COLUMNS}
)
_DATED_SUMS_SCHEMA = struct_of(_SUMS_SCHEMA, snapshot_date=DATE)
# ``by_date`` holds the sums per snapshot date, so ``newest_date`` can be recomputed when rows are retracted.
PUBLISHER_TOTALS_SCHEMA = struct_of(
    struct_of(publisher=TEXT),
    _SUMS_SCHEMA,
    newest_date=DATE,
    by_date=ArrayType(_DATED_SUMS_SCHEMA),
)
_DAILY_PRICE_SCHEMA = struct_of(appid=BIGINT, snapshot_date=DATE, price_cents=BIGINT)
RECORD_LOW_SCHEMA = struct_of(
    _DAILY_PRICE_SCHEMA, previous_low=BIGINT, previous_low_date=DATE
)


def _publisher_deltas(apps_df: DataFrame, sign: int) -> DataFrame:
    """Return each app's contribution to its publisher's totals. A ``sign`` of -1 produces retractions."""
    metrics = [F.lit(1), *map(F.zeroifnull, _SUM_COLUMNS)]
    delta_cols = [
        (sign * metric).alias(name) for name, metric in zip(_SUMS_SCHEMA.names, metrics)
    ]
    return apps_df.filter(F.col("publisher") != "").select(
        "publisher", *delta_cols, "snapshot_date"
    )


class PublisherTotals(StreamJob):
    """Maintains per-publisher ``totals`` over each app's latest record."""

    source = "app_stats"
    columns = _CURRENT_APP_SCHEMA.names

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.totals = BucketedTable(
            spark, f"{root}/totals", PUBLISHER_TOTALS_SCHEMA, ["publisher"]
        )
        self._apps = BucketedTable(
            spark, f"{root}/apps", _CURRENT_APP_SCHEMA, ["appid"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Retract each updated app's old metrics from its previous publisher and add the new ones to its current one.

        The totals are committed before the apps, so a retried batch can still read the rows it must retract.
        """
        incoming_df = batch_df.filter(F.isnotnull("appid")).withColumn(
            "is_stored", F.lit(False)
        )
        partitions = self._apps.parts_of(incoming_df)
        existing_df = self._apps.read_parts(partitions).withColumn(
            "is_stored", F.lit(True)
        )
        latest_df = materialize(
            latest_per_key(
                existing_df.union(incoming_df), ["appid"], [*RECENCY_ORDER, "is_stored"]
            )
        )
        changed_df = latest_df.filter("not is_stored")
        if not has_applied(self.totals, batch_id):
            superseded_df = existing_df.join(changed_df, "appid", "left_semi")
            self._add_to_totals(
                _publisher_deltas(changed_df, 1).union(
                    _publisher_deltas(superseded_df, -1)
                ),
                batch_id,
            )
        self._apps.replace_parts(latest_df, partitions)
        release(latest_df)

    def result(self) -> DataFrame:
        """Return one row per publisher with at least one app."""
        return self.totals.read().drop("by_date")

    def _add_to_totals(self, deltas_df: DataFrame, batch_id: int) -> None:
        partitions = self.totals.parts_of(deltas_df)
        sum_cols = [F.sum(name).alias(name) for name in _SUMS_SCHEMA.names]
        daily_df = union_by_name(
            [
                self.totals.read_parts(partitions).select(
                    "publisher", F.inline("by_date")
                ),
                deltas_df,
            ]
        )
        daily_df = (
            daily_df.groupBy("publisher", "snapshot_date")
            .agg(*sum_cols)
            .filter("app_count > 0")
        )
        by_date = F.collect_list(F.struct(*_DATED_SUMS_SCHEMA.names)).alias("by_date")
        totals_df = daily_df.groupBy("publisher").agg(
            *sum_cols, F.max("snapshot_date").alias("newest_date"), by_date
        )
        self.totals.replace_parts(totals_df, partitions, increment_progress(batch_id))


def find_record_lows(prices_df: DataFrame) -> DataFrame:
    """Return each app's first price and every subsequent record low. Expects one price per app and day."""
    preceding_window = app_date_window().rowsBetween(Window.unboundedPreceding, -1)
    with_low_df = prices_df.withColumn(
        "low", F.min(F.struct("price_cents", "snapshot_date")).over(preceding_window)
    )
    return with_low_df.filter("low is null or price_cents < low.price_cents").select(
        *_DAILY_PRICE_SCHEMA.names,
        F.col("low.price_cents").alias("previous_low"),
        F.col("low.snapshot_date").alias("previous_low_date"),
    )


class RecordLowPrices(StreamJob):
    """Maintains an alert for each day on which an app's price is lower than on any earlier day."""

    source = "app_stats"
    columns = (*APP_DAY_KEY, "record_id", "price")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._prices = BucketedTable(
            spark,
            f"{root}/prices",
            struct_of(_DAILY_PRICE_SCHEMA, record_id=BIGINT),
            ["appid"],
        )
        self._lows = BucketedTable(spark, f"{root}/lows", RECORD_LOW_SCHEMA, ["appid"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Parse the reported prices. Rows with an invalid price are kept because they may supersede a valid one."""
        return (
            stream_df.filter(F.isnotnull("appid"))
            .withColumn("price_cents", whole_number("price"))
            .drop("price")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute each affected app's record lows, starting from its earliest date in the batch.

        Stored lows before that date cannot change, so they are used in place of the earlier price history.
        """
        append_idempotently(
            self._prices, latest_per_key(batch_df, APP_DAY_KEY, ["record_id"]), batch_id
        )
        affected_apps_df = batch_df.groupBy("appid").agg(
            F.min("snapshot_date").alias("since")
        )
        partition_names, min_date = batch_df.agg(
            F.collect_set(self._lows.part()), F.min("snapshot_date")
        ).first()
        partitions = set(map(Part.named, partition_names))
        snapshot_date = F.col("snapshot_date")
        lows_df = self._lows.read_parts(partitions).join(
            affected_apps_df, "appid", "left"
        )
        prices_df = (
            self._prices.read_parts(partitions)
            .filter(snapshot_date >= min_date)
            .join(affected_apps_df, "appid")
        )
        recent_df = get_daily_stats(
            prices_df.filter(snapshot_date >= F.col("since")), "price_cents"
        ).filter("price_cents > 0")
        recomputed_df = find_record_lows(
            lows_df.filter(snapshot_date < F.col("since"))
            .select(*_DAILY_PRICE_SCHEMA.names)
            .union(recent_df)
        )
        self._lows.replace_parts(
            union_by_name([lows_df.filter(F.isnull("since")), recomputed_df]),
            partitions,
        )

    def result(self) -> DataFrame:
        """Return the record low alerts, excluding each app's first price."""
        return self._lows.read().filter(F.isnotnull("previous_low"))


def stream_publisher_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stats history into live totals per publisher."""
    return replay(PublisherTotals, spark, data_dir)


def stream_record_low_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stats history into record low price alerts."""
    return replay(RecordLowPrices, spark, data_dir)
