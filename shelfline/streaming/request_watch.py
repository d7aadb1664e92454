"""Streaming views of details feed requests: traffic metrics, download sessions and retries after throttling."""

import datetime as dt
from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.feeds.detail_responses import is_throttled
from shelfline.functions.dates import MICROS_PER_SECOND, clock_micros, day_of
from shelfline.operators.joins import lookup_join, without
from shelfline.operators.ordering import running_min
from shelfline.schemas import BIGINT, DATE, DOUBLE, BOOLEAN, TIMESTAMP_NTZ, struct_of
from shelfline.sources.scratch import materialize, release
from shelfline.sources.versioned import BucketedTable, Part
from shelfline.streaming.job import (
    StreamJob,
    append_idempotently,
    increment_progress,
    has_applied,
    replay,
)

WINDOW_LENGTH = "5 minutes"
SESSION_GAP_SECONDS = 30 * 60
RETRY_SECONDS = 600

_COUNT_COLUMNS = ("request_count", "throttled", "failed", "body_bytes")
REQUEST_WINDOW_SCHEMA = struct_of(
    collector_id=BIGINT,
    window_start=TIMESTAMP_NTZ,
    **dict.fromkeys(_COUNT_COLUMNS, BIGINT),
    day=DATE,
)
SESSION_SCHEMA = struct_of(
    collector_id=BIGINT,
    started_at=TIMESTAMP_NTZ,
    ended_at=TIMESTAMP_NTZ,
    request_count=BIGINT,
    throttled=BIGINT,
    last_appid=BIGINT,
    last_fetch_id=BIGINT,
    day=DATE,
)
_REQUEST_KEYS = ["collector_id", "appid"]
_SEEN_REQUEST_SCHEMA = struct_of(fetch_id=BIGINT, collector_id=BIGINT, day=DATE)
_REQUEST_SCHEMA = struct_of(fetch_id=BIGINT, collector_id=BIGINT, appid=BIGINT)
_ATTEMPT_SCHEMA = struct_of(
    _REQUEST_SCHEMA, fetched_at=TIMESTAMP_NTZ, is_throttled=BOOLEAN, day=DATE
)
RETRY_SCHEMA = struct_of(
    _REQUEST_SCHEMA, answer_fetch_id=BIGINT, wait_seconds=DOUBLE, day=DATE
)


def _attempts(responses_df: DataFrame) -> DataFrame:
    throttled_col = is_throttled().alias("is_throttled")
    return responses_df.select(
        *_REQUEST_SCHEMA.names,
        "fetched_at",
        throttled_col,
        day_of("fetched_at").alias("day"),
    )


class _RequestSummary(StreamJob):
    """Base class for jobs that maintain a ``summary`` of deduplicated requests, partitioned by collector and day."""

    source = "detail_payloads"

    def __init__(self, spark: SparkSession, root: str, name: str, schema: StructType):
        super().__init__(spark, root)
        self.summary = BucketedTable(
            spark, f"{root}/{name}", schema, ["collector_id"], "day"
        )
        self._seen = BucketedTable(
            spark, f"{root}/seen", _SEEN_REQUEST_SCHEMA, ["collector_id"], "day"
        )

    @abstractmethod
    def merge(
        self, requests_df: DataFrame, partitions: set[Part]
    ) -> tuple[DataFrame, set[Part]]:
        """Merge the new requests for ``partitions``, returning the updated summary rows and the partitions to overwrite."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge new requests, then record their IDs. Duplicates share a collector and day, so few IDs need to be read."""
        seen_df = self._seen.read_parts(self._seen.parts_of(batch_df))
        new_df = batch_df.distinct().join(seen_df, "fetch_id", "left_anti")
        if not has_applied(self.summary, batch_id):
            self.summary.replace_parts(
                *self.merge(new_df, self.summary.parts_of(batch_df)),
                increment_progress(batch_id),
            )
        append_idempotently(self._seen, new_df, batch_id)


class RequestWindows(_RequestSummary):
    """Maintains each collector's request, throttle, error and byte counts in five-minute tumbling windows."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "windows", REQUEST_WINDOW_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Compute per-request metrics. Bodies are reduced to their byte length before any shuffle."""
        has_failed = ~is_throttled() & ~(F.col("http_status") < 400).eqNullSafe(True)
        metrics = (
            F.lit(1),
            is_throttled(),
            has_failed,
            F.coalesce(F.octet_length("body"), F.lit(0)),
        )
        count_cols = [
            metric.cast("int").alias(name)
            for name, metric in zip(_COUNT_COLUMNS, metrics)
        ]
        return stream_df.select(
            "fetch_id",
            "collector_id",
            "fetched_at",
            *count_cols,
            day_of("fetched_at").alias("day"),
        )

    def merge(
        self, requests_df: DataFrame, partitions: set[Part]
    ) -> tuple[DataFrame, set[Part]]:
        """Add the new requests to the stored window aggregates."""
        windowed_df = requests_df.withColumn(
            "window_start", F.window("fetched_at", WINDOW_LENGTH)["start"]
        )
        combined_df = self.summary.read_parts(partitions).union(
            windowed_df.select(*REQUEST_WINDOW_SCHEMA.names)
        )
        sum_cols = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        return (
            combined_df.groupBy("collector_id", "window_start", "day").agg(*sum_cols),
            partitions,
        )

    def result(self) -> DataFrame:
        """Return one row per collector and non-empty window, including the most recent windows."""
        return self.summary.read().drop("day")


def _merge_sessions(partial_sessions_df: DataFrame, session_key: Column) -> DataFrame:
    """Merge partial sessions into one session per collector and ``session_key``."""
    last_request = F.max(F.struct("ended_at", "last_fetch_id", "last_appid"))
    merged_df = partial_sessions_df.groupBy("collector_id", session_key).agg(
        F.min("started_at").alias("started_at"),
        F.sum("request_count").alias("request_count"),
        F.sum("throttled").alias("throttled"),
        last_request.alias("last"),
    )
    return (
        merged_df.select("*", "last.*")
        .withColumn("day", day_of("ended_at"))
        .select(*SESSION_SCHEMA.names)
    )


class DownloadSittings(_RequestSummary):
    """Sessionizes each collector's requests, starting a new session after more than 30 minutes of inactivity."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "sittings", SESSION_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Convert each request into a single-request session."""
        return _attempts(stream_df).selectExpr(
            *_SEEN_REQUEST_SCHEMA.names,
            "fetched_at as started_at",
            "fetched_at as ended_at",
            "1 as request_count",
            "cast(is_throttled as int) as throttled",
            "appid as last_appid",
            "fetch_id as last_fetch_id",
        )

    def merge(
        self, requests_df: DataFrame, partitions: set[Part]
    ) -> tuple[DataFrame, set[Part]]:
        """Merge new requests with the stored sessions in their buckets that end late enough to be affected.

        Requests in the same 30-minute window always share a session, so they are pre-aggregated. This limits the
        sessionization window function to 48 new and 48 stored partial sessions per collector and day.
        """
        new_sessions_df = _merge_sessions(
            requests_df, F.window("started_at", f"{SESSION_GAP_SECONDS} seconds")
        )
        min_day_by_bucket = {
            part.bucket: part.day - dt.timedelta(days=1)
            for part in sorted(partitions, reverse=True)
        }
        affected_partitions = {
            part
            for part in self.summary.stored_parts()
            if part.day >= min_day_by_bucket.get(part.bucket, dt.date.max)
        }
        collector_window = Window.partitionBy("collector_id").orderBy(
            "started_at", "last_fetch_id"
        )
        previous_end = F.max("ended_at").over(
            collector_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = clock_micros("started_at") - clock_micros(previous_end)
        partial_sessions_df = (
            self.summary.read_parts(affected_partitions)
            .union(new_sessions_df)
            .withColumn(
                "starts_anew", gap_micros > SESSION_GAP_SECONDS * MICROS_PER_SECOND
            )
            .withColumn("sitting", F.count_if("starts_anew").over(collector_window))
        )
        return (
            _merge_sessions(partial_sessions_df, F.col("sitting")),
            affected_partitions,
        )

    def result(self) -> DataFrame:
        """Return one row per session, including open sessions."""
        return self.summary.read().drop("last_fetch_id", "day")


def match_retries(attempts_df: DataFrame) -> DataFrame:
    """Match each throttled attempt to the next unthrottled response for its collector and app within ``RETRY_SECONDS``.

    To avoid joining every throttled attempt to every response, an app's attempts are scanned in reverse
    chronological order while a running minimum tracks the earliest unthrottled response.
    """
    throttled_keys_df = (
        attempts_df.filter("is_throttled").select(*_REQUEST_KEYS).distinct()
    )
    is_unthrottled = ~F.col("is_throttled")
    timeline_df = lookup_join(
        attempts_df.distinct(), throttled_keys_df, _REQUEST_KEYS, "left_semi"
    ).withColumns(
        {
            "age": -clock_micros("fetched_at"),
            # A match must be strictly later, so unthrottled responses sort after throttled attempts on a timestamp tie.
            "is_answer": is_unthrottled,
            "answer": F.when(is_unthrottled, F.struct("fetched_at", "fetch_id")),
        }
    )
    throttled_df = running_min(
        timeline_df, _REQUEST_KEYS, ["age", "is_answer"], "answer", "next"
    ).filter("is_throttled")
    wait_seconds = (
        clock_micros("next.fetched_at") - clock_micros("fetched_at")
    ) / MICROS_PER_SECOND
    in_retry_window = wait_seconds <= RETRY_SECONDS
    match_cols = {
        "answer_fetch_id": F.when(in_retry_window, F.col("next.fetch_id")),
        "wait_seconds": F.when(in_retry_window, wait_seconds),
    }
    return throttled_df.withColumns(match_cols).select(*RETRY_SCHEMA.names)


class RetryMatching(StreamJob):
    """Maintains ``retries``, which holds every throttled request and its matching retry response, if any."""

    source = "detail_payloads"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.retries = BucketedTable(
            spark, f"{root}/retries", RETRY_SCHEMA, _REQUEST_KEYS, "day"
        )
        self._attempts = BucketedTable(
            spark, f"{root}/attempts", _ATTEMPT_SCHEMA, _REQUEST_KEYS, "day"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Drop the bodies. Unthrottled responses are kept because a retry may arrive before its throttled request."""
        return _attempts(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute matches for each collector, app and day where the batch may add or resolve throttled requests."""
        append_idempotently(self._attempts, batch_df, batch_id)
        affected_days = F.array(
            "day",
            day_of(F.col("fetched_at") - F.lit(dt.timedelta(seconds=RETRY_SECONDS))),
        )
        keys_df = materialize(
            batch_df.select(
                *_REQUEST_KEYS, F.explode(affected_days).alias("day")
            ).distinct()
        )
        attempt_partitions = self._attempts.parts_of(keys_df)
        attempts_df = self._attempts.read_parts(
            attempt_partitions
            | {
                Part(day + dt.timedelta(days=1), bucket)
                for day, bucket in attempt_partitions
            }
        )
        matched_df = lookup_join(
            match_retries(
                lookup_join(attempts_df, keys_df, _REQUEST_KEYS, "left_semi")
            ),
            keys_df,
            keys_df.columns,
        )
        retry_partitions = self.retries.parts_of(matched_df)
        unchanged_df = without(
            self.retries.read_parts(retry_partitions), keys_df, keys_df.columns
        )
        self.retries.replace_parts(unchanged_df.union(matched_df), retry_partitions)
        release(keys_df)

    def result(self) -> DataFrame:
        """Return one row per throttled request."""
        return self.retries.read().drop("day")


def stream_request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the details responses into five-minute traffic windows per collector."""
    return replay(RequestWindows, spark, data_dir)


def stream_download_sittings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the details responses into sessions that show when downloads ran and where they stopped."""
    return replay(DownloadSittings, spark, data_dir)


def stream_retry_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the details responses and match each throttled request to its retry response."""
    return replay(RetryMatching, spark, data_dir)
