"""Streaming ingestion and decoding of stats pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.feeds.stats_pages import (
    PAGE_KEY,
    CrawlRule,
    decode_pages,
    is_valid_response,
)
from shelfline.operators.frames import union_by_name
from shelfline.operators.joins import without
from shelfline.operators.latest import deduplicate_by_id
from shelfline.schemas import BIGINT, DATE, STATS_FIELDS, struct_of
from shelfline.sources.scratch import materialize, release
from shelfline.sources.versioned import BucketedTable
from shelfline.streaming.job import (
    StreamJob,
    append_idempotently,
    increment_progress,
    has_applied,
    replay,
)

_RESPONSE_SCHEMA = struct_of(
    collector_id=BIGINT, snapshot_date=DATE, page=BIGINT, fetch_id=BIGINT
)


class PageIngest(StreamJob):
    """Maintains ``snapshots`` with the rows of each page's latest valid response, by ``fetch_id``."""

    source = "stats_pages"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        partition_spec = ["collector_id"], "snapshot_date"
        self.snapshots = BucketedTable(
            spark,
            f"{root}/snapshots",
            struct_of(_RESPONSE_SCHEMA, STATS_FIELDS),
            *partition_spec,
        )
        # Track each page's latest response separately: one with no rows would not appear in the snapshots.
        self._winners = BucketedTable(
            spark, f"{root}/winners", _RESPONSE_SCHEMA, *partition_spec
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the pages that are new or have a newer valid response in the batch.

        New pages are appended. A day's bucket is rewritten only when one of its stored pages is superseded.
        """
        candidates_df = batch_df.filter(
            CrawlRule().covers_page() & is_valid_response()
        ).select(*_RESPONSE_SCHEMA.names)
        existing_df = self._winners.read_parts(
            self._winners.parts_of(batch_df)
        ).withColumnRenamed("fetch_id", "holder")
        latest_df = (
            union_by_name([candidates_df, existing_df])
            .groupBy(*PAGE_KEY)
            .agg(*[F.max(name).alias(name) for name in ("fetch_id", "holder")])
        )
        updates_df = materialize(
            latest_df.filter("fetch_id > holder or holder is null")
        )

        if not has_applied(self.snapshots, batch_id):
            partitions = self.snapshots.parts_of(
                updates_df.filter(F.isnotnull("holder"))
            )
            responses_df = deduplicate_by_id(
                batch_df.select(*_RESPONSE_SCHEMA.names, "body"), "fetch_id"
            )
            decoded_df = decode_pages(
                responses_df.join(updates_df, "fetch_id", "left_semi"),
                _RESPONSE_SCHEMA.names,
            )
            unchanged_df = without(
                self.snapshots.read_parts(partitions), updates_df, PAGE_KEY
            )
            self.snapshots.replace_parts(
                union_by_name([unchanged_df, decoded_df]),
                partitions,
                increment_progress(batch_id),
            )
        append_idempotently(self._winners, updates_df, batch_id)
        release(updates_df)

    def result(self) -> DataFrame:
        """Return the stored snapshot rows with the identifiers of their source responses."""
        return self.snapshots.read()


def stream_stats_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed stats pages into snapshots, replacing a page's rows when it is refetched."""
    return replay(PageIngest, spark, data_dir).select(
        *_RESPONSE_SCHEMA.names, "appid", "name", "owners", "price", "ccu"
    )
