"""The shared history table of each feed, written by all jobs and available to all reports.

A history contains *stored* rows, decoded and landed by collectors, and *decoded* rows, parsed from responses
by these jobs. Job order never causes data loss for either kind: a crawl overwrites only its own snapshot, a
details record only earlier decoded records for the same request, and an import only stored rows.
Each step commits its input extents atomically with the rows, and skips days that have no new data.
"""

import datetime as dt
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelfline.feeds.detail_responses import (
    REQUEST_KEY,
    to_history_rows,
    get_latest_answers,
)
from shelfline.feeds.stats_pages import CRAWL_KEY, CrawlRule, decode_crawls
from shelfline.functions.dates import week_start
from shelfline.operators.frames import (
    estimate_daily_files,
    distinct_days,
    prepare_daily_write,
    is_fragmented,
    union_by_name,
)
from shelfline.operators.joins import lookup_join, without
from shelfline.schemas import LANDED_TABLE_SCHEMAS
from shelfline.sources.lake import Lake
from shelfline.sources.loads import (
    extents_to_progress,
    in_any_load,
    find_pending_loads,
    split_into_loads,
)
from shelfline.sources.scratch import materialize, release
from shelfline.sources.tables import Tables, read_table
from shelfline.sources.versioned import DatedTable, Progress

_STORED, _DECODED = "stored ", "decoded "


def is_decoded() -> Column:
    """Return a predicate matching history rows decoded from responses rather than imported from landed snapshots."""
    return F.isnotnull("fetch_id")


def _import_landed_rows(
    landed_df: DataFrame, history: DatedTable, override_keys: Sequence[str] = ()
) -> None:
    """Overwrite each pending day's stored rows, excluding landed rows that match a decoded row on ``override_keys``."""
    file_estimates, observation = None, Observation()
    if not history.version:
        # The initial import writes all rows as they are scanned, so one scan both finds the loads and plans the files.
        file_estimates = estimate_daily_files(
            landed_df,
            F.min("record_id").alias("first"),
            F.max("record_id").alias("last"),
        )
        file_estimates = file_estimates.observe(
            observation, is_fragmented().alias("scattered")
        )
    landed_loads = split_into_loads(
        landed_df, F.col("snapshot_date"), "record_id", file_estimates
    )
    pending_loads = find_pending_loads(landed_loads, history.progress, _STORED)
    if days := [load.day for load in pending_loads]:
        stored_df = landed_df.filter(F.col("snapshot_date").isin(days))
        decoded_df = history.read_days(days).filter(is_decoded())
        merged_df = union_by_name(
            [
                decoded_df,
                (
                    without(stored_df, decoded_df, override_keys)
                    if override_keys
                    else stored_df
                ),
            ]
        )
        fragmented = None if file_estimates is None else observation.get["scattered"]
        history.replace_days(
            prepare_daily_write(merged_df, fragmented),
            days,
            extents_to_progress(pending_loads, _STORED),
        )


def import_stats(stats: DataFrame, history: DatedTable) -> None:
    """Import landed stats snapshots, skipping those superseded by a decoded crawl."""
    _import_landed_rows(stats, history, CRAWL_KEY)


def import_details(details: DataFrame, history: DatedTable) -> None:
    """Import landed details snapshots, preserving any decoded records for the same weeks."""
    _import_landed_rows(details, history)


def _upsert_rows(
    history: DatedTable,
    updates_df: DataFrame,
    days: Sequence[dt.date],
    keys: Sequence[str],
    is_replaceable: Column,
    notes: Progress | None,
) -> None:
    """Upsert ``updates_df`` into ``days`` in one commit, replacing rows that satisfy ``is_replaceable`` and match on ``keys``.

    Only partitions with replaced rows are rewritten. New files are appended to the others.
    """
    updates_df = updates_df.select(*history.schema.names)
    if set(days).isdisjoint(history.days()):
        return history.replace_days(updates_df, [], notes)
    updates_df = materialize(updates_df)
    matched_df = lookup_join(
        history.read_days(days).filter(is_replaceable),
        updates_df.select(*keys).distinct(),
        keys,
        "left_semi",
    )
    days_to_rewrite = distinct_days(matched_df)
    existing_df = history.read_days(days_to_rewrite)
    history.replace_days(
        union_by_name(
            [
                existing_df.filter(~is_replaceable),
                without(existing_df.filter(is_replaceable), updates_df, keys),
                updates_df,
            ]
        ),
        days_to_rewrite,
        notes,
    )
    release(updates_df)


def reload_landed_crawls(
    responses: DataFrame,
    history: DatedTable,
    days: Sequence[dt.date],
    rule: CrawlRule = CrawlRule(),
    notes: Progress | None = None,
) -> None:
    """Decode the crawls for ``days`` and upsert each non-empty crawl as its collector's snapshot for that day."""
    decoded_df = decode_crawls(
        responses.filter(F.col("snapshot_date").isin(days)), rule
    )
    _upsert_rows(history, decoded_df, days, CRAWL_KEY, F.lit(True), notes)


def ingest_new_crawls(responses: DataFrame, history: DatedTable) -> None:
    """Run ``reload_landed_crawls`` for days that have received new pages since the last run."""
    pending_loads = find_pending_loads(
        split_into_loads(responses, F.col("snapshot_date"), "fetch_id"),
        history.progress,
        _DECODED,
    )
    if pending_loads:
        reload_landed_crawls(
            responses,
            history,
            [load.day for load in pending_loads],
            notes=extents_to_progress(pending_loads, _DECODED),
        )


def upsert_decoded_records(
    history: DatedTable,
    records: DataFrame,
    weeks: Sequence[dt.date],
    notes: Progress | None = None,
) -> None:
    """Upsert decoded details ``records`` into ``weeks``, replacing earlier decoded records for the same requests."""
    _upsert_rows(history, records, weeks, REQUEST_KEY, is_decoded(), notes)


def ingest_detail_responses(responses: DataFrame, history: DatedTable) -> list[dt.date]:
    """Ingest each request's latest response if not already in the history; return the Monday of every week with responses.

    A record that replaces an earlier one for the same request inherits its batch number.
    """
    weekly_loads = split_into_loads(responses, week_start("fetched_at"), "fetch_id")
    if pending_loads := find_pending_loads(weekly_loads, history.progress, _DECODED):
        days = [load.day for load in pending_loads]
        existing = history.read_days(days).filter(is_decoded()).groupBy(*REQUEST_KEY)
        existing = existing.agg(
            F.max("fetch_id").alias("held"), F.min("batch_num").alias("batch_num")
        )
        latest_df = get_latest_answers(
            responses.filter(in_any_load(pending_loads))
        ).join(existing, REQUEST_KEY, "left")
        upsert_decoded_records(
            history,
            to_history_rows(latest_df.filter("not held <=> fetch_id")),
            days,
            extents_to_progress(pending_loads, _DECODED),
        )
    return [load.day for load in weekly_loads]


class LakeTables(Mapping[str, DataFrame]):
    """Mapping of landed tables by name that reads snapshots from the lake's history table where one exists.

    Newly landed snapshot rows are imported into the history before it is read.
    """

    def __init__(self, lake: Lake, landed_tables: Tables):
        self._lake, self._landed = lake, landed_tables

    def __getitem__(self, name: str) -> DataFrame:
        landed_df = read_table(self._lake.spark, self._landed, name)
        feeds = {
            "app_stats": (self._lake.stats_history, import_stats),
            "app_details": (self._lake.details_history, import_details),
        }
        if name in feeds:
            open_history, import_snapshots = feeds[name]
            if (history := open_history()).version:
                import_snapshots(landed_df, history)
                return history.read().select(*landed_df.columns)
        return landed_df

    def __iter__(self) -> Iterator[str]:
        return iter(LANDED_TABLE_SCHEMAS)

    def __len__(self) -> int:
        return len(LANDED_TABLE_SCHEMAS)
