"""Decode the stats feed, whose responses are pages of the form ``{"<appid>": {17 fields}, ...}``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.feeds.receipts import ingestion_metadata_columns
from shelfline.functions.nested import is_complete, parse_member_values, quote_fractions
from shelfline.functions.text import ABSENT_TEXT, NULL_TEXT
from shelfline.operators.latest import deduplicate_by_id
from shelfline.schemas import STATS_FIELDS, STATS_HISTORY_SCHEMA

CRAWL_KEY = ["collector_id", "snapshot_date"]
PAGE_KEY = [*CRAWL_KEY, "page"]


@dataclass(frozen=True)
class CrawlRule:
    """A crawl's page range and the number of empty pages, consecutive or not, after which it stops."""

    first_page: int = 0
    last_page: int = 1000
    empty_page_limit: int = 5

    def covers_page(self) -> Column:
        """Check whether a response's page is within the crawl's range."""
        return F.col("page").between(self.first_page, self.last_page)


def is_valid_response() -> Column:
    """Check whether a response succeeded and its body is a complete, non-empty JSON object."""
    return (
        (F.col("http_status") < 400)
        & F.col("body").rlike(r'\A\s*\{\s*"')
        & is_complete("body")
    )


def classify_pages(responses: DataFrame, rule: CrawlRule = CrawlRule()) -> DataFrame:
    """Return one summary row per page of each crawl, without the response body.

    ``fetch_id`` is the highest id among the page's valid responses and ``entries`` is that response's key count;
    both are null for an empty page. ``reached`` indicates whether the crawl reached the page before stopping.
    """
    valid_fetch_id = F.when(is_valid_response(), F.col("fetch_id"))
    validated = responses.filter(rule.covers_page()).select(
        *PAGE_KEY,
        valid_fetch_id.alias("fetch_id"),
        F.array_size(F.json_object_keys("body")).alias("entries"),
    )
    pages = validated.groupBy(*PAGE_KEY).agg(
        F.max("fetch_id").alias("fetch_id"),
        F.max_by("entries", "fetch_id").alias("entries"),
    )
    # The window size is bounded by the page range, regardless of how often pages were fetched.
    preceding_window = (
        Window.partitionBy(*CRAWL_KEY)
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return pages.withColumn(
        "reached",
        F.count_if(F.isnull("fetch_id")).over(preceding_window) < rule.empty_page_limit,
    )


def decode_pages(responses: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode valid responses into one row per object-valued member, with ``keep``, ``position`` and the 17 declared fields."""
    # Quoting a fractional number preserves its digits in a string field, and it remains invalid for a bigint field.
    # Replace a null rank with a sentinel, since it is indistinguishable from a missing one after parsing.
    quoted_body = quote_fractions("body", mark="")
    body = F.regexp_replace(
        quoted_body, r'"score_rank"\s*+:\s*+null', f'"score_rank":"{NULL_TEXT}"'
    )
    members = F.posexplode(parse_member_values("body", STATS_FIELDS)).alias(
        "position", "entry"
    )
    entries = (
        responses.withColumn("body", body)
        .select(*keep, members)
        .filter(F.isnotnull("entry"))
    )
    return entries.select(*keep, "position", "entry.*").fillna(
        {"score_rank": ABSENT_TEXT}
    )


def decode_crawls(responses: DataFrame, rule: CrawlRule = CrawlRule()) -> DataFrame:
    """Build history rows, decoding only each reached page's latest valid response. Bodies are shuffled once, by ``fetch_id``."""
    selected_fetch_ids = (
        classify_pages(responses, rule).filter("reached").select("fetch_id")
    )
    metadata_columns = ["fetch_id", "fetched_at", *PAGE_KEY]
    bodies = deduplicate_by_id(
        responses.filter(F.col("http_status") < 400).select(*metadata_columns, "body"),
        "fetch_id",
    )
    entries = decode_pages(
        bodies.join(selected_fetch_ids, "fetch_id", "left_semi"), metadata_columns
    )
    return entries.withColumns(ingestion_metadata_columns(F.col("position"))).select(
        *STATS_HISTORY_SCHEMA.names
    )
