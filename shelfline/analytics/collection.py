"""Ingestion monitoring: crawl stop points, missing data and request rates."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.feeds.app_lists import BATCH_SIZE, LIST_KEY, snapshot_list_key
from shelfline.feeds.catalog import APP_DAY_KEY, is_stub, get_latest_stats, with_appid
from shelfline.feeds.detail_responses import is_throttled
from shelfline.feeds.stats_pages import CRAWL_KEY, CrawlRule, classify_pages
from shelfline.functions.dates import dated_table_name_column, day_of, week_start
from shelfline.operators.frames import latest_day, union_by_name
from shelfline.operators.ordering import batch_number, with_row_number, running_total
from shelfline.sources.scratch import materialize
from shelfline.sources.tables import Tables, read_table, read_tables

# The store's rate limit for details requests, applied over a sliding window.
REQUEST_LIMIT = 200
RATE_LIMIT_WINDOW_SECONDS = 300


def find_crawl_stop_pages(
    responses: DataFrame, rule: CrawlRule = CrawlRule()
) -> DataFrame:
    """Return the page where each crawl hit the empty-page limit, with page and entry counts before and after it."""
    is_reached = F.col("reached")
    has_data = F.isnotnull("fetch_id")

    def sum_entries_if(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("entries"))), F.lit(0))

    end_page = F.max(F.when(is_reached, F.col("page")))
    empty_pages = F.count_if(is_reached & ~has_data)
    return (
        classify_pages(responses, rule)
        .groupBy(*CRAWL_KEY)
        .agg(
            F.when(empty_pages == rule.empty_page_limit, end_page).alias("stop_page"),
            F.count_if(is_reached & has_data).alias("kept_pages"),
            empty_pages.alias("empty_pages"),
            (end_page + 1 - rule.first_page - F.count_if(is_reached)).alias(
                "missing_pages"
            ),
            sum_entries_if(is_reached).alias("kept_entries"),
            F.count_if(~is_reached & has_data).alias("dropped_pages"),
            sum_entries_if(~is_reached).alias("dropped_entries"),
        )
    )


def find_pages_to_refetch(
    responses: DataFrame, rule: CrawlRule = CrawlRule()
) -> DataFrame:
    """Return the pages missing before each crawl's last successful page, labelled ``failed`` or ``never_asked``.

    A crawl with no successful pages must restart, so its first page is returned.
    """
    # The size of the collected lists is bounded by the page range.
    crawls = (
        classify_pages(responses, rule)
        .groupBy(*CRAWL_KEY)
        .agg(
            F.collect_list("page").alias("asked"),
            F.collect_list(F.when(F.isnotnull("fetch_id"), F.col("page"))).alias(
                "good"
            ),
        )
    )
    first_page = F.lit(rule.first_page).cast("bigint")
    missing_pages = F.array_except(
        F.sequence(first_page, F.coalesce(F.array_max("good"), first_page)), "good"
    )
    reason = F.when(F.array_contains("asked", F.col("page")), "failed").otherwise(
        "never_asked"
    )
    return crawls.withColumn("page", F.explode(missing_pages)).select(
        *CRAWL_KEY, "page", reason.alias("reason")
    )


def find_failing_apps(details: DataFrame) -> DataFrame:
    """Return the apps with only stubs since their last non-stub record, if any, and the number of failed weeks."""
    app_weeks = (
        with_appid(details)
        .groupBy(*APP_DAY_KEY)
        .agg(F.bool_or(~is_stub()).alias("has_record"))
    )
    last_record_date = F.max(F.when(F.col("has_record"), F.col("snapshot_date"))).over(
        Window.partitionBy("appid")
    )
    with_last_record = app_weeks.withColumn("last_record_date", last_record_date)
    failed_weeks = with_last_record.filter(
        "last_record_date is null or snapshot_date > last_record_date"
    )
    return failed_weeks.groupBy("appid", "last_record_date").agg(
        F.min("snapshot_date").alias("failing_since"),
        F.count("*").alias("failed_weeks"),
    )


def build_snapshot_calendar(stats: DataFrame, details: DataFrame) -> DataFrame:
    """Return the expected tables and their record counts for each collector and day in the stored date range."""
    is_late = day_of("written_at") > F.col("snapshot_date")
    records = stats.select(*CRAWL_KEY, "record_id", is_late.alias("is_late")).distinct()
    daily = records.groupBy(*CRAWL_KEY).agg(
        F.count("*").alias("stats_rows"), F.count_if("is_late").alias("late_rows")
    )
    weekly = details.groupBy(*CRAWL_KEY).agg(
        F.count_distinct("record_id").alias("details_rows")
    )
    counts = materialize(union_by_name([daily, weekly]))

    date_range = counts.select(
        F.sequence(F.min("snapshot_date"), F.max("snapshot_date"))
    ).scalar()
    days = (
        counts.select("collector_id")
        .distinct()
        .select("collector_id", F.explode(date_range).alias("run_date"))
    )
    date_spine = days.withColumn("week_start", week_start("run_date"))
    by_day = (
        counts.dropna(subset="stats_rows")
        .drop("details_rows")
        .withColumnRenamed("snapshot_date", "run_date")
    )
    by_week = (
        counts.select(*weekly.columns)
        .dropna()
        .withColumnRenamed("snapshot_date", "week_start")
    )
    joined = date_spine.join(by_day, ["collector_id", "run_date"], "left").join(
        by_week, ["collector_id", "week_start"], "left"
    )
    return joined.fillna(0).select(
        *date_spine.columns,
        dated_table_name_column("stats_all", "run_date").alias("stats_table"),
        dated_table_name_column("details_raw", "week_start").alias("details_table"),
        "stats_rows",
        "late_rows",
        "details_rows",
    )


def compute_list_progress(
    lists: DataFrame, details: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compare the batches required for each app list with those stored by its details run."""
    sizes = lists.groupBy(*LIST_KEY).agg(
        F.count("*").alias("entry_count"), F.count("appid").alias("id_count")
    )
    records = details.select(
        *snapshot_list_key(), "batch_num", "record_id", is_stub().alias("is_stub")
    ).distinct()
    batches = records.groupBy(*LIST_KEY, "batch_num").agg(
        F.count("*").alias("records"), F.count_if("is_stub").alias("stubs")
    )

    # The first missing batch is either batch 1 or follows a stored batch, so also emit batch_num + 1 as a candidate.
    batch_num = F.col("batch_num").cast("bigint")
    candidate_batches = (
        batches.withColumn("slot", F.explode(F.array(batch_num, batch_num + 1)))
        .groupBy(*LIST_KEY, "slot")
        .agg(
            *[
                F.sum(F.when(F.col("slot") == batch_num, F.col(name))).alias(name)
                for name in ("records", "stubs")
            ]
        )
    )
    has_first_batch = F.bool_or((F.col("slot") == 1) & F.isnotnull("records"))
    first_gap = F.min(F.when((F.col("slot") > 1) & F.isnull("records"), F.col("slot")))
    stored = candidate_batches.groupBy(*LIST_KEY).agg(
        F.count("records").alias("stored_batches"),
        F.sum("records").alias("stored_records"),
        F.sum("stubs").alias("stub_records"),
        F.when(has_first_batch, first_gap).alias("first_missing_batch"),
    )

    progress = sizes.withColumn(
        "total_batches", batch_number("entry_count", batch_size)
    ).join(stored, LIST_KEY, "left")
    first_missing = F.coalesce("first_missing_batch", F.lit(1))
    return progress.fillna(
        0, ["stored_batches", "stored_records", "stub_records"]
    ).withColumn(
        "first_missing_batch",
        F.when(first_missing <= F.col("total_batches"), first_missing),
    )


def build_details_backlog(
    stats: DataFrame, details: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Build a single batched queue of the apps with no non-stub record in the latest details week."""
    fetched = with_appid(
        details.filter((F.col("snapshot_date") == latest_day(details)) & ~is_stub())
    )
    pending = get_latest_stats(stats, "name").join(
        fetched.select("appid").distinct(), "appid", "left_anti"
    )
    queue = with_row_number(pending.select("appid", "name"), [], ["appid"], "queue_pos")
    total_batches = queue.select(batch_number(F.count("*"), batch_size)).scalar()
    return queue.withColumns(
        {
            "batch_num": batch_number("queue_pos", batch_size),
            "total_batches": total_batches,
        }
    )


def compute_rolling_request_counts(
    responses: DataFrame,
    limit: int = REQUEST_LIMIT,
    seconds: int = RATE_LIMIT_WINDOW_SECONDS,
) -> DataFrame:
    """Count the requests in the trailing ``seconds`` at each request, and summarize by collector and day.

    Each request emits a +1 event when sent and a -1 event when it leaves the window. A collector's load
    is the running total of these deltas, which avoids a self-join.
    """
    requests = responses.select(
        "fetch_id", "collector_id", "fetched_at", is_throttled().alias("is_throttled")
    )
    expires_at = F.col("fetched_at") + F.lit(dt.timedelta(seconds=seconds))
    events = F.stack(F.lit(2), "fetched_at", F.lit(1), expires_at, F.lit(-1)).alias(
        "instant", "change"
    )
    is_send_event = F.col("change") > 0
    deltas = (
        requests.distinct()
        .select("*", events)
        .groupBy("collector_id", "instant")
        .agg(
            F.sum("change").alias("net_change"),
            F.count_if(is_send_event).alias("requests"),
            F.count_if(is_send_event & F.col("is_throttled")).alias("throttled"),
        )
    )
    loads = running_total(
        deltas, ["collector_id"], ["instant"], "net_change", "load"
    ).filter("requests > 0")
    return loads.groupBy("collector_id", day_of("instant").alias("fetch_date")).agg(
        F.sum("requests").alias("request_count"),
        F.max("load").alias("peak_load"),
        F.sum(F.when(F.col("load") > limit, F.col("requests")).otherwise(0)).alias(
            "over_limit"
        ),
        F.sum("throttled").alias("throttled"),
    )


def crawl_stop_report(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Report where each stats crawl stopped under the five-empty-pages rule and how much data was dropped."""
    return find_crawl_stop_pages(read_table(spark, data_dir, "stats_pages"))


def page_refetch_plan(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """List the stats pages to refetch to complete each crawl, which is cheaper than a full recrawl."""
    return find_pages_to_refetch(read_table(spark, data_dir, "stats_pages"))


def failing_app_streaks(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Report the apps whose details requests fail repeatedly and waste request quota."""
    return find_failing_apps(read_table(spark, data_dir, "app_details"))


def snapshot_calendar_audit(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Audit the expected dated tables per collector and day for missing or late snapshots."""
    return build_snapshot_calendar(
        *read_tables(spark, data_dir, "app_stats", "app_details")
    )


def download_progress(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Report the required batch count and details run progress for each app list."""
    return compute_list_progress(
        *read_tables(spark, data_dir, "app_lists", "app_details")
    )


def catalog_backlog_batches(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Assign catalog-wide batch numbers to the apps still missing details in the latest week."""
    return build_details_backlog(
        *read_tables(spark, data_dir, "app_stats", "app_details")
    )


def rate_limit_audit(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Check each collector against the store's rate limit of 200 requests in any five-minute window."""
    return compute_rolling_request_counts(
        read_table(spark, data_dir, "detail_payloads")
    )
