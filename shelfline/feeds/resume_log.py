"""The collectors' checkpoint logs: one per weekly run, newest line first.

Each line has the format ``yy-MM-dd-HH:mm:ss,<folder>/remaining_apps(<count>).parquet,<batch to resume from>``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.feeds.detail_responses import RUN_KEY
from shelfline.functions.text import strip_white_space
from shelfline.sources.tables import Tables, read_table

_LOG_LINE_PATTERN = r"\A[^,]*,[^,]*,[0-9]{1,9}\z"
_TIMESTAMP_PATTERN = r"\A([0-9]{2}-[0-9]{2}-[0-9]{2})-([0-9]{2}:[0-9]{2}:[0-9]{2})\z"


def remaining_list_path(count: Column) -> Column:
    """Build the path that a log line records for a list of ``count`` remaining apps."""
    return F.concat(
        F.lit("remaining_apps/remaining_apps("),
        count.cast("string"),
        F.lit(").parquet"),
    )


def format_log_line(logged_at: Column, list_path: Column, batch_num: Column) -> Column:
    """Format a checkpoint log line, truncating fractional seconds."""
    # Avoid date_format: it converts local timestamps through the session time zone, which has a spring DST gap.
    timestamp_text = F.translate(
        F.substring(logged_at.cast("string"), 3, len("yy-MM-dd HH:mm:ss")), " ", "-"
    )
    return F.concat_ws(",", timestamp_text, list_path, batch_num.cast("string"))


def get_latest_checkpoints(log: DataFrame) -> DataFrame:
    """Derive each run's state (``finished``, ``stopped`` or ``unreadable``) from the first line of its log.

    Older lines are never used as a fallback because their checkpoints are stale.
    """
    latest_lines = log.groupBy(*RUN_KEY).agg(
        strip_white_space(F.min_by("line_text", "line_no")).alias("line"),
        F.count("*").alias("line_count"),
    )
    parsed = latest_lines.withColumn(
        "fields", F.when(F.col("line").rlike(_LOG_LINE_PATTERN), F.split("line", ","))
    )
    timestamp_text, list_path, batch_num = (
        F.col("fields")[index] for index in range(3)
    )
    logged_at = F.when(
        timestamp_text.rlike(_TIMESTAMP_PATTERN),
        F.regexp_replace(timestamp_text, _TIMESTAMP_PATTERN, "20$1 $2").try_cast(
            "timestamp_ntz"
        ),
    )
    run_state = F.when(F.isnull("fields"), "unreadable").when(
        list_path.endswith("(0).parquet"), "finished"
    )
    return parsed.select(
        *RUN_KEY,
        run_state.otherwise("stopped").alias("run_state"),
        logged_at.alias("logged_at"),
        list_path.alias("list_path"),
        batch_num.cast("int").alias("batch_num"),
        "line_count",
    )


def resume_log_latest(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the latest checkpoint of every weekly run."""
    return get_latest_checkpoints(read_table(spark, data_dir, "resume_log"))
