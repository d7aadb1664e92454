"""Command-line interface with one subcommand per job, for scheduled or manual runs.

Every command reads the landed tables under ``--data`` and writes its output under ``--lake``. Once the
lake has a feed's history, it is used instead of that feed's landed snapshots. Each command's docstring is
used as its help text.
"""

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from shelfline.models.critic_scores import impute_critic_scores
from shelfline.models.genres import predict_genres
from shelfline.models.list_prices import predict_list_prices
from shelfline.models.player_forecast import forecast_players
from shelfline.models.segments import segment_apps
from shelfline.operators.frames import distinct_days
from shelfline.plans import histories
from shelfline.plans.app_lists import build_missing_lists
from shelfline.plans.batch_ingest import BatchIngest
from shelfline.plans.both_feeds import run_both_feeds
from shelfline.plans.compaction import compact_history
from shelfline.plans.current_tables import upsert_details, upsert_stats
from shelfline.plans.dashboard import refresh_dashboard
from shelfline.plans.details_job import backfill_details, run_details_job
from shelfline.plans.marts import write_app_overview, write_tag_dimensions
from shelfline.plans.migration import migrate_to_json, write_typed_details
from shelfline.plans.price_history import update_price_history
from shelfline.plans.resume import plan_resume, write_checkpoints
from shelfline.plans.retention import archive_old_days
from shelfline.plans.run_completion import RunCompletion
from shelfline.plans.star_schema import StarSchema
from shelfline.plans.stats_job import run_stats_job
from shelfline.plans.validation import validate_stats
from shelfline.plans.warehouse_load import load_stats_day
from shelfline.reports import REPORTS
from shelfline.session import build_session
from shelfline.sources import files
from shelfline.sources.lake import Lake
from shelfline.sources.tables import read_table, table_path
from shelfline.sources.warehouse import JdbcWarehouse, Warehouse
from shelfline.streaming.details_load import DetailsLoad
from shelfline.streaming.job import FILES_PER_INCREMENT
from shelfline.streaming.market_watch import PublisherTotals, RecordLowPrices
from shelfline.streaming.page_ingest import PageIngest
from shelfline.streaming.request_watch import (
    DownloadSittings,
    RequestWindows,
    RetryMatching,
)

STREAMS = {
    "details_load": DetailsLoad,
    "page_ingest": PageIngest,
    "publisher_totals": PublisherTotals,
    "record_low_prices": RecordLowPrices,
    "request_windows": RequestWindows,
    "download_sittings": DownloadSittings,
    "retry_matching": RetryMatching,
}


@dataclass(frozen=True)
class Call:
    """Parsed options and target lake for a command invocation."""

    options: argparse.Namespace
    lake: Lake

    def landed(self, name: str) -> DataFrame:
        """Read a raw table from the landing directory."""
        return read_table(self.lake.spark, self.options.data, name)

    def tables(self) -> histories.LakeTables:
        """Return the landed tables, with the lake's decoded data included in the snapshots."""
        return histories.LakeTables(self.lake, self.options.data)

    def table(self, name: str) -> DataFrame:
        """Return the named table from ``tables``."""
        return self.tables()[name]

    def warehouse(self) -> Warehouse:
        """Return the JDBC warehouse if ``--jdbc`` is set, otherwise the lake's Parquet warehouse."""
        return (
            JdbcWarehouse.from_environment(self.lake.spark)
            if self.options.jdbc
            else self.lake.warehouse()
        )


Command = Callable[[Call], None]
Option = tuple[str, dict[str, Any]]

_COMMANDS: dict[Command, Sequence[Option]] = {}


def _command(*options: Option) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command] = options
        return command

    return register


def _option(flag: str, description: str, **kwargs: Any) -> Option:
    return flag, {"help": description, **kwargs}


def _day_option(flag: str, description: str, **kwargs: Any) -> Option:
    return _option(
        flag, description, type=dt.date.fromisoformat, metavar="YYYY-MM-DD", **kwargs
    )


_JDBC_OPTION = _option(
    "--jdbc",
    "load the database named by the SHELFLINE_JDBC_* variables",
    action="store_true",
)
_DAYS_OPTION = _day_option("--days", "the days to work on (default: all)", nargs="+")


@_command(_DAYS_OPTION, _JDBC_OPTION)
def stats(call: Call) -> None:
    """Decode landed stats pages into daily snapshots, app lists and one dated table per day."""
    run_stats_job(call.options.data, call.lake, call.warehouse(), call.options.days)


@_command(
    _day_option("--day", "any day of the week to load (default: the latest week)"),
    _JDBC_OPTION,
)
def details(call: Call) -> None:
    """Decode new details responses and load the week's raw, price, metacritic, categories and genres tables."""
    run_details_job(call.options.data, call.lake, call.warehouse(), call.options.day)


@_command(
    _day_option("--day", "the run day", required=True),
    _option("--details-data", "the folder of the details feed (default: --data)"),
    _option(
        "--redo",
        "run feeds again even if nothing has landed for them",
        action="store_true",
    ),
    _JDBC_OPTION,
)
def both_feeds(call: Call) -> None:
    """Run the stats job, then the details job over that day's app lists. Complete feeds are skipped."""
    options = call.options
    details_dir = options.details_data or options.data
    if files.exists(call.lake.spark, table_path(details_dir, "app_details")):
        histories.import_details(
            read_table(call.lake.spark, details_dir, "app_details"),
            call.lake.details_history(),
        )
    run_both_feeds(
        options.data,
        details_dir,
        call.lake,
        call.warehouse(),
        options.day,
        options.redo,
    )


@_command(
    _day_option("--first", "the first week's Monday", default=dt.date.min),
    _day_option("--last", "the last week's Monday", default=dt.date.max),
    _JDBC_OPTION,
)
def backfill(call: Call) -> None:
    """Rebuild the five details tables for past weeks. Completed weeks are skipped."""
    backfill_details(
        call.table("app_details"),
        call.lake,
        call.warehouse(),
        call.options.first,
        call.options.last,
    )


@_command(
    _option("--max-batches", "stop after this many batches of each run", type=int)
)
def ingest(call: Call) -> None:
    """Ingest landed details responses into the history in numbered batches, resuming from the last invocation."""
    BatchIngest(call.lake).run(call.table("detail_payloads"), call.options.max_batches)


@_command(_JDBC_OPTION)
def complete_runs(call: Call) -> None:
    """Ingest responses for the pending entries of all incomplete details runs, then load the five details tables."""
    RunCompletion(call.lake).run(call.options.data, call.warehouse())


@_command()
def dashboard(call: Call) -> None:
    """Ingest all landed data into both histories, then rebuild the app overview and the charts."""
    refresh_dashboard(call.options.data, call.lake)


@_command(
    _option(
        "--keep-days",
        "the calendar days to keep, ending with the latest",
        type=int,
        required=True,
    )
)
def retire(call: Call) -> None:
    """Roll up expired days into a monthly archive per app and remove them from the lake's stats history."""
    archive_old_days(call.lake, call.options.keep_days)


@_command(
    _day_option(
        "--until", "the last day to load (default: the latest)", default=dt.date.max
    )
)
def star(call: Call) -> None:
    """Load new days into the star schema of daily facts, app versions and genres."""
    StarSchema(call.lake).load(
        call.table("app_stats"), call.table("app_details"), call.options.until
    )


@_command()
def app_lists(call: Call) -> None:
    """Build missing app lists from the stats snapshots."""
    build_missing_lists(call.table("app_stats"), call.table("app_lists"), call.lake)


@_command()
def resume_plan(call: Call) -> None:
    """List the pending entries of each interrupted details run in numbered batches."""
    plan_resume(
        call.table("app_lists"),
        call.table("resume_log"),
        call.table("app_details"),
        call.lake,
    )


@_command()
def repair_logs(call: Call) -> None:
    """Write a checkpoint for each details run that matches its stored batches."""
    write_checkpoints(
        call.table("app_lists"),
        call.table("app_details"),
        call.table("resume_log"),
        call.lake,
    )


@_command()
def import_stats(call: Call) -> None:
    """Import the stored stats snapshots into the lake's history."""
    histories.import_stats(call.landed("app_stats"), call.lake.stats_history())


@_command(_DAYS_OPTION)
def reload(call: Call) -> None:
    """Overwrite each landed crawl's snapshot in the history, preserving other collectors' snapshots."""
    pages = call.landed("stats_pages")
    histories.reload_landed_crawls(
        pages, call.lake.stats_history(), call.options.days or distinct_days(pages)
    )


@_command(_DAYS_OPTION)
def compact(call: Call) -> None:
    """Compact the lake's stats history into a few large files and deduplicate redelivered rows."""
    call.lake.overwrite(
        "compaction_report",
        compact_history(call.lake.stats_history(), call.options.days),
    )


@_command(
    _day_option("--day", "the day to load", required=True),
    _option("table", "the table to replace"),
    _JDBC_OPTION,
)
def load_day(call: Call) -> None:
    """Overwrite a warehouse table with one day of the stored stats."""
    load_stats_day(
        call.table("app_stats"), call.options.day, call.warehouse(), call.options.table
    )


@_command()
def validate(call: Call) -> None:
    """Split the stored stats into valid records and quarantined records with rejection reasons."""
    validate_stats(call.table("app_stats"), call.lake)


@_command()
def migrate(call: Call) -> None:
    """Migrate the string-typed details snapshots to standard JSON and to a typed table."""
    migrate_to_json(call.table("app_details"), call.lake)
    write_typed_details(call.table("app_details"), call.lake)


@_command()
def upsert(call: Call) -> None:
    """Upsert new loads from both feeds into the current-state tables (one row per app)."""
    upsert_stats(call.table("app_stats"), call.lake)
    upsert_details(call.table("app_details"), call.lake)


@_command(_day_option("--until", "the last day to merge (default: the latest)"))
def price_history(call: Call) -> None:
    """Update the versioned price history with new days and late-arriving rows."""
    update_price_history(call.table("app_stats"), call.lake, call.options.until)


@_command()
def marts(call: Call) -> None:
    """Rebuild the dashboard tables: the tag dimensions and the app overview."""
    write_tag_dimensions(call.table("app_details"), call.lake)
    write_app_overview(call.table("app_stats"), call.table("app_details"), call.lake)


@_command(
    _option(
        "model",
        "the model to fit",
        choices=["genres", "critic_scores", "list_prices", "segments"],
    )
)
def train(call: Call) -> None:
    """Fit a model and write its predictions to the table predicted_<model>."""
    name = call.options.model
    stats_df = call.table("app_stats")
    details_df = call.table("app_details")
    model_dir = (
        f"{call.lake.path('models')}/{name}/{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}"
    )
    fit_predict = {
        "genres": lambda: predict_genres(details_df, model_dir),
        "critic_scores": lambda: impute_critic_scores(stats_df, details_df, model_dir),
        "list_prices": lambda: predict_list_prices(stats_df, details_df, model_dir),
        "segments": lambda: segment_apps(stats_df, call.lake),
    }[name]
    call.lake.overwrite(f"predicted_{name}", fit_predict())


@_command(_day_option("--day", "the first day to forecast", required=True))
def forecast(call: Call) -> None:
    """Write a one-week forecast of concurrent players per app to the table predicted_players."""
    call.lake.overwrite(
        "predicted_players", forecast_players(call.table("app_stats"), call.options.day)
    )


@_command(
    _option("job", "the streaming job", choices=STREAMS),
    _option(
        "--every",
        "keep running and look for files this often, such as '1 minute' (default: catch up and stop)",
    ),
    _option(
        "--max-files",
        "the most files per increment",
        type=int,
        default=FILES_PER_INCREMENT,
    ),
)
def stream(call: Call) -> None:
    """Run a streaming job that updates its tables as files arrive in its landing directory."""
    options = call.options
    job = STREAMS[options.job](call.lake.spark, call.lake.path(f"stream_{options.job}"))
    job.start(
        table_path(options.data, job.source), options.every, options.max_files
    ).awaitTermination()


@_command(
    _option("names", "any of: %(choices)s", choices=REPORTS, nargs="+", metavar="name")
)
def report(call: Call) -> None:
    """Compute reports and write each to a lake table of the same name."""
    for name in call.options.names:
        call.lake.overwrite(name, REPORTS[name](call.lake.spark, call.tables()))


@_command()
def unused(call: Call) -> None:
    """Print the folders of superseded table versions, which are safe to delete when no job is running."""
    for folder in call.lake.unused_folders():
        print(folder)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = argparse.ArgumentParser(
        prog="shelfline",
        description="Jobs over the two feeds of a game store's catalog.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--data", required=True, help="the folder of the landed tables"
        )
        subparser.add_argument(
            "--lake",
            required=True,
            help="the folder for all output, shared by the executors",
        )
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so the process exits non-zero and a scheduler can retry."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfline").setLevel(logging.INFO)
    spark = build_session(f"shelfline {options.command.__name__}")
    options.command(Call(options, Lake(spark, options.lake)))
