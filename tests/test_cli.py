"""Smoke tests checking that each CLI command runs and writes its tables to the lake."""

import pytest

from shelfline.cli import main
from shelfline.sources.warehouse import embedded_warehouse
from tests.compare import get_parquet_mtimes
from tests.landed import (
    detail_response,
    details_row,
    write_landing_tables,
    list_entry,
    page_body,
    page_response,
    stats_row,
)

COMMANDS = {
    "stats --days 2025-01-13": ["stats", "app_lists", "warehouse/stats_all_2025_01_13"],
    "details --day 2025-01-15": ["details", "warehouse/details_genres_2025_01_13"],
    "both-feeds --day 2025-01-13": [
        "warehouse/stats_all_2025_01_13",
        "warehouse/details_raw_2025_01_13",
    ],
    "backfill --last 2025-01-13": ["warehouse/details_price_2025_01_13"],
    "ingest --max-batches 1": ["details", "ingest/checkpoints"],
    "complete-runs": ["run_completion/checkpoints", "warehouse/details_raw_2025_01_13"],
    "dashboard; retire --keep-days 1": [
        "app_overview",
        "daily_top_charts",
        "stats_archive",
    ],
    "star": ["dim_app", "bridge_app_genre", "fact_app_day"],
    "app-lists": ["app_lists"],
    "resume-plan": ["resume_plan"],
    "repair-logs": ["resume_logs", "remaining_apps"],
    "import-stats; reload --days 2025-01-13; compact": ["stats", "compaction_report"],
    "load-day latest_stats --day 2025-01-12": ["warehouse/latest_stats"],
    "validate": ["validated_stats/verdict=clean"],
    "migrate": ["details_json", "details_typed"],
    "upsert": ["current_stats", "current_details"],
    "price-history --until 2025-01-12": ["price_history"],
    "marts": ["tag_dimensions", "app_overview"],
    "train genres": ["models/genres", "predicted_genres"],
    "forecast --day 2025-01-13": ["predicted_players"],
    "stream page_ingest": ["stream_page_ingest/snapshots"],
    "report catalog_cube crawl_stop_report": ["catalog_cube", "crawl_stop_report"],
}


@pytest.fixture
def run(tmp_path, lake):
    data_dir = write_landing_tables(
        tmp_path,
        stats_pages=[page_response(0, page_body(1, 2))],
        app_stats=[stats_row(1, on=-1)],
        app_lists=[list_entry(1), list_entry(2)],
        app_details=[details_row(1, genres="[{'id': '1'}]")],
        detail_payloads=[detail_response(2)],
    )
    return lambda command: main(
        [*command.split(), "--data", data_dir, "--lake", lake.root]
    )


@pytest.mark.parametrize("commands", COMMANDS)
def test_command_writes_expected_tables(commands, run, lake):
    for command in commands.split(";"):
        run(command)
    assert [
        table
        for table in COMMANDS[commands]
        if not get_parquet_mtimes(f"{lake.root}/{table}")
    ] == []


def test_both_feeds_uses_jdbc_url_from_environment(run, spark, monkeypatch):
    database = embedded_warehouse(spark)
    monkeypatch.setenv("SHELFLINE_JDBC_URL", database.url)
    run("both-feeds --day 2025-01-13 --jdbc")
    # One details row comes from the landing table and the other from a decoded response.
    assert (
        database.row_count("stats_all_2025_01_13"),
        database.row_count("details_price_2025_01_13"),
    ) == (2, 2)


def test_unused_lists_superseded_versions_without_deleting_them(run, lake, capsys):
    run("import-stats")
    (superseded_file,) = get_parquet_mtimes(lake.root)
    run("compact")
    run("unused")
    assert capsys.readouterr().out.split() == [str(superseded_file.parents[1])]
    assert superseded_file.exists()


@pytest.mark.parametrize(
    "command", ["report no_such_report", "both-feeds", "stats --days yesterday"]
)
def test_invalid_arguments_exit_with_usage_error(command, run):
    with pytest.raises(SystemExit, match="2"):
        run(command)
