"""Test data factories for the landing tables. Tests override only the values they care about."""

import datetime as dt
import itertools
import json
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shelfline.operators.frames import empty_frame
from shelfline.schemas import DETAIL_COLUMNS, LANDED_TABLE_SCHEMAS
from shelfline.sources.tables import table_path

MONDAY = dt.date(2025, 1, 13)

# Rows created later get higher ingest IDs.
_ingest_ids = itertools.count(1)
_files = itertools.count()


def day(offset: int) -> dt.date:
    """Return the date ``offset`` days after ``MONDAY``."""
    return MONDAY + dt.timedelta(days=offset)


def make_timestamp(seconds: float = 0, on: int = 0) -> dt.datetime:
    """Return the naive timestamp ``seconds`` after midnight on ``day(on)``."""
    return dt.datetime.combine(day(on), dt.time()) + dt.timedelta(seconds=seconds)


def stats_row(appid: int | None, on: int = 0, **values: object) -> dict:
    """Build a valid app_stats row."""
    metadata = {
        "record_id": next(_ingest_ids),
        "collector_id": 1,
        "snapshot_date": day(on),
        "written_at": make_timestamp(0, on),
    }
    metrics = {"positive": 10, "negative": 1, "ccu": 5, "owners": "0 .. 20,000"}
    prices = {"price": "999", "initialprice": "999", "discount": "0"}
    return {
        **metadata,
        "page": 0,
        "appid": appid,
        "name": f"App {appid}",
        **metrics,
        **prices,
        **values,
    }


def details_row(store_appid: object, week: int = 0, **values: object) -> dict:
    """Build an app_details row for a game, with the other detail fields marked as missing."""
    metadata = {
        "record_id": next(_ingest_ids),
        "collector_id": 1,
        "snapshot_date": day(7 * week),
        "batch_num": 1,
    }
    app_fields = {
        "type": "game",
        "name": f"App {store_appid}",
        "store_appid": store_appid and str(store_appid),
    }
    return {
        **metadata,
        "written_at": make_timestamp(0, 7 * week),
        **dict.fromkeys(DETAIL_COLUMNS, "nan"),
        **app_fields,
        **values,
    }


def failed_details_row(store_appid: object, week: int = 0, **values: object) -> dict:
    """Build an app_details row for a failed request."""
    return details_row(store_appid, week, type="nan", **values)


def list_entry(appid: int | None, **values: object) -> dict:
    """Build an app_lists row."""
    return {
        "collector_id": 1,
        "list_date": MONDAY,
        "appid": appid,
        "name": f"App {appid}",
        **values,
    }


def log_row(line_text: str, line_no: int = 1, **values: object) -> dict:
    """Build a resume_log row."""
    return {
        "collector_id": 1,
        "snapshot_date": MONDAY,
        "line_no": line_no,
        "line_text": line_text,
        **values,
    }


def page_body(*appids: int) -> str:
    """Build the JSON body of a stats page listing the given apps."""
    return json.dumps(
        {appid: {"appid": appid, "name": f"App {appid}", "ccu": 1} for appid in appids}
    )


def page_response(page: int, body: str | None, on: int = 0, **values: object) -> dict:
    """Build a stats_pages row."""
    metadata = {
        "fetch_id": next(_ingest_ids),
        "collector_id": 1,
        "fetched_at": make_timestamp(0, on),
        "http_status": 200,
    }
    return {**metadata, "snapshot_date": day(on), "page": page, "body": body, **values}


def detail_body(appid: int, **fields: object) -> str:
    """Build the JSON body of a successful details response for a game."""
    record = {"type": "game", "name": f"Store {appid}", "store_appid": appid, **fields}
    return json.dumps({appid: {"success": True, "data": record}})


def detail_response(
    appid: int, seconds: float = 0, on: int = 0, **values: object
) -> dict:
    """Build a detail_payloads row, defaulting to a successful response."""
    metadata = {
        "fetch_id": next(_ingest_ids),
        "collector_id": 1,
        "fetched_at": make_timestamp(seconds, on),
        "http_status": 200,
    }
    return {
        **metadata,
        "appid": appid,
        "name": f"App {appid}",
        "body": detail_body(appid),
        **values,
    }


def create_df(schema: StructType | str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` may be a StructType, a landing table name or a DDL string."""
    spark = SparkSession.active()
    if isinstance(schema, str):
        schema = LANDED_TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    if not records:
        return empty_frame(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_landing_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Append a Parquet file to each given table, create any other missing tables empty, and return ``data_dir``."""
    for name, schema in LANDED_TABLE_SCHEMAS.items():
        table_dir = Path(table_path(str(data_dir), name))
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            table = pa.Table.from_pylist(
                list(tables.get(name, [])), to_arrow_schema(schema)
            )
            # Write, then rename, so a running stream never reads a partial file.
            pq.write_table(table, table_dir / "_draft")
            (table_dir / "_draft").rename(table_dir / f"part-{next(_files)}.parquet")
    return str(data_dir)


def evaluate_expression(
    expression: Callable[[Column], Column], inputs: Iterable, data_type: str = "string"
) -> dict:
    """Evaluate a column expression and return a mapping from each input to its result."""
    input_df = create_df(
        f"value {data_type}", [(value,) for value in inputs]
    ).repartition(1)
    return dict(input_df.select("value", expression(F.col("value"))).collect())
