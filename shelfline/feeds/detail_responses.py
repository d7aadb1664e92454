"""Decode the details feed, whose responses have the form ``{"<appid>": {"success": ..., "data": {...}}}``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType

from shelfline.feeds.receipts import ingestion_metadata_columns
from shelfline.functions import nested
from shelfline.functions.columns import ColumnOrName, let
from shelfline.functions.dates import week_start
from shelfline.functions.text import ABSENT_TEXT, NULL_TEXT
from shelfline.operators.latest import latest_per_key
from shelfline.schemas import (
    BIGINT,
    DETAIL_COLUMNS,
    DETAILS_HISTORY_SCHEMA,
    BOOLEAN,
    TEXT,
    struct_of,
)
from shelfline.sources.tables import Tables, read_table

# Columns that identify a run: one collector's details collection for one week.
RUN_KEY = ["collector_id", "snapshot_date"]
REQUEST_KEY = [*RUN_KEY, "appid"]

# The entire response body when the store's rate limit is hit.
THROTTLED_BODY = "null"

_FIELD_MAP_SCHEMA = MapType(TEXT, TEXT)
_IDENTITY_SCHEMA = struct_of(store_appid=BIGINT, name=TEXT, type=TEXT)
# Matches text that could be an array, object, boolean or number read as a string.
_AMBIGUOUS_TYPE_PATTERN = r'\A(?:[\[{]|(?:true|false|[-0-9.E]++|"-?Infinity")\z)'


def is_throttled() -> Column:
    """Check whether the request was rate limited. Any other response counts as an answer."""
    return F.col("body").eqNullSafe(THROTTLED_BODY)


def get_weekly_answers(responses: DataFrame) -> DataFrame:
    """Return the non-throttled responses, with the Monday of the fetch week as ``snapshot_date``."""
    return responses.filter(~is_throttled()).withColumn(
        "snapshot_date", week_start("fetched_at")
    )


def get_latest_answers(responses: DataFrame) -> DataFrame:
    """Return the latest non-throttled response per collector, week and app, without decoding it."""
    return latest_per_key(
        get_weekly_answers(responses).drop("http_status"),
        REQUEST_KEY,
        ["fetched_at", "fetch_id"],
    )


def _parse_envelope(body: ColumnOrName, data_schema: DataType) -> Column:
    envelope = nested.parse_member_value(
        body,
        F.col("appid").cast("string"),
        struct_of(success=BOOLEAN, data=data_schema),
    )
    return F.when(nested.is_complete("body"), envelope)


def field_json_types() -> Column:
    """Map each top-level field of a response's record to its JSON type. Return null if there is no record."""

    def extract_types(envelope: Column) -> Column:
        field_types = F.transform_values(
            nested.deduplicate_map_keys(envelope["data"]),
            lambda _, value: nested.json_kind(value),
        )
        return F.when(envelope["success"], field_types)

    return let(
        let(
            nested.mark_strings("body"),
            lambda marked_body: _parse_envelope(marked_body, _FIELD_MAP_SCHEMA),
        ),
        extract_types,
    )


def _parse_responses(
    responses: DataFrame, data_schema: DataType, body_column: str = "body"
) -> DataFrame:
    """Add ``outcome`` and ``data``, the record parsed with the struct or map type ``data_schema``.

    The outcome is ``rate_limited``, ``detail``, ``refused`` or ``unreadable``; ``data`` is set only for ``detail``.
    Malformed bodies never raise an error.
    """
    success = F.col("envelope.success")
    outcome = (
        F.when(is_throttled(), "rate_limited")
        .when(F.isnotnull("data"), "detail")
        .when(~success, "refused")
        .otherwise("unreadable")
    )
    return (
        responses.withColumn("envelope", _parse_envelope(body_column, data_schema))
        .withColumn("data", F.when(success, F.col("envelope.data")))
        .withColumn("outcome", outcome)
        .drop("envelope")
    )


def with_identity(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``identity``: the typed ``store_appid``, ``name`` and ``type`` of the record or stub."""

    def string_or_null(name: Column, text: Column) -> Column:
        # A string field accepts any JSON type. Reparse the body only when the original type is ambiguous.
        return F.when(
            text.isNull()
            | ~text.rlike(_AMBIGUOUS_TYPE_PATTERN)
            | (field_json_types()[name] == "string"),
            text,
        )

    string_fields = F.zip_with(
        F.lit(["name", "type"]), F.array("data.name", "data.type"), string_or_null
    )
    record = let(
        string_fields,
        lambda values: F.struct(
            "data.store_appid", values[0].alias("name"), values[1].alias("type")
        ),
    )
    stub = F.struct(
        F.col("appid").alias("store_appid"),
        "name",
        F.lit(None).cast(TEXT).alias("type"),
    )
    identity = F.when(F.isnotnull("data"), record).when(~is_throttled(), stub)
    return (
        _parse_responses(responses, _IDENTITY_SCHEMA)
        .withColumn("identity", identity)
        .drop("data")
    )


def _field_text(name: Column) -> Column:
    """Serialize one field of the ``texts`` map to its stored string format."""
    text = F.try_element_at("texts", name)
    # Read as text, a boolean looks like the string "true". Reparse the body only if it contains such a string.
    may_be_string = F.col("body").contains(F.concat(F.lit('"'), text, F.lit('"')))
    is_boolean = (
        text.isin("true", "false")
        & F.isnotnull("data")
        & (~may_be_string | (field_json_types()[name] == "boolean"))
    )
    missing_sentinel = F.when(
        F.array_contains(F.map_keys("texts"), name), NULL_TEXT
    ).otherwise(ABSENT_TEXT)
    serialized = F.when(text.isNull(), missing_sentinel).when(
        is_boolean, F.translate(text, "tf", "TF")
    )
    return serialized.otherwise(nested.unquote_fractions(text))


def to_text_records(answers: DataFrame, *keep: Column | str) -> DataFrame:
    """Return ``keep`` and each answer's 33 declared fields as strings, so that any batch can store them.

    Missing fields become ``nan``, nulls ``None``, and booleans ``True`` or ``False``. Numbers keep their digits,
    arrays and objects become JSON, and duplicate keys resolve to the last value. An answer without a record
    produces a stub containing only the requested name and id.
    """
    stub = F.create_map(
        F.lit("name"),
        F.col("name"),
        F.lit("store_appid"),
        F.col("appid").cast("string"),
    )
    serialized = (
        _parse_responses(
            answers.withColumn("quoted", nested.quote_fractions("body")),
            _FIELD_MAP_SCHEMA,
            "quoted",
        )
        .withColumn(
            "texts", F.coalesce(nested.deduplicate_map_keys(F.col("data")), stub)
        )
        .withColumn("fields", F.transform(F.lit(DETAIL_COLUMNS), _field_text))
    )
    return serialized.select(
        *keep,
        *[
            F.col("fields")[index].alias(name)
            for index, name in enumerate(DETAIL_COLUMNS)
        ]
    )


def to_history_rows(answers: DataFrame, *keep: str) -> DataFrame:
    """Return the output of ``to_text_records`` in the details history schema, followed by the ``keep`` columns.

    Answers matched to an app list supply their own ``batch_num``, and a ``list_pos`` that distinguishes duplicate entries.
    """
    defaults = {"batch_num": F.lit(None).cast("int"), "list_pos": F.lit(0)}
    with_defaults = answers.withColumns(
        {name: value for name, value in defaults.items() if name not in answers.columns}
    )
    metadata_columns = [
        name for name in DETAILS_HISTORY_SCHEMA.names if name not in DETAIL_COLUMNS
    ]
    records = to_text_records(
        with_defaults.withColumns(ingestion_metadata_columns(F.col("list_pos"))),
        *metadata_columns,
        *keep
    )
    return records.select(*DETAILS_HISTORY_SCHEMA.names, *keep)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return each response's outcome and identity; ``redirected`` flags a record that belongs to another app."""
    classified = (
        with_identity(responses)
        .select("fetch_id", "appid", "outcome", "identity.*")
        .distinct()
    )
    return classified.withColumn(
        "redirected", F.coalesce(F.col("store_appid") != F.col("appid"), F.lit(False))
    )


def details_envelope_decode(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Classify every landed details response, with a stub where the request failed."""
    return classify_responses(read_table(spark, data_dir, "detail_payloads"))
