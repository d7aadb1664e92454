"""Schema definitions for the two feeds and their landed tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct_of(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base_schemas`` followed by the named ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The 17 fields that the stats feed sends for an app, in feed order.
STATS_FIELDS = struct_of(
    appid=BIGINT,
    name=TEXT,
    developer=TEXT,
    publisher=TEXT,
    score_rank=TEXT,
    positive=BIGINT,
    negative=BIGINT,
    userscore=BIGINT,
    owners=TEXT,
    average_forever=BIGINT,
    average_2weeks=BIGINT,
    median_forever=BIGINT,
    median_2weeks=BIGINT,
    price=TEXT,
    initialprice=TEXT,
    discount=TEXT,
    ccu=BIGINT,
)

# The 33 fields retained from a details record, in feed order. All are stored as strings.
DETAIL_COLUMNS = """
    type name store_appid required_age is_free dlc detailed_description about_the_game short_description
    supported_languages reviews header_image website pc_requirements mac_requirements linux_requirements
    developers publishers packages package_groups platforms metacritic categories genres screenshots movies
    recommendations release_date support_info background background_raw content_descriptors price_overview
""".split()
DETAIL_FIELDS = struct_of(**dict.fromkeys(DETAIL_COLUMNS, TEXT))

# The details fields that contain a serialized list or object.
NESTED_COLUMNS = """
    dlc pc_requirements mac_requirements linux_requirements developers publishers packages package_groups
    platforms metacritic categories genres screenshots movies recommendations release_date support_info
    content_descriptors price_overview
""".split()

STATS_PAGES_SCHEMA = struct_of(
    fetch_id=BIGINT,
    collector_id=BIGINT,
    snapshot_date=DATE,
    page=BIGINT,
    fetched_at=TIMESTAMP_NTZ,
    http_status=INT,
    body=TEXT,
)
APP_STATS_SCHEMA = struct_of(
    struct_of(
        record_id=BIGINT,
        collector_id=BIGINT,
        snapshot_date=DATE,
        page=BIGINT,
        written_at=TIMESTAMP_NTZ,
    ),
    STATS_FIELDS,
)
APP_LISTS_SCHEMA = struct_of(
    collector_id=BIGINT, list_date=DATE, appid=BIGINT, name=TEXT
)
NUMBERED_LISTS_SCHEMA = struct_of(
    collector_id=BIGINT, list_date=DATE, list_pos=BIGINT, appid=BIGINT, name=TEXT
)
DETAIL_PAYLOADS_SCHEMA = struct_of(
    fetch_id=BIGINT,
    collector_id=BIGINT,
    appid=BIGINT,
    name=TEXT,
    fetched_at=TIMESTAMP_NTZ,
    http_status=INT,
    body=TEXT,
)
APP_DETAILS_SCHEMA = struct_of(
    struct_of(
        record_id=BIGINT,
        collector_id=BIGINT,
        snapshot_date=DATE,
        batch_num=INT,
        written_at=TIMESTAMP_NTZ,
    ),
    DETAIL_FIELDS,
)
RESUME_LOG_SCHEMA = struct_of(
    collector_id=BIGINT, snapshot_date=DATE, line_no=INT, line_text=TEXT
)

# Lake history tables. Decoded rows carry their fetch_id and, for details, the requested appid; landed rows have nulls.
STATS_HISTORY_SCHEMA = struct_of(APP_STATS_SCHEMA, fetch_id=BIGINT)
DETAILS_HISTORY_SCHEMA = struct_of(APP_DETAILS_SCHEMA, fetch_id=BIGINT, appid=BIGINT)

LANDED_TABLE_SCHEMAS = {
    "stats_pages": STATS_PAGES_SCHEMA,
    "app_stats": APP_STATS_SCHEMA,
    "app_lists": APP_LISTS_SCHEMA,
    "detail_payloads": DETAIL_PAYLOADS_SCHEMA,
    "app_details": APP_DETAILS_SCHEMA,
    "resume_log": RESUME_LOG_SCHEMA,
}
