"""Tables unnested from each app's latest store record: credits, offers, languages, media and system requirements."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfline.feeds.catalog import get_latest_details
from shelfline.functions.literals import parse_literal
from shelfline.functions.text import gap_to_null, is_gap, strip_tags
from shelfline.schemas import BIGINT, BOOLEAN, TEXT, struct_of
from shelfline.sources.tables import Tables, read_table

# Partial schemas for the fields unnested from package groups, media lists, content warnings and requirements.
_OFFER_SCHEMA = struct_of(
    packageid=BIGINT,
    option_text=TEXT,
    is_free_license=BOOLEAN,
    price_in_cents_with_discount=BIGINT,
)
_PACKAGE_GROUP_SCHEMA = struct_of(name=TEXT, subs=ArrayType(_OFFER_SCHEMA))
_SCREENSHOT_SCHEMA = struct_of(path_full=TEXT, path_thumbnail=TEXT)
_MOVIE_SCHEMA = struct_of(
    name=TEXT, highlight=BOOLEAN, mp4=struct_of(**{"max": TEXT, "480": TEXT})
)
_CONTENT_WARNINGS_SCHEMA = struct_of(ids=ArrayType(BIGINT), notes=TEXT)
REQUIREMENTS_SCHEMA = struct_of(minimum=TEXT, recommended=TEXT)


def _unpivot_columns(**columns: Column) -> Column:
    """Build a generator expression that emits one (label, value) row per keyword argument."""
    return F.explode(
        F.create_map(
            *[
                part
                for label, value in columns.items()
                for part in (F.lit(label), value)
            ]
        )
    )


def extract_credited_names(apps: DataFrame) -> DataFrame:
    """Return one row per input row and ``credit_role``, with that role's parsed list as the ``names`` array."""
    roles = _unpivot_columns(
        developer=F.col("developers"), publisher=F.col("publishers")
    )
    credit_lists = apps.select("appid", roles.alias("credit_role", "text"))
    return credit_lists.select(
        "appid", "credit_role", parse_literal("text", ArrayType(TEXT)).alias("names")
    )


def extract_app_credits(details: DataFrame) -> DataFrame:
    """Return each app's distinct studios per role, at their first position. A role with no studios gets one null row."""

    def build_credit(name: Column, index: Column) -> Column:
        return F.struct((index + 1).alias("pos"), F.trim(name).alias("studio"))

    credit_lists = extract_credited_names(
        get_latest_details(details, "developers", "publishers")
    )
    indexed_credits = F.transform("names", build_credit)
    studios = credit_lists.select(
        "appid",
        "credit_role",
        F.inline_outer(F.filter(indexed_credits, lambda item: item["studio"] != "")),
    )
    deduplicated = studios.groupBy("appid", "credit_role", "studio").agg(
        F.coalesce(F.min("pos"), F.lit(0)).alias("credit_pos")
    )
    return deduplicated.select("appid", "credit_role", "credit_pos", "studio")


def extract_package_offers(details: DataFrame) -> DataFrame:
    """Return one row per purchasable offer in each app's package groups."""
    exploded_groups = F.posexplode(
        parse_literal("package_groups", ArrayType(_PACKAGE_GROUP_SCHEMA))
    )
    groups = get_latest_details(details, "package_groups").select(
        "appid", exploded_groups.alias("group_index", "group")
    )
    offers = groups.select(
        "appid",
        "group_index",
        "group.name",
        F.posexplode("group.subs").alias("index", "offer"),
    )
    return offers.select(
        "appid",
        (F.col("group_index") + 1).alias("group_pos"),
        (F.col("index") + 1).alias("offer_pos"),
        F.col("name").alias("group_name"),
        "offer.packageid",
        "offer.option_text",
        "offer.is_free_license",
        F.col("offer.price_in_cents_with_discount").alias("price_cents"),
    )


def split_language_list() -> Column:
    """Split a record's language list on commas after removing HTML tags and the trailing footnote."""
    return F.split(
        strip_tags(F.substring_index(gap_to_null("supported_languages"), "<br>", 1)),
        ",",
    )


def supported_languages(details: DataFrame) -> DataFrame:
    """Return one row per app and language. The store marks languages that have audio support with an asterisk."""
    entries = get_latest_details(details, "supported_languages").select(
        "appid", F.explode(split_language_list()).alias("piece")
    )
    languages = entries.withColumn(
        "language_name", F.trim(F.replace("piece", F.lit("*")))
    )
    return (
        languages.filter(F.col("language_name") != "")
        .groupBy("appid", "language_name")
        .agg(F.bool_or(F.col("piece").contains("*")).alias("has_audio"))
    )


def _asset_struct(kind: str, index: Column, **known: Column) -> Column:
    field_types = {
        "full_url": TEXT,
        "small_url": TEXT,
        "title": TEXT,
        "highlight": BOOLEAN,
    }
    fields = [
        known.get(name, F.lit(None)).cast(data_type).alias(name)
        for name, data_type in field_types.items()
    ]
    return F.struct(
        F.lit(kind).alias("asset_kind"), (index + 1).alias("asset_pos"), *fields
    )


def extract_media_assets(details: DataFrame) -> DataFrame:
    """Return each app's header image, screenshots and movies in a common schema."""

    def build_screenshot(item: Column, index: Column) -> Column:
        return _asset_struct(
            "screenshot",
            index,
            full_url=item["path_full"],
            small_url=item["path_thumbnail"],
        )

    def build_movie(item: Column, index: Column) -> Column:
        urls = {"full_url": item["mp4"]["max"], "small_url": item["mp4"]["480"]}
        return _asset_struct(
            "movie", index, title=item["name"], highlight=item["highlight"], **urls
        )

    asset_arrays = [
        F.when(
            ~is_gap("header_image"),
            F.array(_asset_struct("header", F.lit(0), full_url=F.col("header_image"))),
        ),
        F.transform(
            parse_literal("screenshots", ArrayType(_SCREENSHOT_SCHEMA)),
            build_screenshot,
        ),
        F.transform(parse_literal("movies", ArrayType(_MOVIE_SCHEMA)), build_movie),
    ]
    assets = F.concat(
        *[F.coalesce(asset_array, F.array()) for asset_array in asset_arrays]
    )
    return get_latest_details(details, "header_image", "screenshots", "movies").select(
        "appid", F.inline(assets)
    )


def parse_size_mb(label: str, text: Column) -> Column:
    """Extract the first size that follows ``<label>:``, such as ``1.5 GB``, and convert it to megabytes."""
    pattern = rf"(?i){label}: *([0-9]+(?:\.[0-9]+)?) *([MG])B"
    amount = F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).cast("double")
    return amount * F.when(
        F.regexp_extract(text, pattern, 2).isin("G", "g"), 1024
    ).otherwise(1)


def extract_system_requirements(details: DataFrame) -> DataFrame:
    """Return memory and storage requirements per app, platform and tier."""
    columns = {
        platform: F.col(f"{platform}_requirements")
        for platform in ("pc", "mac", "linux")
    }
    raw_requirements = get_latest_details(details, *columns.values()).select(
        "appid", _unpivot_columns(**columns).alias("platform", "text")
    )
    requirements = raw_requirements.select(
        "appid", "platform", parse_literal("text", REQUIREMENTS_SCHEMA).alias("needs")
    )
    tiers = _unpivot_columns(
        **{tier: F.col("needs")[tier] for tier in REQUIREMENTS_SCHEMA.names}
    )
    tier_requirements = requirements.select(
        "appid", "platform", tiers.alias("tier", "html")
    ).filter(F.isnotnull("html"))
    return tier_requirements.withColumn("text", strip_tags("html")).select(
        "appid",
        "platform",
        "tier",
        parse_size_mb("Memory", F.col("text")).alias("memory_mb"),
        parse_size_mb("Storage", F.col("text")).alias("storage_mb"),
    )


def extract_content_warnings(details: DataFrame) -> DataFrame:
    """Return one row per app and distinct content descriptor, with the app-level notes on each row."""
    warnings = parse_literal("content_descriptors", _CONTENT_WARNINGS_SCHEMA).alias(
        "warnings"
    )
    apps = get_latest_details(details, "content_descriptors").select("appid", warnings)
    descriptor_ids = F.array_distinct(F.array_compact("warnings.ids"))
    return apps.select(
        "appid", F.explode(descriptor_ids).alias("descriptor_id"), "warnings.notes"
    )


def content_descriptors_unnest(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Unnest content warnings into one row per app and descriptor, for age and content filters."""
    return extract_content_warnings(read_table(spark, data_dir, "app_details"))


def app_credits_unnest(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Unnest developers and publishers into one credits table, retaining apps with no credits."""
    return extract_app_credits(read_table(spark, data_dir, "app_details"))


def package_offers_unnest(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Unnest the two-level package groups into one row per offer."""
    return extract_package_offers(read_table(spark, data_dir, "app_details"))


def supported_languages_unnest(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Unnest the HTML language lists into one row per app and language."""
    return supported_languages(read_table(spark, data_dir, "app_details"))


def media_assets_unnest(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Unnest header images, screenshots and movies into one media table."""
    return extract_media_assets(read_table(spark, data_dir, "app_details"))


def system_requirements_extract(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Extract memory and storage requirements from the HTML requirement columns."""
    return extract_system_requirements(read_table(spark, data_dir, "app_details"))
