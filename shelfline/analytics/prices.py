"""Pricing analytics: add-on bundles, regional prices and discount campaigns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.feeds import catalog
from shelfline.functions.dates import day_of
from shelfline.functions.literals import parse_literal
from shelfline.functions.nested import is_complete, has_nested_prefix
from shelfline.functions.text import whole_number
from shelfline.operators.frames import union_by_name
from shelfline.operators.joins import salted_lookup
from shelfline.operators.latest import latest_per_key
from shelfline.schemas import BIGINT, TEXT, struct_of
from shelfline.sources.scratch import materialize
from shelfline.sources.tables import Tables, read_table, read_tables

_RECOVERED_PRICE_SCHEMA = struct_of(
    currency=TEXT, initial=BIGINT, final=BIGINT, final_formatted=TEXT
)


def compute_bundle_costs(details: DataFrame) -> DataFrame:
    """For each game with add-ons, sum its base price and the prices of its add-ons sold in the same currency."""
    records = catalog.get_latest_details(details, "type", "dlc", "price_overview")
    apps = materialize(
        records.withColumn("quote", catalog.local_price()).select(
            "appid",
            "quote.currency",
            F.col("quote.final").cast("bigint").alias("base_price"),
            F.when(F.col("type") == "game", catalog.addon_ids()).alias("addons"),
        )
    )
    game_addons = apps.select(
        "appid", "currency", "base_price", F.explode("addons").alias("addon")
    )
    offers = apps.select(
        F.col("appid").alias("addon"), F.struct("currency", "base_price").alias("offer")
    )
    addon_price = F.when(
        F.col("offer.currency") == F.col("currency"), F.col("offer.base_price")
    )
    bundles = (
        salted_lookup(game_addons, offers, ["addon"], "left")
        .groupBy("appid", "currency", "base_price")
        .agg(
            F.count("*").alias("listed_addons"),
            F.count("offer").alias("known_addons"),
            F.count(addon_price).alias("priced_addons"),
            F.coalesce(F.sum(addon_price), F.lit(0)).alias("addons_price"),
        )
    )
    return bundles.withColumn(
        "bundle_price", F.col("base_price") + F.col("addons_price")
    )


def compute_regional_price_levels(stats: DataFrame, details: DataFrame) -> DataFrame:
    """Compare US prices with the latest local prices as of each day, aggregated by day and currency.

    The as-of join avoids a range join: quotes are deduplicated to one per app and day, unioned with the
    US prices, sorted ahead of the same day's US price, and forward-filled.
    """
    us_prices = catalog.get_daily_stats(
        stats, whole_number("price").alias("price")
    ).filter("price > 0")
    # The generator blocks pushdown of the filter below, which would duplicate the parse expression.
    price_fields = F.inline(F.array(catalog.local_price()))
    parsed = catalog.with_appid(details).select(
        "appid", "written_at", "record_id", price_fields
    )
    valid_quotes = parsed.filter("currency is not null and final > 0").withColumn(
        "snapshot_date", day_of("written_at")
    )
    quotes = latest_per_key(
        valid_quotes, catalog.APP_DAY_KEY, ["written_at", "record_id"]
    ).select(
        *catalog.APP_DAY_KEY,
        F.struct("currency", "final", F.col("snapshot_date").alias("day")).alias(
            "quote"
        )
    )
    app_window = Window.partitionBy("appid").orderBy(
        "snapshot_date", F.asc_nulls_first("price")
    )
    filled = union_by_name([us_prices, quotes]).withColumn(
        "quote", F.last("quote", ignorenulls=True).over(app_window)
    )
    return (
        filled.dropna(subset=["price", "quote"])
        .groupBy("snapshot_date", "quote.currency")
        .agg(
            F.count("*").alias("pair_count"),
            F.count_if(F.col("quote.final") == F.col("price")).alias("equal_count"),
            (F.sum("quote.final") / F.sum(F.col("price").cast("double"))).alias(
                "price_level"
            ),
            F.max(F.datediff("snapshot_date", "quote.day")).alias("max_age_days"),
        )
    )


def find_discount_campaigns(stats: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Group each app's consecutive discounted snapshots and compute player uplift over the prior full-price days."""
    daily_stats = catalog.get_daily_stats(
        stats, whole_number("discount").alias("discount"), "ccu"
    )
    valid_stats = daily_stats.filter("discount <= 100 and ccu >= 0")
    app_window = Window.partitionBy("appid").orderBy("day_no")
    full_price_ccu = F.when(F.col("discount") == 0, F.col("ccu"))
    # Gaps and islands: the running count of full-price days is constant within a campaign.
    with_campaign = valid_stats.withColumn(
        "day_no", F.unix_date("snapshot_date")
    ).withColumns(
        {
            "campaign": F.count(full_price_ccu).over(app_window),
            "baseline": F.avg(full_price_ccu).over(
                app_window.rangeBetween(-baseline_days, -1)
            ),
        }
    )
    campaigns = (
        with_campaign.filter("discount > 0")
        .groupBy("appid", "campaign")
        .agg(
            F.min("snapshot_date").alias("start_date"),
            F.max("snapshot_date").alias("end_date"),
            F.count("*").alias("observed_days"),
            F.max("discount").cast("int").alias("max_discount"),
            F.avg("ccu").alias("ccu_during"),
            F.min_by("baseline", "snapshot_date").alias("ccu_before"),
        )
    )
    return campaigns.drop("campaign").withColumn(
        "uplift", F.try_divide("ccu_during", "ccu_before")
    )


def find_inflated_discounts(stats: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Return the first day of each discount whose list price exceeds the lowest price in the lookback window.

    ``real_discount`` is the percentage saved relative to that lowest price; it is negative if the app was cheaper.
    """
    price_cols = {
        "price_cents": "price",
        "list_cents": "initialprice",
        "stated_discount": "discount",
    }
    prices = catalog.get_daily_stats(
        stats,
        *[whole_number(source).alias(name) for name, source in price_cols.items()]
    )
    valid_prices = prices.filter(
        "price_cents between 1 and list_cents and stated_discount <= 100"
    )
    app_window = Window.partitionBy("appid").orderBy("day_no")
    with_history = valid_prices.withColumn(
        "day_no", F.unix_date("snapshot_date")
    ).withColumns(
        {
            "discount_before": F.lag("stated_discount").over(app_window),
            "prior_low": F.min("price_cents").over(
                app_window.rangeBetween(-lookback_days, -1)
            ),
        }
    )
    inflated = with_history.filter(
        "stated_discount > 0 and discount_before = 0 and prior_low < list_cents"
    )
    real_discount = (
        (F.col("prior_low") - F.col("price_cents")) / F.col("prior_low") * 100
    )
    return inflated.select(
        *catalog.APP_DAY_KEY,
        *price_cols,
        "prior_low",
        real_discount.alias("real_discount")
    )


def recover_prices(details: DataFrame) -> DataFrame:
    """Return the records whose price is dropped from the price table but can be parsed as a Python literal."""
    unparsed = details.filter(
        has_nested_prefix("price_overview")
        & ~is_complete("price_overview", single_quotes=True)
    )
    price_fields = F.inline(
        F.array(parse_literal("price_overview", _RECOVERED_PRICE_SCHEMA))
    )
    parsed = unparsed.select("record_id", "snapshot_date", "store_appid", price_fields)
    return parsed.dropna(subset=["currency", "final"]).distinct()


def lost_prices_recovered(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Recover prices dropped from the price table, including all in currencies formatted with a no-break space."""
    return recover_prices(read_table(spark, data_dir, "app_details"))


def overstated_discounts(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Find discounts that are overstated because the app sold below list price in the previous 30 days."""
    return find_inflated_discounts(read_table(spark, data_dir, "app_stats"))


def dlc_bundle_cost(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compute the total price of each game and its listed add-ons."""
    return compute_bundle_costs(read_table(spark, data_dir, "app_details"))


def price_asof_comparison(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compare each day's US prices with the latest local store prices as of that day."""
    return compute_regional_price_levels(
        *read_tables(spark, data_dir, "app_stats", "app_details")
    )


def discount_campaign_uplift(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Find each app's discount campaigns and measure the uplift in concurrent players over the previous week."""
    return find_discount_campaigns(read_table(spark, data_dir, "app_stats"))
