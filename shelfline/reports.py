"""Registry of read-only queries over the landed tables. Each takes a session and the data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfline.analytics import (
    changes,
    collection,
    market,
    networks,
    prices,
    quality,
    sketches,
    studio_names,
    tags,
    trends,
)
from shelfline.feeds import children, detail_responses, listings, resume_log
from shelfline.models import player_forecast
from shelfline.sources.tables import Tables

Query = Callable[[SparkSession, Tables], DataFrame]

REPORTS: dict[str, Query] = {
    query.__name__: query
    for query in (
        children.price_overview_unnest,
        children.metacritic_unnest,
        children.categories_unnest,
        children.genres_unnest,
        listings.app_credits_unnest,
        listings.package_offers_unnest,
        listings.supported_languages_unnest,
        listings.media_assets_unnest,
        listings.content_descriptors_unnest,
        listings.system_requirements_extract,
        detail_responses.details_envelope_decode,
        resume_log.resume_log_latest,
        collection.crawl_stop_report,
        collection.page_refetch_plan,
        collection.failing_app_streaks,
        collection.snapshot_calendar_audit,
        collection.download_progress,
        collection.catalog_backlog_batches,
        collection.rate_limit_audit,
        quality.payload_field_profile,
        quality.store_redirects,
        quality.feeds_union_profile,
        quality.nested_text_audit,
        quality.feed_coverage_reconciliation,
        changes.catalog_daily_changes,
        changes.details_weekly_changes,
        market.genre_market_summary,
        market.publisher_daily_share,
        market.daily_top_charts,
        market.best_reviewed_per_genre,
        market.catalog_cube,
        prices.lost_prices_recovered,
        prices.overstated_discounts,
        prices.dlc_bundle_cost,
        prices.price_asof_comparison,
        prices.discount_campaign_uplift,
        trends.stats_gap_fill,
        trends.review_weekly_growth,
        trends.player_spike_detection,
        trends.owners_band_transitions,
        tags.genre_category_affinity,
        tags.category_frequent_sets,
        tags.similar_games,
        networks.dlc_family_closure,
        networks.studio_groups,
        networks.studio_influence_rank,
        studio_names.studio_name_resolution,
        sketches.approx_weekly_distinct_counts,
        sketches.approx_playtime_quantiles,
        sketches.approx_heavy_publishers,
        player_forecast.player_count_forecast,
    )
}
