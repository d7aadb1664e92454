"""Graph analytics on the catalog: add-on hierarchies and the studio collaboration graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfline.feeds.catalog import addon_ids, get_latest_details
from shelfline.functions.literals import parse_literal
from shelfline.operators import graph
from shelfline.operators.joins import lookup_join, salted_lookup
from shelfline.schemas import TEXT
from shelfline.sources.scratch import materialize
from shelfline.sources.tables import Tables, read_table


def find_addon_descendants(details: DataFrame) -> DataFrame:
    """Return every add-on ID reachable from each game, with its minimum depth and whether it is a known app."""
    records = get_latest_details(details, "type", "dlc")
    apps = materialize(
        records.select(
            F.col("appid").alias("node"), "type", addon_ids().alias("addons")
        )
    )
    games = apps.filter(F.col("type") == "game").select(F.col("node").alias("origin"))
    descendants = graph.find_reachable_nodes(
        apps.select("node", F.explode("addons").alias("target")), games
    )
    enriched = salted_lookup(
        descendants, apps.select("node", F.lit(True).alias("known")), ["node"], "left"
    )
    return enriched.fillna({"known": False}).withColumnsRenamed(
        {"origin": "game_appid", "node": "addon_appid"}
    )


def _get_co_credited_studios(details: DataFrame) -> DataFrame:
    """Return the teams of studios credited on the same app, lowercased. ``copies`` is the app count per team."""
    lists = F.transform(
        F.array("developers", "publishers"),
        lambda text: parse_literal(text, ArrayType(TEXT)),
    )
    names = F.transform(
        F.flatten(F.array_compact(lists)), lambda name: F.lower(F.trim(name))
    )
    apps = get_latest_details(details, "developers", "publishers")
    teams = apps.select(
        F.col("appid").alias("team"),
        F.filter(names, lambda name: name != "").alias("nodes"),
    )
    return materialize(graph.merge_duplicate_teams(teams))


def find_studio_components(details: DataFrame) -> DataFrame:
    """Assign each studio to its connected component in the graph of studios linked by shared apps."""
    teams = _get_co_credited_studios(details)
    # Attribute each app to the first studio in its team to avoid double counting within a component.
    representatives = teams.groupBy("team", "copies").agg(F.min("node").alias("node"))
    app_counts = representatives.groupBy("node").agg(F.sum("copies").alias("apps"))
    studios = graph.connected_components(teams)
    totals = (
        studios.join(app_counts, "node", "left")
        .groupBy("component")
        .agg(F.count("*").alias("group_studios"), F.sum("apps").alias("group_apps"))
    )
    return lookup_join(studios, totals, ["component"]).withColumnsRenamed(
        {"node": "studio", "component": "group_name"}
    )


def compute_studio_pagerank(details: DataFrame) -> DataFrame:
    """Compute the partner count and weighted PageRank of each studio that shares an app with another."""
    teams = _get_co_credited_studios(details).filter("size > 1")
    ranked = graph.count_partners(teams).join(graph.team_pagerank(teams), "node")
    return ranked.toDF("studio", "partner_count", "influence")


def dlc_family_closure(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compute the transitive closure of add-on links for each game."""
    return find_addon_descendants(read_table(spark, data_dir, "app_details"))


def studio_groups(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Group the developers and publishers that are connected by shared apps."""
    return find_studio_components(read_table(spark, data_dir, "app_details"))


def studio_influence_rank(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Score each studio's centrality in the collaboration graph."""
    return compute_studio_pagerank(read_table(spark, data_dir, "app_details"))
