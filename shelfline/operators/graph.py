"""Graph algorithms built from joins and aggregations, without collecting adjacency lists.

Each iteration is materialized in the shared scratch directory to truncate lineage and survive executor loss.
A *membership* DataFrame has distinct (``team``, ``node``) rows; the nodes of each team form a clique.
"""

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfline.operators.frames import repartition_small_output
from shelfline.operators.joins import lookup_join, salted_lookup
from shelfline.sources.scratch import materialize, materialize_with_count, release

# Number of iterations before the search doubles its stride and compacts its results into one table.
_PASSES_PER_STRIDE = 8
# Teams up to this size are expanded into pairs when counting partners. This only affects performance.
_SMALL_TEAM_SIZE = 16
# Number of PageRank steps chained into one query plan before materializing.
_STEPS_PER_CYCLE = 12


def _extend_paths(paths: DataFrame, hops: DataFrame) -> DataFrame:
    """Extend each path by one hop from its ``node``, keeping the minimum depth per origin and node."""
    extended = salted_lookup(
        paths, hops.toDF("node", "target", "length"), ["node"]
    ).filter("target != origin")
    min_depth = F.min(F.col("depth") + F.col("length")).alias("depth")
    return extended.groupBy("origin", F.col("target").alias("node")).agg(min_depth)


def find_reachable_nodes(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return ``origin``, ``node`` and minimum ``depth`` for every other node reachable from each origin.

    ``edges`` has the columns ``node`` and ``target`` and is read once per iteration, so it should be materialized.
    The breadth-first search expands only its frontier, so it terminates on cyclic graphs. Long searches use
    path doubling to build hops of twice the length, so a chain takes a logarithmic number of iterations.
    """
    hops = edges.select(
        F.col("node").alias("origin"),
        F.col("target").alias("node"),
        F.lit(1).alias("depth"),
    )
    frontier = origins.select(
        "origin", F.col("origin").alias("node"), F.lit(0).alias("depth")
    )
    visited = frontier.filter(F.lit(False))
    checkpoints = []
    depth = 0
    stride = 1
    while True:
        for _ in range(_PASSES_PER_STRIDE):
            new_paths, count = materialize_with_count(
                _extend_paths(frontier, hops).join(
                    visited, ["origin", "node"], "left_anti"
                )
            )
            if not count:
                release(new_paths, hops)
                return visited
            depth += stride
            visited = visited.union(new_paths)
            frontier = new_paths.filter(F.col("depth") == depth)
            checkpoints.append(new_paths)
        new_hops = _extend_paths(hops.filter(F.col("depth") == stride), hops).join(
            hops, ["origin", "node"], "left_anti"
        )
        stale_dfs = [hops, *checkpoints]
        hops = materialize(hops.union(new_hops))
        visited = materialize(visited)
        frontier = visited.filter(F.col("depth") == depth)
        checkpoints = [visited]
        stride = 2 * stride
        release(*stale_dfs)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "parent", "parent", "node").alias("node", "other")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _symmetrize_edges(edges)
    parents = neighbours.groupBy("node").agg(
        F.least(F.min("other"), F.col("node")).alias("parent")
    )
    return lookup_join(neighbours.filter("other > node"), parents, ["node"]).select(
        F.col("other").alias("node"), "parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = lookup_join(
        edges, edges.groupBy("node").agg(F.min("parent").alias("least")), ["node"]
    )
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with multiple neighbours is smaller than all of them, making it a star centre."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("least"))
    )
    return nodes.filter("degree > 1 and least < node").isEmpty()


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return one edge per ``node`` whose ``parent`` is its root: the minimum node in its component.

    Input edges must satisfy ``parent < node``. Roots themselves get no row. Uses the alternating algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which needs a logarithmic number of
    iterations for long chains and never increases the edge count.
    """
    edges, num_edges = materialize_with_count(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges, num_edges = materialize_with_count(
            repartition_small_output(_small_star(_large_star(edges)), num_edges)
        )
        release(previous_edges)
    return edges


def connected_components(membership: DataFrame) -> DataFrame:
    """Label each ``node`` of a materialized membership with its ``component``: the minimum connected node.

    Each team is represented as a star around its minimum node to avoid generating all pairs.
    """
    team_roots = membership.groupBy("team").agg(F.min("node").alias("parent"))
    roots = find_component_roots(
        lookup_join(membership, team_roots, ["team"]).filter("node != parent")
    )
    nodes = membership.select("node").distinct()
    return nodes.join(roots, "node", "left").select(
        "node", F.coalesce("parent", "node").alias("component")
    )


def merge_duplicate_teams(teams: DataFrame) -> DataFrame:
    """Merge teams with the same set of ``nodes`` into a membership with each team's ``size`` and ``copies`` count."""
    merged = teams.groupBy(F.sort_array(F.array_distinct("nodes")).alias("nodes")).agg(
        F.min("team").alias("team"), F.count("*").alias("copies")
    )
    return merged.select(
        "team",
        F.explode("nodes").alias("node"),
        F.array_size("nodes").alias("size"),
        "copies",
    )


def count_partners(membership: DataFrame) -> DataFrame:
    """Count the distinct other nodes that share a team with each ``node``.

    ``membership`` must be materialized and include team sizes. To avoid expanding large teams into pairs, nodes
    in the same set of large teams are grouped under one signature (``circle``), and the members of those teams
    are listed once per signature. Small teams then contribute any partners not yet counted.
    """
    is_large = F.col("size") > _SMALL_TEAM_SIZE
    # Identify each set of teams by two independent hashes, making collisions unlikely even among billions.
    hashes = [
        F.bit_xor(F.when(is_large, F.xxhash64("team", F.lit(seed))).otherwise(0))
        for seed in range(2)
    ]
    signatures = materialize(
        membership.groupBy("node").agg(F.array(*hashes).alias("circle"))
    )
    node_teams = lookup_join(membership, signatures, ["node"])
    members = membership.select("team", F.col("node").alias("partner"))
    large_teams = node_teams.filter(is_large).select("circle", "team").distinct()
    large_team_partners = (
        salted_lookup(large_teams, members, ["team"])
        .select("circle", "partner")
        .distinct()
    )
    small_team_partners = (
        node_teams.filter(~is_large)
        .join(members, "team")
        .select("node", "circle", "partner")
        .distinct()
    )

    extra_counts = (
        small_team_partners.join(
            large_team_partners, ["circle", "partner"], "left_anti"
        )
        .groupBy("node")
        .agg(F.count("*").alias("further"))
    )
    counts = lookup_join(
        signatures, large_team_partners.groupBy("circle").count(), ["circle"], "left"
    ).join(extra_counts, "node", "left")
    return counts.select(
        "node",
        (F.zeroifnull("count") + F.zeroifnull("further") - 1).alias("partner_count"),
    )


def _chebyshev_step_sizes(damping: float, steps: int) -> list[float]:
    """Return Chebyshev step sizes for eigenvalues within ``damping`` of 1, alternating long and short for stability."""
    sizes = [
        1 / (1 - damping * math.cos(math.pi * (index + 0.5) / steps))
        for index in range(steps)
    ]
    return [size for pair in zip(reversed(sizes), sizes) for size in pair][:steps]


def _build_pagerank_terms(
    membership: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Build the PageRank equation's terms. A node's residual is the sum of ``base + gain * pool`` over its terms.

    ``pool`` is the sum of the rank shares in a team. Each node also has a self term (``own`` = 1), which
    subtracts its contribution from its teams' sums and carries its previous share. Each step therefore
    reads the previous step only once, keeping the query plan for a whole cycle linear.
    """
    weight = F.col("weight")
    team_terms = membership.join(nodes, "node").withColumns(
        {
            "own": F.lit(0),
            "gain": damping * F.col("copies") / weight,
            "base": F.lit(0.0),
        }
    )
    self_terms = nodes.withColumns(
        {
            "team": F.col("id"),
            "own": F.lit(1),
            "gain": -1 - damping * F.col("teams") / weight,
            "base": (1 - damping) * F.col("even_share"),
        }
    )
    columns = ["id", "weight", "team", "own", "gain", "base"]
    return team_terms.select(*columns).union(self_terms.select(*columns))


def _update_rank_shares(
    shares: DataFrame, terms: DataFrame, step_size: float
) -> DataFrame:
    """Update each node's rank share by ``step_size`` times its residual (``error``)."""
    team_sums = (
        lookup_join(terms, shares.select("id", "share"), ["id"])
        .groupBy("team", "own")
        .agg(F.sum("share").alias("pool"))
    )
    error = F.sum(F.col("base") + F.col("gain") * F.col("pool"))
    share = F.sum(F.col("own") * F.col("pool"))
    terms_by_node = lookup_join(terms, team_sums, ["team", "own"]).groupBy(
        "id", "weight"
    )
    return terms_by_node.agg(
        (share + step_size * error).alias("share"), error.alias("error")
    )


def team_pagerank(
    membership: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each ``node``'s PageRank, weighting edges by the number of shared teams, including duplicates.

    ``membership`` is the materialized result of ``merge_duplicate_teams``, excluding single-node teams. Node
    pairs are never generated: each step sums the shares (rank per unit of weight) by team and joins the sums
    back to the members. Since edges are symmetric, Chebyshev acceleration needs about a third of the steps
    of power iteration. Iteration stops once the L1 norm of the rank residuals is within ``tolerance``.
    """
    totals = membership.groupBy("node").agg(
        F.sum(F.col("copies") * (F.col("size") - 1)).alias("weight"),
        F.sum("copies").alias("teams"),
    )
    nodes, num_nodes = materialize_with_count(
        totals.withColumn("id", F.monotonically_increasing_id())
    )
    nodes = nodes.withColumn("even_share", 1 / (F.col("weight") * float(num_nodes)))
    terms = materialize(_build_pagerank_terms(membership, nodes, damping))

    shares = nodes.select("id", F.col("even_share").alias("share"))
    residual = math.inf
    while num_nodes and residual > tolerance:
        previous_shares = shares
        observation = Observation()
        # End with a plain power iteration step, which measures the remaining residual and can only reduce it.
        for step_size in [*_chebyshev_step_sizes(damping, _STEPS_PER_CYCLE), 1.0]:
            shares = _update_rank_shares(shares, terms, step_size)
        shares = materialize(
            shares.observe(
                observation, F.sum(F.abs("error") * F.col("weight")).alias("residual")
            )
        )
        residual = observation.get["residual"]
        release(previous_shares)
    release(terms)
    return nodes.join(shares.drop("weight"), "id").select(
        "node", (F.col("share") * F.col("weight")).alias("rank")
    )
