"""Exact nearest neighbours by Jaccard similarity, including for sets drawn from a small vocabulary.

With few distinct tags, each tag appears in a large fraction of the items, so a self-join on tag is
infeasible. The search runs the same three steps regardless of the number and size of the sets:

1. Deduplicate identical tag sets, keeping only as many items per set as the top-k result needs.
2. Index each set by itself and by its leave-one-out subsets. For a given intersection, the smallest sets
   are the most similar, so each subset keeps only those. This resolves the sets in dense regions and gives
   most others a similarity threshold (``floor``) that any further neighbour must reach.
3. Join the unresolved sets to all others on prefix *signatures*: the rarest tags that two sets share, of
   which similar sets must have several in their prefixes (Wang, Li and Feng, "Can we beat the prefix
   filtering?", 2012). A signature is extended one tag at a time for as long as that saves comparisons.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.columns import xor_hashes
from shelfline.operators.frames import repartition_by_cores, union_by_name
from shelfline.operators.joins import lookup_join, force_shuffle_join
from shelfline.operators.latest import top_per_group
from shelfline.sources.scratch import materialize, materialize_with_count

# Approximate cost of indexing a set under one signature, measured in pair comparisons.
_FILING_COST = 150
# Maximum number of comparisons per signature assigned to a single task.
_PAIRS_PER_CELL = 1_000_000
_MASK_COLUMNS = [f"mask_{i}" for i in range(4)]
# Tolerance so that floating-point error does not exclude a pair exactly on a threshold.
_EPSILON = 1e-9


def _distinct_tag_sets(items: DataFrame, top_k: int) -> DataFrame:
    """Return one row per tag set, with its ``top_k`` lowest item IDs as ``members`` and the minimum as ``set_id``."""
    first_items = top_per_group(items, ["tags"], ["id"], top_k, "_pos")
    sets = first_items.groupBy("tags").agg(
        F.min("id").alias("set_id"), F.collect_list("id").alias("members")
    )
    return sets.withColumn("size", F.array_size("tags"))


def _jaccard_similarity(overlap: Column) -> Column:
    return overlap / (F.col("size") + F.col("other_size") - overlap)


def _find_close_pairs(sets: DataFrame, top_k: int) -> DataFrame:
    """Pair sets that match on a full or leave-one-out subset (step 2).

    A pair may match on several subsets; the largest is their intersection and gives their true similarity.
    """
    hashes = F.transform("tags", lambda tag: F.xxhash64(tag))
    omitted_hashes = F.posexplode(
        F.array_prepend(hashes, F.lit(0).cast("bigint"))
    ).alias("place", "left_out")
    subsets = sets.withColumn("whole", xor_hashes(hashes)).select(
        "set_id", "size", "whole", omitted_hashes
    )
    subsets = subsets.withColumn("key", F.col("whole").bitwiseXOR(F.col("left_out")))
    smallest_sets = top_per_group(
        subsets, ["key"], ["size", "set_id"], top_k, "_pos"
    ).select(
        "key", F.col("set_id").alias("other_set"), F.col("size").alias("other_size")
    )
    similarity = _jaccard_similarity(F.col("size") - F.least("place", F.lit(1))).alias(
        "similarity"
    )
    return lookup_join(subsets, force_shuffle_join(smallest_sets), ["key"]).select(
        "set_id", "other_set", similarity
    )


def _with_similarity_thresholds(
    sets: DataFrame, neighbours: DataFrame, top_k: int, min_similarity: float
) -> DataFrame:
    """Add ``floor``, the similarity a further neighbour must reach; null if no set differing by two tags can."""
    thresholds = neighbours.filter(F.col("_pos") == top_k).select(
        "set_id", (F.col("similarity") + _EPSILON).alias("floor")
    )
    threshold = F.coalesce("floor", F.lit(min_similarity))
    size = F.col("size")
    return sets.join(thresholds, "set_id", "left").withColumn(
        "floor", F.when(size / (size + 2) >= threshold, threshold)
    )


def _init_signatures(sets: DataFrame) -> DataFrame:
    """Give each set an empty signature, tags sorted by ascending frequency and a minimum overlap (``needs``).

    Each tag flips one bit in one of the bitmasks, so the Hamming distance between two sets' masks is a
    lower bound on the number of tags in which they differ.
    """
    tags = sets.select("set_id", "size", "floor", F.explode("tags").alias("tag"))
    tags_by_set = lookup_join(tags, tags.groupBy("tag").count(), ["tag"]).groupBy(
        "set_id", "size", "floor"
    )
    sorted_sets = tags_by_set.agg(
        F.sort_array(F.collect_list(F.struct("count", "tag")))["tag"].alias("tags")
    )

    def build_mask(mask_index: int) -> Column:
        mask_tags_sql = (
            f"filter(tags, tag -> pmod(hash(tag), {len(_MASK_COLUMNS)}) = {mask_index})"
        )
        return xor_hashes(
            F.expr(
                f"transform({mask_tags_sql}, tag -> shiftleft(1L, int(pmod(xxhash64(tag), 64))))"
            )
        )

    return sorted_sets.withColumns(
        {
            **{name: build_mask(i) for i, name in enumerate(_MASK_COLUMNS)},
            "needs": F.ceil(F.col("floor") * F.col("size") - _EPSILON / 2).cast("int"),
            "signature": F.lit(0).cast("bigint"),
            "used": F.lit(0),
        }
    )


def _branch_count(depth: int) -> Column:
    """Count the next tags that can extend a signature of ``depth`` tags and still reach the minimum overlap."""
    return F.greatest(
        F.col("size")
        - F.col("used")
        - F.greatest(F.col("needs") - depth - 1, F.lit(0)),
        F.lit(0),
    )


def _extend_signatures(signatures: DataFrame, depth: int) -> DataFrame:
    """Explode each signature into its one-tag extensions, keeping the original as ``parent``."""
    used = F.col("used")
    signature = F.col("signature")
    branch_count = _branch_count(depth)
    extended = signatures.filter(branch_count > 0).withColumn(
        "used", F.explode(F.sequence(used + 1, used + branch_count))
    )
    return extended.withColumns(
        {
            "parent": signature,
            "signature": F.xxhash64(signature, F.get("tags", used - 1)),
        }
    )


def _signature_stats(signatures: DataFrame, depth: int) -> DataFrame:
    """Return row counts and extension statistics for signatures present on both the probe and index sides."""
    is_probe = F.col("asks")
    is_extendable = F.col("asks") & (F.col("needs") > depth)
    stats = signatures.groupBy("parent", "signature").agg(
        F.count_if(is_probe).alias("askers"),
        F.count_if(~is_probe).alias("others"),
        F.count_if(is_extendable).alias("movable"),
        F.min(F.when(is_extendable, F.col("needs"))).alias("least_need"),
    )
    return stats.filter("askers > 0 and others > 0")


def _assign_signatures(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Return each set's probe (``asks``) and index signatures, with their ``depth`` and statistics."""
    initial = materialize(_init_signatures(sets))
    min_overlap = F.ceil(min_similarity * F.col("size") - _EPSILON).cast("int")
    probes = initial.filter(F.isnotnull("floor")).withColumn("asks", F.lit(True))
    level = _extend_signatures(
        probes.union(initial.withColumns({"needs": min_overlap, "asks": F.lit(False)})),
        0,
    )
    stats, levels = _signature_stats(level, 1), []
    while True:
        depth = len(levels) + 1
        level = materialize(
            lookup_join(force_shuffle_join(level), stats.drop("parent"), ["signature"])
        )
        is_index = ~F.col("asks")
        pair_count = F.col("movable") * F.col("others")
        can_extend = (
            pair_count > _FILING_COST * (F.col("movable") + F.col("others"))
        ) & (is_index | (F.col("needs") > depth))
        extendable = level.filter(can_extend).withColumn(
            "needs", F.greatest("needs", "least_need")
        )
        extended = _extend_signatures(extendable.select(*probes.columns), depth)
        stats = _signature_stats(extended, depth + 1)

        savings = extendable.groupBy(F.col("signature").alias("parent")).agg(
            (F.max(pair_count) - _FILING_COST * F.sum(_branch_count(depth))).alias(
                "saved"
            )
        )
        costs = stats.select("parent", -F.col("askers") * F.col("others"))
        split_decisions = (
            savings.union(costs)
            .groupBy("parent")
            .agg((F.sum("saved") > 0).alias("is_split"))
        )
        splits, split_count = materialize_with_count(split_decisions.filter("is_split"))
        flagged = lookup_join(
            level,
            splits.withColumnRenamed("parent", "signature"),
            ["signature"],
            "left",
        )
        levels.append(
            flagged.filter(is_index | ~can_extend | F.isnull("is_split")).withColumn(
                "depth", F.lit(depth)
            )
        )
        if not split_count:
            return union_by_name(levels)
        level = extended
        stats = stats.join(splits, "parent", "left_semi")


def candidate_pairs(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Pair each set that has a ``floor`` with all sets whose similarity upper bound reaches it (step 3).

    The result may contain duplicate pairs.
    """
    signatures = _assign_signatures(sets, min_similarity)
    probe_count = F.col("askers") - F.when(
        F.col("is_split"), F.col("movable")
    ).otherwise(0)
    signatures = signatures.withColumn(
        "cells", F.ceil(probe_count * F.col("others") / _PAIRS_PER_CELL)
    ).filter("cells > 0")
    probes = signatures.filter("asks").withColumn(
        "cell", F.explode(F.sequence(F.lit(0), F.col("cells") - 1))
    )
    index = signatures.filter("not asks").select(
        "signature",
        F.pmod(F.xxhash64("set_id"), "cells").alias("cell"),
        F.col("set_id").alias("other_set"),
        *[
            F.col(name).alias(f"other_{name}")
            for name in ("size", "used", "tags", *_MASK_COLUMNS)
        ],
    )
    hamming_distance = sum(
        F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}")))
        for name in _MASK_COLUMNS
    )
    max_overlap = F.least(
        (F.col("size") + F.col("other_size") - hamming_distance) / 2,
        F.col("depth") + F.col("size") - F.col("used"),
        F.col("depth") + F.col("other_size") - F.col("other_used"),
    )
    pairs = repartition_by_cores(index, "signature", "cell").join(
        force_shuffle_join(probes), ["signature", "cell"]
    )
    return pairs.filter(_jaccard_similarity(max_overlap) >= F.col("floor"))


def _top_similar_members(pairs: DataFrame, sets: DataFrame, top_k: int) -> DataFrame:
    """Return each set's ``top_k`` most similar items from its paired sets, ranked in ``_pos``."""
    distinct_pairs = pairs.groupBy("set_id", "other_set").agg(
        F.max("similarity").alias("similarity")
    )
    top_sets = top_per_group(
        distinct_pairs, ["set_id"], [F.desc("similarity"), "other_set"], top_k, "_pos"
    )
    members = top_sets.join(
        sets.select(F.col("set_id").alias("other_set"), "members"), "other_set"
    )
    exploded = members.select(
        "set_id", "other_set", "similarity", F.explode("members").alias("other_id")
    )
    return top_per_group(
        exploded, ["set_id"], [F.desc("similarity"), "other_id"], top_k, "_pos"
    )


def _find_distant_pairs(
    sets: DataFrame, top_k: int, min_similarity: float
) -> DataFrame:
    """Return each set's top candidates by exact similarity. As with ``top_per_group``, the rest are never shuffled."""
    similarity = _jaccard_similarity(
        F.array_size(F.array_intersect("tags", "other_tags"))
    ).alias("similarity")
    scored = candidate_pairs(sets, min_similarity).select(
        "set_id", "other_set", similarity
    )
    rank = F.dense_rank().over(
        Window.partitionBy("set_id").orderBy(F.desc("similarity"), "other_set")
    )
    return scored.withColumn("rank", rank).filter(F.col("rank") <= top_k).drop("rank")


def nearest_neighbours(items: DataFrame, k: int, min_similarity: float) -> DataFrame:
    """Find the ``k`` nearest neighbours of each item. Items need a unique bigint ``id`` and distinct ``tags``.

    Returns ``id``, ``other_id``, a 1-based ``position`` and a ``similarity`` of at least ``min_similarity``,
    which must be positive. The similarities match those of a brute-force comparison of all pairs.
    """
    top_k = (
        k + 1
    )  # A set's neighbours include its own members, one of which is the query item itself.
    items = materialize(items.select("id", F.sort_array("tags").alias("tags"))).filter(
        F.array_size("tags") > 0
    )
    sets = materialize(_distinct_tag_sets(items, top_k))
    is_similar = F.col("similarity") >= min_similarity

    close_neighbours = materialize(
        _top_similar_members(
            _find_close_pairs(sets, top_k).filter(is_similar), sets, top_k
        )
    )
    distant_pairs = _find_distant_pairs(
        _with_similarity_thresholds(sets, close_neighbours, top_k, min_similarity),
        top_k,
        min_similarity,
    )
    top_neighbours = _top_similar_members(
        close_neighbours.select(*distant_pairs.columns).union(
            distant_pairs.filter(is_similar)
        ),
        sets,
        top_k,
    )

    ranked = F.sort_array(F.collect_list(F.struct("_pos", "other_id", "similarity")))
    neighbours_by_set = (
        top_neighbours.groupBy("set_id")
        .agg(ranked.alias("neighbours"))
        .join(sets, "set_id")
    )
    other_items = F.slice(
        F.filter("neighbours", lambda neighbour: neighbour["other_id"] != F.col("id")),
        1,
        k,
    )
    matched = lookup_join(items, neighbours_by_set, ["tags"]).select(
        "id", F.posexplode(other_items).alias("index", "neighbour")
    )
    return matched.select(
        "id",
        "neighbour.other_id",
        (F.col("index") + 1).alias("position"),
        "neighbour.similarity",
    )
