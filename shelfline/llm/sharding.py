"""Assign documents to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from the hash of the document id and
its own path, scaled by its weight, and the lowest score is selected (the straw buckets of Weil et al.,
"CRUSH", 2006). Each child thus receives rows in proportion to its weight. Scores don't depend on siblings,
so rebalancing moves rows only into or out of subtrees whose weight changed, never between the others.

A shard can be *closed*, meaning it is reserved for future capacity or out of service. It keeps its
weight in the tree, and a row routed to it is retried with a new sample added to that region's score.
Opening or closing a shard therefore moves only that shard's rows.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfline.functions.columns import ColumnOrName, as_column
from shelfline.llm.corpus import utf8, row_struct
from shelfline.llm.hashing import mix
from shelfline.operators.ordering import with_row_number
from shelfline.sources.scratch import materialize, release

# Storage overhead per document for its id, in addition to the text.
_ID_BYTES = 8
_RANDOM_BITS = 52


class Shard(NamedTuple):
    """A leaf of the shard tree. The weight of a rack or region is the sum of its shard weights."""

    region: int
    rack: int
    number: int
    weight: float = 1.0
    is_open: bool = True


def build_uniform_tree(
    shard_count: int, shards_per_rack: int = 4, racks_per_region: int = 3
) -> list[Shard]:
    """Build a tree of equally weighted shards, numbered from 0, filling racks and regions in order.

    The last region is padded with closed shards, so adding a shard only ever moves rows to the new shard.
    """
    padded_count = shard_count + -shard_count % (shards_per_rack * racks_per_region)
    return [
        Shard(
            *divmod(number // shards_per_rack, racks_per_region),
            number,
            is_open=number < shard_count,
        )
        for number in range(padded_count)
    ]


def _group_by_subtree(shards: Sequence[Shard], level: int) -> dict[tuple, list[Shard]]:
    subtrees = {}
    for shard in shards:
        subtrees.setdefault(shard[: level + 1], []).append(shard)
    return subtrees


def _rendezvous_scores(
    keys: np.ndarray, path: tuple, subtree_shards: Sequence[Shard]
) -> np.ndarray:
    """Return an exponentially distributed score per key, with rate equal to the weight of the subtree at ``path``."""
    hash_bits = mix(
        mix(keys ^ np.uint64(xxh64_intdigest("/".join(map(str, path)))))
    ) >> np.uint64(64 - _RANDOM_BITS)
    return -np.log((hash_bits + 0.5) / 2.0**_RANDOM_BITS) / sum(
        shard.weight for shard in subtree_shards
    )


def _route_to_shards(
    keys: np.ndarray, shards: Sequence[Shard], level: int
) -> np.ndarray:
    """Return each key's shard in a subtree, or -1 if that shard is closed. Keys are scored only along their path."""
    if len(shards) == 1 or not len(keys):
        return np.full(len(keys), shards[0].number if shards[0].is_open else -1)
    children = _group_by_subtree(shards, level)
    selected_children = np.argmin(
        [
            _rendezvous_scores(keys, path, child_shards)
            for path, child_shards in children.items()
        ],
        axis=0,
    )
    assignments = np.empty_like(selected_children)
    for child, child_shards in enumerate(children.values()):
        assignments[selected_children == child] = _route_to_shards(
            keys[selected_children == child], child_shards, level + 1
        )
    return assignments


def _assign_shards(shards: Sequence[Shard], hashes: pa.Array) -> pa.Array:
    keys = hashes.to_numpy().view(np.uint64)
    regions = _group_by_subtree(shards, 0)
    scores = np.array(
        [
            _rendezvous_scores(keys, path, region_shards)
            for path, region_shards in regions.items()
        ]
    )
    region_keys = np.tile(keys, (len(regions), 1))
    assignments = np.full(len(keys), -1, np.int32)
    while len(pending := np.flatnonzero(assignments < 0)):
        selected_regions = scores[:, pending].argmin(axis=0)
        for region, (path, region_shards) in enumerate(regions.items()):
            row_indices = pending[selected_regions == region]
            assignments[row_indices] = _route_to_shards(
                region_keys[region, row_indices], region_shards, 1
            )
            retry_indices = row_indices[assignments[row_indices] < 0]
            region_keys[region, retry_indices] = mix(
                region_keys[region, retry_indices] + np.uint64(1)
            )
            scores[region, retry_indices] += _rendezvous_scores(
                region_keys[region, retry_indices], path, region_shards
            )
    return pa.array(assignments)


def assign_shard(doc_id: ColumnOrName, tree: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for an id. Null is treated like any other id, and zero-weight shards get no rows."""
    if len({shard.number for shard in tree}) < len(tree) or any(
        min(shard.number, shard.weight) < 0 for shard in tree
    ):
        raise ValueError(
            "shards need distinct numbers, and neither those nor their weights may be negative"
        )
    shards = sorted(shard for shard in tree if shard.weight > 0)
    if not any(shard.is_open for shard in shards):
        raise ValueError("no open shard has any weight")

    def assign_batch(hashes: pa.Array) -> pa.Array:
        return _assign_shards(shards, hashes)

    return F.arrow_udf(assign_batch, "int")(
        F.xxhash64(as_column(doc_id).cast("bigint"), F.lit(seed))
    )


def build_shard_manifest(
    docs: DataFrame, tree: Sequence[Shard], seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, storage ``size``, ``text_crc32``, ``shard`` and ``slot`` within the shard per input row.

    Slots are contiguous from 0, ordered by id with nulls last, and computed without moving a whole shard into
    one task. Rows with the same id get the same shard and consecutive slots. Null text is treated as empty.
    """
    size = (F.length(utf8()).cast("bigint") + _ID_BYTES).alias("size")
    doc_metadata = docs.select("doc_id", size, F.crc32(utf8()).alias("text_crc32"))
    sharded = materialize(
        doc_metadata.withColumn("shard", assign_shard("doc_id", tree, seed))
    )
    numbered = with_row_number(
        sharded, ["shard"], ["doc_id", "text_crc32", "size"], "slot"
    )
    release(sharded)
    return numbered.withColumn("slot", F.col("slot") - 1)


def write_shards(
    docs: DataFrame, tree: Sequence[Shard], path: str, seed: int = 0
) -> None:
    """Write the documents as Parquet, partitioned by shard, to ``path``, which must not already exist.

    Large shards are range-partitioned by id across multiple tasks and files. Skewed ids, including null, are
    also spread across tasks. Any existing ``shard`` column is overwritten.
    """
    sort_cols = ["row.shard", F.asc_nulls_last("row.doc_id")]
    sharded = docs.withColumn("shard", assign_shard("doc_id", tree, seed))
    # Salt duplicate ids with the input partition id. Unlike a random salt, it is stable across task retries.
    range_partitioned = sharded.select(
        row_struct(), F.spark_partition_id().alias("origin")
    ).repartitionByRange(*sort_cols, "origin")
    sorted_docs = range_partitioned.select("row.*").sortWithinPartitions(
        "shard", F.asc_nulls_last("doc_id")
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
