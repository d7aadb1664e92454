"""Exact top-k inner product search over a bit-sliced index.

Vectors are hash-partitioned into blocks of bounded size, and each block is stored as the bit slices of its
components. Queries are similarly partitioned into batches. Each (block, batch) tile is scored with bitmap
arithmetic and emits only the top k rows per query. Neither side is broadcast, since both can be large.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm import bitslices
from shelfline.llm.ragged import list_lengths
from shelfline.operators.frames import shuffle_partitions
from shelfline.operators.joins import force_shuffle_join
from shelfline.operators.latest import top_per_group
from shelfline.sources.scratch import materialize

_BLOCK_SCHEMA = (
    "block long, ids array<bigint>, shape array<int>, slices binary, longest double"
)


class Index(NamedTuple):
    """A materialized index with one row per non-empty block, and the total number of blocks."""

    blocks: DataFrame
    block_count: int


def quantize(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Quantize each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Drops rows with a null id, a null embedding, or any null or non-finite component.
    """
    values = F.col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_valid = F.isnotnull("vec_id") & F.forall(
        values, lambda value: F.abs(value) < float("inf")
    )
    vector = F.transform(values, lambda value: F.floor(value * scale))
    return embeddings.filter(is_valid).select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")
    )


def _partition_vectors(
    vectors: DataFrame, rows: int, partition_col: str
) -> tuple[DataFrame, int]:
    """Return the smallest vector per id, hashed into partitions of about ``rows`` rows, and the partition count."""
    partition_count = vectors.count() // rows + 1
    deduplicated = top_per_group(
        vectors.select("vec_id", "vector"), ["vec_id"], ["vector"], 1, "copy"
    ).drop("copy")
    return (
        deduplicated.withColumn(
            partition_col, F.pmod(F.xxhash64("vec_id"), F.lit(partition_count))
        ),
        partition_count,
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = list_lengths(vectors)
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _max_norm(matrix: np.ndarray) -> float:
    return float(np.linalg.norm(matrix.astype(float), axis=1).max())


def _build_index_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    matrix = _to_matrix(rows["vector"].combine_chunks())
    slices = bitslices.bit_slice_columns(matrix)
    shape = pa.array([slices.shape], pa.list_(pa.int32()))
    block_columns = [
        rows["block"][:1],
        [rows["vec_id"].to_numpy()],
        shape,
        [slices.tobytes()],
        [_max_norm(matrix)],
    ]
    return pa.table(block_columns, names=["block", "ids", "shape", "slices", "longest"])


def build_index(vectors: DataFrame, block_rows: int = 4096) -> Index:
    """Build an index from the output of ``quantize``. For duplicate ids, keep the vector that sorts first."""
    partitioned, block_count = _partition_vectors(vectors, block_rows, "block")
    return Index(
        materialize(
            partitioned.groupBy("block").applyInArrow(_build_index_block, _BLOCK_SCHEMA)
        ),
        block_count,
    )


def _search_tile(tile: pa.StructScalar, k: int, skips_own: bool) -> pa.RecordBatch:
    vec_ids, (query_ids, query_vectors) = (
        tile["ids"].values.to_numpy(),
        tile["queries"].values.flatten(),
    )
    query_ids = query_ids.to_numpy()
    query_matrix = _to_matrix(query_vectors)
    slices = np.frombuffer(tile["slices"].as_py(), "<u8").reshape(tile["shape"].as_py())
    # Scores are bounded by the product of the maximum norms (Cauchy-Schwarz). Add a margin for rounding error.
    bit_width = min(
        int(1.001 * tile["longest"].as_py() * _max_norm(query_matrix)).bit_length() + 1,
        64,
    )
    score_slices = bitslices.weighted_sums(slices, query_matrix, bit_width)
    eligible = bitslices.to_bitmaps((query_ids[:, None] != vec_ids) | (not skips_own))
    query_indices, row_indices = bitslices.top_k_rows(score_slices, eligible, k)
    scores = bitslices.read_values(score_slices, query_indices, row_indices)
    return pa.record_batch(
        {
            "query_id": query_ids[query_indices],
            "vec_id": vec_ids[row_indices],
            "score": scores,
        }
    )


def _search_tiles(
    k: int, skips_own: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        _search_tile(tile, k, skips_own)
        for batch in batches
        for tile in batch.to_struct_array()
    )


def search_top_k(
    index: Index,
    queries: DataFrame,
    k: int = 20,
    skips_own: bool = True,
    batch_rows: int = 1024,
) -> DataFrame:
    """Return up to ``k`` top matches per query by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` is the output of ``quantize`` and is deduplicated by id as in ``build_index``. Ties are broken by
    the smaller id, and ``skips_own`` excludes matches with the query's own id. Shorter vectors are zero-padded.
    Scores are exact within the bigint range and wrap around on overflow. The result is empty if there are
    no queries or the index is empty.
    """
    partitioned, batch_count = _partition_vectors(queries, batch_rows, "batch")
    batches = partitioned.groupBy("batch").agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("queries")
    )
    # Tiles are compute-heavy relative to their size in bytes, so set the partition count explicitly.
    partition_count = min(
        index.block_count * batch_count, shuffle_partitions(queries.sparkSession)
    )

    def replicate(df: DataFrame, replica_col: str, replica_count: int) -> DataFrame:
        replica_ids = F.explode(
            F.sequence(F.lit(0).cast("bigint"), F.lit(replica_count - 1))
        )
        return force_shuffle_join(
            df.withColumn(replica_col, replica_ids).repartition(
                partition_count, "block", "batch"
            )
        )

    blocks = replicate(index.blocks, "batch", batch_count)
    tiles = blocks.join(
        replicate(batches, "block", index.block_count), ["block", "batch"]
    )
    candidates = tiles.mapInArrow(
        partial(_search_tiles, k, skips_own), "query_id long, vec_id long, score long"
    )
    top_k = top_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")
