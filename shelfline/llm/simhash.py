"""Near-duplicate detection using SimHash fingerprints, bucketed by Golay-code keys to find candidate pairs.

Texts are scanned once. All later stages operate on distinct fingerprints, so any number of exact
duplicates collapses to a single row.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfline.functions.columns import ColumnOrName
from shelfline.llm import golay
from shelfline.llm.batches import apply_text_kernel
from shelfline.llm.corpus import (
    DOC_KEY,
    doc_id_from_key,
    select_with_doc_key,
    utf8,
    row_struct,
)
from shelfline.llm.ragged import lengths_to_offsets, concat_ranges, find_true_runs
from shelfline.operators.graph import find_component_roots
from shelfline.operators.joins import lookup_join, force_shuffle_join
from shelfline.operators.latest import top_per_group
from shelfline.sources.scratch import materialize

_BITS = 64
_SEED = 42


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    normalized = [b" ".join(text.lower().split()) + b" " for text in texts.to_pylist()]
    data = b"".join(normalized)
    word_starts, word_ends = find_true_runs(np.frombuffer(data, np.uint8) != ord(" "))
    word_offsets = np.searchsorted(
        word_starts, lengths_to_offsets([len(text) for text in normalized])
    )
    word_counts = np.diff(word_offsets)
    shingle_sizes = np.clip(word_counts, 1, shingle_words)
    shingle_counts = word_counts - shingle_sizes + 1
    first_word_indices = concat_ranges(word_offsets[:-1], shingle_counts)
    shingle_spans = zip(
        word_starts[first_word_indices].tolist(),
        word_ends[
            first_word_indices + np.repeat(shingle_sizes, shingle_counts) - 1
        ].tolist(),
    )
    hashes = np.array(
        [xxh64_intdigest(data[start:end], _SEED) for start, end in shingle_spans],
        np.uint64,
    ).view(np.int64)

    fingerprints = np.zeros(len(texts), np.int64)
    has_words = shingle_counts > 0
    shingle_offsets = lengths_to_offsets(shingle_counts)[:-1][has_words]
    for bit in range(_BITS):
        is_set = (
            2 * np.add.reduceat((hashes >> bit) & 1, shingle_offsets)
            > shingle_counts[has_words]
        )
        fingerprints[has_words] |= is_set.astype(np.int64) << bit
    return pa.array(fingerprints)


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: a bit is set if it is set in over half of the XXH64 hashes of its word shingles.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle is counted.
    Text with fewer than ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """
    return apply_text_kernel(
        partial(_compute_fingerprints, shingle_words), "bigint", utf8(text)
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket_size: int = _BITS + 1
) -> DataFrame:
    """Find all pairs with ``other`` < ``fingerprint`` and Hamming distance <= ``max_distance``. Pairs may repeat.

    Fingerprints are self-joined on their Golay keys and then verified. When a large cluster of near-duplicates
    makes a bucket exceed ``max_bucket_size``, its fingerprints are rekeyed by their own value and their 64
    single-bit flips. Matching fingerprints also share one of these keys, and each has at most 65 fingerprints,
    so no pair is missed and the work per fingerprint is bounded.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {golay.MAX_DISTANCE}")
    bucket_keys = golay.fuzzy_keys(F.col("fingerprint"))
    bucketed = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("key", F.explode(bucket_keys))
    )
    bucket_sizes = bucketed.groupBy("key").count().filter("count > 1")
    collisions = materialize(
        lookup_join(force_shuffle_join(bucketed), bucket_sizes, ["key"])
    )

    is_hot_key = F.col("count") > max_bucket_size
    bit_flips = F.expr(
        f"transform(sequence(0, {_BITS - 1}), bit -> fingerprint ^ shiftleft(1L, bit))"
    )
    neighbour_keys = F.array_append(bit_flips, F.col("fingerprint"))
    hot_key_fingerprints = (
        collisions.filter(is_hot_key).select("fingerprint").distinct()
    )
    buckets = collisions.filter(~is_hot_key).select("key", "fingerprint")
    buckets = buckets.union(
        hot_key_fingerprints.select(F.explode(neighbour_keys), "fingerprint")
    )

    candidates = buckets.join(force_shuffle_join(buckets.toDF("key", "other")), "key")
    is_within_distance = (
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_distance
    )
    return candidates.filter(
        (F.col("other") < F.col("fingerprint")) & is_within_distance
    ).select("fingerprint", "other")


def _cluster_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``group``, the minimum fingerprint in its connected component."""
    fingerprints = materialize(
        select_with_doc_key(docs, simhash("text", shingle_words).alias("fingerprint"))
    )
    roots = find_component_roots(
        find_near_duplicate_pairs(fingerprints, max_distance).toDF("node", "parent")
    )
    with_roots = lookup_join(
        fingerprints, roots.toDF("fingerprint", "root"), ["fingerprint"], "left"
    )
    return with_roots.select(
        *DOC_KEY, "fingerprint", F.coalesce("root", "fingerprint").alias("group")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, its ``simhash`` as ``fingerprint``, and ``component_id`` per input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and each connected component
    is identified by its minimum id. Blank texts are clustered like any others. Duplicate rows get the same
    result. Rows with null ids are clustered too, but ``component_id`` is null only if all its ids are null.
    """
    clustered = _cluster_by_fingerprint(docs, shingle_words, max_distance).withColumn(
        "doc_id", doc_id_from_key()
    )
    component_ids = clustered.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(clustered, component_ids, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one full row per ``near_duplicate_groups`` component, the first by ``corpus.DOC_KEY``."""
    min_doc_keys = (
        _cluster_by_fingerprint(docs, shingle_words, max_distance)
        .groupBy("group")
        .agg(F.min(F.struct(*DOC_KEY)).alias("first"))
    )
    deduplicated = top_per_group(
        select_with_doc_key(docs, row_struct()), DOC_KEY, DOC_KEY, 1, "copy"
    )
    return deduplicated.join(
        min_doc_keys.select("first.*"), DOC_KEY, "left_semi"
    ).select("row.*")
