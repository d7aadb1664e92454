"""Exact substring deduplication using suffix arrays built from a prefix-free parse.

Suffixes with a common prefix of ``min_length`` bytes have the same first trigger. The corpus suffix array
can therefore be partitioned by trigger, and the partitions sorted in parallel:

1. Parse the texts. Each parse *entry* represents the suffixes that start in one phrase. It stores hashes
   of the closing trigger and of its *context*: the phrase plus as much of the following phrases as
   those suffixes need.
2. Shuffle the entries by trigger. Entries with equal contexts would sort identically, so keep the earliest
   and mark the rest as repeats. A trigger with only one remaining entry needs no sorting.
3. Join the remaining entries to their bytes. Within size-bounded buckets, combine the suffix arrays of the
   dictionary and the parse into corpus suffix order, and compare adjacent suffixes byte by byte.

No step produces a row per byte, and text that is repeated a million times is sorted roughly once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelfline.llm import prefix_free, ragged
from shelfline.llm.batches import (
    byte_lengths,
    apply_text_kernel,
    split_into_chunks,
    struct_array,
)
from shelfline.llm.corpus import (
    DOC_KEY,
    doc_id_from_key,
    select_with_doc_key,
    utf8,
    row_struct,
)
from shelfline.operators.joins import lookup_join
from shelfline.sources.scratch import discarding_shuffles, materialize

MIN_LENGTH = 100
_PARSE_BYTES = 4 << 20
_BUCKET_BYTES = 1 << 18
_MAX_CONTINUATION_BYTES = 3
_REPEAT_SCHEMA = "place long, edition long, start int, size int"
_ENTRY_SCHEMA = f"{_REPEAT_SCHEMA}, is_repeat boolean, is_varied boolean, salt long, trigger long, context long"


def _hash_byte_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = [
        xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def _build_range_columns(
    docs: pa.RecordBatch | pa.Table,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> dict:
    """Build the ``_REPEAT_SCHEMA`` columns for byte ranges in the given rows."""
    key_columns = {name: docs[name].to_numpy()[rows] for name in DOC_KEY}
    return {
        **key_columns,
        "start": starts.astype(np.int32),
        "size": (ends - starts).astype(np.int32),
    }


def _parse_chunk(docs: pa.RecordBatch, min_length: int) -> Iterator[pa.RecordBatch]:
    """Parse a chunk of documents into entries, pre-aggregating them before the shuffle.

    Repeats within the chunk are detected and merged locally. Only one entry per trigger is left
    unsalted; the rest are salted with their context hash, so a hot trigger cannot cause partition skew.
    """
    data = b"".join(docs["bytes"].to_pylist())
    lengths = byte_lengths(docs["bytes"])
    width = prefix_free.trigger_width(min_length)
    doc_offsets = ragged.lengths_to_offsets(lengths)
    rows, trigger_starts = prefix_free.find_triggers(data, lengths, width)
    starts = np.where(
        ragged.change_mask(rows), doc_offsets[rows], np.roll(trigger_starts, 1) + 1
    )
    ends = np.minimum(trigger_starts + min_length, doc_offsets[rows + 1])
    rows, trigger_starts, starts, ends = np.stack([rows, trigger_starts, starts, ends])[
        :, ends - starts >= min_length
    ]
    triggers = _hash_byte_ranges(data, trigger_starts, trigger_starts + width)
    contexts = _hash_byte_ranges(data, starts, ends)

    columns = np.stack(
        [triggers, contexts, rows, starts - doc_offsets[rows], ends - doc_offsets[rows]]
    )
    columns = columns[:, np.lexsort([contexts, triggers])]
    is_earliest = ragged.change_mask(*columns[:2])

    rows, starts, ends = ragged.merge_spans(*columns[2:, ~is_earliest])
    repeats = _build_range_columns(docs, rows, starts, ends)
    placeholder = np.zeros(len(rows), np.int64)
    flags = {
        "is_repeat": np.ones(len(rows), bool),
        "is_varied": np.zeros(len(rows), bool),
    }
    salt = repeats["place"] ^ repeats["edition"]
    yield pa.record_batch(
        {
            **repeats,
            **flags,
            "salt": salt,
            "trigger": placeholder,
            "context": placeholder,
        }
    )

    triggers, contexts, rows, starts, ends = columns[:, is_earliest]
    is_first = ragged.change_mask(triggers)
    flags = {
        "is_repeat": np.zeros(len(rows), bool),
        "is_varied": ~(is_first & np.roll(is_first, -1)),
    }
    hashes = {
        "salt": np.where(is_first, 0, contexts),
        "trigger": triggers,
        "context": contexts,
    }
    yield pa.record_batch(
        {**_build_range_columns(docs, rows, starts, ends), **flags, **hashes}
    )


def _parse_batches(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_into_chunks(byte_lengths(batch["bytes"]), _PARSE_BYTES):
            docs = batch[chunk].sort_by([(name, "ascending") for name in DOC_KEY])
            yield from _parse_chunk(
                docs.filter(
                    ragged.change_mask(*(docs[name].to_numpy() for name in DOC_KEY))
                ),
                min_length,
            )


def _match_entries_by_trigger(entries: DataFrame) -> DataFrame:
    """Return repeated entries (with a null ``trigger``) and entries whose trigger has multiple contexts."""
    window = Window.partitionBy("trigger", "salt").orderBy("context", *DOC_KEY, "start")
    prev_context = F.lag("context").over(window)
    next_context = F.lead("context").over(window)
    position = F.struct(*DOC_KEY, "start")
    context = F.col("context")
    is_duplicate_row = (prev_context == context) & (
        F.lag(position).over(window) == position
    )
    flagged = entries.select(
        *DOC_KEY,
        "start",
        "size",
        "trigger",
        (
            F.col("is_repeat") | (prev_context.eqNullSafe(context) & ~is_duplicate_row)
        ).alias("is_repeat"),
        (
            F.col("is_varied") | (prev_context != context) | (next_context != context)
        ).alias("is_varied"),
        "salt",
    )
    has_multiple_contexts = F.bool_or("is_varied").over(
        Window.partitionBy("trigger", "salt")
    )
    candidates = flagged.withColumn("is_varied", has_multiple_contexts).filter(
        "is_repeat or is_varied"
    )
    return candidates.select(
        *DOC_KEY,
        "start",
        "size",
        F.when(~F.col("is_repeat"), F.col("trigger")).alias("trigger"),
    )


def _extract_excerpts(
    entries: DataFrame, texts: DataFrame, min_length: int, bucket_bytes: int
) -> DataFrame:
    """Extract each entry's bytes and assign the suffixes at its ``offsets`` to a sort ``bucket``.

    A trigger with too many contexts for one bucket is hash-partitioned on the first ``min_length``
    bytes of each suffix, so all suffixes that can match end up in the same bucket.
    """
    trigger_sizes = entries.groupBy("trigger").agg(F.sum("size").alias("load"))
    partition_count = F.when(
        F.col("load") > bucket_bytes,
        F.ceil(F.col("load") / bucket_bytes * min_length / 4),
    ).otherwise(1)
    entries_by_doc = lookup_join(entries, trigger_sizes, ["trigger"]).groupBy(*DOC_KEY)
    entries_by_doc = entries_by_doc.agg(
        F.collect_set(
            F.struct("start", "size", "trigger", partition_count.alias("parts"))
        ).alias("entries")
    )
    with_excerpts = F.transform(
        "entries",
        lambda entry: entry.withField(
            "excerpt", F.substring("bytes", entry.start + 1, entry["size"])
        ),
    )
    excerpts = (
        texts.join(entries_by_doc.hint("merge"), DOC_KEY)
        .select(*DOC_KEY, F.inline(with_excerpts))
        .distinct()
    )

    offsets = F.sequence(F.lit(0), F.col("size") - min_length)
    partition_ids = F.transform(
        offsets,
        lambda offset: F.pmod(
            F.xxhash64(F.substring("excerpt", offset + 1, min_length)), "parts"
        ),
    )
    partitioned = excerpts.withColumn("part_of", partition_ids).withColumn(
        "part", F.explode(F.array_distinct("part_of"))
    )
    bucket_count = (entries.agg(F.sum("size")).first()[0] or 0) // bucket_bytes + 1
    return partitioned.select(
        F.pmod(F.xxhash64("trigger", "part"), F.lit(bucket_count)).alias("bucket"),
        *DOC_KEY,
        "start",
        "excerpt",
        F.filter(
            offsets, lambda offset: F.get("part_of", offset) == F.col("part")
        ).alias("offsets"),
    )


def _find_repeated_suffixes(min_length: int, bucket: pa.Table) -> pa.Table:
    """Sort a bucket's suffixes and return spans for all but the earliest occurrence of each ``min_length``-byte prefix."""
    bucket = bucket.sort_by([(name, "ascending") for name in [*DOC_KEY, "start"]])
    offsets = bucket["offsets"].combine_chunks()
    rows = ragged.owners(ragged.list_lengths(offsets))
    offsets = offsets.flatten().to_numpy()
    data = b"".join(bucket["excerpt"].to_pylist())
    lengths = byte_lengths(bucket["excerpt"])
    suffixes = ragged.lengths_to_offsets(lengths)[rows] + offsets
    order = prefix_free.sort_suffixes(
        data, lengths, suffixes, prefix_free.trigger_width(min_length)
    )
    prefixes = sliding_window_view(np.frombuffer(data, np.uint8), min_length)[
        suffixes[order]
    ]
    is_run_start = ragged.change_mask(prefixes.view(f"V{min_length}").ravel())

    is_doc_start = ragged.change_mask(*(bucket[name].to_numpy() for name in DOC_KEY))
    doc_rows = np.flatnonzero(is_doc_start)[np.cumsum(is_doc_start) - 1][rows[order]]
    starts = (bucket["start"].to_numpy()[rows] + offsets)[order]
    positions = (doc_rows << 32) + starts
    is_repeat = (
        positions
        > np.minimum.reduceat(positions, np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
    )
    spans = ragged.merge_spans(
        doc_rows[is_repeat], starts[is_repeat], starts[is_repeat] + min_length
    )
    return pa.table(_build_range_columns(bucket, *spans))


def _remove_spans(
    data: np.ndarray,
    lengths: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    """Remove non-overlapping spans from the concatenated texts and return each text's remaining bytes."""
    remaining = np.delete(
        data,
        ragged.concat_ranges(
            ragged.lengths_to_offsets(lengths)[rows] + starts, ends - starts
        ),
    )
    return ragged.as_binary(
        remaining,
        lengths - np.bincount(rows, ends - starts, len(lengths)).astype(np.int64),
    )


def _remove_repeated_bytes(texts: pa.Array, repeats: pa.ListArray) -> pa.StructArray:
    spans = ragged.merge_spans(*ragged.from_span_lists(repeats))
    deduplicated = _remove_spans(
        np.frombuffer(b"".join(texts.to_pylist()), np.uint8),
        byte_lengths(texts),
        *spans,
    )
    return struct_array(
        kept=deduplicated, spans=ragged.as_span_lists(*spans, len(texts))
    )


def _remove_repeated_characters(texts: pa.Array, repeats: pa.ListArray) -> pa.Array:
    rows, starts, ends = ragged.merge_spans(*ragged.from_span_lists(repeats))
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    lengths = byte_lengths(texts)
    is_continuation = np.append(data & 0xC0 == 0x80, False)
    text_offsets = ragged.lengths_to_offsets(lengths)[rows]
    for _ in range(_MAX_CONTINUATION_BYTES):
        starts = starts + is_continuation[text_offsets + starts]
        ends = ends - is_continuation[text_offsets + ends]
    return _remove_spans(data, lengths, rows, starts, ends)


def _find_repeated_ranges(
    docs: DataFrame, min_length: int, bucket_bytes: int
) -> DataFrame:
    """Return the repeated byte ranges (``repeats``) of each document that has any. Ranges may overlap."""
    if min_length <= prefix_free.HASHED_BYTES:
        raise ValueError(f"min_length must be over {prefix_free.HASHED_BYTES}")
    texts = select_with_doc_key(docs, utf8().alias("bytes"))
    with discarding_shuffles(docs.sparkSession):
        entries = materialize(
            _match_entries_by_trigger(
                texts.mapInArrow(partial(_parse_batches, min_length), _ENTRY_SCHEMA)
            )
        )

    buckets = _extract_excerpts(
        entries.filter("trigger is not null"), texts, min_length, bucket_bytes
    ).groupBy("bucket")
    suffix_repeats = buckets.applyInArrow(
        lambda bucket: _find_repeated_suffixes(min_length, bucket), _REPEAT_SCHEMA
    )
    span = F.struct("start", (F.col("start") + F.col("size")).alias("end"))
    repeats = entries.filter("trigger is null").drop("trigger").union(suffix_repeats)
    return repeats.groupBy(*DOC_KEY).agg(F.collect_list(span).alias("repeats"))


def remove_repeated_strings(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_bytes: int = _BUCKET_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs at an earlier position.

    Earlier means in an earlier document (see ``corpus.select_with_doc_key``, also for null and duplicate ids)
    or earlier in the same one. Substrings may overlap, never cross documents, and are matched against the
    original input. Each input row yields ``doc_id``, ``n_bytes``, the removed ``spans`` as maximal byte ranges,
    and the ``kept`` bytes, which are binary because a span may end mid-character. Null text is treated as empty.

    ``bucket_bytes`` sets how much context is sorted at once; it bounds memory and does not affect the result.
    Entries are assumed to be equal if both of their 64-bit hashes match.
    """
    repeats = _find_repeated_ranges(docs, min_length, bucket_bytes)
    deduplicated = apply_text_kernel(
        _remove_repeated_bytes,
        f"struct<kept:binary,spans:{ragged.SPANS_SCHEMA}>",
        F.col("bytes"),
        F.col("repeats"),
    )
    joined = select_with_doc_key(docs, utf8().alias("bytes")).join(
        repeats.hint("merge"), DOC_KEY, "left"
    )
    result = joined.select(
        doc_id_from_key(),
        F.length("bytes").cast("bigint").alias("n_bytes"),
        deduplicated.alias("cut"),
    )
    return result.select("doc_id", "n_bytes", "cut.spans", "cut.kept")


def deduplicate_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_bytes: int = _BUCKET_BYTES
) -> DataFrame:
    """Return all rows and columns of ``docs``, with the text deduplicated as in ``remove_repeated_strings``.

    Characters only partly covered by a span are preserved, so the text remains valid UTF-8. Null text stays null.
    """
    joined = select_with_doc_key(docs, row_struct()).join(
        _find_repeated_ranges(docs, min_length, bucket_bytes).hint("merge"),
        DOC_KEY,
        "left",
    )
    deduplicated = apply_text_kernel(
        _remove_repeated_characters, "binary", utf8("row.text"), F.col("repeats")
    ).cast("string")
    row = F.col("row").withField("text", F.when(F.isnotnull("row.text"), deduplicated))
    return joined.select(row.alias("row")).select("row.*")
