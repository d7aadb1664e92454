"""Language identification with a byte-level bidirectional GRU.

Texts are split into consecutive windows that are processed in batches, so per-byte throughput is the same
for one very long text as for many short ones. The network predicts language probabilities for each byte,
which are mean-pooled into document-level probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm import gru
from shelfline.llm.batches import apply_text_kernel, struct_array
from shelfline.llm.corpus import utf8
from shelfline.llm.ragged import (
    as_lists,
    change_mask,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from shelfline.operators.latest import top_per_group

UNDETERMINED = "und"
_WINDOW_BYTES = 64
# Inference batch size, chosen so that one step's gate activations fit in the CPU cache.
_WINDOWS_PER_PASS = 512
_WINDOWS_PER_STEP = 64
_LEARNING_RATE = 0.03
_RESULT_SCHEMA = "struct<probabilities:array<double>,segments:array<struct<start:int,end:int,lang:string>>>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: the sorted language labels and the GRU weights."""

    languages: list[str]
    weights: gru.Weights


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _split_into_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return padded byte windows (one per row, with A-Z lowercased) and the source text index of each window."""
    lengths = np.array([len(text) for text in texts])
    counts = -(-lengths // _WINDOW_BYTES)
    remaining_bytes = np.repeat(lengths, counts) - _WINDOW_BYTES * concat_ranges(
        np.zeros_like(counts), counts
    )
    windows = np.full((len(remaining_bytes), _WINDOW_BYTES), gru.PAD, np.int16)
    windows[np.arange(_WINDOW_BYTES) < remaining_bytes[:, None]] = np.frombuffer(
        b"".join(texts).lower(), np.uint8
    )
    return windows, owners(counts)


def _sample_balanced_batches(
    windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield class-balanced batches indefinitely. Some windows are truncated to simulate short texts."""
    label_order = np.argsort(labels, kind="stable")
    counts = np.bincount(labels)
    while True:
        batch_labels = rng.integers(len(counts), size=_WINDOWS_PER_STEP)
        batch = windows[
            label_order[
                lengths_to_offsets(counts)[batch_labels]
                + rng.integers(counts[batch_labels])
            ]
        ].T
        lengths = rng.integers(1, 4 * _WINDOW_BYTES, _WINDOWS_PER_STEP)
        yield np.where(
            np.arange(_WINDOW_BYTES)[:, None] < lengths, batch, gru.PAD
        ), batch_labels


def train_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 1000,
    max_texts: int = 100_000,
    excerpt_bytes: int = 512,
    hidden_size: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train the classifier on a bounded sample of documents labelled with ``lang``.

    Sampling is hash-based over the whole DataFrame: up to ``texts_per_language`` texts per language and
    ``max_texts`` in total, taking ``excerpt_bytes`` from a pseudorandom offset in each. It is independent of
    row order and partitioning. Rows with a null language or no letters are ignored; if no rows remain,
    the model always predicts ``und``.
    """
    sample_hash = F.xxhash64("doc_id", "text", F.lit(seed))
    start = F.pmod(
        sample_hash, F.greatest(F.octet_length("text") - excerpt_bytes, F.lit(0)) + 1
    ).cast("int")
    excerpts_df = labelled_df.filter(F.isnotnull("lang") & _has_letter()).select(
        F.col("lang").cast("string"),
        sample_hash.alias("draw"),
        F.substring(utf8(), start + 1, excerpt_bytes).alias("bytes"),
    )
    # Sample one row per hash bucket and language, so a dominant language doesn't skew the work onto a single task.
    bucketed_df = excerpts_df.withColumn(
        "place", F.pmod(F.hash("draw"), F.lit(texts_per_language))
    )
    sample = (
        top_per_group(bucketed_df, ["place", "lang"], ["draw"], 1, "rank")
        .orderBy("place", "lang")
        .take(max_texts)
    )

    rng = np.random.default_rng(seed)
    languages, labels = np.unique(
        [row.lang for row in sample] or [UNDETERMINED], return_inverse=True
    )
    weights = gru.init_weights(hidden_size, len(languages), rng)
    if len(languages) > 1:
        windows, row_ids = _split_into_windows([row.bytes for row in sample])
        lr_schedule = _LEARNING_RATE * np.minimum(
            1, np.linspace(2, 0, steps, endpoint=False)
        )
        gru.optimize_with_adam(
            weights,
            _sample_balanced_batches(windows, labels[row_ids], rng),
            lr_schedule,
        )
    return LanguageModel(languages.tolist(), weights)


def _build_segments(
    model: LanguageModel, labels: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    row_ids = owners(lengths)
    segment_offsets = np.flatnonzero(change_mask(row_ids, labels))
    starts = segment_offsets - lengths_to_offsets(lengths)[row_ids[segment_offsets]]
    ends = starts + np.diff(segment_offsets, append=len(labels))
    languages = pa.array(model.languages).take(labels[segment_offsets])
    segments = struct_array(
        start=starts.astype(np.int32), end=ends.astype(np.int32), lang=languages
    )
    return as_lists(row_ids[segment_offsets], segments, len(lengths))


def _predict_languages(
    model: LanguageModel, with_segments: bool, texts: pa.Array
) -> pa.StructArray:
    windows, row_ids = _split_into_windows(texts.to_pylist())
    valid_mask = windows != gru.PAD
    totals = np.zeros((len(texts), len(model.languages)))
    labels = np.zeros_like(windows)
    for start in range(0, len(windows), _WINDOWS_PER_PASS):
        batch = slice(start, start + _WINDOWS_PER_PASS)
        probabilities = gru.label_probabilities(model.weights, windows[batch].T)
        np.add.at(
            totals,
            row_ids[batch],
            (probabilities * valid_mask[batch].T[:, None]).sum(axis=0).T,
        )
        if with_segments:
            labels[batch] = probabilities.argmax(axis=1).T
    pooled = totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)
    if with_segments:
        segments = _build_segments(
            model,
            labels[valid_mask],
            np.bincount(row_ids, valid_mask.sum(axis=1), len(texts)).astype(int),
        )
    else:
        segments = pa.nulls(len(texts))
    offsets = np.arange(len(texts) + 1) * len(model.languages)
    return struct_array(
        probabilities=pa.ListArray.from_arrays(offsets, pooled.ravel()),
        segments=segments,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, with_segments: bool = False
) -> DataFrame:
    """Return ``doc_id``, the predicted ``lang``, its ``score`` and a map of all ``probabilities`` per input row.

    ``with_segments`` adds ``segments``, the contiguous byte ranges with the same predicted language.
    Predictions use the full text and no other column, and need no shuffle. A text that is null or has no
    letters gets ``und``, score 0, and null probabilities and segments. Ties go to the language that sorts
    first. Duplicate rows and null ids get no special handling.
    """
    prediction = apply_text_kernel(
        partial(_predict_languages, model, with_segments), _RESULT_SCHEMA, utf8()
    )
    predictions_df = docs.select(
        "doc_id", F.when(_has_letter(), prediction).alias("read")
    ).select("doc_id", "read.*")
    languages = F.lit(model.languages)
    max_probability = F.array_max("probabilities")
    predicted_lang = F.get(
        languages, F.array_position("probabilities", max_probability).cast("int") - 1
    )
    return predictions_df.select(
        "doc_id",
        F.coalesce(predicted_lang, F.lit(UNDETERMINED)).alias("lang"),
        F.coalesce(
            F.when(predicted_lang != UNDETERMINED, max_probability), F.lit(0.0)
        ).alias("score"),
        F.map_from_arrays(languages, "probabilities").alias("probabilities"),
        *(["segments"] if with_segments else []),
    )
