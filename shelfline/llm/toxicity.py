"""Toxicity scoring and toxic span detection with a word-level conditional random field (CRF).

The CRF is trained on token labels, which come from annotated spans where available. With document-level
labels, tokens are weakly labelled using *cues*: words and affixes that are many times more frequent in
toxic documents than in clean ones. Words with a cue are labelled toxic in toxic documents; no words are
labelled toxic in clean ones. The CRF marginals sum to the expected number of toxic words in a text, which
logistic calibration converts to a score.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfline.llm import crf, ragged
from shelfline.llm.batches import apply_text_kernel, split_into_chunks, struct_array
from shelfline.llm.corpus import utf8
from shelfline.llm.hashing import mix
from shelfline.operators.latest import top_per_group

THRESHOLD = 0.5
TEXTS_PER_CLASS, MAX_TEXT_BYTES = 3000, 1 << 15
_BATCH_BYTES = 1 << 18
# Minimum ratio of a cue's frequency in toxic documents to its frequency in clean ones.
_CUE_RATIO = 10
_SKETCH_WORDS, _SKETCHES = 5, 3
_TYPICAL_WORDS = 500
_RIDGE = 0.01
_RESULT_SCHEMA = f"struct<score:double,toxic_words:double,spans:{ragged.SPANS_SCHEMA}>"


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the calibration coefficients that map a text's summed marginals and length to log odds."""

    tagger: crf.Tagger
    calibration: np.ndarray


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, texts_per_class: int, max_bytes: int
) -> tuple[list[str], np.ndarray]:
    """Return a stratified sample of texts in hash order, along with their toxicity labels."""
    valid_labels = (
        labels.filter("toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    valid_labels = valid_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).withColumn("draw", F.xxhash64("doc_id"))
    clean, toxic = (
        valid_labels.filter(F.col("toxic") == label)
        .orderBy("draw")
        .limit(texts_per_class)
        for label in (0, 1)
    )
    short_docs = docs.select("doc_id", utf8().alias("bytes")).filter(
        F.length("bytes") <= max_bytes
    )
    sample = top_per_group(
        short_docs.join(F.broadcast(clean.union(toxic)), "doc_id"),
        ["doc_id"],
        ["bytes"],
        1,
        "copy",
    )
    rows = sorted(sample.select("draw", "toxic", "bytes").collect())
    return [row.bytes.decode(errors="replace") for row in rows], np.array(
        [row.toxic for row in rows], bool
    )


def _tokenize_batches(texts: Sequence[str]) -> Iterator[tuple[slice, crf.Tokens]]:
    return (
        (chunk, crf.tokenize(texts[chunk]))
        for chunk in split_into_chunks(np.array([*map(len, texts)], int), _BATCH_BYTES)
    )


def _deduplicate_by_minhash(texts: Sequence[str], is_toxic: np.ndarray) -> list[int]:
    """Return the indices of texts that share no MinHash value with an earlier text of the same class.

    Without this, duplicates of one toxic text would turn all of its rare words into cues.
    """
    seen, unique_rows = set(), []
    for chunk, tokens in _tokenize_batches(texts):
        hashes_per_text = np.split(
            tokens.hashes[tokens.words], np.cumsum(tokens.counts)[:-1]
        )
        for row, shingles in enumerate(hashes_per_text, start=chunk.start):
            for _ in range(min(_SKETCH_WORDS, len(shingles)) - 1):
                shingles = mix(shingles[:-1]) + shingles[1:]
            sketch = {
                (is_toxic[row], min_hash)
                for min_hash in np.unique(shingles)[:_SKETCHES].tolist()
            }
            if seen.isdisjoint(sketch):
                unique_rows.append(row)
            seen |= sketch
    return unique_rows


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio of the counts against the base rate, or 0 where ``_CUE_RATIO`` is not met."""
    total = np.maximum(toxic_counts + clean_counts, 1)
    ratio = toxic_counts * np.log(np.maximum(toxic_counts, 1) / (total * base_rate))
    ratio += clean_counts * np.log(
        np.maximum(clean_counts, 1) / (total * (1 - base_rate))
    )
    return np.where(
        toxic_counts * (1 - base_rate) >= _CUE_RATIO * (clean_counts + 0.5) * base_rate,
        ratio,
        0,
    )


def _build_word_table(
    batches: Sequence[tuple[slice, crf.Tokens]], is_toxic: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each distinct word's hash, word-level features, and toxic and clean document frequencies."""
    hashes = np.sort(np.concatenate([tokens.hashes for _, tokens in batches]))
    hashes = hashes[ragged.change_mask(hashes)]
    features = np.empty((len(hashes), crf.FEATURES_PER_WORD), np.int32)
    doc_freqs = np.zeros((2, len(hashes)), np.int32)
    for chunk, tokens in batches:
        rows = np.searchsorted(hashes, tokens.hashes)
        vocab_size = max(len(tokens.hashes), 1)
        features[rows] = tokens.features[:, : crf.FEATURES_PER_WORD]
        text_ids, word_ids = np.divmod(
            np.unique(ragged.owners(tokens.counts) * vocab_size + tokens.words),
            vocab_size,
        )
        np.add.at(
            doc_freqs, (np.where(is_toxic[chunk][text_ids], 0, 1), rows[word_ids]), 1
        )
    return hashes, features, doc_freqs


def _find_cue_words(
    batches: Sequence[tuple[slice, crf.Tokens]], is_toxic: np.ndarray
) -> np.ndarray:
    """Return the hashes of the words that have a cue.

    A feature counts once per document and word. Features are selected greedily by descending score, rescored
    on the words without a cue yet, and must exceed the best score expected by chance among features at least as frequent.
    """
    hashes, features, doc_freqs = _build_word_table(batches, is_toxic)
    base_rate = (doc_freqs[0].sum() + 1) / (doc_freqs.sum() + 2)

    candidates = []
    for column in features.T:
        order = np.argsort(column)
        starts = np.flatnonzero(ragged.change_mask(column[order]))
        toxic_counts, clean_counts = np.add.reduceat(
            doc_freqs[:, order], starts, axis=1
        )
        comparison_counts = (
            len(starts)
            - np.searchsorted(
                np.sort(toxic_counts + clean_counts), toxic_counts + clean_counts
            )
        ) * crf.FEATURES_PER_WORD
        scores = _log_likelihood_ratio(toxic_counts, clean_counts, base_rate)
        threshold = np.log(comparison_counts) + 1
        ends = np.append(starts[1:], len(order))
        for feature in np.flatnonzero(scores > threshold):
            candidates.append(
                (
                    scores[feature],
                    threshold[feature],
                    order[starts[feature] : ends[feature]].copy(),
                )
            )
    has_cue = np.zeros(len(hashes), bool)
    for _, threshold, word_ids in sorted(
        candidates, key=lambda candidate: -candidate[0]
    ):
        word_ids = word_ids[~has_cue[word_ids]]
        has_cue[word_ids] = (
            _log_likelihood_ratio(*doc_freqs[:, word_ids].sum(axis=1), base_rate)
            > threshold
        )
    return hashes[has_cue]


def _summarize_marginals(
    tokens: crf.Tokens, marginals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected number of toxic words and the calibration features for each text."""
    expected_counts = np.bincount(
        ragged.owners(tokens.counts), marginals, len(tokens.counts)
    ).astype(float)
    return expected_counts, np.stack(
        [
            np.ones_like(expected_counts),
            np.log1p(expected_counts),
            np.log1p(tokens.counts / _TYPICAL_WORDS),
        ],
        1,
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _calibrate(features: Sequence[np.ndarray], is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression by Newton's method, adding two pseudo-observations with zero and five toxic words."""
    inputs = np.vstack([*features, [1, 0, 0], [1, np.log1p(5), 0]])
    targets = np.append(is_toxic, [0, 1])
    coefficients = np.zeros(inputs.shape[1])
    for _ in range(25):
        probabilities = _logistic(inputs @ coefficients)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + _RIDGE * np.eye(len(coefficients))
        coefficients += np.linalg.solve(
            hessian, inputs.T @ (targets - probabilities) - _RIDGE * coefficients
        )
    return coefficients


def _fit(
    labelled_batches: Sequence[tuple[crf.Tokens, np.ndarray]], is_toxic: np.ndarray
) -> ToxicityModel:
    """Fit the CRF on batches of labelled tokens and calibrate its scores on the same texts."""
    tagger = crf.fit_tagger(labelled_batches)
    features = [
        _summarize_marginals(tokens, tagger.marginals(tokens)[0])[1]
        for tokens, _ in labelled_batches
    ]
    return ToxicityModel(tagger, _calibrate(features, is_toxic))


def fit_toxicity_model(texts: Sequence[str], is_toxic: np.ndarray) -> ToxicityModel:
    """Derive token labels from the cues in the texts and fit a model on them."""
    unique_rows = _deduplicate_by_minhash(texts, is_toxic)
    batches, is_toxic = (
        list(_tokenize_batches([texts[row] for row in unique_rows])),
        is_toxic[unique_rows],
    )
    cue_hashes = (
        _find_cue_words(batches, is_toxic)
        if any(len(tokens.words) for _, tokens in batches)
        else []
    )
    labelled_batches = [
        (
            tokens,
            np.isin(tokens.hashes, cue_hashes)[tokens.words]
            & np.repeat(is_toxic[chunk], tokens.counts),
        )
        for chunk, tokens in batches
    ]
    return _fit(labelled_batches, is_toxic)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_class: int = TEXTS_PER_CLASS,
    max_bytes: int = MAX_TEXT_BYTES,
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Up to ``texts_per_class`` ids per label are sampled by hash, then texts longer than ``max_bytes`` are
    dropped. Null ids and other labels are ignored, and an id with both labels counts as toxic. A model
    trained without toxic examples flags nothing.
    """
    return fit_toxicity_model(
        *_sample_labelled_texts(docs, labels, texts_per_class, max_bytes)
    )


def _span_token_mask(tokens: crf.Tokens, annotated: Sequence[Row]) -> np.ndarray:
    """Return a mask of the tokens that overlap any of their text's ``spans``."""
    char_masks = [np.zeros(len(row.text), bool) for row in annotated]
    for mask, row in zip(char_masks, annotated):
        for span in row.spans:
            mask[span.start : span.end] = True
    prefix_sums = ragged.lengths_to_offsets(np.concatenate(char_masks))
    starts = (
        np.repeat(
            ragged.lengths_to_offsets([*map(len, char_masks)])[:-1], tokens.counts
        )
        + tokens.starts
    )
    return prefix_sums[starts + tokens.lengths] > prefix_sums[starts]


def train_on_spans(
    annotated: DataFrame,
    texts_per_class: int = TEXTS_PER_CLASS,
    max_bytes: int = MAX_TEXT_BYTES,
) -> ToxicityModel:
    """Fit a model on a bounded sample of rows with ``text`` and toxic ``spans`` in the ``score_toxicity`` format.

    A text is toxic if it has a span. From the distinct rows with texts of up to ``max_bytes``, at most
    ``texts_per_class`` per class are sampled by hash. Null texts and spans that are null, empty or start
    below 0 are ignored. Spans may overlap, and a word is labelled toxic if a span covers any part of it.
    """
    valid_spans = F.filter(
        "spans", lambda span: (span.start >= 0) & (span.start < span.end)
    )
    short_docs = annotated.filter(F.octet_length("text") <= max_bytes)
    distinct_docs = short_docs.select(
        "text", F.coalesce(valid_spans, F.array()).alias("spans")
    ).distinct()
    is_toxic = F.size("spans") > 0
    hashed_docs = distinct_docs.withColumn("draw", F.xxhash64("text", "spans"))
    sample = [
        row
        for class_filter in (is_toxic, ~is_toxic)
        for row in hashed_docs.filter(class_filter)
        .orderBy("draw")
        .take(texts_per_class)
    ]
    sample.sort(key=lambda row: row.draw)
    labelled_batches = [
        (tokens, _span_token_mask(tokens, sample[chunk]))
        for chunk, tokens in _tokenize_batches([row.text for row in sample])
    ]
    return _fit(labelled_batches, np.array([bool(row.spans) for row in sample], bool))


def _score_texts(model: ToxicityModel, texts: pa.Array) -> pa.StructArray:
    tokens = crf.tokenize([text.decode(errors="replace") for text in texts.to_pylist()])
    marginals, _ = model.tagger.marginals(tokens)
    expected_counts, features = _summarize_marginals(tokens, marginals)
    is_tagged = marginals >= THRESHOLD
    continues_span = is_tagged & np.roll(is_tagged, 1) & tokens.follows()
    is_span_start = is_tagged & ~continues_span
    is_span_end = is_tagged & ~np.roll(continues_span, -1)
    rows = ragged.owners(tokens.counts)[is_span_start]
    ends = tokens.starts[is_span_end] + tokens.lengths[is_span_end]
    spans = ragged.as_span_lists(rows, tokens.starts[is_span_start], ends, len(texts))
    return struct_array(
        score=_logistic(features @ model.calibration),
        toxic_words=expected_counts,
        spans=spans,
    )


def _toxicity_column(model: ToxicityModel) -> Column:
    return apply_text_kernel(partial(_score_texts, model), _RESULT_SCHEMA, utf8())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, the expected ``toxic_words`` and the toxic ``spans`` for each row.

    Spans are character ranges over adjacent words that are each more likely toxic than not. Scoring uses
    only the text, without truncation, and needs no shuffle. Null text is scored as empty text, which has
    no toxic words. Duplicate rows and null ids get no special handling.
    """
    return docs.select("doc_id", _toxicity_column(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, with all their columns."""
    return docs.filter(_toxicity_column(model).score < threshold)
