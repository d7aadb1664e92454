"""A linear-chain conditional random field (CRF) that tags each token as inside or outside a span.

The score of a tag sequence is the sum of the feature weights of its tagged tokens, plus a transition weight
(``coupling``) per adjacent tagged pair. With binary tags, each forward or backward message is a single odds value.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfline.llm.hashing import MULTIPLIER, mix
from shelfline.llm.ragged import lengths_to_offsets, concat_ranges, find_true_runs

FEATURE_BITS = 22
# Placeholder feature for a word shorter than the affix length; its weight stays zero.
NO_FEATURE = 0
_PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
_SUFFIX_LENGTHS = (3, 5)
# Counts the word itself, its prefixes and its suffixes. Two context features for the adjacent tokens follow these.
FEATURES_PER_WORD = 1 + len(_PREFIX_LENGTHS) + len(_SUFFIX_LENGTHS)
_MAX_SCORE = 30


class Tokens(NamedTuple):
    """A batch of tokenized texts. Features are stored once per distinct word."""

    counts: np.ndarray  # number of tokens per text
    starts: np.ndarray  # character offset of each token within its text
    lengths: np.ndarray  # length of each token
    words: np.ndarray  # row index of each token in ``hashes`` and ``features``
    hashes: np.ndarray
    features: np.ndarray

    def follows(self) -> np.ndarray:
        """Return a mask of the tokens that have a preceding token in the same text."""
        has_prev = np.ones(len(self.words), bool)
        has_prev[lengths_to_offsets(self.counts)[:-1][self.counts > 0]] = False
        return has_prev


def _normalize_code_points(text: str) -> np.ndarray:
    """Return lowercase code points for alphanumeric characters and 0 for all others."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lookup = np.bincount(code_points).astype(np.uint64)
    for code_point in np.flatnonzero(lookup).tolist():
        lookup[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalnum() else 0
        )
    return lookup[code_points]


def _hash_affixes(
    code_points: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
    step: int,
    sizes: Sequence[int],
) -> list:
    """Hash word prefixes (``step=1``) or suffixes (``step=-1``) of the given ``sizes``, starting at ``offsets``."""
    hashes = np.full(len(offsets), 2 + step, np.uint64)
    affixes = []
    for size in range(1, max(sizes) + 1):
        hashes = mix(
            hashes * MULTIPLIER
            + code_points.take(offsets + step * (size - 1), mode="clip")
        )
        if size in sizes:
            affixes.append(np.where(lengths >= size, hashes, NO_FEATURE))
    return affixes


def tokenize(texts: Sequence[str]) -> Tokens:
    """Split texts into case-insensitive alphanumeric tokens and compute their hashed features."""
    code_points = _normalize_code_points(" ".join(texts))
    starts, ends = find_true_runs(code_points != 0)
    text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    lengths = ends - starts
    counts = np.diff(np.searchsorted(starts, text_offsets))

    position_weights = mix(np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64))
    terms = (
        code_points[code_points != 0]
        * position_weights[concat_ranges(np.zeros_like(lengths), lengths)]
    )
    encoded = pa.array(
        np.add.reduceat(terms, lengths_to_offsets(lengths)[:-1])
    ).dictionary_encode()
    word_ids = encoded.indices.to_numpy().copy()
    hashes = mix(encoded.dictionary.to_numpy())
    word_to_token = np.zeros(len(hashes), np.int64)
    word_to_token[word_ids] = np.arange(len(word_ids))
    prefixes = _hash_affixes(
        code_points, starts[word_to_token], lengths[word_to_token], 1, _PREFIX_LENGTHS
    )
    suffixes = _hash_affixes(
        code_points,
        ends[word_to_token] - 1,
        lengths[word_to_token],
        -1,
        _SUFFIX_LENGTHS,
    )
    features = np.stack(
        [hashes, *prefixes, *suffixes, mix(hashes), mix(~hashes)], axis=1
    )
    features = (features >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    relative_starts = starts - np.repeat(text_offsets[:-1], counts)
    return Tokens(
        counts,
        relative_starts.astype(np.int32),
        lengths.astype(np.int32),
        word_ids,
        hashes,
        features,
    )


def _scan_mobius_transforms(transforms: np.ndarray) -> np.ndarray:
    """Compute a prefix scan of the Mobius transforms ``x -> (a x + b) / (c x + d)``, starting from ``x = 0``.

    The transforms compose by matrix multiplication, so combining adjacent pairs halves the chain. The
    number of numpy calls is therefore logarithmic in the sequence length.
    """
    (a, b, c, d), count = transforms[:, ::2], transforms.shape[1]
    if count <= 1:
        return b / d
    first = transforms[:, : count - 1 : 2].reshape(2, 2, -1)
    second = transforms[:, 1::2].reshape(2, 2, -1)
    composed = (second[:, :1] * first[0] + second[:, 1:] * first[1]).reshape(4, -1)
    values = np.zeros(count + 1)
    values[2::2] = _scan_mobius_transforms(composed / composed.sum(axis=0))
    prev_values = values[:count:2]
    values[1::2] = (a * prev_values + b) / (c * prev_values + d)
    return values[1:]


def forward_backward(
    scores: np.ndarray, has_prev: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-token marginals: P(token is tagged) and P(token and its predecessor are both tagged)."""
    emission = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE), dtype=np.float64)
    transition = np.where(has_prev, np.exp(coupling), 1.0)
    ones = np.ones(len(scores))
    forward = _scan_mobius_transforms(
        np.stack([emission * transition, emission, ones, ones])
    )
    backward = _scan_mobius_transforms(
        np.stack([emission * np.roll(transition, -1), emission, ones, ones])[:, ::-1]
    )[::-1]
    odds = forward * backward / emission
    prev_forward = np.roll(forward, 1)
    pair_weight = transition * prev_forward * backward
    return odds / (1 + odds), has_prev * pair_weight / (
        1 + prev_forward + backward + pair_weight
    )


@dataclass
class Tagger:
    """CRF model parameters. An untrained tagger tags no tokens."""

    weights: np.ndarray = field(
        default_factory=lambda: np.zeros(1 << FEATURE_BITS, np.float32)
    )
    bias: float = -12.0
    coupling: float = 0.0

    def marginals(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Score the tokens and return their unary and pairwise marginals from ``forward_backward``."""
        weights = self.weights[tokens.features]
        has_prev = tokens.follows()
        scores = self.bias + weights[:, :FEATURES_PER_WORD].sum(axis=1)[tokens.words]
        scores[1:] += weights[tokens.words[:-1], -2] * has_prev[1:]
        scores[:-1] += weights[tokens.words[1:], -1] * has_prev[1:]
        return forward_backward(scores, has_prev, self.coupling)


def fit_tagger(
    batches: Sequence[tuple[Tokens, np.ndarray]],
    epochs: int = 12,
    max_steps: int = 180,
    learning_rate: float = 1.5,
) -> Tagger:
    """Fit a tagger by maximum likelihood with AdaGrad, cycling through the (tokens, tags) batches.

    Every batch is used at least once, and up to ``epochs`` times if ``max_steps`` allows.
    The squared-gradient accumulators start well above zero, so a weight only changes substantially
    after repeated errors. This keeps rare features from overfitting.
    """
    tagger = Tagger()
    grad_buffer = np.zeros(1 << FEATURE_BITS, np.float32)
    grad_sq_sums = np.full_like(grad_buffer, 10.0)
    coupling_grad_sq_sum = 10.0
    for step in range(max(min(epochs * len(batches), max_steps), len(batches))):
        tokens, tags = batches[step % len(batches)]
        (tag_probs, pair_probs), has_prev = tagger.marginals(tokens), tokens.follows()
        errors = tags - tag_probs
        vocab_size = len(tokens.hashes)
        word_grad = np.bincount(tokens.words, errors, vocab_size)
        next_grad = np.bincount(
            tokens.words[:-1], errors[1:] * has_prev[1:], vocab_size
        )
        prev_grad = np.bincount(
            tokens.words[1:], errors[:-1] * has_prev[1:], vocab_size
        )
        feature_ids = tokens.features.ravel()
        np.add.at(
            grad_buffer,
            feature_ids,
            np.stack(
                [*[word_grad] * FEATURES_PER_WORD, next_grad, prev_grad],
                1,
                dtype=np.float32,
            ).ravel(),
        )
        grad_buffer[NO_FEATURE] = 0
        grad = grad_buffer[feature_ids]
        grad_sq_sums[feature_ids] += grad * grad
        tagger.weights[feature_ids] += (
            learning_rate * grad / np.sqrt(grad_sq_sums[feature_ids])
        )
        grad_buffer[feature_ids] = 0

        grad = (tags & np.roll(tags, 1) & has_prev).sum() - pair_probs.sum()
        coupling_grad_sq_sum += grad * grad
        tagger.coupling += float(learning_rate * grad / np.sqrt(coupling_grad_sq_sum))
    return tagger
