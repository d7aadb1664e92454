"""Suffix sorting by prefix-free parsing, based on Boucher et al., "Prefix-free parsing for building big BWTs" (2019).

A rolling hash selects certain fixed-width strings as *triggers*. A *phrase* runs from the start of one
trigger to the end of the next. The distinct phrases form the *dictionary*, and the texts encoded as
phrase ids form the *parse*. No phrase suffix containing a complete trigger is a proper prefix of another,
so text suffixes can be ordered by their phrase suffixes, with ties broken by the remainder of
their parses. Repeated text does not grow the dictionary and is sorted at the phrase level.
"""

import numpy as np

from shelfline.llm.hashing import MULTIPLIER
from shelfline.llm.ragged import change_mask, lengths_to_offsets, owners

HASHED_BYTES = 8


def trigger_width(length: int) -> int:
    """Return the maximum width at which every string of ``length`` bytes must contain a complete trigger."""
    return (length + HASHED_BYTES + 1) // 2


def find_triggers(
    data: bytes, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each trigger's text index and offset in ``data``, a concatenation of texts with the given ``lengths``.

    A string is a trigger if its minimum rolling hash occurs at the first or last position. Like the usual
    ``hash % p == 0`` test, this depends only on the string itself, but it also bounds the phrase length
    (Edgar, "Syncmers are more sensitive than minimizers", 2021).
    """
    if len(data) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    byte_windows = np.ndarray(len(data) - HASHED_BYTES + 1, "<u8", data, strides=1)
    hashes = ((byte_windows * MULTIPLIER) >> np.uint64(32)).astype(np.uint32)
    rolling_min = hashes
    window_size = 1
    target_size = width - HASHED_BYTES + 1
    while window_size < target_size:
        step = min(window_size, target_size - window_size)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        window_size = window_size + step
    starts = np.flatnonzero(
        (rolling_min == hashes[: len(rolling_min)])
        | (rolling_min == hashes[target_size - 1 :])
    )
    text_ends = np.cumsum(lengths)
    text_indices = np.searchsorted(text_ends, starts, side="right")
    is_within_text = starts + width <= text_ends[text_indices]
    return text_indices[is_within_text], starts[is_within_text]


def suffix_ranks(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of multiple sequences. Ranks are 1-based, and equal suffixes share a rank.

    Uses a variant of prefix doubling in which each round packs as many ranks as fit into one integer.
    """
    ranks = symbols.astype(np.int64) + 1
    suffix_lengths = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(symbols))
    prefix_length = 1
    while prefix_length < lengths.max(initial=0):
        rank_bits = int(ranks.max()).bit_length()
        sort_keys = ranks.copy()
        for shift in range(
            prefix_length, prefix_length * (63 // rank_bits), prefix_length
        ):
            sort_keys <<= rank_bits
            sort_keys[:-shift] += ranks[shift:] * (suffix_lengths[:-shift] > shift)
        order = np.argsort(sort_keys)
        ranks[order] = np.cumsum(change_mask(sort_keys[order]))
        prefix_length *= 63 // rank_bits
    return ranks


def sort_suffixes(
    data: bytes, lengths: np.ndarray, suffix_starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the indices that sort the suffixes of ``data`` at ``suffix_starts``. Each ends at its text boundary."""
    trigger_text_indices, trigger_starts = find_triggers(data, lengths, width)
    text_offsets = lengths_to_offsets(lengths)
    parse_lengths = np.bincount(trigger_text_indices, minlength=len(lengths)) + 1
    # The first and last phrases of a text extend to the text boundaries. Each phrase covers the suffixes
    # that start within it, up to the start of its closing trigger.
    text_indices = owners(parse_lengths)
    nonfinal_indices = np.arange(len(trigger_starts)) + trigger_text_indices
    starts = text_offsets[text_indices]
    ends = text_offsets[text_indices + 1]
    last_suffix_starts = text_offsets[text_indices + 1] - 1
    (
        starts[nonfinal_indices + 1],
        ends[nonfinal_indices],
        last_suffix_starts[nonfinal_indices],
    ) = (trigger_starts, trigger_starts + width, trigger_starts)

    phrases = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    dictionary = {
        phrase: phrase_id for phrase_id, phrase in enumerate(sorted(set(phrases)))
    }
    parse = np.array([dictionary[phrase] for phrase in phrases])
    phrase_lengths = np.array([len(phrase) for phrase in dictionary])
    dictionary_ranks = suffix_ranks(
        np.frombuffer(b"".join(dictionary), np.uint8), phrase_lengths
    )
    next_parse_ranks = np.zeros(len(parse), np.int64)
    next_parse_ranks[nonfinal_indices] = suffix_ranks(parse, parse_lengths)[
        nonfinal_indices + 1
    ]

    phrase_indices = np.searchsorted(last_suffix_starts, suffix_starts)
    dictionary_offsets = (
        lengths_to_offsets(phrase_lengths)[parse[phrase_indices]]
        + suffix_starts
        - starts[phrase_indices]
    )
    return np.argsort(
        (dictionary_ranks[dictionary_offsets] << 32) + next_parse_ranks[phrase_indices]
    )
