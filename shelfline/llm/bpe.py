"""Byte-pair encoding and decoding in batched merge rounds.

The distinct words from several megabytes of text are stored in one flat symbol array. Each round merges
the lowest-ranked pair in every word and removes words with no merges left. Very long words are merged at
many positions per round, so the number of rounds barely grows with word length. Token ids are stored as
little-endian unsigned 32-bit integers, the format that training data loaders memory-map.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfline.llm import ragged
from shelfline.llm.batches import (
    BATCH_BYTES,
    byte_lengths,
    apply_text_kernel,
    split_into_chunks,
    struct_array,
)
from shelfline.llm.corpus import utf8
from shelfline.llm.vocabulary import NO_MERGE, Vocabulary

_SYMBOLS_PER_ARRAY = 1 << 17
_TOKEN_ID_DTYPE = np.dtype("<u4")


def _local_min_ranks(
    ranks: np.ndarray, lengths: np.ndarray, block_size: int
) -> np.ndarray:
    """Return, for each symbol, the minimum rank in its block and the adjacent blocks of the same word.

    A merge only creates pairs with higher ranks. If no token is longer than ``block_size``, no earlier merge
    can consume a symbol of a pair with this minimum rank, so it is safe to merge that pair immediately.
    """
    block_counts = -(-lengths // block_size)
    block_indices = ragged.concat_ranges(np.zeros_like(block_counts), block_counts)
    starts = (
        np.repeat(ragged.lengths_to_offsets(lengths)[:-1], block_counts)
        + block_indices * block_size
    )
    block_min = np.minimum.reduceat(ranks, starts)
    prev_min = np.where(block_indices > 0, np.roll(block_min, 1), NO_MERGE)
    next_min = np.roll(np.where(block_indices > 0, block_min, NO_MERGE), -1)
    return np.repeat(
        np.minimum.reduce([prev_min, block_min, next_min]),
        np.diff(starts, append=len(ranks)),
    )


def _drop_overlapping_pairs(pairs: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of equal symbols, from the left. Skip runs whose first pair is deferred."""
    run_starts = np.maximum.accumulate(pairs * (np.diff(pairs, prepend=-2) > 1))
    return pairs[
        ((pairs - run_starts) & 1 == 0) & (ranks[run_starts - 1] != ranks[pairs])
    ]


def merge_words(vocabulary: Vocabulary, words: pa.BinaryArray) -> pa.ListArray:
    """Apply BPE merges and return the token ids of each word. Words must be non-empty."""
    word_bytes = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
    lengths = byte_lengths(words)
    word_offsets = ragged.lengths_to_offsets(lengths)
    symbols = vocabulary.byte_ids[0][word_bytes]
    symbols[word_offsets[1:] - 1] = vocabulary.byte_ids[1][
        word_bytes[word_offsets[1:] - 1]
    ]

    ids = np.empty_like(symbols)
    counts = np.zeros_like(lengths)
    active = np.arange(len(words))
    ranks = np.empty_like(symbols)
    is_new = np.ones(len(symbols), bool)
    while len(active):
        offsets = ragged.lengths_to_offsets(lengths)
        stale_pairs = np.flatnonzero(is_new[:-1] | is_new[1:])
        ranks[stale_pairs] = vocabulary.ranks(
            symbols[stale_pairs], symbols[stale_pairs + 1]
        )
        ranks[offsets[1:] - 1] = NO_MERGE
        min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
        is_done = min_ranks == NO_MERGE
        target_ranks = np.repeat(min_ranks, lengths)
        keep_mask = target_ranks != NO_MERGE
        ids[ragged.concat_ranges(word_offsets[active[is_done]], lengths[is_done])] = (
            symbols[~keep_mask]
        )
        counts[active[is_done]] = lengths[is_done]

        if lengths.max() > 2 * vocabulary.longest_token:
            target_ranks = _local_min_ranks(ranks, lengths, vocabulary.longest_token)
        pairs = _drop_overlapping_pairs(
            np.flatnonzero((ranks == target_ranks) & (ranks != NO_MERGE)), ranks
        )
        symbols[pairs], keep_mask[pairs + 1] = (
            vocabulary.merged_ids[ranks[pairs]],
            False,
        )
        is_new = np.zeros(len(symbols), bool)
        is_new[pairs] = True
        active = active[~is_done]
        lengths = np.add.reduceat(keep_mask, offsets[:-1])[~is_done]
        keep_indices = np.flatnonzero(keep_mask)
        symbols = symbols[keep_indices]
        ranks = ranks[keep_indices]
        is_new = is_new[keep_indices]
    return pa.ListArray.from_arrays(
        ragged.lengths_to_offsets(counts),
        ids[ragged.concat_ranges(word_offsets[:-1], counts)],
    )


def _encode_words(vocabulary: Vocabulary, words: pa.BinaryArray) -> pa.ListArray:
    """Run ``merge_words`` on cache-sized chunks, mapping each special token to a single id."""
    merged_chunks = [
        merge_words(vocabulary, words[chunk])
        for chunk in split_into_chunks(byte_lengths(words), _SYMBOLS_PER_ARRAY)
    ]
    special_ids = pa.array(
        [[token_id] for token_id in vocabulary.special_ids.values()],
        pa.list_(pa.int32()),
    )
    special_indices = (
        pc.index_in(words, pa.array(list(vocabulary.special_ids), pa.binary()))
        .fill_null(-1)
        .to_numpy()
    )
    row_indices = np.where(
        special_indices < 0, len(special_ids) + np.arange(len(words)), special_indices
    )
    return pa.concat_arrays([special_ids, *merged_chunks]).take(row_indices)


def _concat_token_ids(
    segments: pa.ListArray, indices: pa.Array, ids: pa.ListArray
) -> pa.ListArray:
    """Concatenate the token ids of each row's ``segments``. ``indices`` maps each segment to its row in ``ids``."""
    segment_tokens = ids.take(indices)
    offsets = ragged.lengths_to_offsets(ragged.list_lengths(segment_tokens))[
        ragged.lengths_to_offsets(ragged.list_lengths(segments))
    ]
    return pa.ListArray.from_arrays(offsets, segment_tokens.flatten())


def _encode_strings(vocabulary: Vocabulary, strings: pa.BinaryArray) -> pa.ListArray:
    split_words = vocabulary.splitter.words
    words = pa.array(
        [split_words(text.decode(errors="replace")) for text in strings.to_pylist()],
        pa.list_(pa.binary()),
    )
    dict_encoded = words.flatten().dictionary_encode()
    return _concat_token_ids(
        words, dict_encoded.indices, _encode_words(vocabulary, dict_encoded.dictionary)
    )


def encode_texts(vocabulary: Vocabulary, texts: pa.BinaryArray) -> pa.ListArray:
    """Encode UTF-8 texts as token ids."""
    if not vocabulary.splitter.drops_space:
        return _encode_strings(vocabulary, texts)
    # Tokens cannot span whitespace here, so each distinct segment only needs to be normalized and split once.
    segments = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    dict_encoded = segments.flatten().view(pa.binary()).dictionary_encode()
    return _concat_token_ids(
        segments,
        dict_encoded.indices,
        _encode_strings(vocabulary, dict_encoded.dictionary),
    )


def decode_ids(
    vocabulary: Vocabulary, ids: np.ndarray, counts: np.ndarray
) -> pa.StringArray:
    """Decode token id sequences of lengths ``counts``. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
    tokens = vocabulary.spellings.take(
        pa.array(ids, mask=ids >= len(vocabulary.spellings))
    )
    offsets = ragged.lengths_to_offsets(counts)
    if tokens.null_count:
        tokens, offsets = (
            tokens.drop_null(),
            ragged.lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets],
        )
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens), pa.scalar(vocabulary.joiner)
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


def _encode(
    vocabulary: Vocabulary, with_decoded: bool, texts: pa.Array
) -> pa.StructArray:
    encoded = encode_texts(vocabulary, texts)
    ids = encoded.flatten().to_numpy().astype(_TOKEN_ID_DTYPE)
    counts = ragged.list_lengths(encoded).astype(np.int64)
    return struct_array(
        n_tokens=counts,
        ids=ragged.as_binary(ids, counts * _TOKEN_ID_DTYPE.itemsize),
        decoded=(
            decode_ids(vocabulary, ids, counts)
            if with_decoded
            else pa.nulls(len(texts), pa.string())
        ),
    )


def _decode(vocabulary: Vocabulary, packed: pa.Array) -> pa.StringArray:
    ids = np.frombuffer(b"".join(packed.to_pylist()), _TOKEN_ID_DTYPE)
    return decode_ids(vocabulary, ids, byte_lengths(packed) // _TOKEN_ID_DTYPE.itemsize)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id``, ``n_tokens`` and the packed ``ids``.

    Special tokens in the text are recognized, but none are added. ``with_decoded`` adds a ``decoded`` column
    with the round-tripped text, computed in the same pass. Null text is treated as empty and yields no tokens.
    Duplicate rows and null ids get no special handling. Does not shuffle.
    """
    kernel = partial(_encode, vocabulary, with_decoded)
    tokens = apply_text_kernel(
        kernel,
        "struct<n_tokens:bigint,ids:binary,decoded:string>",
        utf8(),
        piece_bytes=BATCH_BYTES,
    )
    encoded_df = docs.select("doc_id", tokens.alias("tokens")).select(
        "doc_id", "tokens.*"
    )
    return encoded_df if with_decoded else encoded_df.drop("decoded")


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode packed ``ids`` with ``decode_ids``, returning ``doc_id`` and ``text``. Null ``ids`` count as empty."""
    return encoded_df.select(
        "doc_id",
        apply_text_kernel(partial(_decode, vocabulary), "string", utf8("ids")).alias(
            "text"
        ),
    )
