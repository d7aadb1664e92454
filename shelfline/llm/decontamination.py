"""Detect benchmark contamination in a corpus with a word-level Aho-Corasick automaton.

Texts are tokenized into runs of digits, letters and non-ASCII characters, with A-Z lowercased.
The patterns are all *windows* (word n-grams) of the benchmark texts. The automaton is sent to
the executors, so the documents are read once and never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm import ragged
from shelfline.llm.automaton import UNKNOWN_SYMBOL, Automaton, build_automaton
from shelfline.llm.batches import apply_text_kernel, struct_array
from shelfline.llm.corpus import utf8, row_struct
from shelfline.operators.ordering import running_total
from shelfline.sources.scratch import materialize, release

# Byte translation table that lowercases A-Z and maps word separators to 0.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_CHUNK_BYTES = 4 << 20
_MATCHES_SCHEMA = f"struct<n_words:bigint,hits:{ragged.SPANS_SCHEMA},spans:{ragged.SPANS_SCHEMA},items:array<string>>"


@dataclass(frozen=True)
class Rule:
    """N-gram matching settings and the threshold for flagging a document as contaminated.

    Each of the benchmark's ``fields``, such as question and answer, is split into its own windows of
    ``window_words`` words; a shorter, non-empty field is a single window. A document is contaminated if
    at least ``1 / one_word_in`` of its words match. ``automaton_bytes`` of benchmark text are searched per
    pass, which bounds the data sent to tasks. A larger benchmark takes more passes, without affecting the result.
    """

    fields: Sequence[str] = ("text",)
    window_words: int = 13
    one_word_in: int = 20
    automaton_bytes: int = 4 << 20


@dataclass(frozen=True)
class _TokenizedTexts:
    data: np.ndarray
    text_starts: np.ndarray
    first_words: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count
    starts: np.ndarray
    ends: np.ndarray
    spellings: pa.BinaryArray


@dataclass(frozen=True)
class _Searcher:
    vocabulary: pa.BinaryArray
    automaton: Automaton
    window_states: np.ndarray  # sorted
    window_items: (
        np.ndarray
    )  # indices into ``item_ids``, aligned with ``window_states``
    item_ids: pa.StringArray


def _split_words(texts: list[bytes]) -> _TokenizedTexts:
    data = np.frombuffer(b" ".join(texts).translate(_NORMALIZATION_TABLE), np.uint8)
    word_mask = data != 0
    text_starts = ragged.lengths_to_offsets([len(text) + 1 for text in texts])
    starts, ends = ragged.find_true_runs(word_mask)
    words = ragged.as_binary(data[word_mask], ends - starts)
    return _TokenizedTexts(
        data, text_starts, np.searchsorted(starts, text_starts), starts, ends, words
    )


def _build_searcher(items: list, window_words: int) -> _Searcher:
    tokens = _split_words([item.bytes for item in items])
    encoded = tokens.spellings.dictionary_encode()
    word_counts = np.diff(tokens.first_words)
    window_sizes = np.clip(word_counts, 1, window_words)
    window_counts = word_counts - window_sizes + 1
    starts = ragged.concat_ranges(tokens.first_words[:-1], window_counts)
    automaton, states = build_automaton(
        encoded.indices.to_numpy(), starts, np.repeat(window_sizes, window_counts)
    )
    order = np.argsort(states)
    item_ids = pa.array([item.item_id for item in items], pa.string())
    return _Searcher(
        encoded.dictionary,
        automaton,
        states[order],
        ragged.owners(window_counts)[order],
        item_ids,
    )


def _iter_searchers(benchmark: DataFrame, rule: Rule) -> Iterator[_Searcher]:
    """Yield a searcher per benchmark chunk, checking the total size before collecting rows to the driver."""
    texts = F.explode(F.array(*map(utf8, rule.fields))).alias("bytes")
    items_df = benchmark.select(F.col("item_id").cast("string"), texts).filter(
        "length(bytes) > 0"
    )
    items_df = items_df.withColumn(
        "size", F.length("bytes") + F.length(utf8("item_id"))
    )
    total_bytes = items_df.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= rule.automaton_bytes:
        yield _build_searcher(items_df.collect(), rule.window_words)
        return
    items_df = materialize(
        running_total(
            items_df.withColumn("all", F.lit(0)), ["all"], ["item_id"], "size", "end"
        )
    )
    for start in range(0, total_bytes, rule.automaton_bytes):
        chunk_df = items_df.filter(
            F.col("end").between(start + 1, start + rule.automaton_bytes)
        )
        yield _build_searcher(chunk_df.collect(), rule.window_words)
    release(items_df)


def _get_matched_items(
    searcher: _Searcher, row_ids: np.ndarray, states: np.ndarray, row_count: int
) -> pa.ListArray:
    row_ids, states = np.divmod(np.unique((row_ids << 32) + states), 1 << 32)
    starts, ends = (
        np.searchsorted(searcher.window_states, states, side)
        for side in ("left", "right")
    )
    item_indices = searcher.window_items[ragged.concat_ranges(starts, ends - starts)]
    row_ids, item_indices = np.divmod(
        np.unique((np.repeat(row_ids, ends - starts) << 32) + item_indices), 1 << 32
    )
    return ragged.as_lists(row_ids, searcher.item_ids.take(item_indices), row_count)


def _scan(
    searcher: _Searcher, texts: pa.Array, earlier_hits: pa.ListArray
) -> pa.StructArray:
    tokens = _split_words(texts.to_pylist())
    symbols = (
        pc.index_in(tokens.spellings, searcher.vocabulary)
        .fill_null(UNKNOWN_SYMBOL)
        .to_numpy()
    )
    last_positions, states = searcher.automaton.find(
        np.insert(symbols, tokens.first_words[1:], UNKNOWN_SYMBOL)
    )
    symbol_offsets = tokens.first_words + np.arange(len(texts) + 1)
    row_ids = np.searchsorted(symbol_offsets, last_positions, side="right") - 1
    matched_items = _get_matched_items(searcher, row_ids, states, len(texts))

    ends = last_positions - symbol_offsets[row_ids] + 1
    new_hits = row_ids, ends - searcher.automaton.depths[states], ends
    row_ids, starts, ends = ragged.merge_spans(
        *np.hstack([new_hits, ragged.from_span_lists(earlier_hits)])
    )
    # Normalization preserves byte offsets, so subtracting preceding UTF-8 continuation bytes gives character offsets.
    first_word = tokens.first_words[row_ids]
    offsets = np.stack(
        [
            tokens.text_starts[row_ids],
            tokens.starts[first_word + starts],
            tokens.ends[first_word + ends - 1],
        ]
    )
    offsets -= np.searchsorted(np.flatnonzero(tokens.data & 0xC0 == 0x80), offsets)
    return struct_array(
        n_words=np.diff(tokens.first_words),
        hits=ragged.as_span_lists(row_ids, starts, ends, len(texts)),
        spans=ragged.as_span_lists(row_ids, *(offsets[1:] - offsets[0]), len(texts)),
        items=matched_items,
    )


def _flag_contaminated(docs: DataFrame, benchmark: DataFrame, rule: Rule) -> DataFrame:
    if rule.window_words < 1:
        raise ValueError("a window needs at least one word")
    initial_cols = F.lit(None).cast(ragged.SPANS_SCHEMA).alias("hits"), F.array().cast(
        "array<string>"
    ).alias("items")
    scanned_df = input_df = docs.select(row_struct(), *initial_cols)
    for pass_index, searcher in enumerate(_iter_searchers(benchmark, rule)):
        if pass_index:
            previous_df = input_df
            input_df = materialize(scanned_df)
            release(previous_df)
        scan = partial(_scan, searcher)
        matches = apply_text_kernel(
            scan,
            _MATCHES_SCHEMA,
            utf8("row.text"),
            F.col("hits"),
            piece_bytes=_CHUNK_BYTES,
        )
        items = F.sort_array(
            F.array_compact(F.array_union("items", "found.items"))
        ).alias("items")
        scanned_df = input_df.withColumn("found", matches).select(
            "row", "found.n_words", "found.hits", "found.spans", items
        )
    n_hit = F.aggregate(
        "hits", F.lit(0).cast("bigint"), lambda acc, hit: acc + hit.end - hit.start
    )
    is_contaminated = (n_hit > 0) & (n_hit * rule.one_word_in >= F.col("n_words"))
    return scanned_df.select(
        "row",
        "n_words",
        n_hit.alias("n_hit"),
        "items",
        "spans",
        is_contaminated.alias("contaminated"),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: Rule = Rule()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``items``, ``spans`` and a ``contaminated`` flag per input row.

    ``n_hit`` counts the words covered by a matching window. ``spans`` holds the runs of matched words as
    character ranges in the original text, and ``items`` the distinct matched ``item_id`` values, sorted as
    strings. Items with a null id still match but aren't listed. Null texts have no words, and an empty
    benchmark matches nothing. Duplicate rows and null document ids get no special handling.
    """
    flagged_df = _flag_contaminated(docs.select("doc_id", "text"), benchmark, rule)
    return flagged_df.select("row.doc_id", *flagged_df.columns[1:])


def without_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: Rule = Rule()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all input columns."""
    return (
        _flag_contaminated(docs, benchmark, rule)
        .filter("not contaminated")
        .select("row.*")
    )
