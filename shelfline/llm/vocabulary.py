"""Load a byte-pair encoding (BPE) tokenizer's pre-tokenization rules and merges from ``tokenizer.json``."""

from __future__ import annotations

import json
import re
import unicodedata
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

# Default word pattern for byte-level tokenizers whose config does not specify one.
_BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Word pattern for tokenizers that drop all whitespace.
_SPACELESS_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_KEEP_SPACELESS_WORDS = {
    "type": "Split",
    "pattern": {"Regex": _SPACELESS_WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_BEYOND_LATIN = re.compile(r"[^\x00-\u017f]")
NO_MERGE = np.iinfo(np.int32).max


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its token character: itself if printable and not a space, else the next unused one from U+0100."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


def _has_recent_character(text: str) -> bool:
    non_latin_chars = () if text.isascii() else _BEYOND_LATIN.findall(text)
    return bool(non_latin_chars) and "Cn" in map(
        unicodedata.ucd_3_2_0.category, non_latin_chars
    )


@dataclass(frozen=True)
class WordSplitter:
    """Normalize and pre-tokenize text into words. BPE merges never cross word boundaries.

    Unicode versions disagree on recently added characters. Text that contains any falls back to the
    ``tokenizers`` package, which is slower but is the reference implementation.
    """

    pattern: regex.Pattern
    defining_split: pre_tokenizers.Split
    special: re.Pattern
    composes: bool
    lowers: bool
    drops_space: bool

    def _plain_words(self, text: str) -> list[str]:
        if _has_recent_character(text):
            steps = [normalizers.NFC()] * self.composes + [
                normalizers.Lowercase()
            ] * self.lowers
            normalized = normalizers.Sequence(steps).normalize_str(text)
            return [
                word for word, _ in self.defining_split.pre_tokenize_str(normalized)
            ]
        if self.composes and not unicodedata.is_normalized("NFC", text):
            # Python's built-in normalization takes quadratic time to sort a long run of combining marks.
            text = normalizers.NFC().normalize_str(text)
        if self.lowers:
            # Tokenizers lowercase each character independently, so a capital sigma never becomes a final sigma.
            text = text.replace("Σ", "σ").lower()
        return [text] if text.isalpha() else self.pattern.findall(text)

    def words(self, text: str) -> list[str]:
        """Split text into words and special tokens. Special tokens are matched first and not normalized."""
        first, *rest = self.special.split(text)
        words = self._plain_words(first)
        for special_token, segment in zip(rest[::2], rest[1::2]) if rest else ():
            words += [special_token, *self._plain_words(segment)]
        return words


@dataclass(frozen=True)
class Vocabulary:
    """Array-backed lookup tables for encoding and decoding."""

    splitter: WordSplitter
    special_ids: dict[str, int]
    byte_ids: (
        np.ndarray
    )  # token id per byte: row 0 within a word, row 1 at the end of a word
    pair_keys: (
        np.ndarray
    )  # left id * vocabulary size + right id per merge, sorted and followed by a sentinel
    pair_ranks: np.ndarray  # merge ranks, aligned with pair_keys
    merged_ids: np.ndarray  # merged token ids, indexed by rank
    longest_token: int  # upper bound on the byte length of a merged token
    spellings: pa.BinaryArray  # token bytes, indexed by id
    joiner: bytes

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each id pair by binary search, returning ``NO_MERGE`` if there is none."""
        keys = left.astype(np.int64) * len(self.spellings) + right
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], NO_MERGE
        )


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _build_splitter(config: dict) -> WordSplitter:
    *splits, byte_level = _get_component_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    drops_space = splits == [_KEEP_SPACELESS_WORDS]
    steps = _get_component_steps(config["normalizer"], "normalizers")
    normalizer_types = [
        step["type"] for step in steps if not (drops_space and step == _COLLAPSE_SPACE)
    ]
    added_tokens = config["added_tokens"]
    model = config["model"]
    is_supported = (
        model["type"] == "BPE"
        and not any(
            map(model.get, ["dropout", "continuing_subword_prefix", "ignore_merges"])
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and normalizer_types in ([], ["NFC"], ["Lowercase"], ["NFC", "Lowercase"])
        and byte_level.get("type") == "ByteLevel"
        and not byte_level["add_prefix_space"]
        and (not splits if byte_level["use_regex"] else drops_space)
        and (config["decoder"] or byte_level)["type"] == "ByteLevel"
    )
    if not is_supported:
        raise ValueError(
            "only byte-level BPE tokenizers with the usual word patterns are supported"
        )
    tokens_longest_first = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    pattern = _SPACELESS_WORD_PATTERN if drops_space else _BYTE_LEVEL_WORD_PATTERN
    return WordSplitter(
        pattern=regex.compile(pattern),
        defining_split=pre_tokenizers.Split(Regex(pattern), "removed", invert=True),
        special=re.compile(
            f"({'|'.join(map(re.escape, tokens_longest_first)) or '(?!)'})"
        ),
        composes="NFC" in normalizer_types,
        lowers="Lowercase" in normalizer_types,
        drops_space=drops_space,
    )


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a ``tokenizer.json`` file on the driver, ignoring its truncation and padding settings."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    splitter = _build_splitter(config)
    model = config["model"]
    byte_chars = _bytes_to_unicode()
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    token_to_id = model["vocab"] | special_ids
    word_suffix = model.get("end_of_word_suffix") or ""

    # Without a decoder, tokens are emitted verbatim and separated by spaces.
    byte_decoder = (
        {ord(char): byte for byte, char in enumerate(byte_chars)}
        if config["decoder"]
        else None
    )
    token_bytes = [None] * (max(token_to_id.values()) + 1)
    for token, token_id in token_to_id.items():
        is_literal = byte_decoder is None or token in special_ids
        token_bytes[token_id] = (
            token.encode()
            if is_literal
            else token.translate(byte_decoder).encode("latin-1")
        )

    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    keys = np.array(
        [
            *(
                token_to_id[left] * len(token_bytes) + token_to_id[right]
                for left, right in merges
            ),
            len(token_bytes) ** 2,
        ]
    )
    key_order = np.argsort(keys).astype(np.int32)
    return Vocabulary(
        splitter=splitter,
        special_ids=special_ids,
        byte_ids=np.array(
            [
                [token_to_id[char + suffix] for char in byte_chars]
                for suffix in ("", word_suffix)
            ],
            np.int32,
        ),
        pair_keys=keys[key_order],
        pair_ranks=key_order,
        merged_ids=np.array(
            [token_to_id[left + right] for left, right in merges], np.int32
        ),
        longest_token=max((len(left + right) for left, right in merges), default=1),
        spellings=pa.array(token_bytes, pa.binary()),
        joiner=b"" if config["decoder"] else b" ",
    )
