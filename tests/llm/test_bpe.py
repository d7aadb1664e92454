"""Tests that BPE encoding and decoding match the reference implementation in the tokenizers package."""

import json
import os
import struct
from pathlib import Path
from random import Random
from string import ascii_lowercase
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from shelfline.llm import bpe
from shelfline.llm.vocabulary import Vocabulary, load_vocabulary
from tests.compare import assert_same_rows
from tests.llm.texts import collect_by_doc_id, documents, generate_text

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "It's  DONE'LL we've 12,345.6!!'s",
    "ΟΔΟΣ İstanbul ẞ é Å 한국어 日本語 🙂👍🏽",
    "a\x1cb\x85c\xa0d e​f᠎g\x00h",
    "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|><|endoftext|>",
    "aaaaaaa " + "a" * 5001 + " " + "=" * 999,
    "ẹ᫁ \U00011935\U00011930 ࢏",
    # Synthetic case: one letter followed by many combining marks, which normalization has to sort.
    "a" + "\u0301\u0316" * 100_000,
    generate_text(Random(1), 60_000),
]


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    return load_vocabulary(tokenizer_file(request.param)), Tokenizer.from_file(
        str(tokenizer_file(request.param))
    )


def test_token_ids_and_decoded_text_match_reference(spark, both):
    vocabulary, reference = both
    actual = collect_by_doc_id(
        bpe.encode(
            documents(spark, enumerate(EDGE_CASE_TEXTS)), vocabulary, with_decoded=True
        )
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        expected = (
            len(ids),
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False),
        )
        assert actual[doc_id][1:] == expected


@settings(max_examples=150, deadline=None, database=None)
@given(
    texts=strategies.lists(
        strategies.text() | strategies.text("ab '1s\n"), min_size=1, max_size=6
    )
)
def test_encoding_arbitrary_text_matches_reference(both, texts):
    vocabulary, reference = both
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        bpe.encode_texts(vocabulary, pa.array(texts, pa.binary())).to_pylist()
        == expected
    )


@pytest.mark.parametrize(
    "letters", [ascii_lowercase, "ab", "aeo", "=-.*", "日本語の文章中国"]
)
def test_encoding_very_long_words_matches_reference(both, letters):
    vocabulary, reference = both
    rng = Random(letters)
    word_with_runs = "".join(
        rng.choice(letters) * rng.choice([1, 1, 2, 3, 70, 401]) for _ in range(600)
    )
    texts = [
        "".join(rng.choices(letters, k=20_000)),
        word_with_runs,
        f"a few words {word_with_runs[:999]} and more",
    ]
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        bpe.encode_texts(vocabulary, pa.array(texts, pa.binary())).to_pylist()
        == expected
    )


def test_merge_rounds_grow_sublinearly_with_word_length(both):
    vocabulary, _ = both

    def count_merge_rounds(length: int) -> int:
        word = "".join(Random(0).choices(ascii_lowercase, k=length))
        with patch.object(
            Vocabulary, "ranks", autospec=True, side_effect=Vocabulary.ranks
        ) as ranks_spy:
            bpe.merge_words(vocabulary, pa.array([word], pa.binary()))
        return ranks_spy.call_count

    assert count_merge_rounds(50_000) < 1.3 * count_merge_rounds(5_000)


def test_decoding_arbitrary_ids_matches_reference(both):
    vocabulary, reference = both
    ids = np.random.default_rng(0).choice(
        [*range(300), 49_407, 50_256, 70_000], (50, 8)
    )
    expected = reference.decode_batch(ids.tolist(), skip_special_tokens=False)
    assert (
        bpe.decode_ids(vocabulary, ids.ravel(), np.full(50, 8)).to_pylist() == expected
    )


def test_byte_level_vocabulary_round_trips_losslessly(spark):
    vocabulary = load_vocabulary(tokenizer_file("byte_bpe_50k.json"))
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (None, "a")]
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), vocabulary), vocabulary)
    assert_same_rows(decoded_df, [(doc_id, text or "") for doc_id, text in rows])


def test_rejects_tokenizer_with_unsupported_normalizer(tmp_path):
    config = json.loads(tokenizer_file("word_bpe_49k.json").read_text()) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="supported"):
        load_vocabulary(tmp_path / "other.json")
