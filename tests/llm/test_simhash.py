"""Test SimHash fingerprints, Golay keys and near-duplicate groups against brute force."""

import re
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfline.llm import golay
from shelfline.llm.simhash import (
    find_near_duplicate_pairs,
    near_duplicate_groups,
    without_near_duplicates,
)
from tests.compare import assert_same_rows, rows
from tests.llm.texts import documents, generate_text


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in range(max(len(words) - 2, bool(words)))
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def test_values_within_two_bits_share_a_key_and_random_values_do_not_collide(spark):
    flip_masks = [
        to_signed_int64(sum(1 << bit for bit in bits))
        for weight in (1, 2)
        for bits in combinations(range(64), weight)
    ]
    values_df = spark.range(20_000).select("id", F.xxhash64("id").alias("value"))
    keyed_df = values_df.withColumn("keys", golay.fuzzy_keys(F.col("value")))
    flipped_df = keyed_df.filter("id < 40").crossJoin(
        spark.createDataFrame([(mask,) for mask in flip_masks], "flip long")
    )
    assert flipped_df.filter(
        ~F.arrays_overlap("keys", golay.fuzzy_keys(F.expr("value ^ flip")))
    ).isEmpty()
    exploded_keys_df = keyed_df.select(F.explode("keys"))
    assert (
        exploded_keys_df.distinct().count() == exploded_keys_df.count() <= 33 * 20_000
    )


@pytest.mark.parametrize("max_bucket", [3, 10_000], ids=["crowded keys", "roomy keys"])
def test_finds_all_near_duplicate_pairs_regardless_of_bucket_limit(
    spark, as_if_large, max_bucket
):
    random = Random(1)
    cluster_centres = [random.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in random.sample(range(64), random.randint(0, 3)))
        for _ in range(500)
    )
    fingerprints = [
        to_signed_int64(random.choice(cluster_centres) ^ mask) for mask in flip_masks
    ]
    pairs_df = find_near_duplicate_pairs(
        spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long"),
        2,
        max_bucket,
    )
    expected = [
        (larger, smaller)
        for smaller, larger in combinations(sorted(set(fingerprints)), 2)
        if hamming_distance(smaller, larger) <= 2
    ]
    assert_same_rows(pairs_df.distinct(), expected)


def test_groups_match_brute_force_connected_components(spark):
    random = Random(2)
    words = generate_text(random, 300).split()
    texts = [
        None,
        "",
        " \x0b",
        "One",
        "oNE\ttwo",
        "one  two",
        "É a\xa0b\x1cc d",
        "a " * 9,
    ]
    for _ in range(60):
        words[random.randrange(len(words))] = generate_text(random, 1)
        texts += [" ".join(words), generate_text(random, 8)]
    fingerprints = dict(
        zip(random.sample(range(-500, 500), len(texts)), map(fingerprint, texts))
    )
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if hamming_distance(fingerprints[left_id], fingerprints[right_id]) <= 2:
            groups |= dict.fromkeys(
                merged := groups[left_id] | groups[right_id], merged
            )
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[min(group)]) > 2
        for doc_id, group in groups.items()
    )
    expected = [
        (doc_id, fingerprints[doc_id], min(groups[doc_id])) for doc_id in fingerprints
    ]
    assert_same_rows(
        near_duplicate_groups(documents(spark, zip(fingerprints, texts))), expected
    )


def test_keeps_exactly_one_row_per_group(spark):
    long_text = generate_text(Random(3), 100_000)
    docs = [
        (5, long_text),
        (2, f"{long_text} end"),
        (7, "a b"),
        (7, "a b"),
        (None, "A B"),
        (None, "c"),
        (9, None),
        (8, ""),
    ]
    deduplicated_df = without_near_duplicates(documents(spark, docs))
    assert rows(deduplicated_df) == [
        (2, f"{long_text} end"),
        (7, "a b"),
        (8, ""),
        (None, "c"),
    ]


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_near_duplicate_pairs(spark.range(1).toDF("fingerprint"), max_distance=3)
