"""Tests for weighted shard assignment, data movement on rebalancing, and contiguous slot numbering."""

import zlib
from collections import Counter

import pytest

from shelfline.llm.sharding import (
    Shard,
    build_uniform_tree,
    build_shard_manifest,
    assign_shard,
    write_shards,
)
from tests.compare import assert_same_rows, rows
from tests.llm.texts import documents

TREE = build_uniform_tree(24)
NUM_IDS = 60_000


def count_shard_assignments(spark, *trees: list[Shard]) -> Counter:
    shard_cols = [
        assign_shard("id", tree).alias(f"in_{i}") for i, tree in enumerate(trees)
    ]
    return Counter(
        {
            row[:-1]: row[-1]
            for row in spark.range(NUM_IDS).groupBy(*shard_cols).count().collect()
        }
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [
        Shard(0, 0, 0, 1),
        Shard(0, 0, 1, 3),
        Shard(0, 1, 2, 2),
        Shard(1, 0, 3, 4),
        Shard(1, 0, 4, 0),
    ]
    row_fractions = {
        shard: count / NUM_IDS
        for (shard,), count in count_shard_assignments(spark, tree).items()
    }
    assert row_fractions == pytest.approx({0: 0.1, 1: 0.3, 2: 0.2, 3: 0.4}, abs=0.01)


@pytest.mark.parametrize("shards", [1, 5, 12, 23, 24, 25])
def test_adding_shard_rebalances_rows_only_to_new_shard(spark, shards):
    assignment_counts = count_shard_assignments(
        spark, build_uniform_tree(shards), build_uniform_tree(shards + 1)
    )
    moves = {
        move: count for move, count in assignment_counts.items() if move[0] != move[1]
    }
    assert set(moves) == {(shard, shards) for shard in range(shards)}
    sizes = [
        sum(moves.values()),
        *(assignment_counts[shard, shard] for shard in range(shards)),
    ]
    assert sizes == pytest.approx([NUM_IDS / (shards + 1)] * (shards + 1), rel=0.1)


def test_rows_move_only_to_subtrees_with_increased_weight(spark):
    reweighted_tree = [
        shard._replace(weight=3) if shard.number == 5 else shard for shard in TREE
    ]
    moves = [
        (TREE[old], TREE[new])
        for old, new in count_shard_assignments(spark, TREE, reweighted_tree)
        if old != new
    ]
    assert moves
    for old, new in moves:
        divergence_level = next(level for level in range(3) if old[level] != new[level])
        assert new[: divergence_level + 1] == TREE[5][: divergence_level + 1]


def test_slots_are_contiguous_and_ordered_by_doc_id(spark, as_if_large):
    docs = [
        *((doc_id, "é" * doc_id) for doc_id in range(200)),
        *[(7, "again")] * 100,
        (None, "x"),
        (300, None),
    ]
    manifest = (
        build_shard_manifest(documents(spark, docs), build_uniform_tree(5))
        .orderBy("shard", "slot")
        .collect()
    )
    expected = [
        (doc_id, len(data := (text or "").encode()) + 8, zlib.crc32(data))
        for doc_id, text in docs
    ]
    assert_same_rows([row[:3] for row in manifest], expected)
    for shard in range(5):
        slots, ids = zip(
            *(
                (row.slot, 999 if row.doc_id is None else row.doc_id)
                for row in manifest
                if row.shard == shard
            )
        )
        assert list(slots) == list(range(len(slots))) and list(ids) == sorted(ids)


def test_written_shards_match_manifest(spark, tmp_path):
    docs = documents(spark, ((doc_id, str(doc_id)) for doc_id in range(99)))
    write_shards(docs, TREE, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written_df, "doc_id", "shard") == rows(
        build_shard_manifest(docs, TREE), "doc_id", "shard"
    )
    assert rows(written_df, "doc_id", "text") == rows(docs)


@pytest.mark.parametrize(
    "tree",
    [
        [],
        [Shard(0, 0, 0, 0)],
        [Shard(0, 0, 0), Shard(1, 0, 0)],
        [Shard(0, 0, 0, 1, False)],
    ],
)
def test_rejects_invalid_shard_tree(tree):
    with pytest.raises(ValueError):
        assign_shard("id", tree)


def test_skewed_null_id_rows_are_written_by_multiple_tasks(
    spark, as_if_large, tmp_path
):
    null_id_df = spark.range(0, 600, 1, 6).selectExpr(
        "cast(null as bigint) as doc_id", "'a' as text", "id as origin"
    )
    write_shards(null_id_df, build_uniform_tree(4), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(row.origin for row in written_df.collect()) == list(range(600))
    assert (
        written_df.select("shard").distinct().count()
        == 1
        < len(written_df.inputFiles())
    )
