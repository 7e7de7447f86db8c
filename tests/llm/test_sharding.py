"""Tests for weighted hash tree sharding: key distribution, rebalancing and slot assignment."""

import zlib
from collections import Counter

import numpy as np
import pytest

from citeweave.llm import queries, sharding
from citeweave.llm.sharding import ShardTree
from tests.llm.corpus import (
    write_documents,
    documents,
    make_edge_case_rows,
    collect_dicts,
)
from tests.support import settings, collect_sorted

KEYS = np.arange(60_000)


def test_key_distribution_is_proportional_to_weights():
    weights = np.array([[[1, 2], [3, 0]], [[0, 0], [0, 0]], [[4, 1], [1, 8]]])
    key_fractions = np.bincount(ShardTree(weights).locate(KEYS)) / len(KEYS)
    assert key_fractions == pytest.approx(weights.ravel() / weights.sum(), rel=0.06)


@pytest.mark.parametrize("shards", [1, 2, 4, 7, 8, 23, 24, 25])
def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard(shards):
    before, after = (
        ShardTree.even(count).locate(KEYS) for count in (shards, shards + 1)
    )
    assert set(after[before != after]) == {shards}
    assert np.bincount(after) == pytest.approx(len(KEYS) / (shards + 1), rel=0.1)


def test_rebalancing_is_limited_to_reweighted_subtrees():
    weights = np.ones((3, 2, 4))
    before = ShardTree(weights).locate(KEYS)
    weights[1, 0] = [2, 1, 0.5, 0.5]
    after = ShardTree(weights).locate(KEYS)
    assert set(before[before != after]) | set(after[before != after]) == {8, 9, 10, 11}

    weights[2] *= 2
    after_scale_up = ShardTree(weights).locate(KEYS)
    assert (after_scale_up[after != after_scale_up] >= 16).all() and (
        after[after != after_scale_up] < 16
    ).all()


def test_rejects_tree_with_zero_active_weight():
    with pytest.raises(ValueError):
        ShardTree([[[0, 1]]], in_service=1)


def test_manifest_on_edge_case_rows(spark, tmp_path):
    rows = make_edge_case_rows() + [(n, "copy", None) for n in range(100, 700)]
    rows += [(None, str(n), None) for n in range(300)]
    input_dir = write_documents(spark, tmp_path, rows)
    manifest_df = queries.shard_manifest(spark, input_dir)
    actual = collect_dicts(manifest_df)
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    expected = Counter(
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded_rows
    )
    assert (
        Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in actual) == expected
    )
    assert all(row["grown_shard"] in (row["shard"], 24) for row in actual)
    assert len({(row["doc_id"], row["shard"]) for row in actual}) == len(
        {row[0] for row in rows}
    )
    for shard in range(24):
        slots = sorted(row["slot"] for row in actual if row["shard"] == shard)
        assert slots and slots == list(range(len(slots)))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_sorted(
            queries.shard_manifest(spark, input_dir)
        ) == collect_sorted(manifest_df)


def test_written_shards_preserve_rows_and_columns(spark, tmp_path):
    assigned_df = sharding.assign_shards(
        documents(spark, make_edge_case_rows()), ShardTree.even(2)
    )
    sharding.write_shards(assigned_df, str(tmp_path / "shards"), rows_per_file=4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(
        collect_sorted(written_df.select("doc_id", "text", "source"))
    ) == Counter(make_edge_case_rows())
    assert written_df.filter("part != slot DIV 4 OR range != 'extra'").isEmpty()


def test_empty_table(spark, tmp_path):
    assert (
        queries.shard_manifest(spark, write_documents(spark, tmp_path, [])).count() == 0
    )
