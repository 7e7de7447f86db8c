"""Test scratch tables and versioned tables."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from citeweave.sources.storage import (
    materialize,
    materialize_bucketed,
    release,
    scratch_scope,
    shared_folder,
    create_small_table,
    get_or_create_table,
)
from citeweave.sources.versioned import AppendTable, KeyedTable
from tests.support import collect_sorted

SCHEMA = "key int, value string"


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/shared/"}
    )
    assert shared_folder(configured_spark) == "hdfs:/shared"


def test_upserts_are_idempotent_and_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2)
    assert collect_sorted(table.read()) == []
    table.seed(create_small_table(spark, [(1, "seed"), (2, "seed")], SCHEMA))
    table.seed(create_small_table(spark, [(9, "seeded twice")], SCHEMA))
    for commit, key in [(1, 2), (2, 3), (2, 3), (3, 2)]:
        table.upsert(
            create_small_table(spark, [(key, f"commit {commit}")], SCHEMA), commit
        )

    assert table.snapshots.commits() == [0, 2]
    assert collect_sorted(table.read()) == [
        (1, "seed"),
        (2, "commit 3"),
        (3, "commit 2"),
    ]
    assert collect_sorted(table.read(1)) == [(1, "seed"), (2, "commit 1")]


def test_incomplete_commit_is_ignored_and_overwritten(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.append_unseen(create_small_table(spark, [(1, "a")], SCHEMA), ["key"])
    # Simulate a partial file left by an interrupted write.
    (tmp_path / "commit=2").mkdir()
    (tmp_path / "commit=2" / "part-0.parquet").write_bytes(b"cut off")
    assert collect_sorted(table.read()) == [(1, "a")]

    table.append_unseen(
        create_small_table(spark, [(1, "a"), (2, "b"), (2, "b")], SCHEMA), ["key"]
    )
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b")]


def exists(df) -> bool:
    return Path(df.inputFiles()[0].removeprefix("file://")).exists()


def test_cleanup_removes_only_unretained_scratch_tables(spark, tmp_path):
    source_df = create_small_table(spark, [(1, "a")], SCHEMA)
    with scratch_scope() as retain:
        temp_df = materialize(source_df)
        retained_df = retain(materialize(source_df))
        persistent_df = get_or_create_table(
            spark, str(tmp_path / "named"), lambda: source_df
        )
    assert [exists(df) for df in (temp_df, retained_df, persistent_df)] == [
        False,
        True,
        True,
    ]
    release(retained_df, persistent_df)
    assert [exists(df) for df in (retained_df, persistent_df)] == [False, True]
    assert collect_sorted(
        get_or_create_table(spark, str(tmp_path / "named"), pytest.fail)
    ) == [(1, "a")]


def test_join_does_not_shuffle_bucketed_table(spark, as_if_huge):
    joined_df = materialize_bucketed(spark.range(50), "id").join(
        materialize(spark.range(20)), "id"
    )
    assert (
        joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert joined_df.count() == 20


def test_large_table_is_filtered_to_batch_keys_before_shuffle(
    spark, tmp_path, as_if_huge
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.seed(spark.range(5000).selectExpr("id AS key", "'old' AS value"))
    table.upsert(spark.range(0, 5000, 2).selectExpr("id AS key", "'new' AS value"))
    df = table.read(wanted=create_small_table(spark, [(3,), (4,)], "key int"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    filtered_scan_pattern = (
        r"BroadcastHashJoin .* LeftSemi.*\n(?:.*- (?:Project|Filter) .*\n)*.*FileScan"
    )
    assert len(re.findall(filtered_scan_pattern, plan)) == plan.count("FileScan") == 3
    assert collect_sorted(df) == [(3, "old"), (4, "new")]
