"""Test that skew-aware joins and ranking match plain Spark and spread hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from citeweave.operators import skew
from citeweave.operators.ranking import add_running_totals, top_k
from citeweave.operators.skew import fanout_join, find_hot_keys, lookup
from tests.support import assert_tables_equal, settings


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a tenth of the rest are null-keyed."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 != 1 THEN id % 500 END AS key"
    return spark.range(3000, numPartitions=8).selectExpr("id", key_expr)


@pytest.fixture
def fixed_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def get_max_partition_fraction(df) -> float:
    partition_counts = (
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    sizes = [size for _, size in partition_counts.collect()]
    return max(sizes) / sum(sizes)


def get_physical_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_only_frequent_keys_are_hot(skewed, as_if_huge):
    assert len(find_hot_keys(skewed, ["key"])) == 2
    assert find_hot_keys(skewed, ["id"]) == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, skewed, as_if_huge, how):
    lookup_df = spark.range(400).selectExpr("int(id) AS key", "id * 2 AS value")
    assert_tables_equal(
        lookup(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_lookup_broadcasts_only_below_threshold(spark, skewed, capsys):
    small_df, large_df = (
        spark.range(num_rows).toDF("key") for num_rows in (400, 40_000_000)
    )
    assert "Broadcast" in get_physical_plan(
        lookup(skewed, small_df, ["key"], "left"), capsys
    )
    assert "Broadcast" not in get_physical_plan(
        lookup(skewed, large_df, ["key"], "left"), capsys
    )


def test_lookup_spreads_duplicate_rows_across_partitions(
    spark, as_if_huge, fixed_partitions
):
    duplicates_df = spark.range(6400, numPartitions=32).selectExpr("id DIV 6400 AS key")
    assert (
        get_max_partition_fraction(
            lookup(duplicates_df, spark.range(9).toDF("key"), ["key"])
        )
        < 0.4
    )


def test_fanout_join_spreads_key_skewed_on_both_sides(
    skewed, as_if_huge, fixed_partitions
):
    right_df = skewed.filter("id < 300").withColumnRenamed("id", "other_id")
    joined_df = fanout_join(skewed, right_df, ["key"])
    assert_tables_equal(joined_df, skewed.join(right_df, "key"))
    assert get_max_partition_fraction(joined_df) < 0.3


def test_tiled_join_handles_more_than_max_hot_keys(skewed, as_if_huge, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 3)
    left_df = skewed.selectExpr("id", "id % 50 AS key")
    right_df = left_df.filter("id < 400").withColumnRenamed("id", "other_id")
    assert skew._find_all_hot_keys(left_df, ["key"]).count() == 50
    assert_tables_equal(
        skew.tiled_join(left_df, right_df, ["key"]), left_df.join(right_df, "key")
    )


def test_hot_keys_are_cached_per_dataframe(skewed, as_if_huge):
    assert find_hot_keys(skewed, ["key"]) is find_hot_keys(skewed, ["key"])


def test_top_k_limits_groups_before_shuffle(skewed, capsys):
    plan = get_physical_plan(top_k(skewed, ["key"], ["id"], 3), capsys)
    assert "3, Partial" in plan[plan.index("Exchange") :]


def test_running_totals_accumulate_across_range_partitions(skewed, fixed_partitions):
    df = skewed.dropna()
    order_by = [F.desc(F.col("id") % 7), "id"]
    totals = {"place": F.lit(1), "total": F.col("id")}
    window = Window.partitionBy("key").orderBy(*order_by)
    expected = df.withColumns(
        {name: F.sum(value).over(window) for name, value in totals.items()}
    )
    assert_tables_equal(add_running_totals(df, ["key"], order_by, totals), expected)
