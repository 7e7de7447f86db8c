"""Test that a micro-batch reads and shuffles only the catalog data it needs."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from citeweave.plans import streams
from citeweave.sources.static import PART_BYTES_CONF, StaticTable
from citeweave.sources.storage import prefilter_by_keys, create_small_table
from tests.support import (
    LARGE_SCALE_CONF,
    assert_tables_equal,
    query,
    compute_concurrently,
    settings,
    collect_sorted,
)
from tests.test_restarts import STREAM_SQL_BY_PLAN

SMALL_PARTS_CONF = {PART_BYTES_CONF: "2000"}
STATIC_TABLES = {
    streams.stream_in_degrees: {"citations"},
    streams.stream_request_scores: {"profiles"},
    streams.stream_new_paper_links: {"sets", "index", "paper_ids", "papers"},
}


def test_prefilter_matches_keys_across_integer_types(spark):
    long_keys_df = create_small_table(spark, [(3,), (2**40,), (None,)], "id long")
    int_keys_df = spark.range(9).selectExpr("CAST(id AS int) AS id")
    assert collect_sorted(prefilter_by_keys(int_keys_df, long_keys_df, ["id"])) == [
        (3,)
    ]
    assert collect_sorted(prefilter_by_keys(long_keys_df, int_keys_df, ["id"])) == [
        (3,)
    ]


def test_single_key_read_prunes_other_partitions(spark, tmp_path):
    df = spark.range(3000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    with settings(spark, SMALL_PARTS_CONF):
        assert_tables_equal(
            StaticTable.at(spark, str(tmp_path), ["key"], lambda: df).read(), df
        )
    table = StaticTable.at(spark, str(tmp_path), ["key"], pytest.fail)
    assert table.parts > 4
    assert table.read(create_small_table(spark, [(0,)], "key long")).count() == 1000
    assert table.read(create_small_table(spark, [], "key long")).count() == 0

    target_partition = (
        spark.read.parquet(str(tmp_path)).filter("key = 7").first().key_part
    )
    for file in tmp_path.glob("*/*/*.parquet"):
        if file.parent.name != f"key_part={target_partition}":
            # Corrupt the other partitions so that reading any of them would fail.
            file.write_bytes(b"unreadable")
    assert collect_sorted(table.read(create_small_table(spark, [(7,)], "key int"))) == [
        (7, 7)
    ]


def test_empty_table_can_be_reopened(spark, tmp_path):
    with settings(spark, {PART_BYTES_CONF: "1"}):
        StaticTable.at(
            spark, str(tmp_path), ["id"], lambda: spark.range(5).filter("id > 9")
        )
    table = StaticTable.at(spark, str(tmp_path), ["id"], pytest.fail)
    assert collect_sorted(table.read(spark.range(5))) == []


@pytest.fixture(scope="module")
def streamed(spark, awkward, tmp_path_factory):
    """Return stream results on partitioned tables and the physical plans of micro-batch writes."""
    output_dir = tmp_path_factory.mktemp("streams")
    physical_plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        if spark.sparkContext.getLocalProperty("streaming.sql.batchId") is not None:
            physical_plans.append(
                writer._df._jdf.queryExecution().executedPlan().toString()
            )
        original_write(writer, *args, **options)

    tasks = {
        s: partial(s, spark, awkward, str(output_dir / s.__name__))
        for s in STATIC_TABLES
    }
    full_paths_conf = {"spark.sql.maxMetadataStringLength": "1000"}
    with settings(spark, LARGE_SCALE_CONF | SMALL_PARTS_CONF | full_paths_conf):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", record_and_write)
            return compute_concurrently(tasks), "\n".join(physical_plans)


@pytest.mark.parametrize("stream", STATIC_TABLES)
def test_batches_filter_every_static_table_before_any_shuffle(
    streamed, awkward, stream
):
    results, physical_plans = streamed
    expected = query(awkward, STREAM_SQL_BY_PLAN[stream])
    assert_tables_equal(
        results[stream].result().select(expected.schema.names), expected
    )

    scan_pattern = rf"FileScan .*/{stream.__name__}/static/([a-z_]+)"
    filtered_scan_pattern = rf"BroadcastHashJoin .* LeftSemi.*\n(?:.*- (?:Project|Filter) .*\n)*.*{scan_pattern}"
    assert set(re.findall(scan_pattern, physical_plans)) == STATIC_TABLES[stream]
    assert re.findall(filtered_scan_pattern, physical_plans) == re.findall(
        scan_pattern, physical_plans
    )
