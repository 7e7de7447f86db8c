"""Test that merges and streams give the same result after restarts, reruns and incremental loads."""

from functools import partial
from pathlib import Path

import pytest

from citeweave.plans import streams, streams_sql, updates, updates_sql
from citeweave.sources.catalog import SCHEMAS
from citeweave.sources.versioned import AppendTable
from tests.support import (
    assert_tables_equal,
    query,
    compute_concurrently,
    collect_sorted,
    write_catalog,
    write_rows,
)

FEED_TABLES = ("paper_updates", "citation_feed", "score_requests")
MERGE_SQL_BY_PLAN = {
    updates.merge_paper_updates: updates_sql.MERGE_PAPER_UPDATES,
    updates.merge_citation_feed: updates_sql.MERGE_CITATION_FEED,
    updates.refresh_idf_weights: updates_sql.REFRESH_IDF_WEIGHTS,
    updates.refresh_graph_features: updates_sql.REFRESH_GRAPH_FEATURES,
}
STREAM_SQL_BY_PLAN = {
    streams.stream_paper_changes: streams_sql.STREAM_PAPER_CHANGES,
    streams.stream_new_paper_links: streams_sql.STREAM_NEW_PAPER_LINKS,
    streams.stream_in_degrees: streams_sql.STREAM_IN_DEGREES,
    streams.stream_daily_citations: streams_sql.STREAM_DAILY_CITATIONS,
    streams.stream_request_outcomes: streams_sql.STREAM_REQUEST_OUTCOMES,
    streams.stream_request_scores: """
        WITH dated AS (SELECT paper_id FROM papers WHERE pub_year IS NOT NULL)
        SELECT DISTINCT request_id, src_id, dst_id FROM score_requests
        WHERE src_id IN (FROM dated) AND dst_id IN (FROM dated)""",
}


def read_rows_in_arrival_order(data_dir, table) -> list[tuple]:
    return [tuple(row.values()) for row in query(data_dir, f"FROM {table}").to_pylist()]


def commits(output_dir: Path) -> list[Path]:
    return sorted(output_dir.glob("**/commit=*/*.parquet"))


@pytest.fixture(scope="module")
def merged_in_parts(spark, awkward, tmp_path_factory):
    """Run each merge on the later rows of its feed, then twice on the overlapping earlier rows."""
    tables = {name: read_rows_in_arrival_order(awkward, name) for name in SCHEMAS}
    later = tables | {
        name: tables[name][len(tables[name]) // 3 :] for name in FEED_TABLES
    }
    earlier = tables | {
        name: tables[name][: len(tables[name]) // 2] for name in FEED_TABLES
    }
    later, earlier = (
        write_catalog(tmp_path_factory.mktemp("part"), **t) for t in (later, earlier)
    )

    def run(merge, output_dir):
        merge(spark, later, str(output_dir))
        merge(spark, earlier, str(output_dir))
        commits_before = commits(output_dir)
        result = merge(spark, earlier, str(output_dir))
        assert commits(output_dir) == commits_before
        return result

    return compute_concurrently(
        {
            m: partial(run, m, tmp_path_factory.mktemp("merge"))
            for m in MERGE_SQL_BY_PLAN
        }
    )


@pytest.mark.parametrize("merge", MERGE_SQL_BY_PLAN)
def test_incremental_merge_is_idempotent_and_matches_full_merge(
    merged_in_parts, awkward, merge
):
    assert_tables_equal(
        merged_in_parts[merge].result(), query(awkward, MERGE_SQL_BY_PLAN[merge])
    )


@pytest.fixture(scope="module")
def stream_outputs(tmp_path_factory):
    return {
        stream: tmp_path_factory.mktemp(stream.__name__)
        for stream in STREAM_SQL_BY_PLAN
    }


@pytest.fixture(scope="module")
def streamed_with_a_stop(spark, awkward, stream_outputs):
    """Run each stream on three successive files, failing just after a write in the second batch."""
    original_append = AppendTable.append
    pending_failures = set(stream_outputs.values())

    def append_then_fail(table, rows, commit):
        appended = original_append(table, rows, commit)
        if commit == 2 and (
            failing_dirs := pending_failures & set(Path(table.path).parents)
        ):
            pending_failures.difference_update(failing_dirs)
            raise ConnectionError("stopped for the test")
        return appended

    def run(stream, output_dir):
        def write_landing_files(batch_index):
            for name in FEED_TABLES:
                rows = read_rows_in_arrival_order(awkward, name)[batch_index::3]
                write_rows(
                    output_dir / "landing" / name / f"{batch_index}.parquet", name, rows
                )

        run_stream = partial(
            stream, spark, awkward, str(output_dir), str(output_dir / "landing")
        )
        write_landing_files(0)
        run_stream()
        write_landing_files(1)
        with pytest.raises(Exception, match="stopped for the test"):
            run_stream()
        write_landing_files(2)
        return run_stream()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(AppendTable, "append", append_then_fail)
        return compute_concurrently(
            {s: partial(run, s, output_dir) for s, output_dir in stream_outputs.items()}
        )


@pytest.mark.parametrize("stream", STREAM_SQL_BY_PLAN)
def test_restarted_stream_has_exactly_once_output(
    streamed_with_a_stop, awkward, stream
):
    expected = query(awkward, STREAM_SQL_BY_PLAN[stream])
    assert_tables_equal(
        streamed_with_a_stop[stream].result().select(expected.schema.names), expected
    )


def test_every_report_is_counted_or_rejected(
    spark, streamed_with_a_stop, stream_outputs, awkward
):
    counts = streamed_with_a_stop[streams.stream_daily_citations].result()
    rejected_df = spark.read.parquet(
        str(stream_outputs[streams.stream_daily_citations] / "set_aside")
    )
    num_reports = query(
        awkward, "SELECT DISTINCT report_id FROM citation_feed"
    ).num_rows
    assert sum(counts["reports"].to_pylist()) + rejected_df.count() == num_reports
    assert collect_sorted(rejected_df.select("reason").distinct()) == [
        ("incomplete",),
        ("late",),
    ]


def test_every_request_is_scored_or_quarantined(
    spark, streamed_with_a_stop, stream_outputs
):
    scored = streamed_with_a_stop[streams.stream_request_scores].result()
    quarantine_dir = (
        stream_outputs[streams.stream_request_scores] / "quarantine/requests"
    )
    quarantined = spark.read.parquet(str(quarantine_dir)).toArrow()
    processed_ids = (
        scored["request_id"].to_pylist() + quarantined["request_id"].to_pylist()
    )
    assert sorted(processed_ids) == list(range(300))
