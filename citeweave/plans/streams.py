"""Streaming jobs for a catalog's paper updates, citation reports and score requests.

Each plan reads the Parquet files that have landed in ``<feed_dir>/<table>``. Without ``feed_dir``
it backfills by replaying the catalog table in several micro-batches. It returns the job's stored
output, and a rerun with the same ``output_dir`` resumes after the last completed batch.
"""

from pyspark.sql import DataFrame, SparkSession

from citeweave.jobs.scoring import LinkModel, train_model
from citeweave.sources.catalog import PAPER_FIELDS, read_citations, read_papers
from citeweave.sources.storage import resolve_output_dir
from citeweave.streaming import citations, papers, requests
from citeweave.streaming.feeds import read_feed, replay_table


def stream_paper_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Track the latest state of each changed paper, handling late and out-of-order updates."""
    output_path, updates = _open_streams(
        spark, data_dir, output_dir, feed_dir, "paper_updates"
    )
    return papers.track_paper_changes(updates, output_path)


def stream_new_paper_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Link incoming new papers to catalog papers with similar titles."""
    output_path, updates = _open_streams(
        spark, data_dir, output_dir, feed_dir, "paper_updates"
    )
    catalog = read_papers(spark, data_dir, "pub_year", "title")
    return papers.link_new_papers(updates, catalog, output_path)


def stream_in_degrees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each cited paper's in-degree as citations are reported."""
    output_path, reports = _open_streams(
        spark, data_dir, output_dir, feed_dir, "citation_feed"
    )
    return citations.track_in_degrees(
        reports, read_citations(spark, data_dir), output_path
    )


def stream_daily_citations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Count reports per cited paper and discovery date, quarantining late and incomplete ones."""
    output_path, reports = _open_streams(
        spark, data_dir, output_dir, feed_dir, "citation_feed"
    )
    return citations.count_daily_citations(reports, output_path)


def stream_request_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Score incoming requests with a random forest on content features, trained and saved once."""
    output_path, request_stream = _open_streams(
        spark, data_dir, output_dir, feed_dir, "score_requests"
    )
    model_dir = f"{output_path}/model"
    if not LinkModel.versions(spark, model_dir):
        train_model(spark, data_dir, model_dir, use_graph=False, allow_empty=True)
    catalog = read_papers(spark, data_dir, *PAPER_FIELDS)
    return requests.score_request_stream(
        request_stream, catalog, model_dir, output_path
    )


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Label each request by whether its citation was found within seven days of ``requested_at``."""
    output_path, *streams = _open_streams(
        spark, data_dir, output_dir, feed_dir, "score_requests", "citation_feed"
    )
    return requests.track_outcomes(*streams, output_path)


def _open_streams(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    feed_dir: str | None,
    *tables: str,
) -> tuple:
    """Return the resolved output directory, followed by a streaming DataFrame for each table."""
    output_path = resolve_output_dir(spark, output_dir)
    if feed_dir:
        return output_path, *(
            read_feed(spark, f"{feed_dir}/{table}", table) for table in tables
        )
    return output_path, *(
        replay_table(spark, data_dir, table, f"{output_path}/replay")
        for table in tables
    )
