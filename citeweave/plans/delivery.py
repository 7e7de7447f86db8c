"""Plans that run the file-based jobs on a delivery stored in the catalog as tables of raw lines.

Each plan exports the required input files to its output directory and passes them to the job.
"""

from pyspark.sql import DataFrame, SparkSession

from citeweave.jobs import comparisons, ingest, pipelines
from citeweave.sources.catalog import read_table
from citeweave.sources.delivery import export_lines
from citeweave.sources.storage import resolve_output_dir

PAPERS = "paper_lines"
PAIRS = "pair_lines"
CITATIONS = "citation_lines"


def ingest_paper_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest papers into a typed table with one row per paper, quarantining invalid lines."""
    return ingest.ingest_papers(
        spark, *_prepare_job_dirs(spark, data_dir, output_dir, PAPERS)
    )


def ingest_pair_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest labeled pairs into a typed table, quarantining invalid lines."""
    return ingest.ingest_pairs(
        spark, *_prepare_job_dirs(spark, data_dir, output_dir, PAIRS)
    )


def ingest_citation_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest ground-truth citations as deduplicated edges, quarantining invalid lines."""
    return ingest.ingest_citations(
        spark, *_prepare_job_dirs(spark, data_dir, output_dir, CITATIONS)
    )


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input lines by validation outcome, to check data quality before running any jobs."""
    tables = (read_table(spark, data_dir, name) for name in (PAPERS, PAIRS, CITATIONS))
    return ingest.count_line_outcomes(*tables)


def content_link_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a small random forest on text and metadata features and report holdout F1."""
    job_dirs = _prepare_job_dirs(spark, data_dir, output_dir, PAPERS, PAIRS)
    return pipelines.run_content_job(spark, *job_dirs)


def similarity_link_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict links between similar titles in the same era and report precision and recall."""
    job_dirs = _prepare_job_dirs(spark, data_dir, output_dir, PAPERS, CITATIONS)
    return pipelines.run_similarity_job(spark, *job_dirs)


def graph_link_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a random forest on text, embedding and graph features and report training-set F1."""
    job_dirs = _prepare_job_dirs(spark, data_dir, output_dir, PAPERS, PAIRS)
    return pipelines.run_graph_job(spark, *job_dirs)


def graph_link_holdout_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the graph job, evaluating on pairs held out of both the graph and the training set."""
    job_dirs = _prepare_job_dirs(spark, data_dir, output_dir, PAPERS, PAIRS)
    return pipelines.run_graph_job(spark, *job_dirs, pipelines.GraphJob(holdout=True))


def graph_metadata_link_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return graph model predictions per pair, with and without author and journal features."""
    job_dirs = _prepare_job_dirs(spark, data_dir, output_dir, PAPERS, PAIRS)
    return comparisons.compare_graph_features(spark, *job_dirs)


def matcher_comparison_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report link precision and recall for each text matcher and for all matchers combined."""
    job_dirs = _prepare_job_dirs(spark, data_dir, output_dir, PAPERS, CITATIONS)
    return comparisons.compare_matchers(spark, *job_dirs)


def metrics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the metrics of all three jobs in one table, without rerunning completed jobs."""
    job_dirs = _prepare_job_dirs(spark, data_dir, output_dir, PAPERS, PAIRS, CITATIONS)
    return pipelines.run_report(spark, *job_dirs)


def _prepare_job_dirs(
    spark: SparkSession, data_dir: str, output_dir: str | None, *tables: str
) -> list[str]:
    """Export each table of raw lines and return the input directories, then the output one."""
    output_path = resolve_output_dir(spark, output_dir)
    return [
        *(
            export_lines(spark, data_dir, name, f"{output_path}/files")
            for name in tables
        ),
        output_path,
    ]
