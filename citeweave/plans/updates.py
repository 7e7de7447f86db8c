"""Plans that incrementally apply the catalog's paper updates and citation feed to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from citeweave.jobs.maintenance import (
    PaperCatalog,
    merge_citations,
    refresh_pair_features,
)
from citeweave.operators.pairs import between_papers
from citeweave.plans import inputs
from citeweave.sources.catalog import (
    PAIR_KEYS,
    PAPER_FIELDS,
    read_citations,
    read_papers,
    read_table,
)
from citeweave.sources.storage import resolve_output_dir


def merge_paper_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all upserts and withdrawals to the stored papers and return the result."""
    return _build_updated_catalog(spark, data_dir, output_dir).papers()


def merge_citation_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge reported citations into the stored ground-truth citations, deduplicated by pair."""
    citations = read_citations(spark, data_dir)
    feed = read_table(spark, data_dir, "citation_feed")
    return merge_citations(citations, feed, resolve_output_dir(spark, output_dir))


def refresh_idf_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update IDF weights from changed papers only, returning old and new document frequencies."""
    history = _build_updated_catalog(spark, data_dir, output_dir).weights()
    old_df = history.read(0).selectExpr(
        "text_field", "bucket", "doc_freq AS old_doc_freq"
    )
    new_df = history.read_commits(history.commits()[-1:])
    return old_df.join(new_df, ["text_field", "bucket"]).select(
        *old_df.columns, "doc_freq", "papers", "idf"
    )


def refresh_graph_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh stored graph features from the citation feed and return the changed labeled pairs."""
    feed = read_table(spark, data_dir, "citation_feed").select(PAIR_KEYS)
    reported_edges = between_papers(feed, read_papers(spark, data_dir))
    pairs = inputs.load_valid_pairs(spark, data_dir)
    return refresh_pair_features(
        pairs, reported_edges, resolve_output_dir(spark, output_dir)
    )


def _build_updated_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> PaperCatalog:
    catalog = PaperCatalog(spark, resolve_output_dir(spark, output_dir))
    catalog.seed(read_papers(spark, data_dir, *PAPER_FIELDS))
    catalog.merge(read_table(spark, data_dir, "paper_updates"))
    return catalog
