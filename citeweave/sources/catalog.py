"""Schemas and readers for the catalog, a directory with one ``<name>.parquet`` table per schema.

``src_id`` is always the citing paper and ``dst_id`` the cited one. Rows that share a ``paper_id``
in ``papers``, a ``request_id``, a ``report_id`` or an ``update_id`` are assumed to be exact duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators.skew import can_broadcast, repartition_if_small
from citeweave.sources.storage import materialize

PAIR_KEYS = ["src_id", "dst_id"]
PAPER_FIELDS = ["pub_year", "title", "authors", "journal", "abstract"]

_PAIR_SCHEMA = "src_id bigint, dst_id bigint"
_PAPER_FIELDS_SCHEMA = (
    "pub_year int, title string, authors string, journal string, abstract string"
)
_LINE_SCHEMA = "file_name string, line_text string"

SCHEMAS = {
    "papers": f"paper_id bigint, {_PAPER_FIELDS_SCHEMA}",
    "labeled_pairs": f"{_PAIR_SCHEMA}, label int",
    "citations": _PAIR_SCHEMA,
    "score_requests": f"request_id bigint, {_PAIR_SCHEMA}, requested_at timestamp_ltz",
    "citation_feed": (
        f"report_id bigint, {_PAIR_SCHEMA}, found_at timestamp_ltz, received_at timestamp_ltz"
    ),
    "paper_updates": (
        f"update_id bigint, paper_id bigint, changed_at timestamp_ltz, withdrawn boolean, {_PAPER_FIELDS_SCHEMA}"
    ),
    "paper_lines": _LINE_SCHEMA,
    "pair_lines": _LINE_SCHEMA,
    "citation_lines": _LINE_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a catalog table as stored, including duplicates and nulls."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_papers(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read deduplicated papers, scanning and shuffling only ``paper_id`` and ``fields``.

    Abstracts make up most of the data, so they are compared only for the few duplicated ids.
    """
    papers = read_table(spark, data_dir, "papers").select("paper_id", *fields)
    if "abstract" not in fields:
        return papers.distinct()
    duplicate_ids = materialize(
        papers.groupBy("paper_id").count().filter("count > 1").drop("count")
    )
    if not can_broadcast(duplicate_ids):
        return papers.distinct()
    unique_df, duplicates_df = (
        papers.join(F.broadcast(duplicate_ids), "paper_id", how)
        for how in ("anti", "semi")
    )
    return repartition_if_small(unique_df).union(duplicates_df.distinct())


def read_labeled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labeled pairs with non-null ids and a label of 0 or 1, keeping duplicates."""
    return (
        read_table(spark, data_dir, "labeled_pairs").dropna().filter("label IN (0, 1)")
    )


def read_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct ground-truth citations with non-null ids."""
    return read_table(spark, data_dir, "citations").dropna().distinct()


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per score request with its ``src_id`` and ``dst_id``, which may be null."""
    return (
        read_table(spark, data_dir, "score_requests")
        .select("request_id", *PAIR_KEYS)
        .distinct()
    )
