"""Ingest delivered text files into typed tables.

Each ingestion job reads a directory of files and writes a table and a quarantine table to its
output directory. A rerun overwrites both, whether or not the previous run completed. Set ``crlf``
to also accept CRLF line endings.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators.pairs import join_ends, pair_key
from citeweave.operators.skew import lookup, repartition_if_small
from citeweave.session import run_concurrently
from citeweave.sources import delivery
from citeweave.sources.catalog import PAIR_KEYS
from citeweave.sources.storage import (
    flag_candidate_keys,
    materialize,
    scratch_scope,
    write_table,
)


def ingest_papers(
    spark: SparkSession, paper_dir: str, output_dir: str, crlf: bool = False
) -> DataFrame:
    """Load the paper files into ``papers``, deduplicating by ID and keeping the longest line."""
    return _write_papers(_read_paper_lines(spark, paper_dir, crlf), output_dir)


def ingest_pairs(
    spark: SparkSession, pair_dir: str, output_dir: str, crlf: bool = False
) -> DataFrame:
    """Load the pair files into ``labeled_pairs``, one row per valid line."""
    return _write_pairs(_read_pair_lines(spark, pair_dir, crlf), output_dir)


def ingest_citations(
    spark: SparkSession, citation_dir: str, output_dir: str, crlf: bool = False
) -> DataFrame:
    """Load the citation files into ``citations`` as distinct edges with a ``copies`` count."""
    return _write_citations(_read_citation_lines(spark, citation_dir, crlf), output_dir)


def load_delivery(
    spark: SparkSession,
    paper_dir: str,
    pair_dir: str,
    citation_dir: str,
    output_dir: str,
) -> DataFrame:
    """Load the paper, pair and citation files and return line counts per file.

    Accepts any mix of LF and CRLF line endings. The returned ``file_counts`` table is written last
    and holds the skipped, rejected and accepted line counts for each non-empty file. Duplicate and
    superseded lines count as accepted.
    """

    def load(
        file_kind: str, folder: str, reader: Callable, writer: Callable
    ) -> DataFrame:
        lines = materialize(reader(spark, folder, crlf=True))
        writer(lines, output_dir)
        return _count_lines_per_file(lines).select(
            F.lit(file_kind).alias("file_kind"), "*"
        )

    with scratch_scope():
        count_dfs = run_concurrently(
            spark,
            lambda: load("papers", paper_dir, _read_paper_lines, _write_papers),
            lambda: load("pairs", pair_dir, _read_pair_lines, _write_pairs),
            lambda: load(
                "citations", citation_dir, _read_citation_lines, _write_citations
            ),
        )
        return write_table(
            reduce(DataFrame.union, count_dfs), f"{output_dir}/file_counts"
        )


def check_delivery(
    spark: SparkSession,
    paper_dir: str,
    pair_dir: str,
    citation_dir: str,
    crlf: bool = False,
) -> DataFrame:
    """Validate a delivery and count its lines by outcome, without ingesting it."""
    input_dirs = (paper_dir, pair_dir, citation_dir)
    return count_line_outcomes(
        *(delivery.read_lines(spark, folder, crlf) for folder in input_dirs)
    )


def count_line_outcomes(
    paper_lines: DataFrame, pair_lines: DataFrame, citation_lines: DataFrame
) -> DataFrame:
    """Return the ``line_count`` per ``file_kind`` and ``outcome``, counting each line once."""
    parsed_papers = delivery.parse_papers(repartition_if_small(paper_lines))
    counts_by_id = materialize(parsed_papers.groupBy("outcome", "paper_id").count())
    valid_id_counts = counts_by_id.filter("outcome = 'ok'")
    paper_outcomes = (
        counts_by_id.filter("outcome != 'ok'")
        .selectExpr("'papers' AS file_kind", "outcome", "count")
        .union(
            valid_id_counts.selectExpr(
                "'papers'", "stack(2, 'ok', 1L, 'superseded', count - 1)"
            )
        )
    )

    pairs = delivery.parse_pairs(pair_lines).selectExpr(
        "'pairs' AS file_kind", "outcome", *PAIR_KEYS
    )
    citations = delivery.parse_citations(citation_lines).selectExpr(
        "'citations'", "outcome", *PAIR_KEYS
    )
    known_ids = valid_id_counts.selectExpr("paper_id", "true AS known")
    edge_outcomes = join_ends(pairs.union(citations), known_ids, "left").selectExpr(
        "file_kind",
        """CASE WHEN outcome != 'ok' THEN outcome
                WHEN src_known IS NULL OR dst_known IS NULL THEN 'unknown_paper'
                WHEN src_id = dst_id THEN 'self_pair' ELSE 'ok' END""",
        "1L",
    )
    grouped = paper_outcomes.union(edge_outcomes).groupBy("file_kind", "outcome")
    return grouped.agg(F.sum("count").alias("line_count")).filter("line_count > 0")


@dataclass(frozen=True)
class Delivery:
    """The ingested tables of one delivery. Pairs retain duplicates; citations are deduplicated."""

    spark: SparkSession
    papers: DataFrame
    pairs: DataFrame | None = None
    citations: DataFrame | None = None

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        output_dir: str,
        paper_dir: str,
        pair_dir: str | None = None,
        citation_dir: str | None = None,
        crlf: bool = False,
    ) -> Self:
        """Ingest the papers, plus the pairs and citations if their directories are given."""
        common_args = output_dir, crlf
        tasks = {"papers": lambda: ingest_papers(spark, paper_dir, *common_args)}
        if pair_dir:
            tasks["pairs"] = lambda: ingest_pairs(spark, pair_dir, *common_args).drop(
                "pair_key"
            )
        if citation_dir:
            tasks["citations"] = lambda: ingest_citations(
                spark, citation_dir, *common_args
            )
        return cls(spark, **dict(zip(tasks, run_concurrently(spark, *tasks.values()))))


def _read_paper_lines(spark: SparkSession, folder: str, crlf: bool) -> DataFrame:
    return delivery.parse_papers(
        repartition_if_small(delivery.read_lines(spark, folder, crlf))
    )


def _read_pair_lines(spark: SparkSession, folder: str, crlf: bool) -> DataFrame:
    return delivery.parse_pairs(delivery.read_lines(spark, folder, crlf))


def _read_citation_lines(spark: SparkSession, folder: str, crlf: bool) -> DataFrame:
    return delivery.parse_citations(delivery.read_lines(spark, folder, crlf))


def _write_papers(lines: DataFrame, output_dir: str) -> DataFrame:
    # Only the few duplicated IDs need their line text compared. All other valid lines bypass
    # deduplication and are written directly to the table.
    ids = lines.select(delivery.extract_leading_id().alias("paper_id")).dropna()
    duplicate_ids = materialize(
        ids.groupBy("paper_id").count().filter("count > 1").drop("count")
    )
    flagged_df = flag_candidate_keys(lines, duplicate_ids, ["paper_id"], "may_repeat")
    is_valid_and_unique = F.expr("outcome = 'ok' AND NOT may_repeat")
    line_no = F.monotonically_increasing_id()
    remaining_df = materialize(
        flagged_df.filter(~is_valid_and_unique).withColumn("line_no", line_no)
    )

    longest_lines = (
        remaining_df.filter("outcome = 'ok'")
        .groupBy("paper_id")
        .agg(
            F.expr(
                "max(struct(length(line_text), line_text, file_name, line_no)).line_no winner"
            )
        )
    )
    resolved_df = lookup(
        remaining_df, materialize(longest_lines), ["paper_id"], "left"
    ).withColumn(
        "outcome",
        F.expr("IF(outcome = 'ok' AND line_no != winner, 'superseded', outcome)"),
    )

    deduplicated_df = _quarantine_invalid_lines(
        resolved_df, f"{output_dir}/quarantine/paper_lines"
    )
    valid_df = flagged_df.filter(is_valid_and_unique).unionByName(
        deduplicated_df.select(flagged_df.columns)
    )
    return write_table(valid_df.select(delivery.PAPER_COLUMNS), f"{output_dir}/papers")


def _write_pairs(lines: DataFrame, output_dir: str) -> DataFrame:
    valid_df = _quarantine_invalid_lines(lines, f"{output_dir}/quarantine/pair_lines")
    return write_table(
        valid_df.select(*delivery.PAIR_COLUMNS, pair_key()),
        f"{output_dir}/labeled_pairs",
    )


def _write_citations(lines: DataFrame, output_dir: str) -> DataFrame:
    valid_df = _quarantine_invalid_lines(
        lines, f"{output_dir}/quarantine/citation_lines"
    )
    edges = valid_df.groupBy(PAIR_KEYS).agg(F.count("*").alias("copies"))
    return write_table(edges, f"{output_dir}/citations")


def _count_lines_per_file(lines: DataFrame) -> DataFrame:
    is_skipped = F.col("outcome").isin(delivery.SKIPPED_OUTCOMES)
    is_accepted = F.col("outcome") == "ok"
    return lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.count_if(is_skipped).alias("skipped"),
        F.count_if(~is_skipped & ~is_accepted).alias("rejected"),
        F.count_if(is_accepted).alias("accepted"),
        F.sum(F.when(is_accepted, F.length("line_text")).otherwise(0)).alias(
            "accepted_chars"
        ),
    )


def _quarantine_invalid_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write invalid lines to ``path`` with their file name and reason, and return the valid lines."""
    invalid_df = lines.filter(~F.col("outcome").isin("ok", *delivery.SKIPPED_OUTCOMES))
    write_table(
        invalid_df.selectExpr("file_name", "line_text", "outcome AS reason"), path
    )
    return lines.filter("outcome = 'ok'")
