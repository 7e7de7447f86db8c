"""Rule-based document quality filters, and host-level filtering by document failure rate.

If a host mostly publishes low-quality pages, even its passing pages are rejected. Raw failure rates
would reject a small host for a single bad page, so they are shrunk towards a beta prior fitted to
the rates of all hosts.

A null or empty text has no words and fails. A document without a host is evaluated by the document
rules alone. Duplicate rows are each counted, and a value exactly at a threshold passes. Other
columns are ignored regardless of name, and empty input gives an empty result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.llm.batches import map_texts
from citeweave.llm.tables import write_scratch_table, wrap_in_doc_struct
from citeweave.llm.text_measures import MEASURES_SCHEMA, measure
from citeweave.operators.skew import lookup

# Minimum and maximum strength of the prior, as an equivalent number of documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Per-document thresholds, and the maximum smoothed failure rate allowed for a host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 50
    max_host_rate: float = 0.5

    def base_failed(self) -> Column:
        """Return whether a document is too short or consists mostly of repeated phrases."""
        n_words = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        return (n_words < self.min_words) | is_repetitive

    def failed(self) -> Column:
        """Return whether a document fails a base rule or has too many symbols or duplicate lines."""
        return (
            self.base_failed()
            | (
                100 * F.col("n_symbols")
                > self.max_symbols_per_100_words * F.col("n_words")
            )
            | (
                100 * F.col("n_dup_lines")
                > self.max_dup_line_percent * F.col("n_lines")
            )
        )


def evaluate_documents(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the text metrics, failure flags, ``host_rate`` and ``kept`` flag for each input row.

    ``host_col`` names a column of host names or URLs.
    """
    doc_metrics = write_scratch_table(
        map_texts(
            docs.select("doc_id", _extract_domain(host_col), "text"),
            measure,
            MEASURES_SCHEMA,
        )
    )
    host_stats = evaluate_hosts(doc_metrics, thresholds).select(
        "domain", "host_rate", "host_rejected"
    )
    return lookup(doc_metrics, host_stats, ["domain"], "left").select(
        *doc_metrics.columns,
        thresholds.base_failed().alias("base_failed"),
        thresholds.failed().alias("failed"),
        "host_rate",
        (~thresholds.failed() & ~F.col("host_rejected").eqNullSafe(True)).alias("kept"),
    )


def drop_rejected(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_documents`` keeps, with all their columns.

    Computing the metrics twice avoids shuffling the texts, provided the rejected hosts are few
    enough to broadcast.
    """
    host_stats = evaluate_hosts(
        map_texts(
            docs.select(_extract_domain(host_col), "text"), measure, MEASURES_SCHEMA
        ),
        thresholds,
    )
    rejected_hosts = write_scratch_table(
        host_stats.filter("host_rejected").select("domain")
    )
    passing_docs = map_texts(
        wrap_in_doc_struct(docs, _extract_domain(host_col), "text"),
        measure,
        MEASURES_SCHEMA,
    )
    passing_docs = passing_docs.filter(~thresholds.failed())
    domains = docs.select(_extract_domain(host_col))
    return lookup(
        passing_docs, rejected_hosts, ["domain"], "left_anti", keys_from=domains
    ).select("doc.*")


def evaluate_hosts(
    doc_metrics: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return ``n_docs``, ``n_failed``, the smoothed ``host_rate`` and ``host_rejected`` per ``domain``."""
    host_stats = write_scratch_table(
        doc_metrics.filter(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(thresholds.failed()).alias("n_failed"),
        )
    )
    alpha, beta = fit_beta_prior(host_stats)
    smoothed_rate = (F.col("n_failed") + alpha) / (F.col("n_docs") + (alpha + beta))
    return host_stats.withColumns(
        {
            "host_rate": smoothed_rate,
            "host_rejected": smoothed_rate > thresholds.max_host_rate,
        }
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate alpha and beta of the distribution of true failure rates by the method of moments.

    The sampling variance caused by small hosts is subtracted first. If there is no evidence that
    hosts differ, the prior gets the maximum strength.
    """
    failure_rate = F.col("n_failed") / F.col("n_docs")
    moments = host_stats.agg(
        F.avg(failure_rate), F.var_samp(failure_rate), F.avg(1 / F.col("n_docs"))
    ).first()
    mean, variance, mean_inverse_size = (value or 0.0 for value in moments)
    min_strength, strength = PRIOR_STRENGTH_BOUNDS
    excess_variance = variance - mean * (1 - mean) * mean_inverse_size
    if excess_variance > 0:
        strength = min(
            strength,
            max(
                min_strength,
                mean * (1 - mean) * (1 - mean_inverse_size) / excess_variance - 1,
            ),
        )
    return mean * strength, (1 - mean) * strength


def _extract_domain(host_col: str) -> Column:
    domain = F.lower(F.trim(F.col(host_col).cast("string")))
    domain = F.regexp_extract(
        domain, r"^(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?([^/:?#]*)", 1
    )
    return F.nullif(domain, F.lit("")).alias("domain")
