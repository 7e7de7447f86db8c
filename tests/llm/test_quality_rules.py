"""Tests for document quality metrics, beta prior fitting and host-level filtering."""

from collections import Counter

import duckdb
import numpy as np
import pytest

from citeweave.llm import quality_rules, queries, queries_sql
from citeweave.sources.storage import create_small_table
from tests.llm.corpus import (
    WORD_PATTERN,
    documents,
    make_edge_case_rows,
    generate_text,
    collect_dicts,
)
from tests.support import assert_tables_equal, collect_sorted

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def expected_metrics(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force_on_edge_case_rows(spark):
    rows = make_edge_case_rows() + [
        (20, "a # b\n\n \na # b\na # b \n \n<i>", None),
        (21, "a a a a", None),
    ]
    evaluated_df = quality_rules.evaluate_documents(documents(spark, rows))
    expected = Counter((row[0], *expected_metrics(row[1])) for row in rows)
    assert Counter(collect_sorted(evaluated_df.select(METRIC_COLUMNS))) == expected


def test_verdicts_match_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
        expected = connection.sql(queries_sql.QUALITY_RULES_SQL).to_arrow_table()
    assert_tables_equal(queries.rule_verdicts(spark, sample), expected)


def test_host_filter_drops_spam_host_but_keeps_small_sample_host(spark, as_if_huge):
    host_stats = {f"site{n}.example": (20, 1 + n % 4) for n in range(30)}
    host_stats |= {
        "https://WWW.Spam.example/page": (60, 54),
        "small.example": (3, 2),
        None: (9, 8),
    }
    pages = [
        (host, n < n_failed)
        for host, (n_docs, n_failed) in host_stats.items()
        for n in range(n_docs)
    ]
    rows = [
        (n, generate_text(n, 49 if should_fail else 50), host)
        for n, (host, should_fail) in enumerate(pages)
    ]
    docs_df = documents(spark, rows + rows[-1:])

    evaluated_rows = collect_dicts(quality_rules.evaluate_documents(docs_df))
    assert all(row["base_failed"] == pages[row["doc_id"]][1] for row in evaluated_rows)
    assert all(
        r["kept"] == (not r["failed"] and r["domain"] != "spam.example")
        for r in evaluated_rows
    )
    failure_rates = {row["domain"]: row["host_rate"] for row in evaluated_rows}
    assert (
        0.125
        < failure_rates["small.example"]
        < 0.5
        < failure_rates["spam.example"]
        < 0.9
    )
    assert failure_rates[None] is None

    filtered_df = quality_rules.drop_rejected(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted(filtered_df.select("doc_id")) == sorted(
        (r["doc_id"],) for r in evaluated_rows if r["kept"]
    )


def test_beta_prior_fit_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(2, 80, 5000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts_df = create_small_table(
        spark, list(zip(doc_counts, failure_counts)), "n_docs long, n_failed long"
    )
    assert quality_rules.fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.15)


def test_empty_table(spark):
    assert quality_rules.evaluate_documents(documents(spark, [])).count() == 0
