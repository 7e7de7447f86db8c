"""Tests for Bradley-Terry quality scores and quantile thresholding."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from citeweave.llm import quality_classifier, queries
from citeweave.sources.storage import create_small_table
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_dicts,
)
from tests.support import collect_sorted

LABEL_SCHEMA = "doc_id long, label int"


def generate_noisy_text(seed: int, share: float) -> str:
    """Generate synthetic text with a fraction ``share`` of its words uppercased and suffixed with "!!"."""
    words = generate_text(seed, 200).split()
    n_noisy = int(share * len(words))
    return " ".join([word.upper() + "!!" for word in words[:n_noisy]] + words[n_noisy:])


def test_held_out_accuracy(spark, sample):
    labels = dict(
        collect_sorted(
            pq.read_table(f"{sample}/labels.parquet", columns=["doc_id", "quality"])
        )
    )
    rows = collect_dicts(queries.quality_scores(spark, sample))
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 3 == 1) for r in rows
    )
    assert all(
        0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows
    )
    for label in (0, 1):
        test_rows = [
            r for r in rows if r["held_out"] and labels.get(r["doc_id"]) == label
        ]
        assert np.mean([r["predicted"] == label for r in test_rows]) >= 0.9


def test_learns_ranking_from_pairwise_preferences(spark):
    noise_levels = np.random.default_rng(0).uniform(size=120)
    docs_df = documents(
        spark,
        [
            (n, generate_noisy_text(n, noise), None)
            for n, noise in enumerate(noise_levels)
        ],
    )
    pairs = [
        (a, b)
        for a in range(60)
        for b in range(60)
        if noise_levels[a] < noise_levels[b]
    ]
    pairs = create_small_table(
        spark, pairs + [(None, 1), (999, 2)], "better_id long, worse_id long"
    )
    weights = quality_classifier.fit_weights(docs_df, pairs)
    test_utilities = [
        utility
        for _, utility in collect_sorted(
            quality_classifier.compute_utilities(docs_df, weights)
        )
    ][60:]
    assert np.corrcoef(test_utilities, noise_levels[60:])[0, 1] < -0.95


def test_fixed_quantile_threshold_with_edge_case_rows(spark):
    rows = make_edge_case_rows() + [
        (100 + n, generate_noisy_text(n, n / 85), None) for n in range(85)
    ]
    labels = [(100 + n, int(n < 40)) for n in range(85)]
    labels += [(None, 1), (5, None), (6, 1), (6, 1), (1, 0), (10, 7), (999, 0)]
    docs_df = documents(spark, rows)
    labels = create_small_table(spark, labels, LABEL_SCHEMA)
    scored_rows = collect_dicts(
        quality_classifier.classify_documents(docs_df, labels, reject_share=0.3)
    )
    assert Counter(row["doc_id"] for row in scored_rows) == Counter(
        row[0] for row in rows
    )
    assert abs(sum(1 - row["predicted"] for row in scored_rows) - 30) <= 1
    scores = {row["doc_id"]: row["score"] for row in scored_rows}
    assert scores[1] == scores[2] and all(0 <= score <= 1 for score in scores.values())


def test_handles_empty_labels_and_documents(spark):
    labels_df = create_small_table(spark, [], LABEL_SCHEMA)
    scored_df = quality_classifier.classify_documents(
        documents(spark, make_edge_case_rows()), labels_df
    )
    assert {
        row[0]
        for row in collect_sorted(scored_df.select("predicted", "score").distinct())
    } == {1}
    assert (
        quality_classifier.classify_documents(documents(spark, []), labels_df).count()
        == 0
    )
