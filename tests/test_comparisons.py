"""Test the jobs that compare matchers and feature sets on a single delivery."""

import numpy as np
import pytest

from citeweave.operators.evaluation import compute_confusion_matrix
from citeweave.plans import (
    clusters_sql,
    delivery,
    delivery_sql,
    features_sql,
    similarity_sql,
)
from tests.support import query, collect_sorted, unit_abstract_vectors, write_catalog


@pytest.fixture(scope="module")
def delivered(sample, tmp_path_factory):
    """Ingest the sample delivery into a separate catalog and return its path."""
    ingest_queries = {
        "papers": delivery_sql.INGEST_PAPER_FILE,
        "labeled_pairs": delivery_sql.INGEST_PAIR_FILE,
        "citations": delivery_sql.INGEST_CITATION_FILE,
    }
    tables = {
        name: collect_sorted(query(sample, sql)) for name, sql in ingest_queries.items()
    }
    return write_catalog(tmp_path_factory.mktemp("delivered"), **tables)


def test_links_and_metrics_are_computed_per_matcher(spark, sample, delivered, tmp_path):
    metrics_df = delivery.matcher_comparison_job(spark, sample, str(tmp_path))
    counts_by_matcher = {row[0]: row[1:4] for row in collect_sorted(metrics_df)}
    stored_links = collect_sorted(spark.read.parquet(str(tmp_path / "links")))
    ids, vectors = unit_abstract_vectors(delivered)
    matches = {
        "title_minhash": collect_sorted(
            query(delivered, similarity_sql.TITLE_JACCARD_JOIN)
        ),
        "title_euclidean": collect_sorted(
            query(delivered, similarity_sql.TITLE_EUCLIDEAN_JOIN)
        ),
        "abstract_euclidean": ids[
            np.argwhere(np.triu(vectors @ vectors.T > 0.755, 1))
        ].tolist(),
    }
    year_cluster = {
        row[0]: row[1:3]
        for row in collect_sorted(query(delivered, clusters_sql.YEAR_CLUSTERS))
    }
    citations = set(collect_sorted(query(delivered, "FROM citations")))
    for matcher, pairs in (matches | {"any": sum(matches.values(), [])}).items():
        expected = {
            (a, b)
            for pair in pairs
            for a, b in (pair[:2], pair[1::-1])
            if {a, b} <= year_cluster.keys()
            and year_cluster[a][1] == year_cluster[b][1]
            and year_cluster[a] >= year_cluster[b]
        }
        actual = {row[1:3] for row in stored_links if matcher in (row[0], "any")}
        assert actual <= expected and len(actual) >= 0.95 * len(expected)
        assert counts_by_matcher[matcher] == (
            len(citations),
            len(actual),
            len(actual & citations),
        )


def test_metadata_features_change_some_predictions(spark, sample, delivered, tmp_path):
    predictions_df = delivery.graph_metadata_link_job(spark, sample, str(tmp_path))
    columns = [
        "src_id",
        "dst_id",
        "label",
        "shared_authors",
        "same_journal",
        "year_gap",
    ]
    expected_sql = (
        f"FROM ({features_sql.CONTENT_PAIR_FEATURES}) WHERE year_gap IS NOT NULL"
    )
    assert collect_sorted(predictions_df.select(columns)) == collect_sorted(
        query(delivered, expected_sql).select(columns)
    )
    assert not predictions_df.filter("prediction != base_prediction").isEmpty()

    metrics_df = spark.read.parquet(f"{tmp_path}/metrics")
    f1_by_model = dict(collect_sorted(metrics_df.select("model", "weighted_f1")))
    for prediction_col in ("base_prediction", "prediction"):
        test_df = predictions_df.filter("pair_role = 'test'").selectExpr(
            "label", f"{prediction_col} AS prediction"
        )
        assert (
            f1_by_model[prediction_col]
            == compute_confusion_matrix(test_df).first().weighted_f1
            >= 0.75
        )
