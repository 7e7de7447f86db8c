"""Test year clustering against brute-force search and k-means against NumPy."""

import itertools

import numpy as np
import pytest

from citeweave.operators.years import YearHistogram
from citeweave.plans import clusters
from tests.support import query, collect_sorted, unit_abstract_vectors, write_catalog


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    squared_norms = (points**2).sum(axis=1)
    distances = squared_norms[:, None] + squared_norms - 2 * points @ points.T
    scores = []
    for row, label in zip(distances, labels):
        same_cluster = row[labels == label]
        inter_dist = min(row[labels == other].mean() for other in set(labels) - {label})
        intra_dist = (
            same_cluster.sum() / (len(same_cluster) - 1)
            if len(same_cluster) > 1
            else inter_dist
        )
        scores.append((inter_dist - intra_dist) / max(inter_dist, intra_dist))
    return np.mean(scores)


def write_year_catalog(folder, years):
    return write_catalog(folder, papers=list(enumerate(years)))


def test_k_sweep_finds_optimal_boundaries(spark, awkward):
    paper_years = query(
        awkward,
        "SELECT DISTINCT paper_id, pub_year FROM papers WHERE pub_year NOT NULL",
    )
    years = np.array(paper_years["pub_year"], float)

    def compute_sse(boundaries):
        labels = np.searchsorted(boundaries, years)
        return sum(years[labels == n].var() * (labels == n).sum() for n in set(labels))

    sweep = (
        clusters.year_cluster_k_sweep(spark, awkward)
        .toPandas()
        .sort_values("cluster_id")
    )
    assert sorted(set(sweep.k)) == list(range(2, len(set(years)) + 1))
    for k, rows in sweep.groupby("k"):
        labels = np.searchsorted(rows.last_year, years)
        members = [years[labels == n] for n in range(k)]
        min_sse = min(
            map(compute_sse, itertools.combinations(np.unique(years)[:-1], k - 1))
        )
        assert compute_sse(rows.last_year) == pytest.approx(min_sse)
        assert list(rows.papers) == [len(m) for m in members]
        assert list(rows.first_year) == [m.min() for m in members]
        assert list(rows.center) == pytest.approx([m.mean() for m in members])
        assert list(rows.silhouette) == pytest.approx(
            [silhouette(years[:, None], labels)] * k
        )


def test_ties_resolve_to_earliest_boundary():
    assert YearHistogram([2000, 2001, 2002], [7, 3, 7]).last_years() == [2000, 2002]


def test_single_year_yields_single_cluster(spark, tmp_path):
    data_dir = write_year_catalog(tmp_path, [2001, 2001, None])
    expected = [(0, 2001, 0, 2001, 0), (1, 2001, 0, 2001, 0)]
    assert collect_sorted(clusters.year_clusters(spark, data_dir)) == expected
    assert collect_sorted(clusters.year_cluster_k_sweep(spark, data_dir)) == []
    assert collect_sorted(clusters.kmeans_clusters(spark, data_dir)) == expected


def test_kmeans_on_years(spark, tmp_path):
    data_dir = write_year_catalog(tmp_path, [2003, 1992, 1993, 1993, 1995, 2001, None])
    rows = collect_sorted(
        clusters.kmeans_clusters(spark, data_dir, str(tmp_path / "out"))
    )
    exact_rows = collect_sorted(clusters.year_clusters(spark, data_dir))
    assert [row[:4] for row in rows] == [row[:4] for row in exact_rows]
    assert [row[2] for row in rows] == [1, 0, 0, 0, 0, 1]
    assert [row[4] for row in rows] == pytest.approx(
        [1, 1.5625, 0.0625, 0.0625, 3.0625, 1]
    )
    reported_silhouette = (
        spark.read.parquet(str(tmp_path / "out/metrics")).first().silhouette
    )
    assert reported_silhouette == pytest.approx(0.950475, abs=1e-6)


def test_abstract_clusters(spark, data_dir, tmp_path):
    rows = (
        clusters.abstract_clusters(spark, data_dir, str(tmp_path))
        .orderBy("paper_id")
        .toPandas()
    )
    ids, vectors = unit_abstract_vectors(data_dir)
    labels = rows.cluster_id.to_numpy()
    assert list(rows.paper_id) == list(ids)
    assert list(dict.fromkeys(labels)) == list(range(9))

    centers = np.array([vectors[labels == n].mean(axis=0) for n in range(9)])
    distances = 1 - 2 * vectors @ centers.T + (centers**2).sum(axis=1)
    assigned_distances = distances[np.arange(len(ids)), labels]
    assert list(rows.squared_distance) == pytest.approx(assigned_distances, abs=1e-9)
    assert (distances.min(axis=1) < assigned_distances - 1e-9).mean() <= 0.05
    reported_silhouette = (
        spark.read.parquet(str(tmp_path / "metrics")).first().silhouette
    )
    assert reported_silhouette == pytest.approx(silhouette(vectors, labels))
