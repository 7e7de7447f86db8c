"""Test cycles, triangles and graph embeddings against plain Python and hand-computed results."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np

from citeweave.operators import cycles
from citeweave.plans import graph
from citeweave.sources.catalog import SCHEMAS
from citeweave.sources.storage import create_small_table
from tests.support import (
    LARGE_SCALE_CONF,
    query,
    settings,
    collect_sorted,
    write_catalog,
)


def papers(years: dict) -> list[tuple]:
    return [
        (paper_id, year, None, None, None, None) for paper_id, year in years.items()
    ]


def mutual_groups(edges: list[tuple]) -> list[tuple]:
    out_neighbors = defaultdict(set)
    for src, dst in edges:
        out_neighbors[src].add(dst)
    reachable = defaultdict(set)
    for start in list(out_neighbors):
        frontier = {start}
        while frontier:
            reachable[start] |= frontier
            frontier = {
                dst for src in frontier for dst in out_neighbors[src]
            } - reachable[start]
    components = {
        a: [b for b in reachable[a] if a in reachable[b]] for a in list(reachable)
    }
    return sorted(
        (a, min(members), len(members))
        for a, members in components.items()
        if len(members) > 1
    )


def test_long_cycles_and_chains_converge_in_few_lookups(spark, monkeypatch):
    rng = random.Random(1)
    ring = [*range(600), 0]
    chain = [5, *range(1000, 1400), -1, -2, -1]
    random_edges = {tuple(rng.sample(range(2000, 2150), 2)) for _ in range(200)}
    edges = [*pairwise(ring), *pairwise(chain), *random_edges]
    lookup_calls, original_lookup = [], cycles.lookup
    monkeypatch.setattr(
        cycles, "lookup", lambda *args: lookup_calls.append(1) or original_lookup(*args)
    )
    edges_df = create_small_table(spark, edges, SCHEMAS["citations"])
    assert collect_sorted(
        cycles.strongly_connected_components(edges_df, part_edges=100)
    ) == mutual_groups(edges)
    assert len(lookup_calls) < 120


def test_citation_cycles_report_edge_count_and_year_span(spark, tmp_path):
    years = {1: 2000, 2: None, 3: 1990, 4: None, 5: None, 6: 2001}
    citations = [
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 1),
        (1, 3),
        (3, 4),
        (4, 5),
        (5, 4),
        (6, 6),
        (6, 9),
    ]
    catalog = write_catalog(
        tmp_path, papers=papers(years) * 2, citations=[*citations, (9, 6)]
    )
    assert collect_sorted(graph.citation_cycles(spark, catalog)) == [
        *((paper_id, 1, 3, 4, 10) for paper_id in (1, 2, 3)),
        *((paper_id, 4, 2, 2, None) for paper_id in (4, 5)),
    ]


def test_triangle_counts_with_hub_node(spark, tmp_path, as_if_huge):
    citations = [*((n, 0) for n in range(200)), *combinations([1, 2, 3], 2), (2, 1)]
    years = dict.fromkeys(range(201))
    catalog = write_catalog(tmp_path, papers=papers(years), citations=citations)
    assert collect_sorted(graph.citation_triangles(spark, catalog)) == [
        (0, 199, 3, 3, 3 / (199 * 99)),
        *((n, 3, 3, 3, 1.0) for n in (1, 2, 3)),
        *((n, 1, 0, 0, 0.0) for n in range(4, 200)),
        (200, 0, 0, 0, 0.0),
    ]


def test_embeddings_rank_unseen_citations_above_negative_pairs(spark, sample, tmp_path):
    graph.graph_embeddings(spark, sample, str(tmp_path))
    rows = collect_sorted(spark.read.parquet(str(tmp_path / "graph_embeddings")))
    vectors = {
        paper_id: np.array(vector) for paper_id, degree, vector in rows if degree
    }
    labeled_pairs = collect_sorted(query(sample, "FROM labeled_pairs"))
    train_links = {frozenset(row[:2]) for row in labeled_pairs if row[2] == 1}

    def score_unseen_pairs(pairs) -> np.ndarray:
        unseen_pairs = {
            (a, b) for a, b in pairs if a != b and frozenset((a, b)) not in train_links
        }
        return np.array(
            [
                vectors[a] @ vectors[b]
                for a, b in unseen_pairs
                if {a, b} <= vectors.keys()
            ]
        )

    positive_scores = score_unseen_pairs(
        collect_sorted(query(sample, "FROM citations"))
    )
    negative_scores = score_unseen_pairs(
        row[:2] for row in labeled_pairs if row[2] == 0
    )
    assert (positive_scores[:, None] > negative_scores).mean() > 0.85


def test_tiny_graph_embeddings_are_normalized_and_deterministic(spark, tmp_path):
    labeled_pairs = [
        (1, 2, 1),
        (2, 1, 1),
        (2, 3, 1),
        (4, 5, 1),
        (6, 6, 1),
        (6, 1, 0),
        (6, 9, 1),
    ]
    years = dict.fromkeys(range(1, 7))
    catalog = write_catalog(tmp_path, papers=papers(years), labeled_pairs=labeled_pairs)
    _, degrees, vectors = zip(*collect_sorted(graph.graph_embeddings(spark, catalog)))
    assert degrees == (1, 2, 1, 1, 1, 0) and np.shape(vectors) == (6, 20)
    assert np.allclose(np.linalg.norm(vectors, axis=1), [1, 1, 1, 1, 1, 0])
    with settings(spark, LARGE_SCALE_CONF):
        rerun_vectors = [
            row[2] for row in collect_sorted(graph.graph_embeddings(spark, catalog))
        ]
    assert np.allclose(vectors, rerun_vectors, rtol=0, atol=1e-9)


def test_embeddings_are_zero_without_links(spark, tmp_path):
    catalog = write_catalog(tmp_path, papers=papers({7: None}))
    assert collect_sorted(graph.graph_embeddings(spark, catalog)) == [
        (7, 0, [0.0] * 20)
    ]
