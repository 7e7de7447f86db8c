"""Test graph algorithms against reference implementations."""

import random
import re
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest

from citeweave.operators import paths
from citeweave.operators.components import connected_components
from citeweave.operators.link_graph import LinkGraph
from citeweave.plans import graph, graph_sql, inputs
from citeweave.plans.shared_sql import CATALOG, distinct_edges
from citeweave.sources.catalog import SCHEMAS
from citeweave.sources.storage import materialize, create_small_table
from tests.support import (
    LARGE_SCALE_CONF,
    assert_tables_equal,
    query,
    compute_concurrently,
    settings,
    collect_sorted,
    write_catalog,
)


@pytest.fixture(scope="module")
def rows_of(spark, data_dir, awkward):
    plans = {
        "pagerank": graph.citation_pagerank,
        "reach": graph.approx_citation_reach,
        "communities": graph.citation_communities,
        "communities again": graph.citation_communities,
    }
    with settings(spark, LARGE_SCALE_CONF if data_dir == awkward else {}):
        futures = compute_concurrently(
            {key: partial(plan, spark, data_dir) for key, plan in plans.items()}
        )
    return lambda name: collect_sorted(futures[name].result())


@pytest.fixture(scope="module")
def ids(data_dir):
    return [
        row[0]
        for row in collect_sorted(
            query(data_dir, "SELECT DISTINCT paper_id FROM papers")
        )
    ]


@pytest.fixture(scope="module")
def edges(data_dir):
    return collect_sorted(
        query(data_dir, f"WITH {CATALOG}, {distinct_edges('e', 'citations')} FROM e")
    )


def test_pagerank_matches_linear_system_solution(rows_of, ids, edges):
    index_by_id = {paper_id: n for n, paper_id in enumerate(ids)}
    matrix = np.zeros((len(ids), len(ids)))
    for src, dst in edges:
        matrix[index_by_id[dst], index_by_id[src]] = 1
    in_degrees = matrix.sum(axis=1)
    matrix[:, matrix.sum(axis=0) == 0] = 1
    matrix = np.eye(len(ids)) - 0.85 * matrix / matrix.sum(axis=0)
    expected_ranks = np.linalg.solve(matrix, np.full(len(ids), 0.15 / len(ids)))

    rows = rows_of("pagerank")
    assert [row[:2] for row in rows] == list(zip(ids, in_degrees))
    assert [row[2] for row in rows] == pytest.approx(expected_ranks, rel=1e-3)
    assert sum(row[2] for row in rows) == pytest.approx(1)
    assert len({rank for _, in_degree, rank in rows if not in_degree}) == 1


def test_approx_reach_is_close_to_exact_count(rows_of, ids, edges):
    in_neighbors = defaultdict(set)
    for src, dst in edges:
        in_neighbors[dst].add(src)
    rows = rows_of("reach")
    assert [row[:2] for row in rows] == [
        (paper_id, len(in_neighbors[paper_id])) for paper_id in ids
    ]
    for paper_id, in_degree, reach in rows:
        visited = {paper_id}
        for _ in range(3):
            visited = visited.union(*(in_neighbors[node] for node in visited))
        assert reach >= in_degree and (reach > 0) == (in_degree > 0)
        assert abs(reach - (len(visited) - 1)) <= 2 + 0.1 * (len(visited) - 1)


def test_communities_are_deterministic_with_high_modularity(
    rows_of, data_dir, ids, edges
):
    rows = rows_of("communities")
    assert rows == rows_of("communities again")
    assert [row[0] for row in rows] == ids

    community = {paper_id: label for paper_id, label, _ in rows}
    component = {
        row[0]: row[1]
        for row in collect_sorted(query(data_dir, graph_sql.CITATION_COMPONENTS))
    }
    sizes = Counter(community.values())
    for paper_id, label, size in rows:
        assert community[label] == label <= paper_id and size == sizes[label]
        assert component[paper_id] == component[label]

    endpoint_labels = [
        (community[a], community[b]) for a, b in {tuple(sorted(edge)) for edge in edges}
    ]
    degrees = Counter(label for pair in endpoint_labels for label in pair)
    expected_intra_fraction = sum(
        (degree / (2 * len(endpoint_labels))) ** 2 for degree in degrees.values()
    )
    assert np.mean([a == b for a, b in endpoint_labels]) - expected_intra_fraction > (
        0.6 if len(ids) >= 1000 else 0.3
    )


def test_connected_components_of_long_chains_and_star(spark):
    shuffled_ids = random.Random(1).sample(range(1000, 1200), 200)
    edges = [*zip(range(300), range(1, 301)), *zip(shuffled_ids, shuffled_ids[1:])]
    edges += [(leaf, 5000) for leaf in range(2000, 2500)]
    components_df = connected_components(
        create_small_table(spark, edges, SCHEMAS["citations"])
    )
    assert Counter(label for _, label in collect_sorted(components_df)) == {
        0: 301,
        1000: 200,
        2000: 501,
    }


def write_random_graph(folder, papers: int, edges: int, hubs: int) -> str:
    rng = random.Random(6)
    pairs = [(rng.randrange(papers), rng.randrange(papers)) for _ in range(edges)]
    for hub in range(hubs):
        pairs += [(hub, other) for other in rng.sample(range(papers), papers // 2)]
        pairs += [(other, hub) for other in rng.sample(range(papers), papers // 2)]
    return write_catalog(
        folder,
        papers=[(n,) for n in range(papers)],
        citations=pairs,
        labeled_pairs=[(*pair, 1) for pair in pairs],
        score_requests=[(n, *divmod(n, papers)) for n in range(papers * papers)],
    )


@pytest.mark.parametrize(("hubs", "long_list"), [(2, 15), (4, 25)])
def test_pruning_long_reference_lists_preserves_candidates(
    spark, tmp_path, hubs, long_list
):
    data_dir = write_random_graph(tmp_path, papers=120, edges=400, hubs=hubs)
    candidates_df = paths.find_two_hop_candidates(
        inputs.load_citation_edges(spark, data_dir), 10, long_list
    )
    assert_tables_equal(
        candidates_df, query(data_dir, graph_sql.TWO_HOP_LINK_CANDIDATES)
    )


def make_two_hub_graph(spark, size: int):
    """Build a graph where papers 0 and 1 share ``size`` citing papers and each cite ``size`` others."""
    edges = [(1000 + n, hub) for n in range(size) for hub in (0, 1)]
    edges += [(hub, 10_000 * (hub + 1) + n) for n in range(size) for hub in (0, 1)]
    return create_small_table(spark, edges, SCHEMAS["citations"])


def test_two_hubs_do_not_cause_row_explosion(spark, monkeypatch):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(paths, "materialize", spy_materialize)
    assert paths.find_two_hop_candidates(make_two_hub_graph(spark, 600)).count() == 6000
    assert max(df.count() for df in materialized_dfs) <= 13 * 600


def test_hub_to_hub_neighbor_lookups_are_salted(spark, as_if_huge):
    links_df = make_two_hub_graph(spark, 300).union(
        create_small_table(spark, [(0, 1)], SCHEMAS["citations"])
    )
    features_df = LinkGraph.from_links(links_df).features(
        links_df.filter("src_id >= 1000")
    )
    assert Counter(row[2] for row in collect_sorted(features_df)) == {1: 600}
    plan = features_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(probe_id#\w+, neighbor_id#\w+, _salt", plan)


def test_all_pairs_path_lengths_in_cyclic_graph(spark, tmp_path):
    data_dir = write_random_graph(tmp_path, papers=14, edges=42, hubs=0)
    expected = query(data_dir, graph_sql.REQUEST_PATH_LENGTHS)
    assert_tables_equal(graph.request_path_lengths(spark, data_dir), expected)
