"""Test that comparing neighbor lists shuffles only narrow rows."""

import random
from collections import Counter, defaultdict

from citeweave.jobs import scoring
from citeweave.operators.link_graph import LinkGraph
from citeweave.operators.pairs import between_papers
from citeweave.sources.storage import materialize, create_small_table
from tests.support import settings, collect_sorted, write_catalog


def test_neighbor_lookup_skips_edge_being_scored(spark, shuffled_bytes):
    rng = random.Random(0)
    ids = [rng.getrandbits(40) for _ in range(4000)]
    edges = sorted({tuple(sorted(rng.sample(ids, 2))) for _ in range(20_000)})
    links_df = materialize(create_small_table(spark, edges, "src_id long, dst_id long"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_sorted(
            LinkGraph.from_links(links_df).leak_free_features(links_df)
        )
    assert shuffled_bytes() < 150 * len(edges)

    neighbors = defaultdict(set)
    in_degrees = Counter(b for _, b in edges)
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    common_counts = (len(neighbors[a] & neighbors[b]) for a, b in edges)
    assert actual == [
        (a, b, n, n, abs(in_degrees[a] - in_degrees[b] + 1))
        for (a, b), n in zip(edges, common_counts)
    ]


def test_training_validates_only_positive_pairs_against_catalog(
    spark, tmp_path, monkeypatch
):
    validated_pairs = []

    def spy_between_papers(pairs, papers):
        validated_pairs.extend(collect_sorted(pairs))
        return between_papers(pairs, papers)

    monkeypatch.setattr(scoring, "between_papers", spy_between_papers)
    pairs = [(1, 2, 1), (1, 9, 1), (2, 3, 0), (9, 3, 0)]
    catalog = write_catalog(
        tmp_path, papers=[(n, 2000) for n in (1, 2, 3)], labeled_pairs=pairs
    )
    model, _ = scoring.fit_catalog_model(spark, catalog)
    assert validated_pairs == pairs[:2]
    assert collect_sorted(model.graph.neighbors) == [(1, 2, 1, 0), (2, 1, 1, 1)]
