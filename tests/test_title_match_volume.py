"""Check that shuffle and storage per title match stay low, since matches grow quadratically."""

import random
from collections import Counter
from itertools import combinations

import pytest

from citeweave.operators.links import find_title_candidates
from citeweave.operators.titles import TitleSets, evaluate_minhash_tradeoff
from citeweave.sources.storage import create_small_table
from tests.support import settings
from tests.test_set_join_volume import filter_pairs_by_jaccard

# Synthetic data: the vocabulary is so small that a third of all pairs match. The last titles
# are duplicates.
TITLE_TOKENS = [random.Random(n % 990).sample(range(24), 10) for n in range(1000)]
PAPERS = [
    (n, 2000 + n % 7, " ".join(f"word{word}" for word in TITLE_TOKENS[n]))
    for n in range(1000)
]


@pytest.fixture
def moved_bytes(spark, shuffled_bytes, tmp_path, monkeypatch):
    """Disable auto-broadcast joins and yield a getter for the bytes shuffled and stored so far."""

    def get_total_bytes() -> int:
        return shuffled_bytes() + sum(
            file.stat().st_size for file in tmp_path.rglob("*.parquet")
        )

    monkeypatch.setattr(
        "citeweave.sources.storage.shared_folder", lambda _: str(tmp_path)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield get_total_bytes


def title_sets(spark, papers: list[tuple]) -> TitleSets:
    return TitleSets.of(
        create_small_table(spark, papers, "paper_id bigint, pub_year int, title string")
    )


def find_similar_title_pairs(titles: TitleSets) -> list[tuple]:
    rows = titles.papers.orderBy("paper_id").collect()
    similar_pairs = filter_pairs_by_jaccard(
        [set(row.members) for row in rows], combinations(range(len(rows)), 2)
    )
    return [(rows[a], rows[b]) for a, b in similar_pairs]


def count_pairs(pairs_df) -> Counter:
    return Counter(zip(*pairs_df.toArrow().to_pydict().values()))


def test_minhash_tradeoff_does_not_materialize_or_shuffle_matches(spark, moved_bytes):
    titles = title_sets(spark, PAPERS)
    (tradeoff_row,) = evaluate_minhash_tradeoff(titles, [15]).collect()
    assert moved_bytes() < 1000 * len(PAPERS)
    assert (
        tradeoff_row.exact_pairs
        == len(find_similar_title_pairs(titles))
        > 100 * len(PAPERS)
    )


@pytest.mark.parametrize("method", ["minhash", "exact"])
def test_matches_between_unique_titles_are_not_shuffled(spark, moved_bytes, method):
    titles = title_sets(spark, PAPERS)
    pair_counts = count_pairs(titles.pairs(method).select("id_a", "id_b"))
    assert moved_bytes() < 25 * pair_counts.total()
    assert pair_counts == Counter(
        (a.paper_id, b.paper_id) for a, b in find_similar_title_pairs(titles)
    )


def test_candidate_links_between_unique_titles_are_not_shuffled(spark, moved_bytes):
    edge_cases = [(None, 2001), (1000, None), (3, 2002), (3, 2003)]
    edge_case_papers = [
        (*paper, f"{PAPERS[3][2]} extra{n}") for n, paper in enumerate(edge_cases)
    ]
    titles = title_sets(
        spark, [*PAPERS, *edge_case_papers, (1001, None, PAPERS[50][2])]
    )
    pair_counts = count_pairs(find_title_candidates(titles).select("src_id", "dst_id"))
    assert moved_bytes() < 25 * pair_counts.total()
    assert pair_counts == Counter(
        (src.paper_id, dst.paper_id)
        for a, b in find_similar_title_pairs(titles)
        if None not in (a.paper_id, b.paper_id, a.pub_year, b.pub_year)
        for src, dst in ((a, b), (b, a))
        if src.pub_year >= dst.pub_year
    )
