"""Test sketches and approximate joins against brute-force all-pairs comparisons."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from citeweave.operators.authorship import find_coauthored_pairs
from citeweave.operators.projection import find_close_vector_pairs
from citeweave.operators.set_join import JaccardJoin
from citeweave.plans import text
from citeweave.plans.similarity_sql import SHARED_AUTHOR_LINKS, TITLE_JACCARD_JOIN
from citeweave.sources.catalog import read_papers
from citeweave.sources.storage import materialize, create_small_table
from tests.support import (
    query,
    tfidf_matrix,
    collect_sorted,
    write_catalog,
)


@pytest.fixture(scope="module")
def title_distances(data_dir):
    return {
        row[:2]: row[-1] for row in collect_sorted(query(data_dir, TITLE_JACCARD_JOIN))
    }


def assert_min_recall(
    matches: list[tuple], exact_distances: dict, max_miss_rate: float
):
    distances = {row[:2]: row[2] for row in matches}
    assert len(distances) == len(matches)
    assert distances == pytest.approx(
        {pair: exact_distances[pair] for pair in distances}, abs=1e-9
    )
    assert all(
        distances[pair] == 0
        for pair, distance in exact_distances.items()
        if distance == 0
    )
    assert len(distances) >= (1 - max_miss_rate) * len(exact_distances) > 0


def compute_exact_top_k_neighbors(ids, vectors, levels, k, min_cosine) -> list[tuple]:
    cosines, rows = vectors @ vectors.T, []
    for i, src_id in enumerate(ids):
        is_candidate = (
            (cosines[i] >= min_cosine) & (levels <= levels[i]) & (ids != src_id)
        )
        neighbors = sorted(
            np.flatnonzero(is_candidate),
            key=lambda j: (-round(cosines[i, j], 9), ids[j]),
        )[:k]
        rows += [
            (src_id, ids[j], cosines[i, j], rank) for rank, j in enumerate(neighbors, 1)
        ]
    return sorted(rows)


@pytest.mark.parametrize(
    ("join", "longest"),
    [
        (JaccardJoin(key_size=1), 24),
        (JaccardJoin(key_size=3), 24),
        (JaccardJoin(Fraction(2, 5)), 24),
        (JaccardJoin(), 120),
    ],
    ids=str,
)
def test_set_join_is_exact_across_key_sizes_thresholds_and_set_sizes(
    spark, join, longest
):
    rng = random.Random(2)
    universe = range(0, 15 * longest, 9)
    sets = list(
        {frozenset(rng.sample(universe, rng.randint(1, longest))) for _ in range(150)}
    )
    rows = [(set_id, sorted(members)) for set_id, members in enumerate(sets)]
    matches_df = join.exact(
        materialize(
            create_small_table(spark, rows, "fingerprint int, members array<int>")
        )
    )
    expected = [
        [i, j]
        for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2)
        if 1 - Fraction(len(a & b), len(a | b)) < join.max_distance
    ]
    assert (
        sorted(map(sorted, collect_sorted(matches_df.select("src_id", "dst_id"))))
        == expected
    )


def test_titles_that_differ_only_in_common_words_are_matched(spark, tmp_path):
    rng = random.Random(4)

    def generate_title():
        common_words = ["all"] * rng.randint(1, 2) + ["of"] * rng.randint(0, 6)
        common_words += ["a"] * rng.randint(0, 2)
        return " ".join(common_words + rng.sample(["x", "y", "z"], rng.randint(0, 1)))

    data_dir = write_catalog(
        tmp_path, papers=[(n, 2000, generate_title()) for n in range(80)]
    )
    _, title_vectors = tfidf_matrix(data_dir, "title")
    distances = np.linalg.norm(title_vectors[:, None] - title_vectors, axis=2)
    expected = {
        pair: distances[pair] for pair in zip(*np.nonzero(np.triu(distances < 0.7, 1)))
    }
    assert any(expected.values())
    assert_min_recall(
        collect_sorted(find_close_vector_pairs(read_papers(spark, data_dir, "title"))),
        expected,
        0,
    )


def test_long_author_list_handling_matches_sql_definition(spark, awkward):
    matches_df = find_coauthored_pairs(
        read_papers(spark, awkward, "pub_year", "authors"), long_list=2
    )
    expected = {
        (*sorted(row[:2]), row[2])
        for row in collect_sorted(query(awkward, SHARED_AUTHOR_LINKS))
    }
    id_exprs = ("least(src_id, dst_id)", "greatest(src_id, dst_id)")
    assert collect_sorted(matches_df.selectExpr(*id_exprs, "shared_names")) == sorted(
        expected
    )
