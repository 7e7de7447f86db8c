"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import duckdb
import pytest

from citeweave.llm import bucket_links, minhash, near_dedup, queries, queries_sql
from citeweave.llm.minhash import MinHashConfig
from citeweave.sources.storage import create_small_table
from tests.llm.corpus import (
    documents,
    lowercase_words,
    make_edge_case_rows,
    generate_text,
    collect_dicts,
)
from tests.support import assert_tables_equal, collect_sorted

MEMBER_SCHEMA = "node long, group long, halves array<long>, shingles array<long>"


def shingles(text: str | None) -> set:
    words = lowercase_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_groups(rows: list[tuple]) -> Counter:
    shingle_sets, labels = [shingles(row[1]) for row in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    result = Counter()
    for row, label, shingle_set in zip(rows, labels, shingle_sets):
        ids = [
            other[0]
            for other, other_label in zip(rows, labels)
            if other_label == label and other[0] is not None
        ]
        result[
            row[0],
            len(shingle_set),
            min(ids, default=None),
            row[0] == min(ids, default=None),
        ] += 1
    return result


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_groups_match_brute_force(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(bucket_links, "TILE_HASHES", 3000)
    words = [f"w{n}" for n in range(400)]
    texts = [
        apply_random_edits(generate_text(1, 150), seed, 1 + seed % 4)
        for seed in range(90)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 200, 10)]
    texts += [generate_text(2, 80) + generate_text(100 + n, 10 + n) for n in range(40)]
    texts += [" ".join(words[300:end]) for end in (334, 344)] + [
        " ".join(words[300:358])
    ]
    texts += [generate_text(3, 60)] * 60 + [generate_text(4, 90).replace("a", "A")]
    rows = make_edge_case_rows() + [
        (1000 - n, text, None) for n, text in enumerate(texts)
    ]
    actual_df = near_dedup.find_near_duplicate_groups(documents(spark, rows))
    assert Counter(collect_sorted(actual_df)) == brute_force_groups(rows)


def test_groups_match_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
        expected = connection.sql(queries_sql.DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert_tables_equal(queries.duplicate_groups(spark, sample), expected)


def test_lsh_collision_rate_matches_theoretical_probability(spark):
    config = MinHashConfig(shingle_words=1, halves_per_side=4, hashes_per_half=2)
    rows = [
        (pair_id, " ".join(f"{pair_id}-{n}" for n in range(start, start + 30)), None)
        for pair_id in range(1500)
        for start in (0, 10)
    ]
    sketches_df = minhash.with_sketches(
        documents(spark, rows).select("doc_id", "text"), config
    )
    key_counts = Counter(
        collect_sorted(minhash.explode_lsh_keys(sketches_df.select("doc_id", "halves")))
    )
    assert key_counts.total() == 16 * len(rows)
    colliding_pairs = {
        pair_id for (pair_id, _), count in key_counts.items() if count > 1
    }
    assert 1 - len(colliding_pairs) / 1500 == pytest.approx(
        config.miss_chance(0.5), abs=0.04
    )
    assert MinHashConfig().miss_chance(0.75) < 4e-5


def test_overlap_bound_prunes_candidates_sharing_only_boilerplate(spark):
    rows = [
        (n, n, [2, 3], [*range(60), *range(100 * n, 100 * n + 40)])
        for n in range(1, 200)
    ]
    rows += [(500, 500, [2, 3], [*range(60), *range(100, 135)])]
    members_df = create_small_table(spark, rows, MEMBER_SCHEMA)
    candidates_df = bucket_links._filter_by_overlap_bound(members_df, MinHashConfig())
    assert sorted(row["node"] for row in collect_dicts(candidates_df)) == [1, 500]


def test_empty_table(spark):
    assert near_dedup.find_near_duplicate_groups(documents(spark, [])).count() == 0
