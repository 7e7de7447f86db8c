"""Test that set joins verify candidate pairs locally and never shuffle false positives."""

import random
from itertools import combinations, product

from citeweave.operators.set_join import JaccardJoin
from citeweave.sources.static import StaticTable
from citeweave.sources.storage import materialize, create_small_table
from tests.support import collect_sorted

# All tokens map to the same bit, so the bitmap filter cannot prune any candidate pair.
TOKEN_SETS = [
    set(random.Random(n).sample(range(0, 128 * 80, 128), 10)) for n in range(2000)
]


def table(spark, sets: list[set], set_ids: range):
    rows = [(n, sorted(sets[n])) for n in set_ids]
    return materialize(
        create_small_table(spark, rows, "fingerprint int, members array<int>")
    )


def filter_pairs_by_jaccard(sets: list[set], pairs) -> list[tuple]:
    return [
        (a, b)
        for a, b in pairs
        if 10 * len(sets[a] & sets[b]) > 3 * len(sets[a] | sets[b])
    ]


def collect_normalized_pairs(matches) -> list[tuple]:
    return collect_sorted(
        matches.selectExpr("least(src_id, dst_id)", "greatest(src_id, dst_id)")
    )


def test_self_join_does_not_shuffle_false_positives(spark, shuffled_bytes):
    actual = collect_normalized_pairs(
        JaccardJoin().exact(table(spark, TOKEN_SETS, range(2000)))
    )
    assert shuffled_bytes() < 900 * len(TOKEN_SETS)
    assert actual == filter_pairs_by_jaccard(TOKEN_SETS, combinations(range(2000), 2))


def test_hot_key_tiling_emits_each_match_once(spark, as_if_huge):
    sets = [{0, 1, *random.Random(n).sample(range(2, 30), n % 9)} for n in range(200)]
    actual = collect_normalized_pairs(
        JaccardJoin().exact(table(spark, sets, range(200)))
    )
    assert actual == filter_pairs_by_jaccard(sets, combinations(range(200), 2))


def test_probe_does_not_shuffle_false_positives(spark, shuffled_bytes):
    join = JaccardJoin()
    indexed_ids = range(1000)
    probe_ids = range(1000, 2000)
    indexed_sets = StaticTable(table(spark, TOKEN_SETS, indexed_ids), ["fingerprint"])
    index = StaticTable(join.index(indexed_sets.read()), ["key"])
    actual = collect_sorted(
        join.probe(index, indexed_sets, table(spark, TOKEN_SETS, probe_ids)).select(
            "src_id", "dst_id"
        )
    )
    assert shuffled_bytes() < 900 * len(TOKEN_SETS)
    assert actual == filter_pairs_by_jaccard(
        TOKEN_SETS, product(indexed_ids, probe_ids)
    )


def test_probe_shuffles_compact_members_without_bitmaps(spark, shuffled_bytes):
    sets = [set(random.Random(n % 1900).sample(range(1000), 30)) for n in range(2000)]
    join = JaccardJoin()
    indexed_ids = range(1800)
    probe_ids = range(1800, 2000)
    indexed_sets = StaticTable(table(spark, sets, indexed_ids), ["fingerprint"])
    index = StaticTable(join.index(indexed_sets.read()), ["key"])
    actual = collect_sorted(
        join.probe(index, indexed_sets, table(spark, sets, probe_ids)).select(
            "src_id", "dst_id"
        )
    )
    assert shuffled_bytes() < 1350 * len(sets)
    assert actual == filter_pairs_by_jaccard(sets, product(indexed_ids, probe_ids))


def test_members_wider_than_16_bits_do_not_collide(spark):
    sets = [
        {1, 2, 3},
        {1, 2, 4},
        {2**16 + 1, 2**16 + 2, 2**16 + 3},
        {2**16 + 1, 2**16 + 2},
    ]
    assert collect_normalized_pairs(
        JaccardJoin().exact(table(spark, sets, range(4)))
    ) == [(0, 1), (2, 3)]


def test_hot_key_does_not_replicate_other_sets_with_same_head_token(
    spark, as_if_huge, shuffled_bytes
):
    rare_tokens = [random.Random(n).sample(range(2, 30_000), 8) for n in range(4000)]
    sets = [{0, *rare_tokens[n], *([1] if n < 800 else [])} for n in range(4000)]
    actual = collect_normalized_pairs(
        JaccardJoin().exact(table(spark, sets, range(4000)))
    )
    assert shuffled_bytes() < 900 * len(sets)
    assert actual == filter_pairs_by_jaccard(sets, combinations(range(800), 2))
