"""Check that title joins make Spark sort one row per prefix token, not one per join key."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from citeweave.functions.sets import minhash_sample
from citeweave.operators.set_join import JaccardJoin
from citeweave.operators.skew import HOT_KEY_ROWS
from citeweave.operators.titles import TitleSets, evaluate_minhash_tradeoff
from citeweave.sources.storage import create_small_table
from tests.support import settings
from tests.test_set_join_volume import (
    filter_pairs_by_jaccard,
    table,
    collect_normalized_pairs,
)

TOKEN_SETS = [set(random.Random(n).sample(range(200), 10)) for n in range(1000)]


def get_max_output_rows(df) -> int:
    """Execute the DataFrame and return the largest output row count of any physical plan node."""

    def get_subtree_max_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return get_subtree_max_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return get_subtree_max_rows(node.plan())
        row_metric = node.metrics().get("numOutputRows")
        children = node.children()
        child_row_counts = (
            get_subtree_max_rows(children.apply(n)) for n in range(children.size())
        )
        return max(
            [
                row_metric.get().value() if row_metric.isDefined() else 0,
                *child_row_counts,
            ]
        )

    df.collect()
    return get_subtree_max_rows(df._jdf.queryExecution().executedPlan())


# Three-token keys use a prefix of length 9. Matching very small sets still requires two-token
# keys, which use a prefix of length 8.
@pytest.mark.parametrize(("key_size", "prefix_members"), [(2, 8), (3, 9 + 8)])
def test_exact_join_does_not_emit_row_per_key(spark, key_size, prefix_members):
    matches_df = JaccardJoin(key_size=key_size).exact(
        table(spark, TOKEN_SETS, range(1000))
    )
    assert get_max_output_rows(matches_df) <= prefix_members * len(TOKEN_SETS)
    assert collect_normalized_pairs(matches_df) == filter_pairs_by_jaccard(
        TOKEN_SETS, combinations(range(1000), 2)
    )


def test_join_group_can_span_arrow_batches(spark):
    small_batch_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.execution.arrow.maxBytesPerBatch": "1k",
    }
    with settings(spark, small_batch_conf):
        actual = collect_normalized_pairs(
            JaccardJoin().exact(table(spark, TOKEN_SETS, range(1000)))
        )
    assert actual == filter_pairs_by_jaccard(TOKEN_SETS, combinations(range(1000), 2))


def test_frequent_prefix_token_without_hot_key_keeps_all_matches(spark):
    sets = [
        {0, *random.Random(n % 2900).sample(range(1, 9000), 5), 9000 + n}
        for n in range(3000)
    ]
    with settings(spark, {HOT_KEY_ROWS: "100"}):
        actual = collect_normalized_pairs(
            JaccardJoin().exact(table(spark, sets, range(3000)))
        )
    assert actual == filter_pairs_by_jaccard(sets, combinations(range(3000), 2))


@pytest.mark.parametrize("key_size", [2, 3])
def test_near_duplicates_sharing_many_keys_match_once(spark, key_size):
    sets = [{n, *random.Random(n).sample(range(1000, 1012), 10)} for n in range(300)]
    actual = collect_normalized_pairs(
        JaccardJoin(key_size=key_size).exact(table(spark, sets, range(300)))
    )
    assert actual == list(combinations(range(300), 2))


def test_minhash_tradeoff_counts_matches_without_row_per_key(spark):
    papers = [
        (n, " ".join(f"word{token}" for token in TOKEN_SETS[n % 900]))
        for n in range(1000)
    ]
    titles = TitleSets.of(
        create_small_table(spark, papers, "paper_id bigint, title string")
    )
    bucket_sets = [set(row.members) for row in titles.papers.collect()]
    assert get_max_output_rows(titles.matches()) <= 10 * len(papers)
    exact_pairs = evaluate_minhash_tradeoff(titles, [15]).first().exact_pairs
    assert exact_pairs == len(
        filter_pairs_by_jaccard(bucket_sets, combinations(range(1000), 2))
    )


def test_minhash_join_does_not_emit_row_per_key(spark):
    matches_df = JaccardJoin().minhash(table(spark, TOKEN_SETS, range(1000)))
    assert get_max_output_rows(matches_df) <= 10 * len(TOKEN_SETS)
    assert collect_normalized_pairs(matches_df) == filter_pairs_by_jaccard(
        TOKEN_SETS, combinations(range(1000), 2)
    )


def test_minhash_join_keeps_all_matches_sharing_a_sampled_key(spark):
    sets = [set(random.Random(n).sample(range(90), 40)) for n in range(150)]
    sets_df = table(spark, sets, range(150))
    samples_df = sets_df.select("fingerprint", minhash_sample(F.col("members"), 8))
    samples = {n: set(sample) for n, sample in samples_df.collect()}
    # For 40-token sets, join keys use a prefix of 23 in the earlier set and 29 in the later one.
    src_prefixes, dst_prefixes = (
        [samples[n] & {*sorted(sets[n])[:size]} for n in range(150)]
        for size in (23, 29)
    )
    candidate_pairs = [
        (a, b)
        for a, b in combinations(range(150), 2)
        if len(src_prefixes[a] & dst_prefixes[b]) >= 2
    ]
    assert (
        collect_normalized_pairs(JaccardJoin().minhash(sets_df, samples=8))
        == filter_pairs_by_jaccard(sets, candidate_pairs)
        != []
    )
