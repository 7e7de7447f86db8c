"""Match expansion for duplicates: papers with the same token set, vector or author list.

Similarity joins run on rows deduplicated by ``fingerprint``, so any number of duplicates costs the
same as one paper. Matches are expanded to paper pairs last, and only if the output requires them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.operators.pairs import ENDPOINTS
from citeweave.operators.skew import fanout_join
from citeweave.sources.catalog import PAIR_KEYS
from citeweave.sources.storage import materialize


def join_members(matches: DataFrame, members: DataFrame) -> DataFrame:
    """Join each fingerprint match (``src_id``, ``dst_id``) to all members of both fingerprints.

    Each column ``x`` of ``members`` becomes ``src_x`` and ``dst_x``. ``matches`` may already have
    all of these columns, with nulls for an endpoint that does not resolve to a single member. Rows
    without such nulls skip the shuffle, and their fingerprints, which would dominate the row size,
    are set to null.
    """
    member_cols = [
        f"{endpoint}_{name}"
        for endpoint in ENDPOINTS
        for name in members.columns
        if name != "fingerprint"
    ]
    if not set(member_cols) <= set(matches.columns):
        return _join_both_ends(matches, members)
    needs_join = F.expr(" OR ".join(f"{name} IS NULL" for name in member_cols))
    materialized = materialize(
        matches.withColumns({key: F.when(needs_join, F.col(key)) for key in PAIR_KEYS})
    )
    joined = _join_both_ends(
        materialized.filter("src_id IS NOT NULL").drop(*member_cols), members
    )
    return joined.unionByName(materialized.filter("src_id IS NULL"))


def expand_to_member_pairs(matches: DataFrame, members: DataFrame) -> DataFrame:
    """Like ``join_members``, but return each pair once, with paper ids replacing fingerprints.

    A self-match expands to all pairs of papers that share that fingerprint.
    """
    return (
        join_members(matches, members)
        .filter("src_id IS NULL OR src_id != dst_id OR src_paper_id < dst_paper_id")
        .drop(*PAIR_KEYS)
        .withColumnsRenamed({"src_paper_id": "src_id", "dst_paper_id": "dst_id"})
    )


def expand_to_paper_pairs(matches: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``expand_to_member_pairs`` as ``id_a < id_b``, preserving other match columns."""
    pairs = expand_to_member_pairs(matches, members.select("fingerprint", "paper_id"))
    value_cols = [name for name in pairs.columns if name not in PAIR_KEYS]
    return pairs.selectExpr(
        "least(src_id, dst_id) AS id_a", "greatest(src_id, dst_id) AS id_b", *value_cols
    )


def _join_both_ends(matches: DataFrame, members: DataFrame) -> DataFrame:
    for endpoint in ENDPOINTS:
        prefixed_cols = (
            f"{endpoint}_{'id' if name == 'fingerprint' else name}"
            for name in members.columns
        )
        matches = fanout_join(
            materialize(matches), members.toDF(*prefixed_cols), [f"{endpoint}_id"]
        )
    return matches
