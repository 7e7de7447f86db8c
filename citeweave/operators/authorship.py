"""Find pairs of papers that share at least two authors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.sets import intersection_size
from citeweave.functions.text import cleaned_authors
from citeweave.functions.vectors import fingerprint
from citeweave.operators.copies import expand_to_member_pairs
from citeweave.operators.pairs import endpoint_columns, join_ends
from citeweave.operators.skew import lookup, tiled_join, repartition_if_small
from citeweave.sources.catalog import PAIR_KEYS
from citeweave.sources.storage import materialize

LONG_AUTHOR_LIST_THRESHOLD = 32


def find_coauthored_pairs(
    papers: DataFrame, long_list: int = LONG_AUTHOR_LIST_THRESHOLD
) -> DataFrame:
    """Return distinct pairs of dated papers sharing two or more cleaned names, with their years.

    Author lists are joined on name pairs, so every candidate is a match and a single prolific
    author generates no candidates. Lists with more than ``long_list`` names would produce too many
    pairs, so they are joined on single names instead. Their most frequent name can be skipped
    (prefix filtering), because any match shares a second name. Both strategies are exact.
    """
    paper_authors = materialize(
        repartition_if_small(papers.filter("pub_year IS NOT NULL"))
        .withColumn("names", F.sort_array(cleaned_authors(F.col("authors"))))
        .withColumn("fingerprint", fingerprint(F.col("names")))
        .selectExpr("fingerprint", "names", "paper_id", "pub_year AS year")
    ).filter("size(names) >= 2")
    author_lists = materialize(paper_authors.select("fingerprint", "names").distinct())

    name_pair_keys = (
        author_lists.filter(F.size("names") <= long_list)
        .selectExpr("fingerprint", "names", "explode(names) AS first")
        .selectExpr("fingerprint", "first", "explode(names) AS second")
        .filter("first < second")
        .selectExpr("fingerprint", "xxhash64(first, second) AS key")
    )
    name_keys = _explode_name_keys(author_lists)
    long_list_keys = _explode_name_keys(
        author_lists.filter(F.size("names") > long_list)
    )
    prefix_keys = materialize(
        lookup(long_list_keys, materialize(name_keys.groupBy("key").count()), ["key"])
        .groupBy("fingerprint")
        .agg(F.expr("sort_array(collect_list(struct(count, key))).key AS keys"))
        .selectExpr("fingerprint", "explode(slice(keys, 1, size(keys) - 1)) AS key")
    )

    candidates = _join_on_author_key(name_pair_keys, name_pair_keys).union(
        _join_on_author_key(prefix_keys, name_keys)
    )
    matches = (
        join_ends(materialize(candidates.distinct()), author_lists, key="fingerprint")
        .select(
            *PAIR_KEYS,
            intersection_size(*endpoint_columns("names")).alias("shared_names")
        )
        .filter("shared_names >= 2")
    )
    return expand_to_member_pairs(matches, paper_authors.drop("names"))


def _explode_name_keys(author_lists: DataFrame) -> DataFrame:
    names = author_lists.selectExpr("fingerprint", "explode(names) AS name")
    return names.selectExpr("fingerprint", "xxhash64(name) AS key")


def _join_on_author_key(left: DataFrame, right: DataFrame) -> DataFrame:
    pairs = tiled_join(left.toDF("one", "key"), right.toDF("other", "key"), ["key"])
    return pairs.selectExpr(
        "least(one, other) AS src_id", "greatest(one, other) AS dst_id"
    )
