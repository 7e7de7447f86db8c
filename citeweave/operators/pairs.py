"""Operations on tables of ordered ``(src_id, dst_id)`` pairs, including joins to paper tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.operators.skew import can_broadcast, find_hot_keys, salted_join
from citeweave.sources.catalog import PAIR_KEYS
from citeweave.sources.storage import materialize

ENDPOINTS = ("src", "dst")


def join_ends(
    pairs: DataFrame,
    table: DataFrame,
    how: str = "inner",
    key: str = "paper_id",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``table`` to both endpoints, adding each column ``x`` as ``src_x`` and ``dst_x``.

    ``table`` must have one row per ``key``. An inner join drops pairs with an unmatched endpoint.
    This is equivalent to one ``lookup`` per endpoint. Both joins use the same salts, so Spark can
    reuse a single shuffle or broadcast of the table.
    """
    if can_broadcast(table):
        table, hot_keys = F.broadcast(table), {}
    else:
        key_source = pairs if keys_from is None else keys_from
        hot_keys = find_hot_keys(
            key_source.select(F.explode(F.array(*PAIR_KEYS)).alias(key)), [key]
        )
    joined = pairs
    # Join dst first: its columns go through the next shuffle, and cited papers repeat most and compress best.
    for endpoint in reversed(ENDPOINTS):
        prefixed = table.toDF(
            *(f"{endpoint}_{'id' if name == key else name}" for name in table.columns)
        )
        joined = salted_join(joined, prefixed, [f"{endpoint}_id"], hot_keys, how)
    added_columns = [
        f"{endpoint}_{name}"
        for endpoint in ENDPOINTS
        for name in table.columns
        if name != key
    ]
    return joined.select(*pairs.columns, *added_columns)


def endpoint_columns(name: str) -> tuple[Column, Column]:
    """Return the ``src_<name>`` and ``dst_<name>`` columns added by ``join_ends``."""
    return F.col(f"src_{name}"), F.col(f"dst_{name}")


def pair_key() -> Column:
    """Concatenate the two ids into a display string. Joins use the id columns instead."""
    return F.concat_ws(" ", *PAIR_KEYS).alias("pair_key")


def between_papers(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    """Keep pairs whose ids both appear in ``papers``, preserving duplicates."""
    return join_ends(pairs, papers.select("paper_id"))


def build_simple_edges(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    """Materialize the distinct edges between known papers, excluding self-loops."""
    valid_pairs = between_papers(
        pairs.select(PAIR_KEYS).filter("src_id != dst_id"), papers
    )
    return materialize(valid_pairs.distinct())


def with_edge_status(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    """Add ``status``: ``'valid'``, or the first edge validation check the labeled pair fails."""
    status_expr = """CASE WHEN src_id IS NULL OR dst_id IS NULL THEN 'null_id'
                     WHEN label IS NULL OR label NOT IN (0, 1) THEN 'bad_label'
                     WHEN src_known IS NULL THEN 'unknown_src'
                     WHEN dst_known IS NULL THEN 'unknown_dst'
                     ELSE 'valid' END AS status"""
    known_papers = papers.selectExpr("paper_id", "true AS known")
    return join_ends(pairs, known_papers, "left").selectExpr(
        *pairs.columns, status_expr
    )


def with_scoring_status(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    """Add ``status``: ``'scored'`` if a model can score the pair, otherwise the reason it cannot."""
    status_expr = """CASE WHEN src_dated IS NULL OR dst_dated IS NULL THEN 'unknown_paper'
                     WHEN src_dated AND dst_dated THEN 'scored'
                     ELSE 'no_year' END AS status"""
    year_flags = papers.selectExpr("paper_id", "pub_year IS NOT NULL AS dated")
    return join_ends(pairs, year_flags, "left").selectExpr(*pairs.columns, status_expr)


def union_with_roles(train_pairs: DataFrame, scoring_pairs: DataFrame) -> DataFrame:
    """Union training and scoring pairs, tagged by ``pair_role``, to compute features in one pass."""
    return train_pairs.withColumn("pair_role", F.lit("train")).unionByName(
        scoring_pairs.withColumn("pair_role", F.lit("score")), allowMissingColumns=True
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions in a single pass."""
    other_columns = [name for name in pairs.columns if name not in PAIR_KEYS]
    symmetrize_expr = "inline(array(struct(src_id, dst_id), struct(dst_id AS src_id, src_id AS dst_id)))"
    return pairs.selectExpr(symmetrize_expr, *other_columns)


def to_undirected(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs regardless of direction, dropping self-loops and putting the lower id first."""
    ordered_id_exprs = (
        "least(src_id, dst_id) AS src_id",
        "greatest(src_id, dst_id) AS dst_id",
    )
    return pairs.filter("src_id != dst_id").selectExpr(*ordered_id_exprs).distinct()


def compute_degrees(links: DataFrame) -> DataFrame:
    """Compute the ``degree`` of each ``paper_id`` that appears in links from ``to_undirected``."""
    endpoints = links.select(F.explode(F.array(*PAIR_KEYS)).alias("paper_id"))
    return endpoints.groupBy("paper_id").agg(F.count("*").alias("degree"))
