"""Unsupervised citation prediction, assuming the newer of two related papers cites the older."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions.scores import link_scores
from citeweave.operators.copies import join_members, expand_to_member_pairs
from citeweave.operators.pairs import endpoint_columns, join_ends
from citeweave.operators.set_join import MAX_DISTANCE, add_jaccard_distance
from citeweave.operators.titles import Method, TitleSets
from citeweave.operators.years import NUM_ERAS, YearHistogram
from citeweave.sources.catalog import PAIR_KEYS
from citeweave.sources.storage import materialize, create_small_table

# SQL predicates on era and year gap that decide whether two similar papers are linked.
YEAR_RULES = {
    "any": "true",
    "same_cluster": "same_cluster",
    "same_cluster_close": "same_cluster AND year_gap < 4",
}
YEAR_COLUMN_RENAMES = {"src_pub_year": "src_year", "dst_pub_year": "dst_year"}


def orient_newer_to_older(pairs: DataFrame) -> DataFrame:
    """Direct each pair from the newer paper to the older; equal years yield both directions.

    ``pairs`` must contain each pair once, with ``src_id``, ``dst_id``, ``src_year`` and
    ``dst_year``. Pairs with a null year are dropped.
    """
    directed_columns = ("src_id", "dst_id", "src_year", "dst_year")
    symmetrize_expr = """inline(array(
        struct(src_id, dst_id, src_year, dst_year),
        struct(dst_id AS src_id, src_id AS dst_id, dst_year AS src_year, src_year AS dst_year)))"""
    other_columns = [name for name in pairs.columns if name not in directed_columns]
    return pairs.selectExpr(symmetrize_expr, *other_columns).filter(
        "src_year >= dst_year"
    )


def find_title_candidates(
    titles: TitleSets, method: Method = "exact", max_distance: Fraction = MAX_DISTANCE
) -> DataFrame:
    """Find links between dated papers with similar titles, with both years and the ``distance``."""
    dated_papers = titles.papers.selectExpr(
        "fingerprint", "paper_id", "pub_year AS year"
    ).dropna()
    matches = titles.matches(method, max_distance, ("paper_id", "pub_year"))
    matches = matches.withColumnsRenamed(YEAR_COLUMN_RENAMES).drop(
        "shared_buckets", "union_buckets"
    )
    return orient_newer_to_older(expand_to_member_pairs(matches, dated_papers))


def title_links(
    titles: TitleSets,
    years: YearHistogram,
    method: Method = "exact",
    max_distance: Fraction = MAX_DISTANCE,
    num_eras: int = NUM_ERAS,
    max_year_gap: int | None = None,
) -> DataFrame:
    """Find title candidates within each era; titles from different eras are never compared."""
    titles_by_era = titles.by_era(years.cluster_id(F.col("pub_year"), num_eras))
    return filter_within_eras(
        find_title_candidates(titles_by_era, method, max_distance),
        years,
        num_eras,
        max_year_gap,
    )


def matches_to_candidates(matches: DataFrame, papers: DataFrame) -> DataFrame:
    """Convert ``(id_a, id_b, distance)`` matches to links like those of ``find_title_candidates``."""
    pairs = materialize(
        matches.selectExpr("id_a AS src_id", "id_b AS dst_id", "distance")
    )
    return orient_newer_to_older(
        join_ends(pairs, papers.selectExpr("paper_id", "pub_year AS year"))
    )


def same_cluster(years: YearHistogram, num_eras: int = NUM_ERAS) -> Column:
    """Return whether ``src_year`` and ``dst_year`` belong to the same era."""
    src_era, dst_era = (
        years.cluster_id(year, num_eras) for year in endpoint_columns("year")
    )
    return (src_era == dst_era).alias("same_cluster")


def filter_within_eras(
    candidates: DataFrame,
    years: YearHistogram,
    num_eras: int = NUM_ERAS,
    max_year_gap: int | None = None,
) -> DataFrame:
    """Keep same-era candidates within ``max_year_gap``, if given, and add their ``cluster_id``."""
    filtered = candidates.filter(same_cluster(years, num_eras))
    if max_year_gap is not None:
        filtered = filtered.filter(
            F.expr("bigint(src_year) - dst_year") <= max_year_gap
        )
    cluster_id = years.cluster_id(F.col("src_year"), num_eras).alias("cluster_id")
    return filtered.select(*PAIR_KEYS, "src_year", "dst_year", cluster_id, "distance")


def compute_metrics_from_counts(
    titles: TitleSets, years: YearHistogram, citations: DataFrame
) -> DataFrame:
    """Compute ``title_links`` metrics for each ``counting`` mode without enumerating the links."""
    titles_by_era = titles.by_era(years.cluster_id(F.col("pub_year")))
    counts = _count_predictions_and_hits(titles_by_era, citations).filter(
        same_cluster(years)
    )

    def build_totals(counting_mode: str, weight_expr: str) -> Column:
        sums = (
            F.expr(f"coalesce(sum({name} * {weight_expr}), 0) AS {name}")
            for name in ("predicted", "hits")
        )
        true_edges = F.lit(num_citations).cast("long").alias("true_edges")
        return F.struct(F.lit(counting_mode).alias("counting"), true_edges, *sums)

    num_citations = citations.count()
    totals_by_mode = F.array(
        build_totals("distinct", "1"),
        build_totals("per_match", "IF(src_year = dst_year, 1, 2)"),
    )
    aggregated = counts.filter(F.col("tenths") < int(MAX_DISTANCE * 10)).agg(
        totals_by_mode.alias("totals")
    )
    return aggregated.select(F.inline("totals")).select("*", *link_scores())


def sweep_link_rules(
    titles: TitleSets, years: YearHistogram, citations: DataFrame
) -> DataFrame:
    """Compute link metrics for distance thresholds 0.1 to 0.7 under each of the ``YEAR_RULES``.

    Links are never enumerated. Predictions are derived from paper counts per title set and year,
    and true positives from applying the rules to the distinct ground-truth ``citations``.
    """
    thresholds = range(1, int(MAX_DISTANCE * 10) + 1)
    rule_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in YEAR_RULES.items()
    )
    counts = (
        _count_predictions_and_hits(titles, citations)
        .groupBy(
            "tenths",
            F.expr("abs(bigint(src_year) - dst_year) AS year_gap"),
            same_cluster(years),
        )
        .agg(F.sum("predicted").alias("predicted"), F.sum("hits").alias("hits"))
        .withColumn(
            "rule_name", F.explode(F.expr(f"array_compact(array({rule_exprs}))"))
        )
        .withColumn("limit_tenths", F.explode(F.lit(list(thresholds))))
        .filter("tenths < limit_tenths")
    )
    grid_rows = [(threshold, name) for threshold in thresholds for name in YEAR_RULES]
    grid = create_small_table(
        citations.sparkSession, grid_rows, "limit_tenths int, rule_name string"
    )
    return (
        grid.unionByName(counts, allowMissingColumns=True)
        .groupBy(grid.columns)
        .agg(
            F.sum("predicted").alias("predicted"),
            F.lit(citations.count()).cast("long").alias("true_edges"),
            F.sum("hits").alias("hits"),
        )
        .fillna(0)
        .select("*", *link_scores())
    )


def _count_predictions_and_hits(titles: TitleSets, citations: DataFrame) -> DataFrame:
    """Return partial ``predicted`` and ``hits`` counts, with years and distance in ``tenths``."""
    dated_papers = titles.papers.withColumnRenamed("pub_year", "year").filter(
        "year IS NOT NULL"
    )
    title_year_counts = materialize(dated_papers.groupBy("fingerprint", "year").count())
    count_renames = {"src_copies": "src_count", "dst_copies": "dst_count"}
    matches = titles.matches(carried=("pub_year", "copies")).withColumnsRenamed(
        YEAR_COLUMN_RENAMES | count_renames
    )
    predictions = join_members(matches, title_year_counts).selectExpr(
        "*",
        """CASE WHEN src_id IS NULL OR src_id != dst_id
                THEN src_count * dst_count * IF(src_year = dst_year, 2, 1)
                WHEN src_year = dst_year THEN src_count * (src_count - 1)
                WHEN src_year > dst_year THEN src_count * dst_count END AS predicted""",
    )
    dated_citations = join_ends(
        citations.filter("src_id != dst_id"), dated_papers.drop("fingerprint")
    )
    hits = add_jaccard_distance(
        dated_citations.filter("src_year >= dst_year")
    ).withColumn("hits", F.lit(1))
    combined = predictions.drop("src_id", "dst_id").unionByName(
        hits, allowMissingColumns=True
    )
    return combined.selectExpr(
        "*", "10 * (union_buckets - shared_buckets) DIV union_buckets AS tenths"
    )
