"""Jaccard similarity matching of titles represented as sets of hash buckets."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import Literal, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions.scores import safe_divide
from citeweave.functions.sets import first_matching_minhash_index, minhash_signature
from citeweave.functions.vectors import constant_array, fingerprint
from citeweave.operators.copies import expand_to_paper_pairs
from citeweave.operators.pairs import ENDPOINTS, endpoint_columns
from citeweave.operators.set_join import MAX_DISTANCE, JaccardJoin, choose_key_size
from citeweave.operators.skew import repartition_if_small
from citeweave.operators.tfidf import TITLE, HashingConfig, IdfWeights, fit_term_counts
from citeweave.sources.storage import materialize

HASH_TABLES = 15
# Paper columns that are populated only for groups containing a single paper.
SINGLETON_COLUMNS = ("paper_id", "pub_year")

Method = Literal["exact", "minhash"]


def build_bucket_sets(
    counts_df: DataFrame, weights: IdfWeights, config: HashingConfig = TITLE
) -> DataFrame:
    """Replace term counts with ``members``, the buckets with nonzero IDF, and their fingerprint.

    Members are sorted by ascending document frequency. Rows with an empty set are dropped.
    """
    doc_freq = constant_array(weights.doc_freq[config], "bigint")
    bucket_freqs = F.transform(
        F.map_keys(config.vector),
        lambda bucket: F.struct(
            F.get(doc_freq, bucket).alias("doc_freq"), bucket.alias("bucket")
        ),
    )
    nonzero_idf = F.filter(
        bucket_freqs, lambda entry: entry["doc_freq"] != weights.papers
    )
    sets = (
        repartition_if_small(counts_df)
        .withColumn("members", F.sort_array(nonzero_idf)["bucket"])
        .withColumn("fingerprint", fingerprint(F.col("members")))
    )
    return materialize(sets.drop(config.vector)).filter("size(members) > 0")


@dataclass(frozen=True)
class TitleSets:
    """The ``papers`` with their title bucket sets, and ``groups`` of papers with identical sets.

    Each group has its size in ``copies``, plus the ``SINGLETON_COLUMNS`` (null if ``copies > 1``).
    """

    papers: DataFrame
    groups: DataFrame
    weights: IdfWeights

    @classmethod
    def of(cls, papers: DataFrame, config: HashingConfig = TITLE) -> Self:
        """Hash the titles into bucket sets, preserving the other columns of ``papers``."""
        counts_df, weights = fit_term_counts(repartition_if_small(papers), [config])
        bucket_sets = build_bucket_sets(counts_df, weights, config)
        return cls(bucket_sets, _group_papers(bucket_sets), weights)

    @property
    def sets(self) -> DataFrame:
        """The distinct bucket sets with their paper count in ``copies``."""
        return self.groups.drop(*SINGLETON_COLUMNS)

    def by_era(self, era: Column) -> Self:
        """Drop papers with a null ``pub_year`` and restrict matching to the same ``era``."""
        papers = self.papers.filter("pub_year IS NOT NULL").withColumn("era", era)
        papers = papers.withColumn(
            "fingerprint", fingerprint(F.col("members"), F.col("era"))
        )
        return replace(self, papers=papers, groups=_group_papers(papers, "era"))

    def matches(
        self,
        method: Method = "exact",
        max_distance: Fraction = MAX_DISTANCE,
        carried: tuple[str, ...] = (),
    ) -> DataFrame:
        """Return pairs of similar sets, plus a self-pair for each set shared by multiple papers.

        Each ``carried`` column ``x`` of ``groups`` is passed through as ``src_x`` and ``dst_x``.
        """
        has_no_era = "era" not in self.groups.columns
        join = JaccardJoin(max_distance, carried=carried, plain_fingerprints=has_no_era)
        if method == "exact":
            similar_pairs = replace(
                join, key_size=choose_key_size(self.weights.papers)
            ).exact(self.groups)
        elif method == "minhash":
            similar_pairs = join.minhash(self.groups)
        else:
            raise ValueError(
                f"Unknown matching method {method!r}; use 'exact' or 'minhash'."
            )
        self_pairs = self.groups.filter("copies > 1").selectExpr(
            "fingerprint AS src_id",
            "fingerprint AS dst_id",
            "size(members) AS shared_buckets",
            "size(members) AS union_buckets",
            "0D AS distance",
            *(
                f"{name} AS {endpoint}_{name}"
                for name in carried
                for endpoint in ENDPOINTS
            ),
        )
        return similar_pairs.unionByName(self_pairs)

    def pairs(
        self, method: Method = "exact", max_distance: Fraction = MAX_DISTANCE
    ) -> DataFrame:
        """Return pairs of papers with similar titles, with ``id_a < id_b``."""
        return expand_to_paper_pairs(
            self.matches(method, max_distance, ("paper_id",)), self.papers
        )


def evaluate_minhash_tradeoff(
    titles: TitleSets, table_counts: Sequence[int]
) -> DataFrame:
    """Compute recall and hash collisions for each number of MinHash tables.

    Paper pairs are counted from group sizes and never enumerated. Set matches grow quadratically
    with the number of papers, so they are aggregated map-side in the task that finds them.
    """
    signature = minhash_signature(F.col("members"), max(table_counts))
    minhashes = repartition_if_small(titles.sets).select(
        "copies", F.posexplode(signature).alias("place", "value")
    )

    matches = titles.matches(carried=("members", "copies")).select(
        first_matching_minhash_index(
            *endpoint_columns("members"), max(table_counts)
        ).alias("table_no"),
        F.expr(
            "IF(src_id = dst_id, src_copies * (src_copies - 1) DIV 2, src_copies * dst_copies)"
        ).alias("pairs"),
        "distance",
    )
    collisions = minhashes.groupBy(F.expr("place + 1 AS table_no"), "value").agg(
        F.expr("sum(copies) * (sum(copies) - 1) DIV 2 AS collisions")
    )

    def build_totals(num_tables: int):
        table_filter = f"FILTER (WHERE table_no BETWEEN 1 AND {num_tables})"
        return F.struct(
            F.lit(num_tables).alias("hash_tables"),
            F.expr("sum(pairs) AS exact_pairs"),
            F.expr(f"sum(pairs * (1 - pow(distance, {num_tables}))) AS expected_pairs"),
            F.expr(f"sum(pairs) {table_filter} AS found_pairs"),
            F.expr(f"sum(collisions) {table_filter} AS collisions"),
        )

    return (
        matches.unionByName(collisions, allowMissingColumns=True)
        .agg(F.array(*map(build_totals, table_counts)).alias("totals"))
        .select(F.inline("totals"))
        .fillna(0)
        .select(
            "hash_tables",
            "exact_pairs",
            safe_divide(F.col("expected_pairs"), F.col("exact_pairs")).alias(
                "expected_recall"
            ),
            "found_pairs",
            safe_divide(F.col("found_pairs"), F.col("exact_pairs")).alias(
                "found_recall"
            ),
            "collisions",
        )
    )


def _group_papers(papers: DataFrame, *extra_keys: str) -> DataFrame:
    group_size = F.count("*")
    available_cols = [name for name in SINGLETON_COLUMNS if name in papers.columns]
    singleton_aggs = (
        F.when(group_size == 1, F.min(name)).alias(name) for name in available_cols
    )
    grouped = papers.groupBy("fingerprint", "members", *extra_keys)
    return materialize(grouped.agg(group_size.alias("copies"), *singleton_aggs))
