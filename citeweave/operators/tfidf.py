"""Hashed TF-IDF vectors of titles and abstracts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.text import hash_buckets, is_blank, token_hashes, tokens
from citeweave.functions.vectors import (
    bind_once,
    constant_array,
    count_vector,
    l2_normalize,
)
from citeweave.sources.storage import materialize, create_small_table


class HashingConfig(NamedTuple):
    """A text column and the number of buckets that its tokens are hashed into."""

    text_field: str
    width: int

    @property
    def vector(self) -> str:
        """Name of the column that holds the field's vector."""
        return f"{self.text_field}_vector"


TEXT_FIELDS = ("title", "abstract")
TITLE = HashingConfig("title", 1000)
NARROW_ABSTRACT = HashingConfig("abstract", 10)
ABSTRACT = HashingConfig("abstract", 1000)
WIDE_ABSTRACT = HashingConfig("abstract", 2000)

WEIGHTS_SCHEMA = "text_field string, width int, bucket int, doc_freq bigint, papers bigint, idf double"


@dataclass(frozen=True)
class IdfWeights:
    """Document frequencies per bucket. Their size depends on the hash widths, not on the data."""

    papers: int
    doc_freq: Mapping[HashingConfig, np.ndarray]

    @classmethod
    def fit(cls, papers: DataFrame, configs: Sequence[HashingConfig]) -> Self:
        """Fit the weights for all configs in a single pass. Expects one row per paper."""
        hashes = {c.text_field: token_hashes(F.col(c.text_field)) for c in configs}
        buckets = {
            c: F.array_distinct(hash_buckets(F.col(c.text_field), c.width))
            for c in configs
        }
        return cls.count(papers.withColumns(hashes), buckets)

    @classmethod
    def count(
        cls, papers: DataFrame, bucket_cols: Mapping[HashingConfig, Column]
    ) -> Self:
        """Compute document frequencies from each paper's distinct buckets for every config."""
        total_bucket = F.array(F.lit(0))
        bucket_counts = (
            papers.select(F.posexplode(F.array(total_bucket, *bucket_cols.values())))
            .select("pos", F.explode("col").alias("bucket"))
            .groupBy("pos", "bucket")
            .count()
        )
        doc_freqs = [
            np.zeros(width, np.int64) for width in (1, *(c.width for c in bucket_cols))
        ]
        for position, bucket, count in bucket_counts.collect():
            doc_freqs[position][bucket] = count
        return cls(int(doc_freqs[0][0]), dict(zip(bucket_cols, doc_freqs[1:])))

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load the weights from a DataFrame produced by ``to_table``."""
        rows = table.collect()
        configs = sorted({HashingConfig(row.text_field, row.width) for row in rows})
        doc_freq = {config: np.zeros(config.width, np.int64) for config in configs}
        for row in rows:
            doc_freq[HashingConfig(row.text_field, row.width)][
                row.bucket
            ] = row.doc_freq
        return cls(rows[0].papers, doc_freq)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per config and bucket, including unused buckets."""
        rows = [
            (*config, bucket, int(count), self.papers, float(idf))
            for config, counts in self.doc_freq.items()
            for bucket, (count, idf) in enumerate(zip(counts, self.idf(config)))
        ]
        return create_small_table(spark, rows, WEIGHTS_SCHEMA)

    def idf(self, config: HashingConfig) -> np.ndarray:
        """Return the smoothed IDF, ``ln((papers + 1) / (doc_freq + 1))``, of every bucket."""
        return np.log((self.papers + 1) / (self.doc_freq[config] + 1))

    def adjusted(self, added: Self, removed: Self) -> Self:
        """Return the weights incrementally updated for added and removed papers."""
        doc_freq = {
            config: counts + added.doc_freq[config] - removed.doc_freq[config]
            for config, counts in self.doc_freq.items()
        }
        return type(self)(self.papers + added.papers - removed.papers, doc_freq)

    def weight_of(self, bucket: Column, config: HashingConfig) -> Column:
        """Look up the IDF weight of a bucket."""
        return F.get(constant_array(self.idf(config)), bucket)

    def weigh(self, counts: Column, config: HashingConfig) -> Column:
        """Convert a sparse vector of term counts to a TF-IDF vector."""
        return F.transform_values(
            counts, lambda key, count: count * self.weight_of(key, config)
        )


def term_counts(papers: DataFrame, configs: Sequence[HashingConfig]) -> DataFrame:
    """Replace each text column with a sparse vector of token counts per bucket."""
    count_cols = {
        c.vector: count_vector(hash_buckets(token_hashes(F.col(c.text_field)), c.width))
        for c in configs
    }
    return papers.withColumns(count_cols).drop(*(c.text_field for c in configs))


def fit_term_counts(
    papers: DataFrame, configs: Sequence[HashingConfig]
) -> tuple[DataFrame, IdfWeights]:
    """Return the materialized ``term_counts`` and their IDF weights, reading each text once."""
    counts_df = materialize(term_counts(papers, configs))
    return counts_df, IdfWeights.count(
        counts_df, {c: F.map_keys(c.vector) for c in configs}
    )


def vectorize(papers: DataFrame, configs: Sequence[HashingConfig]) -> DataFrame:
    """Replace each text column with its TF-IDF vector, using weights fitted on ``papers``.

    Vectors are not normalized, and a bucket that occurs in every paper is kept with weight 0.
    """
    counts_df, weights = fit_term_counts(papers, configs)
    return counts_df.withColumns(
        {c.vector: weights.weigh(F.col(c.vector), c) for c in configs}
    )


def compute_unit_vectors(
    papers: DataFrame, config: HashingConfig = ABSTRACT
) -> DataFrame:
    """Return the papers with non-blank text, with an L2-normalized TF-IDF ``vector`` column.

    Weights are fitted on all papers. Blank texts are dropped because their vectors are identical.
    """
    return fit_unit_vectors(papers, config)[0]


def fit_unit_vectors(
    papers: DataFrame, config: HashingConfig
) -> tuple[DataFrame, np.ndarray]:
    """Return the ``compute_unit_vectors`` result and the IDF weight of every bucket."""
    flagged = papers.withColumn("_blank", is_blank(F.col(config.text_field)))
    counts_df, weights = fit_term_counts(flagged, [config])
    # Scale by the max count first, so a text and a repetition of it get bit-identical vectors.
    scaled_tf = bind_once(
        F.array_max(F.map_values(config.vector)),
        lambda max_count: F.transform_values(
            config.vector, lambda _, count: count / max_count
        ),
    )
    tfidf_df = counts_df.filter("NOT _blank").withColumn(
        "vector", weights.weigh(scaled_tf, config)
    )
    normalized = tfidf_df.withColumn("vector", l2_normalize(F.col("vector")))
    vectors = materialize(normalized.drop("_blank", config.vector))
    return vectors.filter("vector IS NOT NULL"), weights.idf(config)


def vocabulary(
    papers: DataFrame, text_fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Return the hash, occurrence count and document frequency of each token per text field."""
    counts_by_field = F.map_from_arrays(
        F.lit(list(text_fields)),
        F.array(*(count_vector(tokens(F.col(field))) for field in text_fields)),
    )
    return (
        papers.select(F.explode(counts_by_field).alias("text_field", "counts"))
        .select("text_field", F.explode("counts").alias("token", "uses"))
        .groupBy("text_field", "token")
        .agg(F.sum("uses").alias("occurrences"), F.count("*").alias("papers"))
        .withColumn("token_hash", F.hash("token"))
    )
