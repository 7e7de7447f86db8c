"""Random projections of TF-IDF vectors, used to index a Euclidean similarity join."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions import vectors
from citeweave.operators.copies import expand_to_paper_pairs
from citeweave.operators.pairs import endpoint_columns, join_ends
from citeweave.operators.skew import tiled_join, repartition_if_small
from citeweave.operators.tfidf import TITLE, HashingConfig, fit_term_counts
from citeweave.sources.catalog import PAIR_KEYS
from citeweave.sources.storage import materialize

BUCKET_LENGTH = 1.0
MAX_DISTANCE = 0.7
SEED = 7


def add_random_projection(
    df: DataFrame,
    config: HashingConfig,
    bucket_length: float = BUCKET_LENGTH,
    seed: int = SEED,
) -> DataFrame:
    """Add each vector's ``projection`` onto a random unit vector, and the ``bucket`` it falls in."""
    direction = np.random.default_rng(seed).standard_normal(config.width)
    direction = vectors.constant_array(direction / np.linalg.norm(direction))
    projected = df.withColumn(
        "projection", vectors.sparse_dense_dot(F.col(config.vector), direction)
    )
    return projected.withColumn("bucket", F.floor(F.col("projection") / bucket_length))


def find_close_vector_pairs(
    papers: DataFrame, config: HashingConfig = TITLE, max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """Find all pairs ``id_a < id_b`` whose unscaled TF-IDF vectors are closer than ``max_distance``.

    Two blocking keys allow an equi-join with no false negatives. Changing a term count by one moves
    a vector by that term's IDF, so close vectors have equal counts wherever the IDF is at least
    ``max_distance``. Their projections also fall into the same or adjacent buckets.
    """
    term_counts, weights = fit_term_counts(repartition_if_small(papers), [config])
    fingerprinted = term_counts.withColumn(
        "fingerprint", vectors.vector_fingerprint(F.col(config.vector))
    )
    low_idf_buckets = np.flatnonzero(weights.idf(config) < max_distance).tolist()
    high_idf_counts = F.map_filter(
        "counts", lambda bucket, _: ~bucket.isin(low_idf_buckets)
    )
    distinct_vectors = (
        fingerprinted.groupBy("fingerprint")
        .agg(F.first(config.vector).alias("counts"), F.count("*").alias("copies"))
        .select(
            "fingerprint",
            "copies",
            F.xxhash64(F.map_entries(high_idf_counts)).alias("block"),
            weights.weigh(F.col("counts"), config).alias(config.vector),
        )
    )
    distinct_vectors = materialize(
        add_random_projection(
            distinct_vectors, config, max(BUCKET_LENGTH, max_distance)
        )
    )

    left = distinct_vectors.selectExpr(
        "fingerprint AS src_id", "copies", "block", "bucket"
    )
    right = distinct_vectors.selectExpr(
        "fingerprint AS dst_id",
        "block",
        "explode(sequence(bucket - 1, bucket + 1)) AS bucket",
    )
    candidates = tiled_join(left, right, ["block", "bucket"]).filter(
        "src_id < dst_id OR (src_id = dst_id AND copies > 1)"
    )
    vector_lookup = distinct_vectors.select("fingerprint", config.vector)
    matches = (
        join_ends(
            materialize(candidates.select(PAIR_KEYS)), vector_lookup, key="fingerprint"
        )
        .select(
            *PAIR_KEYS,
            vectors.euclidean_distance(*endpoint_columns(config.vector)).alias(
                "distance"
            )
        )
        .filter(F.col("distance") < max_distance)
    )
    return expand_to_paper_pairs(matches, fingerprinted)
