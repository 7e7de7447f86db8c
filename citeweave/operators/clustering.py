"""K-means clusters of papers by any vector, with MLlib."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citeweave.functions import vectors
from citeweave.sources.storage import materialize

SEED = 1
# Once in a while k-means leaves a cluster empty. It then starts over with the next seed.
MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class ClusteringResult:
    """Each paper's ``cluster_id`` and ``squared_distance``, the mean silhouette, the centers."""

    papers: DataFrame
    silhouette: float
    centers: np.ndarray


def kmeans(
    papers: DataFrame, width: int, k: int, seed: int = SEED, by_center: bool = False
) -> ClusteringResult:
    """Cluster stored papers by their sparse ``vector`` of the given width.

    Clusters are numbered in the order of their lowest ``paper_id``, or ``by_center`` in that of
    their first coordinate. Distances are to the mean of the cluster's own vectors, and the
    silhouette uses squared Euclidean distance. Other columns of ``papers`` are kept.
    """
    digest = F.xxhash64(F.map_entries("vector"))
    kept = papers.drop("vector").columns
    numbers = np.zeros(k, int)
    centers = np.zeros((k, width))
    varied, example = papers.agg(
        F.min(digest) < F.max(digest), F.first("vector")
    ).first()
    if not varied:
        for key, value in (example or {}).items():
            centers[0, key] = value
        all_alike = papers.selectExpr(
            *kept, "0 AS cluster_id", "0D AS squared_distance"
        )
        return ClusteringResult(all_alike, 0.0, centers[:1])
    assigned, sizes = _assign_clusters(_with_ml_vector(papers, width), k, seed)
    totals = assigned.select("prediction", F.explode("vector")).groupBy(
        "prediction", "key"
    )
    for prediction, key, total in totals.sum("value").take(k * width):
        centers[prediction, key] = total / sizes[prediction]
    order = (
        sorted(sizes, key=lambda number: centers[number, 0])
        if by_center
        else list(sizes)
    )
    numbers[order] = range(len(order))

    cluster = F.col("prediction")
    in_own_center = F.transform_keys("vector", lambda key, _: cluster * width + key)
    squared_distance = (
        vectors.squared_norm(F.col("vector"))
        - 2
        * vectors.sparse_dense_dot(
            in_own_center, vectors.constant_array(centers.ravel())
        )
        + F.get(vectors.constant_array((centers**2).sum(axis=1)), cluster)
    )
    described = assigned.select(
        *kept,
        F.get(vectors.constant_array(numbers, "int"), cluster).alias("cluster_id"),
        F.greatest(squared_distance, F.lit(0.0)).alias("squared_distance"),
    )
    return ClusteringResult(
        described, ClusteringEvaluator().evaluate(assigned), centers[order]
    )


def _assign_clusters(
    points: DataFrame, k: int, seed: int
) -> tuple[DataFrame, dict[int, int]]:
    """The points with their ``prediction``, and the cluster sizes in order of the lowest ids."""
    for attempt in range(MAX_ATTEMPTS):
        model = KMeans(k=k, seed=seed + attempt).fit(points)
        assigned = materialize(model.transform(points))
        clusters = assigned.groupBy("prediction").agg(
            F.count("*"), F.min("paper_id").alias("id")
        )
        sizes = {
            prediction: size for prediction, size, _ in clusters.orderBy("id").take(k)
        }
        if len(sizes) == len(model.clusterCenters()):
            break
    return assigned, sizes


def _with_ml_vector(papers: DataFrame, width: int) -> DataFrame:
    """Add ``vector`` as the sparse MLlib vector ``features``.

    SQL has no function that builds one, but its JSON reader does, which keeps the work in the JVM.
    """
    parts = f"'type', 0, 'size', {width}, 'indices', map_keys(vector), 'values', map_values(vector)"
    text = F.expr(f"to_json(named_struct('features', named_struct({parts})))")
    parsed = F.from_json(text, StructType().add("features", VectorUDT()))
    return papers.withColumn("features", parsed["features"])
