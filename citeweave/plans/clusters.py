"""Clustering papers by year or topic, for the heuristic that citations stay within a cluster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.vectors import constant_array
from citeweave.operators.clustering import ClusteringResult, kmeans
from citeweave.operators.tfidf import ABSTRACT, compute_unit_vectors
from citeweave.operators.years import NUM_ERAS, YearHistogram, mean_silhouette
from citeweave.sources.catalog import read_papers
from citeweave.sources.storage import materialize, publish, create_small_table


def year_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year cluster, its center and the silhouette for each paper with a ``pub_year``."""
    papers = read_papers(spark, data_dir, "pub_year")
    year_stats = YearHistogram.of(papers).describe(spark, NUM_ERAS)
    return papers.join(F.broadcast(year_stats), "pub_year").select(
        "paper_id", "pub_year", "cluster_id", "center", "silhouette"
    )


def year_cluster_k_sweep(
    spark: SparkSession, data_dir: str, max_k: int = 9
) -> DataFrame:
    """Return the optimal year clusters for each ``k``, with the mean silhouette to select ``k``."""
    histogram = YearHistogram.of(read_papers(spark, data_dir, "pub_year"))
    year_stats = histogram.describe(
        spark, *range(2, min(max_k, len(histogram.years)) + 1)
    )
    clusters = year_stats.groupBy("k", "cluster_id").agg(
        F.min("pub_year").alias("first_year"),
        F.max("pub_year").alias("last_year"),
        F.sum("papers").alias("papers"),
        F.first("center").alias("center"),
    )
    return clusters.join(year_stats.groupBy("k").agg(mean_silhouette()), "k")


def kmeans_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = NUM_ERAS
) -> DataFrame:
    """Cluster years with iterative k-means, for comparison with the exact ``year_clusters``."""
    dated_papers = read_papers(spark, data_dir, "pub_year").dropna()
    points = materialize(
        dated_papers.selectExpr("*", "map(0, double(pub_year)) AS vector")
    )
    clustering = kmeans(points, 1, k, by_center=True)
    center = F.get(constant_array(clustering.centers[:, 0]), "cluster_id").alias(
        "center"
    )
    return _publish_clustering(clustering, output_dir).select(
        "paper_id", "pub_year", "cluster_id", center, "squared_distance"
    )


def abstract_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 9
) -> DataFrame:
    """Cluster papers by topic with k-means on their abstracts, and write the silhouette score."""
    abstract_vectors = compute_unit_vectors(read_papers(spark, data_dir, "abstract"))
    return _publish_clustering(kmeans(abstract_vectors, ABSTRACT.width, k), output_dir)


def _publish_clustering(
    clustering: ClusteringResult, output_dir: str | None
) -> DataFrame:
    spark = clustering.papers.sparkSession
    metrics = create_small_table(spark, [(clustering.silhouette,)], "silhouette double")
    publish(metrics, output_dir, "metrics")
    return clustering.papers
