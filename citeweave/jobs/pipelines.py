"""Three end-to-end citation prediction pipelines, each running from ingestion to evaluation.

Each job writes its ingested tables, quarantine tables, predictions and finally a single-row
``metrics`` table to its output directory. A rerun overwrites the results of any previous run.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from threading import Lock
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.sampling import pair_role
from citeweave.jobs.ingest import Delivery
from citeweave.operators import features, models
from citeweave.operators.cosine_search import close_unit_pairs
from citeweave.operators.embeddings import embed, learn_word_vectors, sentences
from citeweave.operators.evaluation import (
    compute_confusion_matrix,
    compute_link_metrics,
)
from citeweave.operators.link_graph import LinkGraph, split_with_graph_features
from citeweave.operators.links import (
    matches_to_candidates,
    title_links,
    filter_within_eras,
)
from citeweave.operators.pairs import with_scoring_status
from citeweave.operators.projection import find_close_vector_pairs
from citeweave.operators.scaling import Scaler, scale_features
from citeweave.operators.set_join import MAX_DISTANCE
from citeweave.operators.tfidf import (
    TEXT_FIELDS,
    TITLE,
    WIDE_ABSTRACT,
    HashingConfig,
    fit_unit_vectors,
)
from citeweave.operators.titles import Method, TitleSets
from citeweave.operators.years import NUM_ERAS, YearHistogram, mean_silhouette
from citeweave.session import run_concurrently
from citeweave.sources.storage import materialize, write_table
from citeweave.sources.versioned import KeyedTable

Matcher = Literal[Method, "title_euclidean", "abstract_euclidean"]


@dataclass(frozen=True)
class ContentJob:
    """Trains a citation classifier on text and metadata and evaluates it on held-out pairs."""

    classifier: models.ClassifierKind = "forest"
    trees: int = models.CONTENT_TREES
    scaler: Scaler = "none"
    train_share: float = models.CONTENT_TRAIN_SHARE
    width: int = TITLE.width

    def run(self, delivery: Delivery, output_dir: str) -> DataFrame:
        """Write the test predictions and metrics, and return the metrics."""
        hashing_configs = [HashingConfig(field, self.width) for field in TEXT_FIELDS]
        pairs_with_status, profiles = run_concurrently(
            delivery.spark,
            lambda: _quarantine_unscorable_pairs(delivery, output_dir),
            lambda: features.build_content_profiles(
                delivery.papers, settings=hashing_configs
            ),
        )
        pairs = _filter_scorable(pairs_with_status).withColumn(
            "pair_role", pair_role(self.train_share)
        )
        features_df = features.with_content_features(pairs, profiles)
        return _fit_and_report(
            self, features_df, features.CONTENT_FEATURES, delivery, output_dir
        )


@dataclass(frozen=True)
class GraphJob:
    """Trains a citation classifier on abstracts, title embeddings and the labeled link graph.

    Without ``holdout``, the model is evaluated on the same pairs used to train it and build the
    graph, which measures in-sample fit. With ``holdout``, only ``train_share`` of the pairs are
    used for those steps and the rest measure generalization. ``metadata`` adds shared-author and
    journal features.
    """

    holdout: bool = False
    metadata: bool = False
    classifier: models.ClassifierKind = "forest"
    trees: int = models.GRAPH_TREES
    scaler: Scaler = "l1"
    train_share: float = models.GRAPH_TRAIN_SHARE
    width: int = WIDE_ABSTRACT.width

    def run(self, delivery: Delivery, output_dir: str) -> DataFrame:
        """Write the word vectors, predictions and metrics, and return the metrics."""
        feature_cols = features.GRAPH_FEATURES + (
            features.METADATA_FEATURES if self.metadata else []
        )
        features_df = self.feature_rows(delivery, output_dir)
        return _fit_and_report(self, features_df, feature_cols, delivery, output_dir)

    def feature_rows(self, delivery: Delivery, output_dir: str) -> DataFrame:
        """Return the scorable pairs with their unscaled features."""

        def build_structure_features() -> DataFrame:
            pairs_with_status = _quarantine_unscorable_pairs(delivery, output_dir)
            if self.holdout:
                return split_with_graph_features(
                    _filter_scorable(pairs_with_status), self.train_share
                )
            graph = LinkGraph.from_labels(
                pairs_with_status.filter("status != 'unknown_paper'")
            )
            return graph.with_features(
                _filter_scorable(pairs_with_status), leak_free=False
            )

        def build_embeddings() -> DataFrame:
            titles = sentences(delivery.papers)
            return embed(
                titles,
                write_table(learn_word_vectors(titles), f"{output_dir}/word_vectors"),
            )

        build_profiles = partial(
            features.graph_profiles, delivery.papers, self.width, self.metadata
        )
        feature_inputs = run_concurrently(
            delivery.spark, build_structure_features, build_profiles, build_embeddings
        )
        return features.with_graph_features(*feature_inputs)


@dataclass(frozen=True)
class SimilarityJob:
    """Links papers in the same era by text similarity. True citations are used only for evaluation.

    The ``exact`` and ``minhash`` methods compare titles as sets. The other two use the Euclidean
    distance between title vectors or between L2-normalized abstract vectors.
    """

    method: Matcher = "exact"
    max_distance: Fraction = MAX_DISTANCE
    eras: int = NUM_ERAS
    max_year_gap: int | None = None
    width: int = TITLE.width

    def run(self, delivery: Delivery, output_dir: str) -> DataFrame:
        """Write the predicted links and metrics, and return the metrics."""
        year_histogram = YearHistogram.of(delivery.papers)
        links = self.propose(delivery.papers, year_histogram)
        cut_year, silhouette = (
            year_histogram.describe(delivery.spark, self.eras)
            .agg(
                F.expr("max(pub_year) FILTER (WHERE cluster_id = 0)"), mean_silhouette()
            )
            .first()
        )
        metrics = compute_link_metrics(
            write_table(links, f"{output_dir}/links"), delivery.citations
        ).select(
            F.lit(delivery.papers.count()).cast("long").alias("papers"),
            F.lit(cut_year).cast("int").alias("cut_year"),
            F.lit(silhouette).cast("double").alias("silhouette"),
            "*",
        )
        return write_table(metrics, f"{output_dir}/metrics")

    def propose(self, papers: DataFrame, year_histogram: YearHistogram) -> DataFrame:
        """Return predicted links between ``papers`` with both publication years, era and distance."""
        field = "abstract" if self.method == "abstract_euclidean" else "title"
        hashing_config = HashingConfig(field, self.width)
        threshold = float(self.max_distance)
        texts = papers.select("paper_id", field)
        year_filter_args = (self.eras, self.max_year_gap)
        if self.method == "title_euclidean":
            matches = find_close_vector_pairs(texts, hashing_config, threshold)
        elif self.method == "abstract_euclidean":
            abstract_vectors, idf = fit_unit_vectors(texts, hashing_config)
            matches = close_unit_pairs(abstract_vectors, self.width, threshold, idf=idf)
        else:
            title_sets = TitleSets.of(
                papers.select("paper_id", "pub_year", "title"), hashing_config
            )
            return title_links(
                title_sets,
                year_histogram,
                self.method,
                self.max_distance,
                *year_filter_args,
            )
        return filter_within_eras(
            matches_to_candidates(matches, papers), year_histogram, *year_filter_args
        )


# Maps each job name to (configured job, metric columns to report, input row count column).
REPORT_CONFIGS = {
    "content": (ContentJob(), ["weighted_f1"], "pairs"),
    "similarity": (
        SimilarityJob(),
        ["silhouette", "hits", "true_edges", "f1"],
        "papers",
    ),
    "graph": (GraphJob(), ["weighted_f1"], "pairs"),
}


def run_content_job(
    spark: SparkSession,
    paper_dir: str,
    pair_dir: str,
    output_dir: str,
    job: ContentJob = ContentJob(),
    crlf: bool = False,
) -> DataFrame:
    """Load paper and pair files, train a classifier on text and metadata, and report F1."""
    return job.run(
        Delivery.load(spark, output_dir, paper_dir, pair_dir, crlf=crlf), output_dir
    )


def run_graph_job(
    spark: SparkSession,
    paper_dir: str,
    pair_dir: str,
    output_dir: str,
    job: GraphJob = GraphJob(),
    crlf: bool = False,
) -> DataFrame:
    """Load paper and pair files, train a classifier on text and graph features, and report F1."""
    return job.run(
        Delivery.load(spark, output_dir, paper_dir, pair_dir, crlf=crlf), output_dir
    )


def run_similarity_job(
    spark: SparkSession,
    paper_dir: str,
    citation_dir: str,
    output_dir: str,
    job: SimilarityJob = SimilarityJob(),
    crlf: bool = False,
) -> DataFrame:
    """Load paper and citation files, link papers by text similarity, and report precision and recall."""
    delivery = Delivery.load(
        spark, output_dir, paper_dir, citation_dir=citation_dir, crlf=crlf
    )
    return job.run(delivery, output_dir)


def run_report(
    spark: SparkSession,
    paper_dir: str,
    pair_dir: str,
    citation_dir: str,
    output_dir: str,
    jobs: Sequence[str] = tuple(REPORT_CONFIGS),
    crlf: bool = False,
) -> DataFrame:
    """Run the selected jobs on one delivery and upsert their metrics into a single report table.

    The files are loaded once and the jobs run concurrently. Jobs that already have metrics in the
    table are skipped, so repeating the call resumes an interrupted run.
    """
    if unknown_jobs := set(jobs) - set(REPORT_CONFIGS):
        raise ValueError(
            f"Unknown jobs {sorted(unknown_jobs)}; choose from {list(REPORT_CONFIGS)}."
        )
    schema = "job string, metric string, metric_value double, input_rows bigint"
    report = KeyedTable(spark, f"{output_dir}/report", schema, ["job", "metric"])
    pending_jobs = set(jobs) - {
        row.job for row in report.read().select("job").distinct().collect()
    }
    if not pending_jobs:
        return report.read()

    input_dirs = paper_dir, pair_dir, citation_dir
    delivery = Delivery.load(spark, f"{output_dir}/loaded", *input_dirs, crlf=crlf)
    write_lock = Lock()

    def run_and_record(name: str) -> None:
        job, metric_cols, row_count_col = REPORT_CONFIGS[name]
        metrics = job.run(delivery, f"{output_dir}/{name}").withColumnRenamed(
            row_count_col, "input_rows"
        )
        unpivoted_df = metrics.unpivot(
            "input_rows", metric_cols, "metric", "metric_value"
        )
        with write_lock:
            report.upsert(unpivoted_df.withColumn("job", F.lit(name)))

    run_concurrently(
        spark, *(partial(run_and_record, name) for name in sorted(pending_jobs))
    )
    return report.read()


def _quarantine_unscorable_pairs(delivery: Delivery, output_dir: str) -> DataFrame:
    """Write unscorable pairs to quarantine and return all pairs with their ``status``."""
    pairs_with_status = materialize(
        with_scoring_status(delivery.pairs, delivery.papers)
    )
    unscorable_df = pairs_with_status.filter("status != 'scored'").withColumnRenamed(
        "status", "reason"
    )
    write_table(unscorable_df, f"{output_dir}/quarantine/pairs")
    return pairs_with_status


def _filter_scorable(pairs_with_status: DataFrame) -> DataFrame:
    return pairs_with_status.filter("status = 'scored'").drop("status")


def _fit_and_report(
    job: ContentJob | GraphJob,
    features_df: DataFrame,
    feature_cols: Sequence[str],
    delivery: Delivery,
    output_dir: str,
) -> DataFrame:
    """Train and evaluate a classifier, then write its predictions and metrics.

    Splits on ``pair_role`` if that column exists; otherwise trains and tests on all rows.
    """
    has_split_col = "pair_role" in features_df.columns

    def train_test_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return models.split_by_role(df) if has_split_col else (df, df)

    features_df = materialize(features_df)
    train_df, test_df = train_test_split(
        scale_features(
            features_df, feature_cols, job.scaler, train_test_split(features_df)[0]
        )
    )
    model = models.train(
        train_df, feature_cols, models.build_classifier(job.classifier, job.trees)
    )
    predictions = write_table(
        models.predict(model, test_df), f"{output_dir}/predictions"
    )

    count_exprs = ["count(*) AS pairs", "count_if(label = 1) AS positives"]
    if has_split_col:
        count_exprs.append("count_if(pair_role = 'train') AS train_pairs")
    row_counts = {
        "papers": delivery.papers.count(),
        **features_df.selectExpr(*count_exprs).first().asDict(),
    }
    count_cols = [
        F.lit(count).cast("long").alias(name) for name, count in row_counts.items()
    ]
    return write_table(
        compute_confusion_matrix(predictions).select(*count_cols, "*"),
        f"{output_dir}/metrics",
    )
