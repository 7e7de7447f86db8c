"""Jobs to train and save a link prediction model, and to score paper pairs in a later run."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from citeweave.operators import features, models
from citeweave.operators.link_graph import LinkGraph
from citeweave.operators.pairs import between_papers, with_scoring_status
from citeweave.operators.profiles import PaperProfiles
from citeweave.operators.tfidf import WEIGHTS_SCHEMA, IdfWeights
from citeweave.session import run_concurrently
from citeweave.sources.catalog import (
    PAPER_FIELDS,
    read_labeled_pairs,
    read_papers,
    read_requests,
)
from citeweave.sources.storage import materialize, write_table
from citeweave.sources.versioned import AppendTable


@dataclass(frozen=True)
class LinkModel:
    """A random forest with the IDF weights and optional link graph used to compute its features."""

    forest: PipelineModel
    weights: IdfWeights
    graph: LinkGraph | None

    @staticmethod
    def versions(spark: SparkSession, model_dir: str) -> list[int]:
        """List the fully saved versions. The IDF weights, written last, are the commit marker."""
        return _get_idf_weights_table(spark, model_dir).commits()

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the latest model version."""
        if not (versions := cls.versions(spark, model_dir)):
            raise FileNotFoundError(f"No completely saved model in {model_dir}.")
        version_dir = f"{model_dir}/version={versions[-1]}"
        forest = PipelineModel.load(f"{version_dir}/forest")
        graph = None
        if "common_neighbors" in forest.stages[0].getInputCols():
            read_parquet = spark.read.parquet
            graph = LinkGraph(
                read_parquet(f"{version_dir}/neighbors"),
                read_parquet(f"{version_dir}/degrees"),
            )
        weights = _get_idf_weights_table(spark, model_dir).read_commits(versions[-1:])
        return cls(forest, IdfWeights.from_table(weights), graph)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save all scoring artifacts except the papers as a new version, keeping older versions."""
        version = max(self.versions(spark, model_dir), default=0) + 1
        version_dir = f"{model_dir}/version={version}"
        self.forest.write().overwrite().save(f"{version_dir}/forest")
        if self.graph:
            write_table(self.graph.neighbors, f"{version_dir}/neighbors")
            write_table(self.graph.degrees, f"{version_dir}/degrees")
        _get_idf_weights_table(spark, model_dir).append(
            self.weights.to_table(spark), version
        )

    def score(self, pairs: DataFrame, profiles: PaperProfiles) -> DataFrame:
        """Return the pairs of dated papers with features, ``probability`` and ``prediction``."""
        if self.graph:
            pairs = self.graph.with_features(pairs, leak_free=True)
        return models.predict(
            self.forest, features.with_content_features(pairs, profiles.dated())
        )


def fit_catalog_model(
    spark: SparkSession, data_dir: str, use_graph: bool = True, allow_empty: bool = True
) -> tuple[LinkModel, PaperProfiles]:
    """Fit a model on all labeled pairs of dated papers and return it with the paper profiles."""

    def load_pairs_and_graph() -> tuple[DataFrame, LinkGraph | None]:
        pairs = read_labeled_pairs(spark, data_dir)
        if not use_graph:
            return pairs, None
        # The profile join below drops pairs with unknown papers, so only links are filtered here.
        links = between_papers(pairs.filter("label = 1"), read_papers(spark, data_dir))
        graph = LinkGraph.from_links(links)
        return graph.with_features(pairs, leak_free=True), graph

    papers = read_papers(spark, data_dir, *PAPER_FIELDS)
    (pairs, graph), profiles = run_concurrently(
        spark, load_pairs_and_graph, lambda: features.build_content_profiles(papers)
    )
    train_df = materialize(features.with_content_features(pairs, profiles.dated()))
    if not allow_empty and train_df.isEmpty():
        raise ValueError(
            f"{data_dir} has no labeled pair of two dated papers to learn from."
        )
    feature_cols = (
        features.COMBINED_FEATURES if use_graph else features.CONTENT_FEATURES
    )
    forest = models.random_forest(
        models.GRAPH_TREES if use_graph else models.CONTENT_TREES
    )
    return (
        LinkModel(
            models.train(train_df, feature_cols, forest), profiles.weights, graph
        ),
        profiles,
    )


def train_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    use_graph: bool = True,
    allow_empty: bool = False,
) -> None:
    """Train on all labeled pairs of a catalog and save the model.

    An empty training set is an error unless ``allow_empty`` accepts a model that predicts no links.
    """
    model, _ = fit_catalog_model(spark, data_dir, use_graph, allow_empty)
    model.save(spark, model_dir)


def score_requests(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Score a catalog's requests with a saved model, giving a reason for any left unscored."""
    model = LinkModel.load(spark, model_dir)
    papers = read_papers(spark, data_dir, *PAPER_FIELDS)
    profiles = features.build_content_profiles(papers, model.weights)
    requests = materialize(
        with_scoring_status(read_requests(spark, data_dir), profiles.table)
    )
    results = (
        model.score(requests.filter("status = 'scored'"), profiles)
        .select(*requests.columns, "probability", "prediction")
        .unionByName(requests.filter("status != 'scored'"), allowMissingColumns=True)
    )
    return write_table(results, f"{output_dir}/request_scores")


def _get_idf_weights_table(spark: SparkSession, model_dir: str) -> AppendTable:
    return AppendTable(spark, f"{model_dir}/idf_weights", WEIGHTS_SCHEMA)
