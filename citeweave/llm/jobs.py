"""Jobs that build models, indexes and training shards from Parquet tables for use in later runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm import language_model, neighbor_search, packing, sharding
from citeweave.llm.chunks import ID_TYPE
from citeweave.llm.language_model import Training
from citeweave.llm.neighbor_search import Search
from citeweave.llm.nn_descent import Descent
from citeweave.llm.tables import write_scratch_table
from citeweave.sources.storage import scratch_scope


def train_language_model(
    spark: SparkSession, documents: str, model_dir: str, settings: Training = Training()
) -> None:
    """Train the recurrent language model on all documents and save it to a new directory."""
    with scratch_scope():
        model = language_model.train(spark.read.parquet(documents), settings)
        language_model.save(model, model_dir)


def score_documents(spark: SparkSession, documents: str, model_dir: str) -> DataFrame:
    """Compute the log-probability of each document under a saved language model."""
    model = language_model.load(spark, model_dir)
    return language_model.score(spark.read.parquet(documents), model)


def index_embeddings(
    spark: SparkSession, embeddings: str, index_dir: str, settings: Descent = Descent()
) -> None:
    """Build the nearest-neighbor graph of all embeddings and save it to a new directory."""
    with scratch_scope():
        index = neighbor_search.build_index(spark.read.parquet(embeddings), settings)
        neighbor_search.save_index(index, index_dir)


def search_embeddings(
    spark: SparkSession,
    queries: str,
    index_dir: str,
    k: int = 5,
    settings: Search = Search(),
) -> DataFrame:
    """Find the nearest neighbors of each query in a saved index."""
    index = neighbor_search.load_index(spark, index_dir)
    return neighbor_search.find_nearest_neighbors(
        index, spark.read.parquet(queries), k, settings
    )


def write_training_shards(
    spark: SparkSession,
    documents: str,
    tokenizer_file: str,
    output_dir: str,
    shards: int = 24,
    capacity: int = packing.DEFAULT_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize and pack all documents, and write shuffled sequences as shards to a new directory.

    Returns the sequence and token counts of each non-empty shard, computed from the written files.
    """
    docs = spark.read.parquet(documents).select("doc_id", "text")
    with scratch_scope():
        packed = packing.pack_pieces(
            packing.tokenize_into_pieces(docs, tokenizer_file, capacity), capacity
        )
        sequences = write_scratch_table(packing.build_sequences(packed))
        sharded = sharding.assign_shards(
            sequences, sharding.ShardTree.even(shards), "sequence_id"
        )
        sharding.write_shards(sharded, output_dir)
    written = spark.read.schema(sharded.schema).parquet(output_dir)
    token_count = F.expr(f"sum(length(ids)) DIV {ID_TYPE.itemsize}")
    return written.groupBy("shard").agg(
        F.count("*").alias("n_sequences"), token_count.alias("n_tokens")
    )
