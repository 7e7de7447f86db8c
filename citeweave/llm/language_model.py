"""Score documents with a GRU language model trained on the corpus.

The probability of a token is ``P(class | state) * P(symbol | class, state) * P(token | symbol)``.
The network (``gru``) provides the first two factors and the token counts (``lexicon``) the last.
Training runs for one epoch, split into phases. In each phase, tasks start from the same weights and
train on their own partition, then their parameters are averaged. Failed tasks are safe to retry.

Null or empty text is treated as a single EOS token. The hidden state is carried through the whole
text, regardless of length. Duplicate rows are counted once per occurrence, and every row is scored,
including rows with a null id. If the training set is empty, all tokens are out of vocabulary. Extra
columns are ignored regardless of their names, and empty input produces an empty result.
"""

import math
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.batches import (
    Batches,
    map_partitions,
    map_texts,
    sizes_to_offsets,
    slice_text_batches,
    to_list_array,
    to_utf8_bytes,
)
from citeweave.llm.gru import Gru
from citeweave.llm.lexicon import (
    SLICE_BYTES,
    SymbolTable,
    get_most_frequent_tokens,
    count_tokens,
    tokenize,
)
from citeweave.llm.tables import write_scratch_table
from citeweave.operators.skew import lookup
from citeweave.sources.storage import create_small_table

# Texts are hashed into 16 buckets. Short warm-up phases keep the tasks aligned in the large phase.
PHASE_BORDERS = (0, 1, 4, 16)
# Maximum number of token counts to broadcast (at most 16 MB). The rest are looked up with a join.
BROADCAST_TOKENS = 1 << 18
# Maximum number of networks averaged by a single task.
FAN_IN = 64
WEIGHTED_SUM = "tokens long, weighted array<double>"
NETWORK = "parameters array<float>, hidden int"


@dataclass(frozen=True)
class Training:
    """Hyperparameters: hidden size, backpropagation steps, Adam learning rate and tokens per task."""

    hidden: int = 16
    steps: int = 16
    rate: float = 0.02
    tokens_per_task: int = 2_000_000
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A network and its training token counts: ``total`` occurrences of ``distinct`` tokens."""

    network: Gru
    symbols: SymbolTable
    counts: DataFrame
    common: pa.Table
    total: int
    distinct: int


def train(docs: DataFrame, settings: Training = Training()) -> LanguageModel:
    """Count the tokens in ``docs`` and train the network on the full corpus."""
    model = _init_model(write_scratch_table(count_tokens(docs)), settings)
    shuffle_key = F.xxhash64("doc_id", "text", F.lit(settings.seed))
    texts = docs.select(shuffle_key.alias("draw"), to_utf8_bytes().alias("text"))
    num_buckets = PHASE_BORDERS[-1]
    for start, stop in pairwise(PHASE_BORDERS):
        phase_texts = texts.filter(
            F.pmod("draw", F.lit(num_buckets)).between(start, stop - 1)
        )
        num_tasks = max(
            1,
            math.ceil(
                model.total * (stop - start) / num_buckets / settings.tokens_per_task
            ),
        )
        network = _train_phase(
            model.network, model.symbols, phase_texts, num_tasks, settings
        )
        model = replace(model, network=network)
    return model


def save(model: LanguageModel, path: str) -> None:
    """Write a model to a new directory so that it can be reused after the Spark application ends."""
    model.counts.write.parquet(f"{path}/counts")
    network_row = model.network.parameters.tolist(), model.network.hidden
    create_small_table(model.counts.sparkSession, [network_row], NETWORK).write.parquet(
        f"{path}/network"
    )


def load(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by ``save``. The network is written last, so a partial save fails to load."""
    parameters, hidden_size = spark.read.parquet(f"{path}/network").first()
    model = _init_model(spark.read.parquet(f"{path}/counts"), Training(hidden_size))
    return replace(
        model, network=model.network._replace(parameters=np.float32(parameters))
    )


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

    Both scores are base-10 log-probabilities of the whole text: ``score`` under the model, and
    ``base_score`` under a unigram baseline with add-one smoothing.
    """
    network, symbols = model.network, model.symbols
    common_broadcast = docs.sparkSession.sparkContext.broadcast(model.common)
    partial_scores = map_texts(
        docs.select("doc_id", "text"),
        lambda texts: _score_texts(texts, network, symbols, common_broadcast.value),
        "n_tokens long, symbol_score double, common_score double, rare array<binary>",
        slice_bytes=SLICE_BYTES,
    )
    partial_scores = write_scratch_table(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )

    rare_tokens = partial_scores.select("row", F.explode("rare").alias("token"))
    rare_scores = (
        lookup(rare_tokens, model.counts.select("token", "count"), ["token"])
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_score"),
        )
    )
    n_common = F.col("n_tokens") - F.size("rare")
    joined = (
        partial_scores.withColumn("n_common", n_common)
        .drop("rare")
        .join(rare_scores, "row", "left")
    )
    count_score = F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))
    log_normalizer = math.log10(model.total + model.distinct + 1)
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (count_score - F.col("n_tokens") * log_normalizer).alias("base_score"),
        (count_score + F.col("symbol_score")).alias("score"),
    )


def _init_model(counts: DataFrame, settings: Training) -> LanguageModel:
    """Build an untrained model. The same token ``counts`` always produce the same symbol table."""
    suffix_stats = counts.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    total = sum(row[1] for row in suffix_stats)
    distinct = sum(row[2] for row in suffix_stats)
    common_tokens = get_most_frequent_tokens(counts, total, BROADCAST_TOKENS)
    symbols = SymbolTable(
        common_tokens,
        {suffix: freq + n_distinct for suffix, freq, n_distinct in suffix_stats},
    )
    network = Gru.untrained(symbols.mass, settings.hidden, symbols.end, settings.seed)
    return LanguageModel(network, symbols, counts, common_tokens, total, distinct)


def _score_texts(
    texts: pa.BinaryArray, network: Gru, symbols: SymbolTable, common_tokens: pa.Table
) -> dict:
    """Compute partial scores and list the rare tokens whose counts still need to be looked up."""
    vocabulary, token_ids, sizes = tokenize(texts)
    offsets = sizes_to_offsets(sizes)
    symbol_ids = symbols.of(vocabulary)
    counts = (
        common_tokens["count"]
        .take(pc.index_in(vocabulary, common_tokens["token"]))
        .fill_null(0)
        .to_numpy()
    )
    rare_positions = np.flatnonzero((counts == 0)[token_ids])

    def sum_log10_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.log10(values)[token_ids], offsets[:-1])

    log_likelihoods = network.log_likelihoods(symbol_ids[token_ids], sizes) / math.log(
        10
    )
    return {
        "n_tokens": sizes,
        "symbol_score": log_likelihoods - sum_log10_per_text(symbols.mass[symbol_ids]),
        "common_score": sum_log10_per_text(counts + 1),
        "rare": to_list_array(
            vocabulary.take(token_ids[rare_positions]),
            np.searchsorted(rare_positions, offsets),
        ),
    }


def _train_phase(
    network: Gru,
    symbols: SymbolTable,
    texts: DataFrame,
    num_tasks: int,
    settings: Training,
) -> Gru:
    def train_partition(batches: Batches) -> Batches:
        chunks = slice_text_batches(batches, "text", SLICE_BYTES)
        tokenized = (tokenize(chunk["text"].cast(pa.binary())) for chunk in chunks)
        sequences = (
            symbols.of(vocabulary)[token_ids] for vocabulary, token_ids, _ in tokenized
        )
        trained, tokens = network.trained(sequences, settings.steps, settings.rate)
        yield from _weighted_sum(tokens, trained.parameters.astype(float) * tokens)

    shuffled = texts.repartition(num_tasks, "draw").sortWithinPartitions("draw")
    partial_sums = map_partitions(shuffled, train_partition, WEIGHTED_SUM)
    while num_tasks > FAN_IN:
        num_tasks = math.ceil(num_tasks / FAN_IN)
        merged = partial_sums.repartition(num_tasks)
        partial_sums = map_partitions(
            merged,
            lambda part: _weighted_sum(*_sum_weighted_parameters(part)),
            WEIGHTED_SUM,
        )
    tokens, weighted = _sum_weighted_parameters(partial_sums.toArrow().to_batches())
    if not tokens:
        return network
    return network._replace(parameters=(weighted / tokens).astype(np.float32))


def _sum_weighted_parameters(batches: Batches) -> tuple[int, np.ndarray]:
    tokens = weighted = 0
    for batch in filter(len, batches):
        tokens += pc.sum(batch["tokens"]).as_py()
        weighted += (
            batch["weighted"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
        )
    return tokens, weighted


def _weighted_sum(tokens: int, weighted: np.ndarray) -> Batches:
    if tokens:
        yield pa.record_batch({"tokens": [tokens], "weighted": [weighted]})
