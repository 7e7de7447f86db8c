"""A document quality classifier trained on pairwise preferences with the Bradley-Terry model.

Each text has a *utility*, a linear function of document-level features, and is preferred to another
with probability ``sigmoid(utility - other utility)``. The weights minimize the logistic loss on the
feature differences of preference pairs. The threshold is a quantile of all utilities in the corpus,
and a document's score is its probability of being preferred to a document at the threshold.

A null text is scored as empty, and identical texts get identical scores. Every input row produces
one output row. Labels that are not 0 or 1, or have no id, are ignored, and duplicate labels count
once. Without any preference pairs, all documents get the same score. Other columns are ignored
regardless of name, and empty input gives an empty result.
"""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.llm.batches import flatten_list_array, map_texts, binary_to_numpy
from citeweave.llm.tables import write_scratch_table
from citeweave.llm.text_measures import measure
from citeweave.llm.words import split_words
from citeweave.sources.storage import create_small_table

# ASCII character classes whose relative frequencies are features. All other bytes form one more class.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "|",
    "#$%&*+=@^_`~",
    "/<>[\\]{}",
)
LONG_WORD_BYTES = 12
# Bin width and clipping limit of the utility histogram used to compute quantiles.
UTILITY_STEP = 0.01
UTILITY_LIMIT = 100.0

_BYTE_TO_CHARACTER_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(CHARACTER_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ]
)


def classify_documents(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = 20_000,
) -> DataFrame:
    """Return ``doc_id``, ``utility``, ``score`` and ``predicted`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``label``, where 1 means good. The weights are fitted on a sample
    of ``max_pairs`` pairs, so on at most twice that many labeled rows. The threshold is the
    ``reject_share`` quantile of the whole corpus; by default, the one that best fits all labels.
    """
    labels = labels.select(F.col("doc_id").cast("long"), "label").dropna()
    labels = labels.where(F.col("label").isin(0, 1)).distinct()
    weights = fit_weights(docs, sample_preference_pairs(labels, max_pairs), max_pairs)
    utilities = write_scratch_table(compute_utilities(docs, weights))
    if reject_share is None:
        reject_share = tune_reject_share(utilities, labels)
    score = 1 / (
        1 + F.exp(utility_quantile(utilities, reject_share) - F.col("utility"))
    )
    return utilities.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def sample_preference_pairs(labels: DataFrame, count: int) -> DataFrame:
    """Deterministically sample ``count`` pairs of ``better_id`` (label 1) and ``worse_id`` (label 0)."""
    rng = np.random.default_rng(0)

    def sample_ids(label: int) -> list[int]:
        ids = labels.where(F.col("label") == label).select("doc_id")
        ids = (
            ids.orderBy(F.xxhash64("doc_id"))
            .limit(count)
            .toArrow()["doc_id"]
            .to_numpy()
        )
        return rng.permutation(np.resize(ids, count)).tolist() if len(ids) else []

    pairs = list(zip(sample_ids(1), sample_ids(0)))
    return create_small_table(
        labels.sparkSession, pairs, "better_id long, worse_id long"
    )


def fit_weights(
    docs: DataFrame, pairs: DataFrame, max_pairs: int = 20_000, l2_penalty: float = 0.02
) -> np.ndarray:
    """Fit feature weights on at most ``max_pairs`` preferences of ``better_id`` over ``worse_id``."""
    pairs = pairs.select("better_id", "worse_id").dropna()
    sample = pairs.orderBy(F.xxhash64(*pairs.columns)).limit(max_pairs).toArrow()
    id_columns = [column.to_numpy() for column in sample.columns]
    sampled_ids = [(doc_id,) for doc_id in np.union1d(*id_columns).tolist()]
    texts = docs.select("doc_id", "text").join(
        F.broadcast(create_small_table(docs.sparkSession, sampled_ids, "doc_id long")),
        "doc_id",
        "left_semi",
    )
    featurized = map_texts(
        texts,
        lambda batch: {"x": list(extract_text_features(batch))},
        "x array<double>",
    )
    feature_table = (
        featurized.groupBy("doc_id")
        .agg(F.min("x").alias("x"))
        .toArrow()
        .sort_by("doc_id")
    )

    better_idx, worse_idx = (
        pd.Index(feature_table["doc_id"].to_numpy()).get_indexer(ids)
        for ids in id_columns
    )
    is_complete = (better_idx >= 0) & (worse_idx >= 0)
    if not is_complete.any():
        return np.zeros_like(extract_text_features(pa.array([b""]))[0])
    features = flatten_list_array(feature_table["x"].combine_chunks())[0].reshape(
        len(feature_table), -1
    )
    scale = np.maximum(features.std(axis=0), 0.05)
    differences = (
        features[better_idx[is_complete]] - features[worse_idx[is_complete]]
    ) / scale
    return _minimize_logistic_loss(differences, l2_penalty) / scale


def compute_utilities(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return ``doc_id`` and ``utility`` for every row."""
    return map_texts(
        docs.select("doc_id", "text"),
        lambda texts: {"utility": (extract_text_features(texts) * weights).sum(axis=1)},
        "utility double",
    )


def utility_quantile(utilities: DataFrame, share: float) -> float:
    """Return the ``share`` quantile of the utilities, as closely as ties allow."""
    histogram = sorted(utilities.groupBy(_quantize_utility()).count().collect())
    if not histogram:
        return 0.0
    bins, counts = np.array(histogram).T
    bin_edges = np.r_[bins[0] - 1, (bins[1:] + bins[:-1]) / 2, bins[-1] + 1]
    cdf = np.r_[0, counts.cumsum()] / counts.sum()
    return float(bin_edges[np.abs(cdf - share).argmin()] * UTILITY_STEP)


def tune_reject_share(utilities: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of the corpus to reject that maximizes accuracy, taking the middle of ties."""
    votes = labels.groupBy("doc_id").agg(F.sum(1 - 2 * F.col("label")).alias("against"))
    histogram = (
        utilities.join(votes, "doc_id", "left")
        .groupBy(_quantize_utility())
        .agg(F.count("*"), F.coalesce(F.sum("against"), F.lit(0)))
        .collect()
    )
    if not any(net_negatives for _, _, net_negatives in histogram):
        return 0.0
    _, counts, net_negatives = np.array(sorted(histogram)).T
    gain = np.r_[0, net_negatives.cumsum()]
    best_cutoffs = np.flatnonzero(gain == gain.max())
    return float(counts[: best_cutoffs[len(best_cutoffs) // 2]].sum() / counts.sum())


def extract_text_features(texts: pa.BinaryArray) -> np.ndarray:
    """Compute character class and word length frequencies, repetition ratios and size for each text."""
    data, offsets = binary_to_numpy(texts)
    words = split_words(texts)
    counts = measure(texts, words)

    def relative_frequencies(
        text_idx: np.ndarray, categories: np.ndarray, n_categories: int
    ) -> np.ndarray:
        histogram = np.bincount(
            text_idx * n_categories + categories, minlength=len(texts) * n_categories
        ).reshape(-1, n_categories)
        return histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1)

    byte_text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
    word_lengths = np.minimum(
        pc.binary_length(words.vocabulary).to_numpy(), LONG_WORD_BYTES
    )
    fractions = np.column_stack(
        [
            relative_frequencies(
                byte_text_idx,
                _BYTE_TO_CHARACTER_CLASS.take(data),
                len(CHARACTER_CLASSES) + 1,
            ),
            relative_frequencies(
                words.owners, word_lengths[words.ids] - 1, LONG_WORD_BYTES
            ),
            counts["n_repeat_words"] / np.maximum(words.per_text, 1),
            counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
            1 / (1 + words.per_text),
        ]
    )
    return np.column_stack([np.sqrt(fractions), np.log1p(words.per_text)])


def _minimize_logistic_loss(differences: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Minimize ``mean(log(1 + exp(-w . d))) + l2_penalty * |w|^2 / 2`` with Newton's method."""
    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)
    for _ in range(50):
        error_prob = (1 - np.tanh(differences @ weights / 2)) / 2
        gradient = l2_penalty * weights - error_prob @ differences / n_pairs
        hessian = (
            (differences.T * (error_prob * (1 - error_prob))) @ differences / n_pairs
        )
        step = np.linalg.solve(hessian + l2_penalty * np.eye(n_features), gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _quantize_utility() -> Column:
    clipped = F.greatest(
        F.lit(-UTILITY_LIMIT), F.least(F.lit(UTILITY_LIMIT), F.col("utility"))
    )
    return F.rint(clipped / UTILITY_STEP).cast("long")
