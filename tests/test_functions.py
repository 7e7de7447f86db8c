"""Test column functions against hand-computed values."""

import math

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from citeweave.functions import scores, sets, text, vectors
from citeweave.sources.storage import create_small_table


def evaluate(spark, *columns):
    return list(
        spark.range(1)
        .select(*(c.alias(f"c{n}") for n, c in enumerate(columns)))
        .first()
    )


def apply(spark, function, values):
    df = create_small_table(spark, [(value,) for value in values], "value string")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_tokenizer_drops_only_trailing_empty_tokens(spark):
    cases = {
        None: [""],
        "": [""],
        " \t\n": [],
        "A  b ": ["a", "", "b"],
        " A,": ["", "a,"],
        "x\vy\fz\r\n": ["x", "y", "z"],
        "É Λ 𝔽": ["é λ 𝔽"],
    }
    assert apply(spark, text.tokens, cases) == list(cases.values())


def test_tokens_match_mllib_tokenizer(spark, tiny):
    papers_df = spark.read.parquet(f"{tiny}/papers.parquet").fillna("")
    tokenized_df = Tokenizer(inputCol="abstract", outputCol="expected").transform(
        papers_df
    )
    assert tokenized_df.filter(
        ~text.tokens(F.col("abstract")).eqNullSafe(F.col("expected"))
    ).isEmpty()


def test_hash_buckets_match_known_values(spark):
    def to_buckets(column):
        return text.hash_buckets(text.token_hashes(column), 1000)

    assert apply(spark, to_buckets, [" a The gauge éoire"]) == [
        [372, 170, 710, 571, 877]
    ]


def test_author_name_parsing(spark):
    raw_authors = [None, "", ",", "A, B,,", ",A,A", "\tÉ ,é"]
    assert apply(spark, text.listed_authors, raw_authors) == [
        *([], [""], [], ["A", " B"], ["", "A", "A"], ["\tÉ ", "é"])
    ]
    assert apply(spark, text.cleaned_authors, raw_authors) == [
        [],
        [],
        [],
        ["a", "b"],
        ["a"],
        ["é"],
    ]


def test_count_vector(spark):
    count_vectors = (
        vectors.count_vector(F.lit(v).cast("array<int>")) for v in ([5, 1, 5, 5, 2], [])
    )
    assert evaluate(spark, *count_vectors) == [{1: 1, 2: 1, 5: 3}, {}]


def test_sparse_arithmetic(spark):
    a = F.expr("map(1, 3D, 4, 4D)")
    b = F.expr("map(0, 2D, 4, 1D)")
    zero = F.expr("map(1, 0D)")
    assert evaluate(
        spark,
        vectors.dot(a, b),
        vectors.squared_norm(a),
        vectors.euclidean_distance(a, b),
        vectors.euclidean_distance(a, a),
        vectors.sparse_dense_dot(a, vectors.constant_array([9, 1, 9, 9, -2])),
        vectors.l2_normalize(a),
        vectors.l2_normalize(zero),
        vectors.nonzero_keys(zero),
    ) == [4, 25, math.sqrt(22), 0, -5, {1: 0.6, 4: 0.8}, None, []]


def test_jaccard_distance(spark):
    low = F.lit(list(range(6)))
    high = F.lit(list(range(3, 10)))
    empty = F.array().cast("array<int>")
    pairs = [(low, high), (low, low), (low, empty), (empty, empty)]
    assert evaluate(spark, *(sets.jaccard_distance(*pair) for pair in pairs)) == [
        0.7,
        0,
        1,
        0,
    ]


def test_metrics_from_known_confusion_matrices(spark):
    counts_df = create_small_table(
        spark, [(3, 2, 1, 4), (0, 0, 0, 0)], "tp int, fp int, fn int, tn int"
    )
    known_metrics, empty_metrics = counts_df.select(
        scores.accuracy(), scores.positive_f1(), scores.weighted_f1()
    ).collect()
    assert list(known_metrics) == pytest.approx([0.7, 2 / 3, 0.7030303])
    assert list(empty_metrics) == [0, 0, 0]
