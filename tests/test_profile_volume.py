"""Test that encoded texts are cheap to join onto pairs and give the same metrics as full vectors."""

import random

import numpy as np
import pyarrow as pa
import pytest

from citeweave.operators.profiles import PaperProfiles
from citeweave.operators.tfidf import ABSTRACT, HashingConfig, vectorize
from citeweave.sources.storage import materialize, create_small_table
from tests.support import settings, collect_sorted

PAPERS_SCHEMA = "paper_id bigint, abstract string"


def text(seed: int, num_words: int) -> str:
    return " ".join(
        f"w{n}" for n in random.Random(seed).choices(range(3000), k=num_words)
    )


def test_shuffle_size_per_pair_is_about_one_byte_per_word(spark, shuffled_bytes):
    papers = create_small_table(
        spark, [(n, text(n, 200)) for n in range(2000)], PAPERS_SCHEMA
    )
    id_exprs = "pmod(xxhash64(id), 2000) AS src_id", "id % 2000 AS dst_id"
    pairs = materialize(spark.range(4000).selectExpr(*id_exprs))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        profiles = PaperProfiles.fit(papers, [ABSTRACT])
        dot_products = profiles.attach(pairs).select(profiles.dot("abstract")).toArrow()
    assert (dot_products.num_rows, dot_products.schema.types) == (4000, [pa.float64()])
    assert shuffled_bytes() < 300 * 4000


@pytest.mark.parametrize("width", [1, 1000, 300_000])
def test_encoded_edge_case_texts_match_dense_vector_metrics(spark, width):
    texts = [
        None,
        "",
        "  ",
        "a",
        "a " * 300,
        text(1, 9),
        text(1, 80),
        text(2, 6000),
        " ",
    ]
    papers = create_small_table(spark, [*enumerate(texts)], PAPERS_SCHEMA)
    config = HashingConfig("abstract", width)
    dense = np.zeros((len(texts), width))
    for paper_id, vector in vectorize(papers, [config]).collect():
        dense[paper_id, list(vector)] = list(vector.values())
    profiles = PaperProfiles.fit(papers, [config]).with_squares()
    pairs = spark.range(81).selectExpr("id DIV 9 AS src_id", "id % 9 AS dst_id")
    metric_cols = (
        profiles.dot("abstract"),
        profiles.distance("abstract"),
        "src_abstract_square",
    )
    actual = [
        row[2:]
        for row in collect_sorted(
            profiles.attach(pairs).select(*pairs.columns, *metric_cols)
        )
    ]
    expected = [(a @ b, np.linalg.norm(a - b), a @ a) for a in dense for b in dense]
    assert np.allclose(actual, expected, rtol=1e-12, atol=0)
