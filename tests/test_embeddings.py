"""Test word vectors, title embeddings and the features derived from them."""

import itertools

import numpy as np
import pytest
from citeweave.plans import features, features_sql, text, text_sql
from tests.support import assert_tables_equal, query, collect_sorted


def title_tokens(data_dir) -> dict[int, list[str]]:
    sql = f"SELECT paper_id, title_tokens FROM ({text_sql.PAPER_TOKENS})"
    return dict(collect_sorted(query(data_dir, sql)))


def normalize_vector(vector) -> np.ndarray:
    return np.array(vector) / (np.linalg.norm(vector) or 1)


def test_adjacent_words_have_higher_cosine_similarity(spark, large_sample):
    rows = collect_sorted(text.title_word_vectors(spark, large_sample))
    titles = title_tokens(large_sample).values()
    word_vectors = {token: normalize_vector(values) for token, _, values in rows}
    assert set(word_vectors) == set(itertools.chain(*titles))
    assert sum(row[1] for row in rows) == sum(map(len, titles))

    bigrams = [
        (a, b) for title in titles for a, b in itertools.pairwise(title) if a != b
    ]
    left, right = (
        np.array([word_vectors[token] for token in side]) for side in zip(*bigrams)
    )
    assert (left * right).sum(axis=1).mean() > left.mean(axis=0) @ right.mean(
        axis=0
    ) + 0.01


def test_title_embedding_is_mean_of_stored_word_vectors(spark, awkward, tmp_path):
    rows = collect_sorted(text.title_embeddings(spark, awkward, str(tmp_path)))
    word_vectors = {
        row[0]: row[2]
        for row in collect_sorted(spark.read.parquet(str(tmp_path / "word_vectors")))
    }
    titles = title_tokens(awkward)
    assert [row[:2] for row in rows] == [
        (key, len(title)) for key, title in titles.items()
    ]
    for paper_id, _, embedding in rows:
        token_vectors = [word_vectors[token] for token in titles[paper_id]] or [
            np.zeros(20)
        ]
        assert embedding == pytest.approx(np.mean(token_vectors, axis=0))


def test_graph_features(spark, awkward):
    features_df = features.graph_pair_features(spark, awkward)
    expected_sql = f"""SELECT * EXCLUDE (pair_role, request_id)
                         FROM ({features_sql.TRAIN_AND_SCORE_FEATURES}) WHERE pair_role = 'train'"""
    assert_tables_equal(
        features_df.drop("title_similarity"), query(awkward, expected_sql)
    )

    embeddings = {
        row[0]: np.array(row[2])
        for row in collect_sorted(text.title_embeddings(spark, awkward))
    }
    for src_id, dst_id, similarity in collect_sorted(
        features_df.select("src_id", "dst_id", "title_similarity")
    ):
        a, b = embeddings[src_id], embeddings[dst_id]
        assert similarity == pytest.approx(a @ b / ((a @ a) * (b @ b) or 1))
