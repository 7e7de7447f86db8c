"""Tests for the GRU language model, its unigram counts and document-level scoring."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from citeweave.llm import gru, language_model, queries
from citeweave.llm.lexicon import EOS_TOKEN, NUM_SUFFIX_BUCKETS
from tests.llm.corpus import (
    write_documents,
    documents,
    lowercase_words,
    make_edge_case_rows,
    generate_text,
    collect_dicts,
)
from tests.support import collect_sorted


def make_random_network() -> gru.Gru:
    network = gru.Gru.untrained(np.ones(gru.SYMBOLS), hidden=4, end=0, seed=0)
    noise = np.random.default_rng(1).normal(0, 0.5, len(network.parameters))
    return network._replace(parameters=network.parameters + noise)


def test_backpropagation_matches_finite_differences():
    network = make_random_network()
    rng = np.random.default_rng(2)
    inputs, targets = rng.choice([0, 5, 40, 41, 900], (2, 6, 3)).astype(np.int16)
    inputs[-1, -1] = targets[-1, -1] = gru.PADDING
    state = rng.normal(size=(4, 3))
    _, gradient, _ = network.gradient(inputs, targets, state)
    for field_index in range(len(gru.Weights._fields)):
        step = np.zeros_like(gradient)
        view = gru.Weights.within(step, 4)[field_index]
        view[:] = rng.normal(0, 1e-6, view.shape)
        result_plus, result_minus = (
            network._replace(parameters=network.parameters + delta).gradient(
                inputs, targets, state
            )
            for delta in (step, -step)
        )
        assert (result_plus[0] - result_minus[0]) / 2 == pytest.approx(
            gradient @ step, rel=1e-4
        )


def test_next_symbol_probabilities_sum_to_one():
    network = make_random_network()
    texts = np.array(
        [[7, 300, next_symbol] for next_symbol in range(gru.SYMBOLS)], np.int16
    )
    full_log_probs = network.log_likelihoods(texts.ravel(), np.full(gru.SYMBOLS, 3))
    prefix_log_prob = network.log_likelihoods(texts[0, :2], np.array([2]))
    assert np.exp(full_log_probs - prefix_log_prob).sum() == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_between_texts(monkeypatch):
    network = make_random_network()
    rng = np.random.default_rng(3)
    texts = [
        np.r_[rng.integers(1, gru.SYMBOLS, size), 0] for size in (200, 0, 31, 90, 7)
    ]
    unbatched = [
        network.log_likelihoods(text, np.array([len(text)]))[0] for text in texts
    ]
    monkeypatch.setattr(gru, "SCORED_AT_ONCE", 10)
    batched = network.log_likelihoods(
        np.concatenate(texts), np.array(list(map(len, texts)))
    )
    assert batched == pytest.approx(unbatched)


def test_counts_and_base_scores_match_brute_force(
    spark, tmp_path, as_if_huge, monkeypatch
):
    monkeypatch.setattr(language_model, "BROADCAST_TOKENS", 600)
    rows = make_edge_case_rows() + [
        (n, generate_text(n, 60), None) for n in range(100, 160)
    ]
    held_out_mask = [
        row[0] is not None and zlib.crc32(b"%d" % row[0]) % 7 == 2 for row in rows
    ]
    doc_tokens = [lowercase_words(row[1]) + [None] for row in rows]
    counts = Counter(
        token
        for tokens, held_out in zip(doc_tokens, held_out_mask)
        if not held_out
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1

    expected = Counter()
    for row, tokens, held_out in zip(rows, doc_tokens, held_out_mask):
        base_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        expected[
            row[0], held_out, len(tokens), n_known, counts.total(), round(base_score, 4)
        ] += 1
    actual = collect_sorted(
        queries.language_model_scores(spark, write_documents(spark, tmp_path, rows))
    )
    assert Counter((*row[:5], round(row[5], 4)) for row in actual) == expected
    assert all(-math.inf < row[6] < 0 for row in actual)


def test_symbol_probability_is_split_among_words_by_smoothed_count(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FAN_IN", 2)
    docs_df = documents(spark, [(n, generate_text(n, 100), None) for n in range(60)])
    model = language_model.train(docs_df, language_model.Training(tokens_per_task=1000))
    counts = {row["token"]: row["count"] for row in collect_dicts(model.counts)}
    weights = np.array(list(counts.values())) + 1
    observed_mass = np.bincount(
        model.symbols.of(pa.array(list(counts))), weights, gru.SYMBOLS
    )
    assert Counter(model.symbols.mass - observed_mass) == {
        1: NUM_SUFFIX_BUCKETS,
        0: gru.SYMBOLS - NUM_SUFFIX_BUCKETS,
    }

    text = generate_text(1, 30) + " unheard"
    tokens = [word.encode() for word in lowercase_words(text)] + [EOS_TOKEN]
    symbols = model.symbols.of(pa.array(tokens))
    conditional_probs = [
        counts.get(token, 0) + 1 for token in tokens
    ] / model.symbols.mass[symbols]
    network_score = model.network.log_likelihoods(symbols, np.array([len(tokens)]))[
        0
    ] / math.log(10)
    (scored_row,) = collect_dicts(
        language_model.score(documents(spark, [(1, text, None)]), model)
    )
    assert scored_row["score"] == pytest.approx(
        network_score + np.log10(conditional_probs).sum()
    )


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample):
    rows = [
        row
        for row in collect_dicts(queries.language_model_scores(spark, sample))
        if row["held_out"]
    ]
    assert np.mean([row["score"] > row["base_score"] for row in rows]) > 0.95


def test_model_learns_word_order(spark):
    def make_cyclic_text(start: int, step: int) -> str:
        return " ".join(f"w{(start + step * n) % 23}" for n in range(46))

    model = language_model.train(
        documents(spark, [(n, make_cyclic_text(n, 1), None) for n in range(300)])
    )
    test_df = documents(
        spark, [(1, make_cyclic_text(5, 1), None), (2, make_cyclic_text(5, 7), None)]
    )
    ordered, permuted = collect_sorted(
        language_model.score(test_df, model).select("doc_id", "score")
    )
    assert ordered[1] > permuted[1] / 4


def test_handles_empty_training_and_scoring_input(spark):
    model = language_model.train(documents(spark, []))
    assert language_model.score(documents(spark, []), model).count() == 0
    (row,) = collect_dicts(
        language_model.score(documents(spark, [(1, "two words", None)]), model)
    )
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0)
