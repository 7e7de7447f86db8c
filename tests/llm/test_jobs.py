"""Tests for the CLI jobs that write and read models, indexes and training shards."""

from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from citeweave.llm import jobs, language_model, neighbor_search, queries
from citeweave.llm.__main__ import main
from citeweave.llm.chunks import ID_TYPE, resolve_tokenizer_path
from citeweave.sources.storage import create_small_table
from tests.llm.corpus import (
    write_documents,
    documents,
    make_edge_case_rows,
    generate_text,
    collect_dicts,
)
from tests.llm.test_neighbor_search import VECTOR_SCHEMA, assert_recall
from tests.support import assert_tables_equal, collect_sorted

TOKENIZER_FILE = resolve_tokenizer_path(queries.PACKING_TOKENIZER)


def write_document_table(spark, directory, rows: list[tuple]) -> str:
    return f"{write_documents(spark, directory, rows)}/documents.parquet"


def test_saved_language_model_scores_match_in_memory_model(spark, tmp_path):
    train_path = write_document_table(
        spark, tmp_path / "known", [(n, generate_text(n, 80), None) for n in range(40)]
    )
    test_rows = [row for row in make_edge_case_rows() if len(row[1] or "") < 5000]
    test_path = write_document_table(spark, tmp_path / "new", test_rows)
    model_arg = f"--model-dir={tmp_path}/model"
    scores_path = str(tmp_path / "scores")
    main(
        ["train-language-model", "--documents", train_path, model_arg, "--hidden", "8"]
    )
    main(
        [
            "score-documents",
            "--documents",
            test_path,
            model_arg,
            "--save-as",
            scores_path,
        ]
    )

    model = language_model.train(
        spark.read.parquet(train_path), language_model.Training(hidden=8)
    )
    expected_df = language_model.score(documents(spark, test_rows), model)
    assert_tables_equal(spark.read.parquet(scores_path), expected_df)
    with pytest.raises(AnalysisException, match="already exists"):
        language_model.save(model, str(tmp_path / "model"))


def test_saved_index_finds_nearest_neighbors(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(200, 6))
    vectors_path = str(tmp_path / "vectors")
    results_path = str(tmp_path / "found")
    create_small_table(
        spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA
    ).write.parquet(vectors_path)
    index_arg = f"--index-dir={tmp_path}/index"
    main(["index-embeddings", "--embeddings", vectors_path, index_arg])
    main(
        [
            "search-embeddings",
            "--queries",
            vectors_path,
            index_arg,
            "--beam",
            "32",
            "--save-as",
            results_path,
        ]
    )
    assert_recall(
        collect_sorted(spark.read.parquet(results_path)),
        range(200),
        vectors,
        range(200),
        0.99,
    )


def test_partially_written_index_fails_to_load(spark, tmp_path):
    create_small_table(spark, [], VECTOR_SCHEMA).write.parquet(str(tmp_path / "rows"))
    with pytest.raises(AnalysisException, match="header"):
        neighbor_search.load_index(spark, str(tmp_path))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_training_shards_contain_every_token_exactly_once(spark, tmp_path, rows):
    input_path = write_document_table(spark, tmp_path, rows)
    output_dir = str(tmp_path / "shards")
    sizes = collect_dicts(
        jobs.write_training_shards(
            spark, input_path, TOKENIZER_FILE, output_dir, 3, capacity=512
        )
    )

    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    tokenizer.encode_special_tokens = True
    expected = Counter()
    for _, text, _ in rows:
        expected.update(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        )
    written_rows = collect_dicts(spark.read.schema("ids binary").parquet(output_dir))
    sequences = [np.frombuffer(row["ids"], ID_TYPE).tolist() for row in written_rows]
    assert Counter(token for ids in sequences for token in ids) == expected
    assert all(len(ids) <= 512 for ids in sequences)
    assert sum(shard["n_tokens"] for shard in sizes) == expected.total()
    assert sum(shard["n_sequences"] for shard in sizes) == len(sequences)
