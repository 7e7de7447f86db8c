"""End-to-end tests for the five-stage pipeline from raw documents to packed sequences."""

import hashlib

import corpus_pipeline
from tests.llm.corpus import (
    write_documents,
    documents,
    make_edge_case_rows,
    generate_text,
    collect_dicts,
)
from tests.support import settings, collect_sorted


def test_applies_every_stage_and_resumes_on_rerun(spark, tmp_path, monkeypatch):
    # This is a fake credential generated for the test.
    secret = hashlib.sha1(b"made up").hexdigest()
    passage = generate_text(50, 51)
    clean_texts = {n: generate_text(n, 100) for n in range(100, 130)}
    texts = clean_texts | {
        200: clean_texts[100],
        201: clean_texts[101] + "one more line",
        202: generate_text(202, 80) + f"<{passage}>",
        203: generate_text(203, 80) + f"[{passage}]",
        204: generate_text(204, 80) + f'token = "{secret}"',
        205: generate_text(205, 80).replace(" ", " | "),
    }
    rows = make_edge_case_rows() + [
        (doc_id, text, "d.example") for doc_id, text in texts.items()
    ]
    input_dir = write_documents(spark, tmp_path, rows)
    output_dir = str(tmp_path / "out")
    layout = collect_sorted(corpus_pipeline.run(spark, input_dir, output_dir))

    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == documents(spark, []).dtypes for df in stage_dfs)
    filtered, deduplicated, stripped, masked = (
        collect_dicts(df.orderBy("doc_id")) for df in stage_dfs
    )
    # One of the two rows with ID 6 is dropped with its host, whose four other documents all fail the rules.
    assert not any(row["source"] == "a.example" for row in filtered)
    expected_ids = [None, 5, 6, *clean_texts, 202, 203, 204, 2**62]
    assert len(filtered) == len(expected_ids) + 3
    assert all(
        [row["doc_id"] for row in stage] == expected_ids
        for stage in (deduplicated, stripped, masked)
    )
    final_texts = {row["doc_id"]: row["text"] for row in masked}
    assert {doc_id: final_texts[doc_id] for doc_id in clean_texts} == clean_texts
    assert (final_texts[202], final_texts[203]) == (
        generate_text(202, 80) + "<>",
        generate_text(203, 80) + "[]",
    )
    assert final_texts[204] == texts[204].replace(secret, "<SECRET>")
    assert {row[0] for row in layout} == set(expected_ids)
    sizes = collect_dicts(corpus_pipeline.stage_sizes(spark, input_dir, output_dir))
    assert [row["n_docs"] for row in sizes] == list(
        map(len, (rows, filtered, deduplicated, stripped, masked))
    )
    assert sizes[-1]["n_bytes"] == sum(len(row["text"].encode()) for row in masked)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert collect_sorted(corpus_pipeline.run(spark, input_dir, output_dir)) == layout


def test_empty_corpus_leaves_only_final_result_in_checkpoint_dir(spark, tmp_path):
    input_dir = write_documents(spark, tmp_path, [])
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path / "shared")}):
            assert corpus_pipeline.run(spark, input_dir).count() == 0
    assert len(list((tmp_path / "shared").glob("*/*/"))) == 1
