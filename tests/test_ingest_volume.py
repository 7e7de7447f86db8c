"""Test that valid lines are written to the output table without an intermediate copy."""

import random

from citeweave.jobs import ingest
from citeweave.operators import skew
from tests.support import collect_sorted


def test_only_lines_with_duplicate_ids_are_shuffled(
    spark, tmp_path, as_if_huge, shuffled_bytes, monkeypatch
):
    monkeypatch.setattr(skew, "BYTES_PER_TASK", 0)
    lines = [
        f"{n},2000,t,a,j,{random.Random(n).randbytes(500).hex()}" for n in range(1000)
    ]
    # Synthetic bad records: a duplicate ID in a different format and an unterminated quote.
    lines += ['"007",2001,t,a,j,' + "x" * 2000, '8,2002,"' + "x" * 2000]
    (tmp_path / "papers.csv").write_text("\n".join(lines))
    papers_df = ingest.ingest_papers(
        spark, str(tmp_path / "papers.csv"), str(tmp_path / "out")
    )
    assert shuffled_bytes() < 100 * len(lines)
    assert collect_sorted(papers_df.select("paper_id", "pub_year")) == [
        (n, 2001 if n == 7 else 2000) for n in range(1000)
    ]
    quarantined_df = spark.read.parquet(
        str(tmp_path / "out/quarantine/paper_lines")
    ).drop("file_name")
    assert collect_sorted(quarantined_df) == [
        (lines[7], "superseded"),
        (lines[-1], "bad_quotes"),
    ]


def test_pair_and_citation_lines_are_not_materialized(spark, tmp_path, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        ingest, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    (tmp_path / "pairs.txt").write_text("1 2 1\n3 4 0\n")
    (tmp_path / "citations.txt").write_text("1\t2\n1\t2\n")
    pairs_df = ingest.ingest_pairs(
        spark, str(tmp_path / "pairs.txt"), str(tmp_path / "out")
    )
    citations_df = ingest.ingest_citations(
        spark, str(tmp_path / "citations.txt"), str(tmp_path / "out")
    )
    assert collect_sorted(pairs_df) == [(1, 2, 1, "1 2"), (3, 4, 0, "3 4")]
    assert collect_sorted(citations_df) == [(1, 2, 2)]
    assert not materialized_dfs
