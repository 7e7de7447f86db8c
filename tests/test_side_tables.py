"""Test the side output tables of jobs against hand-computed rows.

All input lines, including the malformed ones, are synthetic test data.
"""

import pytest

from citeweave.jobs import ingest, scoring
from citeweave.plans import delivery, evaluation, features, pairs, updates
from tests.support import collect_sorted, write_catalog

PAPERS = [
    (1, 2000, "one", "A", "J", "x y"),
    (2, 2003, "two", "A", "J", "x z"),
    (3, 2010, "three", "B", None, "w"),
]


@pytest.fixture(scope="module")
def catalog(tmp_path_factory):
    return write_catalog(
        tmp_path_factory.mktemp("by_hand"),
        papers=PAPERS + PAPERS[:1],
        labeled_pairs=[(2, 1, 1), (2, 1, 1), (3, 1, 1), (3, 1, 0), (3, 2, 0)]
        + [(9, 1, 1), (1, None, 0), (1, 2, 7)],
        citations=[(2, 1), (3, 2)],
        paper_updates=[(70, None, None, False, 1999), (71, 3, None, True)],
        pair_lines=[
            ("p.txt", line) for line in ("2 1 1", "", "x 1 1", "2 1 1.0", "3 1 0\r")
        ],
        citation_lines=[
            ("c.txt", line) for line in ("# note", "2\t1", "2 1", "3\t2v2")
        ],
    )


@pytest.fixture
def stored_by(spark, catalog, tmp_path):
    """Run a plan and return a reader for the tables in its output directory."""

    def run(plan):
        plan(spark, catalog, str(tmp_path))
        return lambda name, *cols: collect_sorted(
            spark.read.parquet(f"{tmp_path}/{name}").select(*cols)
        )

    return run


def test_malformed_pair_lines_are_quarantined(stored_by):
    read_table = stored_by(delivery.ingest_pair_file)
    assert read_table("quarantine/pair_lines", "file_name", "line_text", "reason") == [
        ("p.txt", "2 1 1.0", "bad_label"),
        ("p.txt", "3 1 0\r", "bad_label"),
        ("p.txt", "x 1 1", "bad_id"),
    ]


def test_malformed_citation_lines_are_quarantined(stored_by):
    read_table = stored_by(delivery.ingest_citation_file)
    quarantined = read_table("quarantine/citation_lines", "line_text", "reason")
    assert quarantined == [("2 1", "bad_id"), ("3\t2v2", "bad_id")]


def test_updates_without_paper_id_are_quarantined(stored_by):
    read_table = stored_by(updates.merge_paper_updates)
    assert read_table("quarantine/paper_updates", "update_id", "pub_year") == [
        (70, 1999)
    ]


def test_vertices_edges_and_rejected_pairs(stored_by):
    read_table = stored_by(pairs.pair_graph_edges)
    assert read_table("vertices", "*") == PAPERS
    assert read_table("edges", "*") == [
        (2, 1, 1, 2),
        (3, 1, 0, 1),
        (3, 1, 1, 1),
        (3, 2, 0, 1),
    ]
    assert read_table("quarantine/pairs", "src_id", "dst_id", "status") == [
        (1, 2, "bad_label"),
        (1, None, "null_id"),
        (9, 1, "unknown_src"),
    ]


def test_disputed_pairs(stored_by):
    read_table = stored_by(evaluation.label_truth_audit)
    assert read_table("disputed_pairs", "*") == [
        (3, 1, "both", "absent", 2),
        (3, 2, "no_link", "cited", 1),
        (9, 1, "link", "absent", 1),
    ]


def test_feature_ranges(stored_by):
    read_table = stored_by(features.minmax_scaled_features)
    ranges = {
        name: bounds
        for name, *bounds in read_table("feature_ranges", "feature", "lo", "hi")
    }
    assert (ranges["year_gap"], ranges["in_degree_gap"]) == ([3, 10], [0, 3])
    assert ranges["common_neighbors"] == [0, 1]


def test_crlf_files_load_when_option_is_enabled(spark, tmp_path):
    contents = {
        "papers": b'1,2000,T,A,J,"x"\r\n',
        "pairs": b"2 1 1\r\n\r\n",
        "cited": b"2\t1\r\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    paths = (str(tmp_path / name) for name in contents)
    loaded = ingest.Delivery.load(spark, str(tmp_path / "out"), *paths, crlf=True)
    assert collect_sorted(loaded.papers) == [(1, 2000, "T", "A", "J", "x")]
    assert (
        collect_sorted(loaded.pairs) == collect_sorted(loaded.citations) == [(2, 1, 1)]
    )


def test_no_model_is_saved_without_training_pairs(spark, tmp_path):
    with pytest.raises(ValueError, match="no labeled pair"):
        scoring.train_model(
            spark, write_catalog(tmp_path), f"{tmp_path}/model", use_graph=False
        )
    assert not (tmp_path / "model").exists()
