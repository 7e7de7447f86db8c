"""Test that splits and samples are unbiased and independent of input order and partitioning."""

import math

import pytest

from citeweave.plans import pairs
from citeweave.sources.catalog import read_citations
from tests.support import assert_tables_equal, query, collect_sorted, write_catalog


def test_split_is_unbiased_and_keeps_duplicates_together(spark, sample, tmp_path):
    split_df = pairs.train_test_split(spark, sample, str(tmp_path))
    valid_pairs_sql = (
        "FROM labeled_pairs WHERE label IN (0, 1) AND src_id + dst_id IS NOT NULL"
    )
    assert_tables_equal(split_df.drop("pair_role"), query(sample, valid_pairs_sql))
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/train"), split_df.where("pair_role = 'train'")
    )

    rows = split_df.toPandas().drop_duplicates()
    assert rows.groupby(["src_id", "dst_id"]).pair_role.nunique().max() == 1
    for subset in (
        rows,
        rows[rows.label == 1],
        rows[rows.dst_id == rows.dst_id.mode()[0]],
    ):
        train_fraction = (subset.pair_role == "train").mean()
        assert train_fraction == pytest.approx(0.4, abs=2.5 / math.sqrt(len(subset)))


def test_split_ignores_row_order(spark, awkward, tmp_path):
    reordered_dir = write_catalog(
        tmp_path, labeled_pairs=collect_sorted(query(awkward, "FROM labeled_pairs"))
    )
    assert_tables_equal(
        *(pairs.train_test_split(spark, path) for path in (reordered_dir, awkward))
    )


def test_paper_sample_is_self_contained_catalog(spark, sample, tmp_path):
    sampled_rows = collect_sorted(
        pairs.paper_trial_sample(spark, sample, str(tmp_path))
    )
    years = dict(collect_sorted(query(sample, "SELECT paper_id, pub_year FROM papers")))
    edges = collect_sorted(read_citations(spark, sample))
    sampled_ids = {row[0] for row in sampled_rows}

    assert len(sampled_rows) == pytest.approx(
        len(years) / 10, abs=1.5 * math.sqrt(len(years))
    )
    for paper_id, year, out_degree, sampled_out_degree in sampled_rows:
        cited_ids = {dst for src, dst in edges if src == paper_id}
        assert (year, out_degree, sampled_out_degree) == (
            years[paper_id],
            len(cited_ids),
            len(cited_ids & sampled_ids),
        )
    assert collect_sorted(read_citations(spark, str(tmp_path))) == [
        e for e in edges if set(e) <= sampled_ids
    ]
