"""Test that the graph job joins paper attributes onto pairs in a single pass."""

from citeweave.jobs.ingest import Delivery
from citeweave.jobs.pipelines import GraphJob
from citeweave.operators import features, profiles
from citeweave.operators.pairs import join_ends
from citeweave.sources.catalog import PAIR_KEYS, SCHEMAS
from citeweave.sources.storage import create_small_table
from tests.support import collect_sorted


def test_metadata_features_require_no_extra_join(spark, tmp_path, monkeypatch):
    joined_dfs = []

    def spy_join_ends(pairs, table, **options):
        joined_dfs.append(table)
        return join_ends(pairs, table, **options)

    for module in (features, profiles):
        monkeypatch.setattr(module, "join_ends", spy_join_ends)
    papers = [
        (1, 2000, "a b", "x,y,x", "j", "c"),
        (2, 2003, "a", "x", "j", "d"),
        (3, 2004, "b"),
    ]
    delivery = Delivery(
        spark,
        create_small_table(spark, papers, SCHEMAS["papers"]),
        create_small_table(spark, [(2, 1, 1), (3, 1, 0)], SCHEMAS["labeled_pairs"]),
    )
    features_df = GraphJob(metadata=True).feature_rows(delivery, str(tmp_path))
    actual = collect_sorted(
        features_df.select(*PAIR_KEYS, *features.METADATA_FEATURES, "year_gap")
    )
    assert actual == [(2, 1, 2, 1, 3), (3, 1, 0, 0, 4)]
    assert len(joined_dfs) == 1
