"""Test that cycle detection does not reprocess converged parts of the graph."""

from itertools import pairwise, permutations

from citeweave.operators import cycles
from citeweave.sources.catalog import SCHEMAS
from citeweave.sources.storage import create_small_table
from tests.support import settings, collect_sorted


def test_converged_edges_are_not_looked_up_again(spark, monkeypatch):
    clique = list(permutations(range(100, 140), 2))
    ring = list(pairwise([*range(12), 0]))
    row_counts, original_lookup = [], cycles.lookup

    def spy_lookup(df, *args):
        if "asked_id" in df.columns:
            row_counts.append(df.count())
        return original_lookup(df, *args)

    monkeypatch.setattr(cycles, "lookup", spy_lookup)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        components_df = cycles.strongly_connected_components(
            create_small_table(spark, clique + ring, SCHEMAS["citations"])
        )
    expected = [
        *((n, 0, 12) for n in range(12)),
        *((n, 100, 40) for n in range(100, 140)),
    ]
    assert collect_sorted(components_df) == expected
    assert len(row_counts) > 2 and sum(row_counts[1:]) < len(clique)
