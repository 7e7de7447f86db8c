"""Test the text plans with a custom hash width."""

from functools import partial

import pytest

from citeweave.plans import text
from tests.support import compute_concurrently, collect_sorted, write_catalog

HASH_WIDTH = 50_000


def test_text_plans_are_consistent_with_custom_hash_width(spark, tmp_path):
    titles = {1: " ".join(f"w{n}" for n in range(1500)), 2: "other"}
    papers = [
        (paper_id, 2000, title, None, None, None) for paper_id, title in titles.items()
    ]
    catalog = write_catalog(tmp_path, papers=papers)
    futures = compute_concurrently(
        {
            "tokens": partial(text.term_vocabulary, spark, catalog, HASH_WIDTH),
            "vectors": partial(text.tfidf_vectors, spark, catalog, width=HASH_WIDTH),
            "signatures": partial(
                text.title_minhash_signatures, spark, catalog, HASH_WIDTH
            ),
            "projections": partial(
                text.title_projection_buckets, spark, catalog, HASH_WIDTH
            ),
            "collisions": partial(
                text.hash_width_collisions, spark, catalog, [HASH_WIDTH]
            ),
        }
    )
    rows = {name: collect_sorted(future.result()) for name, future in futures.items()}
    buckets = {row[3] for row in rows["tokens"] if row[1].startswith("w")}
    weights = {row[2]: row[4] for row in rows["vectors"] if row[:2] == (1, "title")}
    assert weights.keys() == buckets and len(buckets) > 1400
    assert rows["signatures"][0][1] == len(buckets)
    assert rows["projections"][0][1] == pytest.approx(
        sum(w * w for w in weights.values()) ** 0.5
    )
    assert rows["collisions"][1][:3] == ("title", HASH_WIDTH, 1501)
