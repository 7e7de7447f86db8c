"""Check reference suggestions against a brute-force vote count in plain Python."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from citeweave.plans import models, text_sql, updates_sql
from tests.support import (
    LARGE_SCALE_CONF,
    query,
    settings,
    collect_sorted,
    write_catalog,
)


def term_counts(data_dir: str, field: str, paper_ids: list[int]) -> np.ndarray:
    entries = query(
        data_dir, f"FROM ({text_sql.TFIDF_VECTORS}) WHERE text_field = '{field}'"
    )
    counts = np.zeros((len(paper_ids), 1000))
    counts[np.searchsorted(paper_ids, entries["paper_id"]), entries["bucket"]] = (
        entries["term_count"]
    )
    return counts


def names(record: tuple) -> set[str]:
    return {
        name.strip(" \t\n\v\f\r").lower() for name in (record[3] or "").split(",")
    } - {""}


@pytest.fixture(scope="module")
def output(tmp_path_factory, data_dir):
    return str(tmp_path_factory.mktemp("suggestions"))


@pytest.fixture(scope="module")
def suggested(spark, data_dir, awkward, output):
    with settings(spark, LARGE_SCALE_CONF if data_dir == awkward else {}):
        return sorted(
            models.reference_suggestion_job(spark, data_dir, output).collect()
        )


@pytest.fixture(scope="module")
def evidence(data_dir, tmp_path_factory):
    """Return the expected vote count and abstract dot product per new paper and candidate."""
    existing_papers = {
        row[0]: row for row in collect_sorted(query(data_dir, "FROM papers"))
    }
    merged_rows = collect_sorted(query(data_dir, updates_sql.MERGE_PAPER_UPDATES))
    new_papers = {
        row[0]: row[:6]
        for row in merged_rows
        if row[0] not in existing_papers and row[1] is not None
    }
    new_papers_dir = write_catalog(
        tmp_path_factory.mktemp("arrivals"), papers=new_papers.values()
    )

    def compute_tfidf_vectors(field: str) -> dict[int, np.ndarray]:
        existing_counts = term_counts(data_dir, field, list(existing_papers))
        idf = np.log(
            (len(existing_papers) + 1) / ((existing_counts > 0).sum(axis=0) + 1)
        )
        counts = np.vstack(
            [existing_counts, term_counts(new_papers_dir, field, list(new_papers))]
        )
        return dict(zip([*existing_papers, *new_papers], counts * idf))

    title_buckets = {
        paper_id: set(np.flatnonzero(vector))
        for paper_id, vector in compute_tfidf_vectors("title").items()
    }
    authors = {
        paper_id: names(record)
        for paper_id, record in (existing_papers | new_papers).items()
    }
    abstract_vectors = compute_tfidf_vectors("abstract")
    vote_targets = {paper_id: {paper_id} for paper_id in existing_papers}
    for src, dst in collect_sorted(query(data_dir, "FROM citations")):
        if src in existing_papers and dst in existing_papers:
            vote_targets[src].add(dst)

    def is_related(a: int, b: int) -> bool:
        has_similar_title = 10 * len(title_buckets[a] & title_buckets[b]) > 3 * len(
            title_buckets[a] | title_buckets[b]
        )
        return has_similar_title or bool(authors[a] & authors[b])

    expected = defaultdict(dict)
    for src, (_, year, *_) in new_papers.items():
        votes = Counter(
            dst
            for paper_id in existing_papers
            if is_related(src, paper_id)
            for dst in vote_targets[paper_id]
        )
        for dst, count in votes.items():
            if existing_papers[dst][1] is not None and existing_papers[dst][1] <= year:
                expected[src][dst] = (
                    count,
                    abstract_vectors[src] @ abstract_vectors[dst],
                )
    return expected


def test_suggests_top_voted_candidates_per_new_paper(suggested, evidence):
    assert evidence and {row.src_id for row in suggested} == evidence.keys()
    for src, candidates in evidence.items():
        rows = [row for row in suggested if row.src_id == src]
        top_vote_counts = sorted(
            (votes for votes, _ in candidates.values()), reverse=True
        )[:10]
        assert [(row.place, row.votes) for row in rows] == list(
            enumerate(top_vote_counts, 1)
        )
        assert rows == sorted(
            rows, key=lambda row: (-row.votes, -row.probability, row.dst_id)
        )
        for row in rows:
            assert row.candidates == len(candidates)
            assert (row.votes, row.abstract_dot) == pytest.approx(
                candidates[row.dst_id]
            )


def test_flags_suggestions_found_in_citation_feed(spark, suggested, data_dir, output):
    feed_citations = set(
        collect_sorted(query(data_dir, "SELECT src_id, dst_id FROM citation_feed"))
    )
    expected_is_cited = [
        (row.src_id, row.dst_id) in feed_citations for row in suggested
    ]
    assert [row.is_cited for row in suggested] == expected_is_cited
    metrics = spark.read.parquet(f"{output}/metrics").first()
    assert metrics.confirmed_share == pytest.approx(np.mean(expected_is_cited))


@pytest.mark.parametrize("data_dir", ["sample"], indirect=True)
def test_similar_abstracts_get_higher_probability(suggested):
    dot_products, probabilities = np.array(
        [(row.abstract_dot, row.probability) for row in suggested]
    ).T
    is_similar = dot_products > np.median(dot_products)
    assert probabilities[is_similar].mean() >= probabilities[~is_similar].mean() + 0.1


def test_empty_catalog_returns_no_suggestions(spark, tmp_path):
    assert models.reference_suggestion_job(spark, write_catalog(tmp_path)).isEmpty()
