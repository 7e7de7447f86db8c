"""Cold-start reference suggestions for new papers that are not yet in the citation graph.

A new paper's related papers (``relative_id``) are the catalog papers with a similar title or a
shared author. Each votes for itself and for every paper it cites, and a content model breaks ties.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave.functions.scores import safe_divide
from citeweave.functions.text import cleaned_authors
from citeweave.jobs.maintenance import get_latest_updates
from citeweave.jobs.scoring import LinkModel
from citeweave.operators.evaluation import with_ground_truth
from citeweave.operators.features import CONTENT_FEATURES, build_content_profiles
from citeweave.operators.profiles import PaperProfiles
from citeweave.operators.ranking import top_k
from citeweave.operators.set_join import JaccardJoin, choose_key_size
from citeweave.operators.skew import fanout_join, lookup
from citeweave.operators.tfidf import TITLE, term_counts
from citeweave.operators.titles import TitleSets, build_bucket_sets
from citeweave.sources.catalog import PAIR_KEYS, PAPER_FIELDS
from citeweave.sources.static import StaticTable
from citeweave.sources.storage import materialize, prefilter_by_keys, write_table

DEFAULT_NUM_SUGGESTIONS = 10


def get_new_papers(updates: DataFrame, papers: DataFrame) -> DataFrame:
    """Return the latest record of each paper not in the catalog, unless withdrawn or undated."""
    active_papers = get_latest_updates(updates).filter(
        "NOT withdrawn AND pub_year IS NOT NULL"
    )
    new_papers = active_papers.join(papers.select("paper_id"), "paper_id", "left_anti")
    return materialize(new_papers.select("paper_id", *PAPER_FIELDS))


def count_votes(
    new_papers: DataFrame, papers: DataFrame, citations: DataFrame
) -> DataFrame:
    """Count ``votes`` per new paper ``src_id`` and catalog paper ``dst_id``.

    Candidates from a later year are excluded. ``papers`` and ``citations`` must be deduplicated.
    """
    matches = _match_by_title(new_papers, papers).union(
        _match_by_author(new_papers, papers)
    )
    related = materialize(matches.distinct())
    self_edges = papers.selectExpr("paper_id AS relative_id", "paper_id AS dst_id")
    edges = self_edges.union(citations.select(PAIR_KEYS).filter("src_id != dst_id"))
    edges = materialize(prefilter_by_keys(edges, related, ["relative_id"]))
    years = papers.selectExpr("paper_id AS dst_id", "pub_year AS dst_year")
    dated_edges = materialize(lookup(edges, years, ["dst_id"]))
    dated_related = lookup(
        related, new_papers.selectExpr("paper_id AS src_id", "pub_year"), ["src_id"]
    )
    valid_votes = fanout_join(
        materialize(dated_related), dated_edges, ["relative_id"]
    ).filter("dst_year <= pub_year")
    return materialize(valid_votes.groupBy(PAIR_KEYS).agg(F.count("*").alias("votes")))


def rank_candidates(
    votes: DataFrame,
    new_papers: DataFrame,
    model: LinkModel,
    catalog_profiles: PaperProfiles,
    k: int = DEFAULT_NUM_SUGGESTIONS,
) -> DataFrame:
    """Return the top ``k`` candidates per new paper by votes, then probability, then lowest id.

    New papers are featurized with the model's IDF weights, so they do not affect each other.
    """
    all_profiles = catalog_profiles.table.unionByName(
        build_content_profiles(new_papers, model.weights).table
    )
    scored = model.score(
        _prune_candidates(votes, k), replace(catalog_profiles, table=all_profiles)
    )
    ranked = top_k(
        scored, ["src_id"], [F.desc("votes"), F.desc("probability"), "dst_id"], k
    )
    detail_cols = ["candidates", "votes", *CONTENT_FEATURES, "probability"]
    return ranked.select("src_id", "place", "dst_id", *detail_cols)


def publish_suggestions(
    ranked: DataFrame, citation_feed: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``suggestions`` labeled against the citation feed, and the hit rate as ``metrics``.

    Both tables overwrite the output of earlier runs.
    """
    labeled = with_ground_truth(
        ranked, citation_feed.select(PAIR_KEYS).distinct()
    ).select(*ranked.columns, "is_cited")
    suggestions = write_table(labeled, f"{output_dir}/suggestions")
    counts = suggestions.selectExpr(
        "count_if(place = 1) AS papers",
        "count(*) AS suggestions",
        "count_if(is_cited) AS confirmed",
    )
    confirmed_share = safe_divide(F.col("confirmed"), F.col("suggestions"))
    write_table(
        counts.withColumn("confirmed_share", confirmed_share), f"{output_dir}/metrics"
    )
    return suggestions


def _match_by_title(new_papers: DataFrame, papers: DataFrame) -> DataFrame:
    catalog_titles = TitleSets.of(papers.select("paper_id", "title"))
    new_titles = build_bucket_sets(
        term_counts(new_papers.select("paper_id", "title"), [TITLE]),
        catalog_titles.weights,
    )
    matcher = JaccardJoin(key_size=choose_key_size(catalog_titles.weights.papers))
    query_sets = new_titles.select("fingerprint", "members").distinct()
    index = StaticTable(matcher.index(catalog_titles.sets), ["key"])
    matches = matcher.probe(
        index, StaticTable(catalog_titles.sets, ["fingerprint"]), query_sets
    )
    matches = materialize(
        matches.selectExpr("src_id AS known_set", "dst_id AS new_set")
    )
    new_ids = new_titles.selectExpr("fingerprint AS new_set", "paper_id AS src_id")
    catalog_ids = catalog_titles.papers.selectExpr(
        "fingerprint AS known_set", "paper_id AS relative_id"
    )
    matched = materialize(fanout_join(matches, new_ids, ["new_set"]))
    return fanout_join(matched, catalog_ids, ["known_set"]).select(
        "src_id", "relative_id"
    )


def _match_by_author(new_papers: DataFrame, papers: DataFrame) -> DataFrame:
    author_name = F.explode(cleaned_authors(F.col("authors"))).alias("name")
    new_authors = materialize(
        new_papers.select(F.col("paper_id").alias("src_id"), author_name)
    )
    catalog_authors = papers.select(F.col("paper_id").alias("relative_id"), author_name)
    catalog_authors = materialize(
        prefilter_by_keys(catalog_authors, new_authors, ["name"])
    )
    return fanout_join(new_authors, catalog_authors, ["name"]).select(
        "src_id", "relative_id"
    )


def _prune_candidates(votes: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` candidates by votes, including ties; the rest need no features.

    Each window holds one row per distinct vote count, however many ``candidates`` a paper has.
    """
    paper_window = Window.partitionBy("src_id")
    num_ahead = F.sum("count").over(paper_window.orderBy(F.desc("votes"))) - F.col(
        "count"
    )
    top_vote_counts = (
        votes.groupBy("src_id", "votes")
        .count()
        .withColumns(
            {"ahead": num_ahead, "candidates": F.sum("count").over(paper_window)}
        )
        .filter(F.col("ahead") < k)
        .select("src_id", "votes", "candidates")
    )
    return materialize(lookup(votes, materialize(top_vote_counts), ["src_id", "votes"]))
