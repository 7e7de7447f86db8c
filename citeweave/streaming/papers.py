"""Streaming jobs for paper updates."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from citeweave.jobs.maintenance import get_latest_updates
from citeweave.operators.set_join import JaccardJoin, choose_key_size
from citeweave.operators.skew import fanout_join, lookup
from citeweave.operators.tfidf import TITLE, IdfWeights, term_counts
from citeweave.operators.titles import TitleSets, build_bucket_sets
from citeweave.sources.catalog import PAPER_FIELDS, SCHEMAS
from citeweave.sources.static import StaticTable
from citeweave.sources.storage import materialize, get_or_create_table
from citeweave.sources.versioned import AppendTable, KeyedTable
from citeweave.streaming.feeds import process_available_batches

LINK_SCHEMA = (
    "update_id bigint, catalog_id bigint, src_id bigint, dst_id bigint, distance double"
)


def track_paper_changes(updates: DataFrame, output_dir: str) -> DataFrame:
    """Maintain the latest update for each changed paper, regardless of arrival order.

    No watermark is used because late updates must still apply. State holds one row per paper.
    """
    spark = updates.sparkSession
    schema = SCHEMAS["paper_updates"]
    latest_table = KeyedTable(
        spark, f"{output_dir}/latest_papers", schema, ["paper_id"]
    )
    process_available_batches(
        get_latest_updates(updates), output_dir, latest_table.upsert, "update"
    )
    return latest_table.read().select(
        "paper_id", "update_id", "withdrawn", *PAPER_FIELDS
    )


def link_new_papers(
    updates: DataFrame, papers: DataFrame, output_dir: str
) -> DataFrame:
    """Propose a link between every new paper and each catalog paper with a similar title.

    Catalog titles are indexed and persisted on the first run, and each batch shuffles only the
    entries it needs. The later paper cites the earlier one; if the publication years are equal, the
    new paper cites the catalog paper.
    """
    spark = updates.sparkSession
    static_dir = f"{output_dir}/static"

    def get_or_create_static_table(
        name: str, key: str, build_fn: Callable[[], DataFrame]
    ) -> StaticTable:
        return StaticTable.at(spark, f"{static_dir}/{name}", [key], build_fn)

    get_title_sets = cache(
        lambda: TitleSets.of(papers.select("paper_id", "pub_year", "title"))
    )
    weights = IdfWeights.from_table(
        get_or_create_table(
            spark,
            f"{static_dir}/weights",
            lambda: get_title_sets().weights.to_table(spark),
        )
    )
    matcher = JaccardJoin(key_size=choose_key_size(weights.papers))
    catalog_sets = get_or_create_static_table(
        "sets", "fingerprint", lambda: get_title_sets().sets
    )
    index = get_or_create_static_table(
        "index", "key", lambda: matcher.index(catalog_sets.read())
    )
    catalog_ids = get_or_create_static_table(
        "paper_ids", "paper_id", lambda: papers.select("paper_id")
    )
    catalog_papers = get_or_create_static_table(
        "papers", "fingerprint", lambda: get_title_sets().papers.drop("members")
    )
    links_table = AppendTable(spark, f"{output_dir}/proposed_links", LINK_SCHEMA)

    def propose_links(batch_df: DataFrame, commit_id: int) -> None:
        new_papers = lookup(
            batch_df, catalog_ids.read(wanted=batch_df), ["paper_id"], "left_anti"
        )
        new_paper_sets = build_bucket_sets(term_counts(new_papers, [TITLE]), weights)
        probe_sets = new_paper_sets.select("fingerprint", "members").distinct()
        matches = materialize(matcher.probe(index, catalog_sets, probe_sets))
        new_paper_keys = new_paper_sets.selectExpr(
            "fingerprint AS dst_id", "update_id", "paper_id", "pub_year"
        )
        matched_new_papers = materialize(
            fanout_join(matches, new_paper_keys, ["dst_id"])
        )
        catalog_candidates = catalog_papers.read(
            matches.selectExpr("src_id AS fingerprint")
        ).selectExpr(
            "fingerprint AS src_id",
            "paper_id AS catalog_id",
            "pub_year AS catalog_year",
        )
        proposed_links = fanout_join(
            matched_new_papers, materialize(catalog_candidates.dropna()), ["src_id"]
        ).selectExpr(
            "update_id",
            "catalog_id",
            "IF(pub_year >= catalog_year, paper_id, catalog_id) AS src_id",
            "IF(pub_year >= catalog_year, catalog_id, paper_id) AS dst_id",
            "distance",
        )
        links_table.append(proposed_links, commit_id)

    valid_updates = updates.filter("withdrawn IS NOT TRUE").dropna(
        subset=["paper_id", "pub_year"]
    )
    deduplicated_updates = valid_updates.select(
        "update_id", "paper_id", "pub_year", "title"
    ).dropDuplicates(["update_id"])
    process_available_batches(deduplicated_updates, output_dir, propose_links)
    return links_table.read()
