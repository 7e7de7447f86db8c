"""Incremental table maintenance for paper updates and newly discovered citations.

Merges write only changed rows and are idempotent: merging the same input again is a no-op, and an
interrupted merge can be completed by rerunning it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators.link_graph import STRUCTURE_FEATURES, LinkGraph
from citeweave.operators.pairs import join_ends
from citeweave.operators.tfidf import (
    ABSTRACT,
    TITLE,
    WEIGHTS_SCHEMA,
    HashingConfig,
    IdfWeights,
)
from citeweave.sources.catalog import PAIR_KEYS, PAPER_FIELDS, SCHEMAS
from citeweave.sources.storage import materialize
from citeweave.sources.versioned import AppendTable, KeyedTable

EDGE_SCHEMA = "src_id bigint, dst_id bigint, is_new boolean, first_report_id bigint, reports bigint"
REPORT_SCHEMA = (
    "report_id bigint, src_id bigint, dst_id bigint, received_at timestamp_ltz"
)
FEATURE_SCHEMA = (
    "src_id bigint, dst_id bigint, common_neighbors bigint, in_degree_gap bigint"
)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each paper from a batch or streaming DataFrame.

    A null ``changed_at`` sorts earliest, and ties are broken by the highest ``update_id``.
    """
    withdrawn = F.coalesce("withdrawn", F.lit(False)).alias("withdrawn")
    latest = F.max(F.struct("changed_at", "update_id", withdrawn, *PAPER_FIELDS)).alias(
        "latest"
    )
    updates_by_paper = updates.filter("paper_id IS NOT NULL").groupBy("paper_id")
    return updates_by_paper.agg(latest).select("paper_id", "latest.*")


class PaperCatalog:
    """A versioned table of papers that tracks the last update applied to each.

    Withdrawn papers are kept as tombstone rows so that an older, late-arriving update cannot
    restore them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        schema = SCHEMAS["paper_updates"]
        self.table = KeyedTable(spark, f"{folder}/catalog", schema, ["paper_id"])
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine/paper_updates", schema
        )

    def seed(self, papers: DataFrame) -> None:
        """Initialize the catalog from ``papers`` (one row per paper), unless it already exists."""
        update_defaults = (
            "NULL AS update_id",
            "NULL AS changed_at",
            "false AS withdrawn",
        )
        self.table.seed(papers.selectExpr("*", *update_defaults))

    def merge(self, updates: DataFrame) -> None:
        """Upsert and withdraw papers, quarantining updates with a null ``paper_id``."""
        self.quarantine.append_unseen(updates.filter("paper_id IS NULL"), ["update_id"])
        current_versions = self.table.read().selectExpr(
            "paper_id", "struct(changed_at, update_id) AS held"
        )
        newer_updates = (
            get_latest_updates(updates)
            .join(current_versions, "paper_id", "left")
            .filter("held IS NULL OR struct(changed_at, update_id) > held")
        )
        self.table.upsert_any(newer_updates)

    def papers(self, as_of_commit: int | None = None) -> DataFrame:
        """Return the non-withdrawn papers as of the given commit, or the latest by default."""
        active_papers = self.table.read(as_of_commit).filter("NOT withdrawn")
        return active_papers.selectExpr(
            "paper_id", *PAPER_FIELDS, "update_id AS last_update_id"
        )

    def weights(
        self, configs: Sequence[HashingConfig] = (TITLE, ABSTRACT)
    ) -> AppendTable:
        """Update and return the IDF weights table, which has one commit per catalog commit.

        Only the first commit scans the full corpus. Later commits adjust the counts incrementally
        by subtracting the old versions of the changed papers and adding the new ones.
        """
        table = AppendTable(self.spark, f"{self.folder}/idf_weights", WEIGHTS_SCHEMA)
        if not table.commits():
            table.append(
                IdfWeights.fit(self.papers(0), configs).to_table(self.spark), 0
            )
        for commit in range(table.commits()[-1] + 1, self.table.last_commit() + 1):
            previous_idf = IdfWeights.from_table(table.read_commits([commit - 1]))
            changed_papers = self.table.changes.read_commits([commit])
            replaced_papers = self.papers(commit - 1).join(
                changed_papers, "paper_id", "left_semi"
            )
            updated_idf = previous_idf.adjusted(
                added=IdfWeights.fit(
                    changed_papers.filter("NOT withdrawn"), list(previous_idf.doc_freq)
                ),
                removed=IdfWeights.fit(replaced_papers, list(previous_idf.doc_freq)),
            )
            table.append(updated_idf.to_table(self.spark), commit)
        return table


def merge_citations(
    citations: DataFrame, reports: DataFrame, output_dir: str
) -> DataFrame:
    """Merge citation reports into the edge table, which is seeded from the distinct ``citations``.

    Reports are logged and deduplicated by ``report_id``, so overlapping feeds are not double-counted.
    """
    spark = citations.sparkSession
    edges = KeyedTable(spark, f"{output_dir}/edges", EDGE_SCHEMA, PAIR_KEYS)
    report_defaults = ("false AS is_new", "NULL AS first_report_id", "0 AS reports")
    edges.seed(citations.selectExpr("*", *report_defaults))

    reports = reports.dropna(subset=PAIR_KEYS)
    report_log = AppendTable(spark, f"{output_dir}/reports", REPORT_SCHEMA)
    report_log.append_unseen(reports, ["report_id"])
    reported_edges = (
        report_log.read()
        .groupBy(PAIR_KEYS)
        .agg(
            F.expr("min(struct(received_at, report_id)).report_id AS first_report_id"),
            F.count("*").alias("reports"),
        )
    )
    existing_edges = edges.read().selectExpr(
        *PAIR_KEYS, "is_new", "reports AS held_reports"
    )
    changed_edges = reported_edges.join(existing_edges, PAIR_KEYS, "left").filter(
        "NOT reports <=> held_reports"
    )
    edges.upsert_any(changed_edges.fillna({"is_new": True}))
    return edges.read()


def refresh_pair_features(
    pairs: DataFrame, new_citations: DataFrame, output_dir: str
) -> DataFrame:
    """Incrementally update the stored graph features of labeled ``pairs`` with ``new_citations``.

    Both inputs must reference only known papers. A pair's features can change only if a new link
    is incident to one of its papers, so only those pairs are recomputed. Returns the pairs whose
    features now differ from the baseline (labeled links only), with their old and new values.
    """
    table = KeyedTable(
        pairs.sparkSession, f"{output_dir}/graph_features", FEATURE_SCHEMA, PAIR_KEYS
    )
    links = pairs.filter("label = 1").select(PAIR_KEYS)
    if not table.is_seeded():
        table.seed(LinkGraph.from_links(links).features(pairs))

    added_links = materialize(
        new_citations.select(PAIR_KEYS)
        .distinct()
        .join(links.distinct(), PAIR_KEYS, "left_anti")
    )
    link_log = AppendTable(
        pairs.sparkSession, f"{output_dir}/added_links", SCHEMAS["citations"]
    )
    link_log.append_unseen(added_links, PAIR_KEYS)
    affected_papers = added_links.selectExpr(
        "explode(array(src_id, dst_id)) AS paper_id", "true AS touched"
    )
    stale_pairs = materialize(
        join_ends(table.read(), materialize(affected_papers.distinct()), "left")
        .filter("src_touched OR dst_touched")
        .select(*PAIR_KEYS, *STRUCTURE_FEATURES)
    )
    # A pair's features depend only on the adjacency lists of its two endpoints.
    endpoints = stale_pairs.selectExpr(
        "explode(array(src_id, dst_id)) AS paper_id", "true AS needed"
    )
    flagged_links = join_ends(
        links.union(link_log.read()), materialize(endpoints.distinct()), "left"
    )
    subgraph = LinkGraph.from_links(flagged_links.filter("src_needed OR dst_needed"))
    table.upsert_any(subgraph.features(stale_pairs).subtract(stale_pairs))

    old_features = table.read(0).toDF(
        *PAIR_KEYS, "old_common_neighbors", "old_in_degree_gap"
    )
    new_features = table.read().toDF(
        *PAIR_KEYS, "new_common_neighbors", "new_in_degree_gap"
    )
    return (
        old_features.join(new_features, PAIR_KEYS)
        .filter(" OR ".join(f"old_{name} != new_{name}" for name in STRUCTURE_FEATURES))
        .select(
            *PAIR_KEYS,
            *(
                f"{prefix}_{name}"
                for name in STRUCTURE_FEATURES
                for prefix in ("old", "new")
            ),
        )
    )
