"""Near-duplicate detection using tensored MinHash LSH with exact Jaccard verification.

Two documents are linked if they share an LSH key (see ``minhash``) and their full shingle sets meet
the similarity threshold. Groups are the connected components of these links, computed without
materializing all pairs within a bucket:

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each node is compared with the center (the most typical node) of each of its buckets. This links
   nearly all copies of a text with about one comparison each.
3. If a bucket still contains several components, ``bucket_links`` finds every link between them.

Texts that are null or have no words are never linked. Every input row gets a result. Rows with a
null id are included and sort last; a group of only such rows has a null ``component_id``. Extra
columns are ignored regardless of their names, and empty input produces an empty result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.llm.bucket_links import find_cross_group_links
from citeweave.llm.minhash import (
    MinHashConfig,
    has_lsh_keys,
    with_shingles,
    with_sketches,
    explode_lsh_keys,
)
from citeweave.llm.tables import row_key, write_scratch_table, wrap_in_doc_struct
from citeweave.operators.components import connected_components
from citeweave.operators.skew import lookup
from citeweave.sources.storage import scratch_scope


def find_near_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the lowest id in the row's group, and ``kept`` is true if the row has that id.
    """
    return _assign_representatives(docs, config).select(
        "row.doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        F.col("row.doc_id").eqNullSafe(F.col("leader.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row with the lowest id from each group, preserving all columns."""
    representatives = (
        _assign_representatives(docs, config).filter("row = leader").select("row")
    )
    representative_docs = wrap_in_doc_struct(docs, row_key()).join(
        representatives, "row", "left_semi"
    )
    return representative_docs.dropDuplicates(["row"]).select("doc.*")


def _assign_representatives(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return ``row``, ``n_shingles`` and ``leader``, the lowest row key in the row's group."""
    texts = docs.select(row_key(), "text")
    with scratch_scope() as retain:
        sketches = write_scratch_table(with_sketches(texts, config))
        nodes = write_scratch_table(
            sketches.filter(F.col("digest").isNotNull())
            .groupBy("digest")
            .agg(F.min("row").alias("row"), F.first("halves").alias("halves"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        candidates = _find_candidates(nodes, texts, config)
        grouped = _group_candidates(candidates, config)
        group_min_rows = write_scratch_table(
            grouped.groupBy("group").agg(F.min("row").alias("first"))
        )
        node_min_rows = lookup(grouped, group_min_rows, ["group"]).select(
            "node", "first"
        )
        representatives = nodes.join(node_min_rows, "node", "left")
        representatives = representatives.select(
            "digest", F.coalesce("first", "row").alias("leader")
        )
        assigned = lookup(sketches.drop("halves"), representatives, ["digest"], "left")
        return retain(
            write_scratch_table(
                assigned.selectExpr(
                    "row", "n_shingles", "coalesce(leader, row) AS leader"
                )
            )
        )


def _find_candidates(
    nodes: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return nodes that may share an LSH key, with their ``shingles`` and only their shared ``halves``.

    A key is unique if either half-key is, so most nodes are pruned before their keys are generated.
    ``company`` is the total frequency of a node's shared half-keys across all nodes.
    """
    half_keys = nodes.select("node", F.explode("halves").alias("half"))
    shared_half_keys = write_scratch_table(
        half_keys.groupBy("half").count().filter("count > 1")
    )
    candidates = (
        lookup(half_keys, shared_half_keys, ["half"])
        .groupBy("node")
        .agg(F.collect_list("half").alias("halves"), F.sum("count").alias("company"))
        .filter(has_lsh_keys())
        .join(nodes.select("node", "row"), "node")
    )
    return write_scratch_table(
        with_shingles(texts.join(candidates, "row").dropDuplicates(["row"]), config)
    )


def _group_candidates(candidates: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each candidate's ``node``, ``row`` and connected component id (``group``)."""
    singletons = candidates.selectExpr("node", "row", "node AS group")
    grouped = _merged(singletons, _link_to_bucket_centers(candidates, config))
    members = candidates.join(grouped.select("node", "group"), "node")
    return _merged(grouped, find_cross_group_links(members, config))


def _link_to_bucket_centers(candidates: DataFrame, config: MinHashConfig) -> DataFrame:
    lsh_keys = explode_lsh_keys(candidates.select("node", "company", "halves"))
    # The fractional hash term breaks ties between nodes consistently across buckets.
    center_score = F.col("company") + F.pmod(F.xxhash64("node"), F.lit(1 << 16)) / (
        1 << 16
    )
    centers = (
        lsh_keys.groupBy("key")
        .agg(F.max_by("node", center_score).alias("center"), F.count("*").alias("size"))
        .filter("size > 1")
        .select("key", "center")
    )
    pairs = lookup(
        lsh_keys.drop("company"), write_scratch_table(centers), ["key"]
    ).filter("node != center")
    pairs = write_scratch_table(pairs.select("node", "center").distinct())
    pairs_with_shingles = pairs.join(candidates.select("node", "shingles"), "node")
    center_shingles = candidates.selectExpr("node AS center", "shingles AS other")
    set_columns = F.array_intersect("shingles", "other"), "shingles", "other"
    is_similar = config.linked(*(F.size(column).cast("long") for column in set_columns))
    verified_pairs = lookup(
        pairs_with_shingles, center_shingles, ["center"], keys_from=pairs
    ).filter(is_similar)
    return verified_pairs.selectExpr("node AS src_id", "center AS dst_id")


def _merged(grouped: DataFrame, links: DataFrame) -> DataFrame:
    """Merge groups connected by ``links`` under a single group id."""
    links = write_scratch_table(links)
    if links.isEmpty():
        return grouped
    roots = connected_components(links).toDF("group", "root")
    relabeled = lookup(grouped, roots, ["group"], "left")
    return write_scratch_table(
        relabeled.selectExpr("node", "row", "coalesce(root, group) AS group")
    )
