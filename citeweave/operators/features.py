"""Feature engineering for paper pairs. Input columns and duplicate pairs are always preserved."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeweave.functions import vectors
from citeweave.functions.scores import safe_divide
from citeweave.functions.sets import jaccard_distance, intersection_size
from citeweave.functions.text import cleaned_authors, listed_authors
from citeweave.operators.link_graph import STRUCTURE_FEATURES
from citeweave.operators.pairs import endpoint_columns, join_ends
from citeweave.operators.profiles import PaperProfiles
from citeweave.operators.skew import lookup, repartition_if_small
from citeweave.operators.tfidf import (
    ABSTRACT,
    TITLE,
    WIDE_ABSTRACT,
    HashingConfig,
    IdfWeights,
    vectorize,
)
from citeweave.sources.storage import materialize

CONTENT_FEATURES = [
    "abstract_dot",
    "title_dot",
    "shared_authors",
    "same_journal",
    "year_gap",
]
GRAPH_FEATURES = [
    "abstract_similarity",
    "common_neighbors",
    "year_gap",
    "title_similarity",
    "in_degree_gap",
]
METADATA_FEATURES = ["shared_authors", "same_journal"]
COMBINED_FEATURES = CONTENT_FEATURES + STRUCTURE_FEATURES


def build_content_profiles(
    papers: DataFrame,
    weights: IdfWeights | None = None,
    settings: Sequence[HashingConfig] = (ABSTRACT, TITLE),
) -> PaperProfiles:
    """Build the profiles used by ``with_content_features``.

    Pass a trained model's IDF ``weights`` to vectorize papers the same way as during training.
    """
    if weights is None:
        return PaperProfiles.fit(papers, settings)
    return PaperProfiles.with_weights(papers, weights)


def with_content_features(pairs: DataFrame, profiles: PaperProfiles) -> DataFrame:
    """Add ``CONTENT_FEATURES`` to pairs of known papers; only ``year_gap`` can be null.

    Author names and journals must match exactly, and an author listed twice counts twice.
    """
    return profiles.attach(pairs).select(
        *pairs.columns,
        profiles.dot("abstract").alias("abstract_dot"),
        profiles.dot("title").alias("title_dot"),
        *_metadata_features(),
    )


def with_metadata_features(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    """Add ``shared_authors``, ``same_journal`` and ``year_gap`` to pairs of known papers."""
    return join_ends(pairs, papers).select(*pairs.columns, *_metadata_features())


def graph_profiles(
    papers: DataFrame, width: int = WIDE_ABSTRACT.width, metadata: bool = False
) -> PaperProfiles:
    """Build the profiles used by ``with_graph_features``; ``metadata`` adds authors and journal."""
    metadata_cols = ["authors", "journal"] if metadata else []
    abstracts = papers.select("paper_id", "pub_year", "abstract", *metadata_cols)
    return PaperProfiles.fit(
        abstracts, [HashingConfig("abstract", width)]
    ).with_squares()


def with_graph_features(
    structure_df: DataFrame,
    profiles: PaperProfiles,
    embeddings: DataFrame | None = None,
) -> DataFrame:
    """Add the remaining ``GRAPH_FEATURES`` to the output of ``LinkGraph.with_features``.

    Both similarities divide a dot product by the product of the *squared* norms, so they favor
    short texts; ``with_cosines`` avoids this bias. ``title_similarity`` is omitted without title
    ``embeddings``. If the profiles include metadata, ``METADATA_FEATURES`` are added as well.
    """
    new_cols = {
        "abstract_similarity": safe_divide(
            profiles.dot("abstract"), _squared_norm_product("abstract")
        ),
        "year_gap": _year_gap(),
    }
    if embeddings is not None:
        squared_norm = vectors.sum_of_squares(F.col("embedding")).alias("title_square")
        profiles = profiles.joined(
            embeddings.select("paper_id", "embedding", squared_norm)
        )
        title_dot = vectors.dense_dot(*endpoint_columns("embedding"))
        new_cols["title_similarity"] = safe_divide(
            title_dot, _squared_norm_product("title")
        )
    enriched = profiles.attach(structure_df).withColumns(new_cols)
    passthrough_cols = [
        name for name in structure_df.columns if name not in GRAPH_FEATURES
    ]
    feature_cols = [name for name in GRAPH_FEATURES if name in enriched.columns]
    if "authors" in profiles.table.columns:
        feature_cols = [
            *(name for name in feature_cols if name != "year_gap"),
            *_metadata_features(),
        ]
    return enriched.select(*passthrough_cols, *feature_cols)


def with_cosines(
    pairs: DataFrame,
    papers: DataFrame,
    settings: Sequence[HashingConfig] = (WIDE_ABSTRACT, TITLE),
) -> DataFrame:
    """Add ``<field>_cosine``, the TF-IDF cosine similarity in [0, 1], for each configured field."""
    profiles = PaperProfiles.fit(papers, settings).with_squares()

    def cosine(field: str) -> Column:
        similarity = safe_divide(
            profiles.dot(field), F.sqrt(_squared_norm_product(field))
        )
        return F.least(similarity, F.lit(1.0)).alias(f"{field}_cosine")

    return profiles.attach(pairs).select(
        *pairs.columns, *(cosine(s.text_field) for s in settings)
    )


def with_euclidean_distances(
    pairs: DataFrame,
    papers: DataFrame,
    settings: Sequence[HashingConfig] = (WIDE_ABSTRACT, TITLE),
) -> DataFrame:
    """Add the Euclidean ``<field>_distance`` between TF-IDF vectors for each configured field."""
    profiles = PaperProfiles.fit(papers, settings)
    distances = (
        profiles.distance(field).alias(f"{field}_distance") for field, _ in settings
    )
    return profiles.attach(pairs).select(*pairs.columns, *distances)


def with_jaccard_distances(
    pairs: DataFrame,
    papers: DataFrame,
    settings: Sequence[HashingConfig] = (ABSTRACT, TITLE),
) -> DataFrame:
    """Add the Jaccard ``<field>_distance`` over nonzero hash buckets for each configured field."""
    bucket_sets = vectorize(papers, settings).select(
        "paper_id",
        *(vectors.nonzero_keys(F.col(s.vector)).alias(s.text_field) for s in settings),
    )
    distances = (
        jaccard_distance(*endpoint_columns(f)).alias(f"{f}_distance")
        for f, _ in settings
    )
    return join_ends(repartition_if_small(pairs), bucket_sets, keys_from=pairs).select(
        *pairs.columns, *distances
    )


def with_author_overlap(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    """Add the number of normalized author names on each paper and the number they share."""
    author_names = papers.select(
        "paper_id", cleaned_authors(F.col("authors")).alias("names")
    )
    return join_ends(pairs, author_names).select(
        *pairs.columns,
        F.size("src_names").alias("src_names"),
        F.size("dst_names").alias("dst_names"),
        intersection_size(*endpoint_columns("names")).alias("shared_names"),
    )


def with_prior_citations(
    pairs: DataFrame, papers: DataFrame, edges: DataFrame
) -> DataFrame:
    """Add point-in-time citation counts for ``dst_id``, before the year ``src_id`` was published.

    ``prior_citations`` counts all citing papers, and ``prior_journal_citations`` only those in the
    same journal as ``src_id``. Both are null if ``src_id`` has no year. ``edges`` must be distinct.
    """
    # Wrap the journal in an array to make the join key null-safe.
    citing_papers = papers.selectExpr(
        "paper_id AS src_id", "pub_year", "array(journal) AS journal"
    )
    query_pairs = materialize(lookup(pairs, citing_papers, ["src_id"]))
    event_keys = ["dst_id", "pub_year", "journal"]
    # Add each query pair as a zero-weight citation so that its key gets a running total.
    events = (
        lookup(edges, citing_papers, ["src_id"])
        .selectExpr(*event_keys, "1 AS citations")
        .unionByName(query_pairs.selectExpr(*event_keys, "0 AS citations"))
        .filter("pub_year IS NOT NULL")
    )
    by_journal = materialize(
        events.groupBy(event_keys).agg(F.sum("citations").alias("citations"))
    )
    by_year = by_journal.groupBy("dst_id", "pub_year").agg(
        F.sum("citations").alias("citations")
    )

    # After the aggregations above, each window partition has one row per year.
    def sum_prior_years(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy("pub_year")
        return F.sum("citations").over(window) - F.col("citations")

    overall_counts = by_year.select(
        "dst_id", "pub_year", sum_prior_years("dst_id").alias("prior_citations")
    )
    journal_count = F.when(F.col("journal")[0].isNull(), 0).otherwise(
        sum_prior_years("dst_id", "journal")
    )
    prior_counts = lookup(
        by_journal.select(*event_keys, journal_count.alias("prior_journal_citations")),
        overall_counts,
        ["dst_id", "pub_year"],
        keys_from=by_journal,
    )
    return lookup(query_pairs, materialize(prior_counts), event_keys, "left").select(
        *pairs.columns, "prior_citations", "prior_journal_citations"
    )


def _shared_author_count() -> Column:
    """Count shared authors. Lists are joined in as strings and counted only if they overlap."""
    author_cols = endpoint_columns("authors")
    count_vectors = F.array(
        *(vectors.count_vector(listed_authors(authors)) for authors in author_cols)
    )
    shared_count = vectors.bind_once(
        count_vectors, lambda pair: vectors.dot(pair[0], pair[1])
    )
    has_overlap = F.arrays_overlap(*(F.split(authors, ",") for authors in author_cols))
    return (
        F.when(has_overlap, shared_count)
        .otherwise(0)
        .cast("long")
        .alias("shared_authors")
    )


def _metadata_features() -> list[Column]:
    return [
        _shared_author_count(),
        F.expr("IF(src_journal = dst_journal, 1, 0) AS same_journal"),
        _year_gap(),
    ]


def _year_gap() -> Column:
    return F.expr("abs(bigint(src_pub_year) - dst_pub_year) AS year_gap")


def _squared_norm_product(field: str) -> Column:
    return F.expr(f"src_{field}_square * dst_{field}_square")
