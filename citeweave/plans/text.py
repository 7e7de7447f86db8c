"""Text feature plans for titles and abstracts: tokens, TF-IDF, embeddings and LSH signatures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.sets import minhash_signature
from citeweave.functions.text import is_blank, tokens
from citeweave.functions.vectors import squared_norm
from citeweave.operators import tfidf
from citeweave.operators.embeddings import embed, learn_word_vectors, sentences
from citeweave.operators.projection import add_random_projection
from citeweave.operators.skew import repartition_if_small
from citeweave.operators.tfidf import (
    ABSTRACT,
    NARROW_ABSTRACT,
    TEXT_FIELDS,
    TITLE,
    WIDE_ABSTRACT,
)
from citeweave.operators.titles import HASH_TABLES, build_bucket_sets
from citeweave.sources.catalog import read_papers, read_table
from citeweave.sources.storage import publish, create_small_table

COMPARED_WIDTHS = (10, 1000, 2000, 262144)


def paper_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers, duplicate rows and missing feature input fields per publication year."""
    missing_flags = {
        f"no_{f}": is_blank(F.col(f))
        for f in ("title", "authors", "journal", "abstract")
    }
    flagged = read_table(spark, data_dir, "papers").withColumns(missing_flags)
    per_paper = flagged.groupBy("paper_id", "pub_year", *missing_flags).count()
    return per_paper.groupBy("pub_year").agg(
        F.count("*").alias("papers"),
        F.sum(F.col("count") - 1).alias("repeated_rows"),
        *(F.count_if(flag).alias(flag) for flag in missing_flags),
    )


def paper_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each title and abstract. All text features are derived from these tokens."""
    token_cols = [
        tokens(F.col(field)).alias(f"{field}_tokens") for field in TEXT_FIELDS
    ]
    return read_papers(spark, data_dir, *TEXT_FIELDS).select("paper_id", *token_cols)


def term_vocabulary(
    spark: SparkSession, data_dir: str, width: int = TITLE.width
) -> DataFrame:
    """Return each token's counts and hash bucket, to trace hashed features back to words."""
    bucket = F.pmod("token_hash", F.lit(width)).alias("bucket")
    return tfidf.vocabulary(read_papers(spark, data_dir, *TEXT_FIELDS)).select(
        "text_field", "token", "token_hash", bucket, "occurrences", "papers"
    )


def hash_width_collisions(
    spark: SparkSession, data_dir: str, widths: Sequence[int] = COMPARED_WIDTHS
) -> DataFrame:
    """Measure token hash collisions at each width, to help choose a width for a corpus."""
    per_bucket = (
        tfidf.vocabulary(read_papers(spark, data_dir, *TEXT_FIELDS))
        .withColumn("width", F.explode(F.lit(sorted(set(widths)))))
        .groupBy("text_field", "width", F.pmod("token_hash", "width").alias("bucket"))
        .agg(
            F.expr("count(*) AS tokens"),
            F.expr("sum(occurrences) - max(occurrences) AS masked"),
        )
    )
    field_widths = [(field, width) for field in TEXT_FIELDS for width in widths]
    return (
        create_small_table(spark, field_widths, "text_field string, width int")
        .unionByName(per_bucket, allowMissingColumns=True)
        .groupBy("text_field", "width")
        .agg(
            F.expr("sum(tokens) AS tokens"),
            F.expr("count(bucket) AS used_buckets"),
            F.expr("sum(tokens) FILTER (WHERE tokens > 1) AS colliding_tokens"),
            F.expr("max(tokens) AS largest_bucket"),
            F.expr("sum(masked) AS masked_occurrences"),
        )
        .fillna(0)
    )


def idf_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and store the IDF weight of every bucket, for each field and width in use."""
    papers = read_papers(spark, data_dir, *TEXT_FIELDS)
    weights = tfidf.IdfWeights.fit(
        papers, [TITLE, NARROW_ABSTRACT, ABSTRACT, WIDE_ABSTRACT]
    )
    return publish(weights.to_table(spark), output_dir, "idf_weights").drop("papers")


def tfidf_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    width: int = TITLE.width,
) -> DataFrame:
    """Store the TF-IDF vector of every title and abstract, as one row per non-empty bucket."""
    configs = [tfidf.HashingConfig(field, width) for field in TEXT_FIELDS]
    term_counts, weights = tfidf.fit_term_counts(
        read_papers(spark, data_dir, *TEXT_FIELDS), configs
    )
    titles, abstracts = (
        term_counts.select(
            "paper_id",
            F.lit(config.text_field).alias("text_field"),
            F.explode(F.col(config.vector).cast("map<int, bigint>")).alias(
                "bucket", "term_count"
            ),
        ).withColumn(
            "weight", F.col("term_count") * weights.weight_of(F.col("bucket"), config)
        )
        for config in configs
    )
    return publish(titles.union(abstracts), output_dir, "tfidf_vectors")


def title_word_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and store a skip-gram vector for every word in the titles."""
    titles = sentences(read_papers(spark, data_dir, "title"))
    return publish(learn_word_vectors(titles), output_dir, "word_vectors")


def title_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and store word vectors, then embed each title as the mean of its word vectors."""
    titles = sentences(read_papers(spark, data_dir, "title"))
    return embed(
        titles, publish(learn_word_vectors(titles), output_dir, "word_vectors")
    )


def title_minhash_signatures(
    spark: SparkSession, data_dir: str, width: int = TITLE.width
) -> DataFrame:
    """Compute 15 MinHash values for each title's bucket set; similar titles match on many."""
    papers = repartition_if_small(read_papers(spark, data_dir, "title"))
    config = tfidf.HashingConfig("title", width)
    return build_bucket_sets(*tfidf.fit_term_counts(papers, [config]), config).select(
        "paper_id",
        F.size("members").alias("set_size"),
        minhash_signature(F.col("members"), HASH_TABLES).alias("signature"),
    )


def title_projection_buckets(
    spark: SparkSession, data_dir: str, width: int = TITLE.width
) -> DataFrame:
    """Compute each title vector's L2 norm and its bucket under a single random projection."""
    config = tfidf.HashingConfig("title", width)
    titles = tfidf.vectorize(
        repartition_if_small(read_papers(spark, data_dir, "title")), [config]
    )
    norm = F.sqrt(squared_norm(F.col(config.vector))).alias("norm")
    return add_random_projection(titles, config).select(
        "paper_id", norm, "projection", "bucket"
    )
