"""Audit queries that run each corpus operator with its production settings on a data directory.

The directory contains the Parquet tables ``documents``, ``labels`` and ``embeddings``. Where an
operator outputs texts or token ids, the queries report sizes and checksums for comparing runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm import (
    byte_bpe,
    language_model,
    near_dedup,
    neighbor_search,
    packing,
    quality_classifier,
    quality_rules,
    repeats,
    secret_scan,
    sharding,
)
from citeweave.llm.batches import to_utf8_bytes
from citeweave.llm.chunks import ID_TYPE, resolve_tokenizer_path
from citeweave.llm.tables import write_scratch_table

PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
NUM_SHARDS = 24
ID_BYTES = 8


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Bradley-Terry quality score, with a third of the labels held out."""
    is_held_out = _in_fold(1, of=3)
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    scored = quality_classifier.classify_documents(
        read_table(spark, data_dir), labels.filter(~is_held_out)
    )
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "utility"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 2,048-token training sequences."""
    return build_packing_layout(read_table(spark, data_dir))


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum."""
    pieces = packing.tokenize_into_pieces(
        docs.select("doc_id", "text"), resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    checksummed_pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(
        checksummed_pieces, order_by=["doc_id", "piece", "ids_crc32"]
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the checksums of its token ids and decoded text."""
    texts = read_table(spark, data_dir).select("doc_id", "text")
    return byte_bpe.round_trip(
        texts, resolve_tokenizer_path(MULTILINGUAL_RANKS)
    ).select(
        "doc_id",
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secret findings per document, treating sources as owners and documents as repositories."""
    docs = read_table(spark, data_dir)

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return F.size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return secret_scan.collect_findings_per_document(
        docs, secret_scan.find_secrets(docs)
    ).select(
        "doc_id",
        *(count_findings("kind", kind) for kind in secret_scan.BASE_KINDS),
        F.sha2(
            format_spans(filter_findings("kind", *secret_scan.BASE_KINDS)), 256
        ).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a recurrent model trained with a seventh held out."""
    docs = read_table(spark, data_dir)
    is_held_out = _in_fold(2, of=7)
    model = language_model.train(docs.filter(~is_held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the document and host-level filters."""
    return quality_rules.evaluate_documents(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host_rate",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among 24 shards, and its shard after adding a 25th."""
    rows = read_table(spark, data_dir).select(
        "doc_id",
        (F.length(to_utf8_bytes()).cast("long") + ID_BYTES).alias("size"),
        F.crc32(to_utf8_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    tree = sharding.ShardTree.even(NUM_SHARDS)
    expanded_tree = sharding.ShardTree.even(NUM_SHARDS + 1)
    assigned = sharding.assign_shards(
        write_scratch_table(rows), tree, tie_break=["text_crc32"]
    )
    return sharding.with_shard(assigned, expanded_tree, name="grown_shard")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = neighbor_search.build_index(vectors)
    return neighbor_search.find_nearest_neighbors(
        index, vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a similarity of 0.75."""
    return near_dedup.find_near_duplicate_groups(read_table(spark, data_dir))


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what is removed and kept per document when deduplicating repeated 400-byte substrings."""
    removed_bytes = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return repeats.compute_repeat_removals(
        read_table(spark, data_dir), length=400
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``of`` equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
