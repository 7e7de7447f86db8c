"""Row keys, row numbering and scratch tables for the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeweave.operators.skew import get_shuffle_partitions
from citeweave.sources.storage import materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def row_key() -> Column:
    """Return the composite key ``row``, which distinguishes documents with null or duplicate IDs.

    It sorts by ID with nulls last and distributes copies of the same text across partitions.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("row")


def wrap_in_doc_struct(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest all input columns in a ``doc`` struct to avoid name collisions, and add ``columns``."""
    return docs.select(F.struct("*").alias("doc"), *columns)


def unwrap_with_text(df: DataFrame, new_text: Column) -> DataFrame:
    """Flatten ``doc``, updating ``text`` and any ``n_chars`` where ``new_text`` is not null."""
    doc = F.col("doc").withField("text", F.coalesce("new_text", "doc.text"))
    doc_schema = df.schema["doc"].dataType
    if "n_chars" in doc_schema.names:
        length = F.length("new_text").cast(doc_schema["n_chars"].dataType)
        doc = doc.withField("n_chars", F.coalesce(length, "doc.n_chars"))
    return df.withColumn("new_text", new_text).select(doc.alias("doc")).select("doc.*")


def write_scratch_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory with shuffle file cleanup enabled.

    Otherwise shuffle files, which can be as large as the corpus, remain until garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def with_group_row_number(
    df: DataFrame, group: str, row_hash: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, a contiguous 0-based row number per ``group`` ordered by a 64-bit hash.

    To handle arbitrarily large groups, each task sorts only one hash range and offsets its row
    numbers by the row count of the preceding ranges. ``df`` is scanned twice.
    """
    n_ranges = get_shuffle_partitions(df.sparkSession)
    hash_range = F.shiftright((F.shiftright(row_hash, 32) + (1 << 31)) * n_ranges, 32)
    bucketed = wrap_in_doc_struct(
        df,
        F.col(group).alias("group"),
        row_hash.alias("hash"),
        hash_range.alias("range"),
    )
    running_count = F.sum("count").over(Window.partitionBy("group").orderBy("range"))
    range_counts = bucketed.groupBy("group", "range").count()
    range_offsets = range_counts.select(
        "group", "range", (running_count - F.col("count")).alias("earlier")
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("group", "range").orderBy("hash")
    )
    numbered = bucketed.withColumn("place", local_row_number).join(
        range_offsets, ["group", "range"]
    )
    group_row_number = F.col("earlier") + F.col("place") - 1
    return numbered.select(
        F.col("doc").withField(output_col, group_row_number).alias("doc")
    ).select("doc.*")
