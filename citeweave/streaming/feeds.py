"""Helpers for streaming from Parquet directories and processing all available micro-batches."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.sources.catalog import SCHEMAS, read_table
from citeweave.sources.storage import is_complete, materialize, scratch_scope

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3


def read_feed(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files arriving in ``input_dir``, using the schema of a catalog table."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    staging_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a catalog table in about ``num_batches`` micro-batches to backfill a streaming job."""
    df = read_table(spark, data_dir, table_name)
    landing_dir = f"{staging_dir}/{table_name}"
    if not is_complete(spark, landing_dir):
        rows_per_file = math.ceil(df.count() / num_batches)
        df.write.option("maxRecordsPerFile", rows_per_file).mode("overwrite").parquet(
            landing_dir
        )
    num_files = len(spark.read.schema(df.schema).parquet(landing_dir).inputFiles())
    return read_feed(spark, landing_dir, table_name, max(1, num_files // num_batches))


def process_available_batches(
    stream_df: DataFrame,
    output_dir: str,
    batch_handler: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Pass each unprocessed micro-batch to ``batch_handler``, then stop.

    The handler receives the materialized batch and a 1-based commit ID. On restart, an unfinished
    batch is replayed with the same rows and ID, so writing it to a versioned table under that ID
    gives exactly-once semantics.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(materialize(batch_df, spark), batch_id + 1)

    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def utc_day(timestamp_col: str) -> Column:
    """Return a ``day`` column of UTC days since the epoch, regardless of the session time zone."""
    return F.floor(F.unix_seconds(timestamp_col) / 86_400).cast("int").alias("day")
