"""Helpers for Parquet tables on storage shared by all executors."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

KEY_HASH_BUCKETS = 1 << 22

# Paths of the materialized scratch tables. ``release`` never deletes any other path.
_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scratch_scope_tables: ContextVar[list[DataFrame]] = ContextVar(
    "scratch tables of the innermost scope"
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="citeweave-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a unique path under the shared directory."""
    return output_dir or f"{shared_folder(spark)}/citeweave-output/{uuid.uuid4().hex}"


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Write ``df`` to ``path``, overwriting any existing table, and read it back."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.mode("overwrite").parquet(path, partitionBy=partition_by)
    log.info("Stored %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_or_create_table(
    spark: SparkSession, path: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``path``, building and writing it first if it is missing or incomplete."""
    return (
        spark.read.parquet(path)
        if is_complete(spark, path)
        else write_table(build_fn(), path)
    )


def key_hash_bucket(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash ``keys`` into ``[0, KEY_HASH_BUCKETS)`` after casting them to their types in ``df``."""
    typed_keys = (F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    return F.pmod(F.xxhash64(*typed_keys), F.lit(KEY_HASH_BUCKETS)).cast("int")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` without shuffling it, allowing false positives.

    Keys are compared by hash bucket, so at most ``KEY_HASH_BUCKETS`` integers are broadcast.
    """
    bucket = key_hash_bucket(df, keys)
    buckets_df = keys_df.select(bucket.alias("_slot")).distinct()
    return df.join(F.broadcast(buckets_df), bucket == F.col("_slot"), "left_semi")


def flag_candidate_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking the rows that ``prefilter_by_keys`` would keep."""
    bucket = key_hash_bucket(df, keys)
    buckets_df = keys_df.select(bucket.alias("_slot")).distinct()
    joined_df = df.join(F.broadcast(buckets_df), bucket == F.col("_slot"), "left")
    return joined_df.select(*df.columns, F.col("_slot").isNotNull().alias(flag_col))


def publish(df: DataFrame, output_dir: str | None, table_name: str) -> DataFrame:
    """Write a job's single result table as ``table_name`` in its output directory."""
    return write_table(
        df, f"{resolve_output_dir(df.sparkSession, output_dir)}/{table_name}"
    )


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using ``spark`` if provided.

    Unlike caching, this survives executor loss, truncates the lineage, and gives the planner an
    actual size for choosing join strategies. The table is deleted by ``release``, on exit from the
    enclosing ``scratch_scope``, or otherwise when the application ends.
    """
    spark = spark or df.sparkSession
    path = _new_scratch_path(spark)
    # Dictionary encoding can shrink repetitive data arbitrarily, making it look safe to broadcast.
    df.write.option("parquet.enable.dictionary", "false").parquet(path)
    return _register_scratch_table(spark.read.schema(df.schema).parquet(path), path)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` bucketed and sorted by ``key``, so joins on that key do not shuffle it."""
    spark = df.sparkSession
    path = _new_scratch_path(spark)
    table_name = f"citeweave_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer.option("parquet.enable.dictionary", "false").saveAsTable(
        table_name, "parquet", path=path
    )
    bucketed_df = spark.table(table_name)
    # The resolved plan retains the bucket spec, so the catalog entry is no longer needed.
    spark.sql(f"DROP TABLE {table_name}")
    return _register_scratch_table(bucketed_df, path)


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if path := _scratch_paths.pop(df, None):
            fs, hadoop_path = _resolve_hadoop_path(df.sparkSession, path)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release scratch tables created in the block, except those passed to the yielded function."""
    parent_tables = _scratch_scope_tables.get([])
    scope_tables = []

    def keep(df: DataFrame) -> DataFrame:
        if df in scope_tables:
            scope_tables.remove(df)
            parent_tables.append(df)
        return df

    token = _scratch_scope_tables.set(scope_tables)
    try:
        yield keep
    finally:
        _scratch_scope_tables.reset(token)
        release(*scope_tables)


def write_scratch_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Write a file to the shared directory and return its URI. It is deleted on application exit."""
    path = _new_scratch_path(spark) + suffix
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed write."""
    fs, marker_path = _resolve_hadoop_path(spark, f"{path}/_SUCCESS")
    return fs.exists(marker_path)


def list_complete_tables(spark: SparkSession, parent_dir: str) -> list[str]:
    """Return the sorted names of the fully written tables directly under ``parent_dir``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, parent_dir)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if is_complete(spark, f"{parent_dir}/{name}"))


def create_small_table(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters, whose size is known to the planner."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
    return df if rows else df.limit(0)


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/citeweave-scratch/{uuid.uuid4().hex}"


def _register_scratch_table(df: DataFrame, path: str) -> DataFrame:
    fs, hadoop_path = _resolve_hadoop_path(df.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    _scratch_paths[df] = path
    _scratch_scope_tables.get([]).append(df)
    return df


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
