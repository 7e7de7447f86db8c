"""Skew-aware joins that stay parallel when one key accounts for a large share of the rows.

Citation data is always skewed: one paper is cited by half of the others, and one word appears in
most titles. A side that fits within Spark's broadcast threshold is broadcast, which avoids a
shuffle on the join key. Otherwise, hot keys are detected and salted. Either way, the result is the
same as that of a plain join.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegralType

from citeweave.session import run_concurrently
from citeweave.sources.storage import materialize, create_small_table

# Config key for the row count above which a join key is salted.
HOT_KEY_ROWS = "spark.citeweave.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000
# Each row of a many-to-many join has many matches, so the threshold is divided by this factor.
FANOUT_FACTOR = 20
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
# Keys are counted in a sample sized to contain each hot key at least about this many times.
SIGHTINGS = 100
# Spark splits a scan across all cores once there are this many bytes per core.
BYTES_PER_TASK = 4 << 20
# Number of bytes a task can sort without spilling.
SORTED_BYTES = 64 << 20
REMEMBERED_TABLES = 256

_hot_key_cache: dict[tuple, dict[int, int]] = {}


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for stored tables."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_partitions(spark: SparkSession, size: int) -> int:
    """Return the partition count needed to sort ``size`` bytes in memory.

    The result is never less than the session's number of shuffle partitions.
    """
    return max(get_shuffle_partitions(spark), math.ceil(size / SORTED_BYTES))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` across all cores if it is small, ahead of expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if estimate_size_bytes(rows) < parallelism * BYTES_PER_TASK
        else rows
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], fanout: int = 1
) -> dict[int, int]:
    """Return a mapping from key hash to salt count for the most frequent hot keys.

    Results are cached so that a table is counted once for all its joins. A stale entry can affect
    performance but not correctness.
    """
    spark = rows.sparkSession
    settings = spark.conf.get(HOT_KEY_ROWS, None), get_shuffle_partitions(spark), fanout
    cache_key = rows.select(*keys).semanticHash(), *settings
    if (hot_keys := _hot_key_cache.get(cache_key)) is None:
        top_keys = (
            _estimate_salt_counts(rows, keys, fanout)
            .orderBy(F.desc("seen"))
            .take(MAX_HOT_KEYS)
        )
        if len(_hot_key_cache) >= REMEMBERED_TABLES:
            _hot_key_cache.clear()
        hot_keys = _hot_key_cache[cache_key] = {
            key_hash: num_salts for key_hash, num_salts, _ in top_keys
        }
    return hot_keys


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot_keys: dict[int, int],
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the given hot keys of ``rows``."""
    rows, other, salt_columns = _salt(rows, other, keys, hot_keys, "_salt")
    return rows.join(other, [*keys, *salt_columns], how).drop(*salt_columns)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` with one or a few rows per key.

    ``keys_from`` is an optional, cheaper table with the same keys as ``rows``, used to detect the
    hot keys.
    """
    if can_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)
    hot_keys = find_hot_keys(rows if keys_from is None else keys_from, keys)
    return salted_join(rows, table, keys, hot_keys, how)


def fanout_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join of two stored tables, either of which may have hot keys."""
    if can_broadcast(right):
        return repartition_if_small(left).join(F.broadcast(right), list(keys))
    if can_broadcast(left):
        return F.broadcast(left).join(repartition_if_small(right), list(keys))
    return tiled_join(left, right, keys)


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many sort-merge inner join, salting each hot key into a grid of tiles.

    Neither side is broadcast, so call this directly for exploded rows, whose count the optimizer
    underestimates. The partition count is fixed because adaptive query execution would coalesce
    partitions by input size rather than output size.
    """
    left_hot_keys, right_hot_keys = run_concurrently(
        left.sparkSession,
        lambda: _find_all_hot_keys(left, keys),
        lambda: _find_all_hot_keys(right, keys),
    )
    left, right, left_salt_columns = _salt(
        left, right, keys, left_hot_keys, "_tile_row"
    )
    right, left, right_salt_columns = _salt(
        right, left, keys, right_hot_keys, "_tile_column"
    )
    join_keys = [*keys, *left_salt_columns, *right_salt_columns]
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left, right = left.repartition(num_partitions, *join_keys), right.repartition(
        num_partitions, *join_keys
    )
    return left.join(right.hint("merge"), join_keys).drop(
        *left_salt_columns, *right_salt_columns
    )


def estimate_tile_counts(
    rows: DataFrame, keys: Sequence[str], rows_per_tile: int
) -> DataFrame:
    """Estimate from a sample how many ``tiles`` of about ``rows_per_tile`` rows each key needs.

    Keys that fit in a single tile are omitted.
    """
    samples_per_tile = min(SIGHTINGS, rows_per_tile)
    return (
        rows.select(*keys)
        .sample(samples_per_tile / rows_per_tile, seed=0)
        .groupBy(*keys)
        .agg(F.ceil(F.count("*") / samples_per_tile).alias("tiles"))
        .filter("tiles > 1")
    )


def assign_tiles(rows: DataFrame, tile_counts: DataFrame, id_column: str) -> DataFrame:
    """Assign each row a ``tile`` and replicate it for each ``other_tile`` of its key's ``tiles``.

    ``tile_counts`` has the schema returned by ``estimate_tile_counts``. Keys missing from it get a
    single tile.
    """
    tile_counts = materialize(tile_counts)
    if tile_counts.isEmpty():
        with_counts = rows.withColumn("tiles", F.lit(1).cast("long"))
    else:
        with_counts = lookup(
            rows, tile_counts, tile_counts.drop("tiles").columns, "left"
        ).fillna({"tiles": 1})
    tile = F.pmod(F.xxhash64(id_column), "tiles").alias("tile")
    return with_counts.select(
        "*", tile, F.expr("explode(sequence(0, tiles - 1)) AS other_tile")
    )


def _estimate_salt_counts(
    rows: DataFrame, keys: Sequence[str], fanout: int
) -> DataFrame:
    spark = rows.sparkSession
    rows_per_salt = max(1, get_hot_key_threshold(spark) // fanout)
    samples_per_salt = min(SIGHTINGS, rows_per_salt)
    # Salts are hash-partitioned, so several per partition are needed for an even distribution.
    num_salts = F.least(
        F.lit(8 * get_shuffle_partitions(spark)),
        F.ceil(F.col("seen") / samples_per_salt),
    )
    return (
        rows.select(F.xxhash64(*keys).alias("_key_hash"))
        .sample(samples_per_salt / rows_per_salt, seed=0)
        .groupBy("_key_hash")
        .agg(F.count("*").alias("seen"))
        .filter(F.col("seen") > samples_per_salt)
        .select("_key_hash", num_salts.cast("int").alias("_salts"), "seen")
    )


def _find_all_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> dict[int, int] | DataFrame:
    """Return all hot keys of a many-to-many join, as a DataFrame if there are too many to collect.

    The cost of a key is quadratic in its row count, so even a small share of the rows can cause
    skew.
    """
    hot_keys = find_hot_keys(rows, keys, FANOUT_FACTOR)
    if len(hot_keys) < MAX_HOT_KEYS:
        return hot_keys
    return materialize(_estimate_salt_counts(rows, keys, FANOUT_FACTOR).drop("seen"))


def _salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    keys: Sequence[str],
    hot_keys: dict[int, int] | DataFrame,
    name: str,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of ``skewed_df`` and copy their rows in ``replicated_df`` to every salt.

    The salt is a hash of the row's id columns and its input partition. This also spreads exact
    duplicates and, unlike a random salt, is deterministic across task retries.
    """
    if hot_keys == {}:
        return skewed_df, replicated_df, []
    is_collected = isinstance(hot_keys, dict)
    schema = "_key_hash bigint, _salts int"
    salt_counts = (
        F.broadcast(
            create_small_table(skewed_df.sparkSession, [*hot_keys.items()], schema)
        )
        if is_collected
        else hot_keys
    )
    key_hash = F.xxhash64(
        *(F.col(key).cast(skewed_df.schema[key].dataType) for key in keys)
    )
    id_columns = [
        f.name
        for f in skewed_df.schema
        if isinstance(f.dataType, (IntegralType, BinaryType))
    ]
    join_keys = [f"{name}_key"]
    num_salts = F.coalesce(f"{name}_count", F.lit(1))
    salt_counts = salt_counts.toDF(*join_keys, f"{name}_count")

    def with_salt(rows: DataFrame, salt) -> DataFrame:
        hashed = rows.withColumn(*join_keys, key_hash)
        with_counts = (
            hashed.join(salt_counts, join_keys, "left")
            if is_collected
            else lookup(hashed, salt_counts, join_keys, "left")
        )
        return with_counts.select(*rows.columns, salt.alias(name))

    return (
        with_salt(
            skewed_df, F.pmod(F.hash(F.spark_partition_id(), *id_columns), num_salts)
        ),
        with_salt(replicated_df, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        [name],
    )
