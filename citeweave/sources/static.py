"""Write-once lookup tables for selective reads by key, such as those made by micro-batches."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators.skew import estimate_size_bytes
from citeweave.sources.storage import (
    is_complete,
    key_hash_bucket,
    materialize,
    prefilter_by_keys,
    scratch_scope,
    write_table,
)

# Target partition size. Tables larger than this are split into partitions of about this size.
PART_BYTES_CONF = "spark.citeweave.staticPartBytes"
DEFAULT_PART_BYTES = 128 << 20
MAX_PARTS = 1 << 16
# Partition columns: the total partition count and the partition index.
LAYOUT_COLUMNS = ("n_key_parts", "key_part")


class StaticTable:
    """An immutable table that supports lookups by ``keys``."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._rows, self.keys = df, list(keys)
        self.parts = df.first().n_key_parts if "n_key_parts" in df.columns else 1

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        build_fn: Callable[[], DataFrame],
    ) -> "StaticTable":
        """Load the table at ``path``, building and writing it first if it is missing or incomplete.

        Large tables are hash-partitioned by key, so a selective lookup scans only a few files.
        """
        if is_complete(spark, path):
            return cls(spark.read.parquet(path), keys)
        return cls(_write_partitioned_by_key(build_fn(), path, keys), keys)

    def read(self, wanted: DataFrame | None = None) -> DataFrame:
        """Read all rows, or prefilter by the keys in ``wanted`` without shuffling the table.

        The prefilter may return a few false positives.
        """
        df = self._rows
        if wanted is None:
            return df.drop(*LAYOUT_COLUMNS)
        if self.parts > 1:
            partitions = (
                wanted.select(key_hash_bucket(df, self.keys) % self.parts)
                .distinct()
                .collect()
            )
            df = df.filter(
                F.col("key_part").isin([partition_id for (partition_id,) in partitions])
            )
        return prefilter_by_keys(df.drop(*LAYOUT_COLUMNS), wanted, self.keys)


def _write_partitioned_by_key(
    df: DataFrame, path: str, keys: Sequence[str]
) -> DataFrame:
    target_bytes = int(
        df.sparkSession.conf.get(PART_BYTES_CONF, str(DEFAULT_PART_BYTES))
    )
    if estimate_size_bytes(df) <= target_bytes:
        return write_table(df, path)
    with scratch_scope():
        # Join size estimates can be far too high, so partition based on the materialized size.
        df = materialize(df)
        num_partitions = min(
            MAX_PARTS, df.count(), math.ceil(estimate_size_bytes(df) / target_bytes)
        )
        if num_partitions <= 1:
            return write_table(df, path)
        partitioned_df = df.withColumns(
            dict(
                zip(
                    LAYOUT_COLUMNS,
                    (F.lit(num_partitions), key_hash_bucket(df, keys) % num_partitions),
                )
            )
        )
        # Unlike repartition, rebalance lets multiple tasks write a hot key's partition.
        return write_table(
            partitioned_df.hint("rebalance", "key_part"), path, LAYOUT_COLUMNS
        )
