"""Per-group ranking and running totals that avoid shuffling a whole group to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeweave.sources.storage import materialize


def top_k(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit to each input partition before the shuffle, so even a very large group
    contributes at most ``k`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= k)


def add_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each expression in ``totals``.

    ``group`` must not be null and ``order`` must have no ties within a group. Rows are
    range-partitioned and summed within each partition. Only groups that cross a partition boundary
    need an offset, so there are fewer offsets than partitions and they can be broadcast.
    """
    range_partitioned = materialize(rows).repartitionByRange(*group, *order)
    with_partition_id = materialize(
        range_partitioned.withColumn("_range", F.spark_partition_id())
    )
    segment_keys = [*group, "_range"]

    offset_window = Window.partitionBy(*group).orderBy("_range")
    offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        with_partition_id.groupBy(segment_keys)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *segment_keys,
            *(F.sum(name).over(offset_window).alias(f"_{name}") for name in totals),
        )
        .dropna()
    )

    running_window = (
        Window.partitionBy(*segment_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = [
        (F.sum(value).over(running_window) + F.coalesce(f"_{name}", F.lit(0))).alias(
            name
        )
        for name, value in totals.items()
    ]
    return with_partition_id.join(F.broadcast(offsets), segment_keys, "left").select(
        *rows.columns, *running_totals
    )
