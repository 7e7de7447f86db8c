"""Byte ranges of texts in native expressions. Offsets count from 0 and ends are exclusive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame) -> DataFrame:
    """For each ``row``, its ranges from ``start`` to ``end`` as sorted, maximal ``spans``."""
    in_order = Window.partitionBy("row").orderBy("start", "end")
    covered = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > covered, F.lit(True))
    return (
        spans.select("row", "start", "end", opens.alias("opens"))
        .withColumn("run", F.count_if("opens").over(in_order))
        .groupBy("row", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def slice_byte_ranges(data: Column, starts: Column, ends: Column) -> Column:
    """The parts of ``data`` between each of ``starts`` and the matching one of ``ends``."""

    def cut(whole: Column) -> Column:
        return F.zip_with(
            starts, ends, lambda start, end: whole.substr(start + 1, end - start)
        )

    # Bound to a lambda variable, the text is read once and not once for every range.
    return F.transform(F.array(data), cut)[0]


def slice_outside_spans(data: Column, spans: Column) -> Column:
    """The parts of ``data`` before, between and after sorted, disjoint ``spans``."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    return slice_byte_ranges(
        data, starts, F.concat(spans["start"], F.array(F.length(data)))
    )


def joined(parts: Column, separator: str = "") -> Column:
    """An array of byte strings as one byte string."""
    return F.array_join(parts.cast("array<string>"), separator).cast("binary")
