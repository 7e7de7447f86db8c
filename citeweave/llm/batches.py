"""Helpers for running NumPy kernels over text in Spark tasks, in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from citeweave.session import ship_package

SLICE_BYTES = 1 << 20
# Kernel output key mapping each output row to its input row index. Omitted for one-to-one kernels.
PARENT_COLUMN = "parent"

Batches = Iterator[pa.RecordBatch]


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def map_texts(
    df: DataFrame,
    kernel: Callable[[pa.BinaryArray], Mapping],
    schema: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``column`` with the columns of ``schema``, which ``kernel`` computes from its bytes.

    Other columns are passed through unless their name collides with a new column.
    """
    kernel_schema = StructType.fromDDL(schema)
    df = df.drop(*set(kernel_schema.names) - {column}).withColumn(
        column, to_utf8_bytes(column)
    )
    output_schema = StructType(
        [field for field in df.schema if field.name != column] + kernel_schema.fields
    )
    arrow_types = {field.name: to_arrow_type(field.dataType) for field in kernel_schema}

    def apply_kernel(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, column, slice_bytes):
            result = kernel(batch[column].cast(pa.binary()))
            passthrough = batch.drop_columns([column]).columns
            if PARENT_COLUMN in result:
                passthrough = [
                    values.take(pa.array(result[PARENT_COLUMN], pa.int64()))
                    for values in passthrough
                ]
            computed = [
                pa.array(result[name], arrow_type)
                for name, arrow_type in arrow_types.items()
            ]
            yield pa.record_batch(passthrough + computed, names=output_schema.names)

    return map_partitions(df, apply_kernel, output_schema)


def slice_text_batches(batches: Batches, column: str, slice_bytes: int) -> Batches:
    """Split batches so each holds at most ``slice_bytes`` in ``column``, plus one whole text."""
    for batch in filter(len, batches):
        starts = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        split_points = np.flatnonzero(np.diff(starts // slice_bytes)) + 1
        for start, stop in pairwise([0, *split_points.tolist(), len(batch)]):
            yield batch[start:stop]


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def binary_to_numpy(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the array's bytes and the offsets of its values in that view."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def numpy_to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``binary_to_numpy``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the index of each value's parent list."""
    sizes = list_array.value_lengths().to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), np.repeat(
        np.arange(len(list_array)), sizes
    )


def build_byte_mask(byte_values) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
