"""Vector arithmetic. Sparse vectors are maps with ascending keys; dense vectors are arrays.

Sums are accumulated in key order, so swapping the arguments gives bit-identical results.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if lambdas reference it."""
    return F.transform(F.array(value), func)[0]


def constant_array(values: Iterable[float], element_type: str = "double") -> Column:
    """Build a constant array of model parameters, sent to the JVM as a single literal."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def count_vector(values: Column) -> Column:
    """Build a sparse vector that maps each array element to its occurrence count."""

    def run_length_encode(sorted_values: Column) -> Column:
        indices = F.transform(sorted_values, lambda _, i: i)
        run_ends = F.filter(
            indices,
            lambda i: ~F.get(sorted_values, i).eqNullSafe(F.get(sorted_values, i + 1)),
        )
        return bind_once(
            run_ends,
            lambda ends: F.map_from_arrays(
                F.transform(ends, lambda end: F.get(sorted_values, end)),
                F.transform(
                    ends, lambda end, i: end - F.coalesce(F.get(ends, i - 1), F.lit(-1))
                ),
            ),
        )

    return bind_once(F.sort_array(values), run_length_encode)


def dense_to_sparse(values: Column) -> Column:
    """Convert a dense vector to a sparse vector keyed by index."""
    return F.map_from_arrays(F.transform(values, lambda _, i: i), values)


def nonzero_keys(vector: Column) -> Column:
    """Return the keys of a sparse vector's nonzero entries."""
    return F.map_keys(F.map_filter(vector, lambda _, weight: weight != 0))


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two sparse vectors."""
    common_keys = F.array_intersect(F.map_keys(left), F.map_keys(right))
    return F.aggregate(
        common_keys, F.lit(0.0), lambda acc, key: acc + left[key] * right[key]
    )


def dense_dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two dense vectors."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def sparse_dense_dot(sparse: Column, dense: Column) -> Column:
    """Compute the dot product of a sparse vector and a dense vector."""
    dense_values = F.transform(F.map_keys(sparse), lambda key: F.get(dense, key))
    return dense_dot(F.map_values(sparse), dense_values)


def sum_of_squares(values: Column) -> Column:
    """Compute the squared L2 norm of a dense vector."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x)


def squared_norm(vector: Column) -> Column:
    """Compute the squared L2 norm of a sparse vector."""
    return sum_of_squares(F.map_values(vector))


def l2_normalize(vector: Column) -> Column:
    """Scale a sparse vector to unit L2 norm. A zero vector yields null."""
    return bind_once(
        F.sqrt(squared_norm(vector)),
        lambda norm: F.when(
            norm > 0, F.transform_values(vector, lambda _, value: value / norm)
        ),
    )


def euclidean_distance(left: Column, right: Column) -> Column:
    """Compute the Euclidean distance between two sparse vectors.

    Uses element-wise differences to avoid catastrophic cancellation.
    """
    diffs = F.map_zip_with(left, right, lambda _, a, b: F.coalesce(F.abs(a - b), a, b))
    return F.sqrt(sum_of_squares(F.sort_array(F.map_values(diffs))))


def fingerprint(*arrays: Column) -> Column:
    """Compute a 128-bit digest of the arrays for use as a grouping and join key."""
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *arrays)), 16, "0") for seed in (1, 2)
    )
    return F.unhex(F.concat(*hex_hashes))


def vector_fingerprint(vector: Column) -> Column:
    """Compute the ``fingerprint`` of a sparse vector."""
    return fingerprint(F.map_keys(vector), F.map_values(vector))
