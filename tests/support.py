"""Helpers to build small catalogs and to compare results."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from citeweave.operators.skew import HOT_KEY_ROWS
from citeweave.plans.text_sql import TFIDF_VECTORS
from citeweave.sources.catalog import SCHEMAS

# Disable broadcast joins and treat keys with a few dozen rows as hot keys.
LARGE_SCALE_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS: "40"}


def write_rows(path, table: str, rows) -> None:
    """Write tuples as one Parquet file with the schema of a catalog table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_catalog(folder, **tables) -> str:
    """Write all catalog tables, leaving unspecified ones empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB on the tables of a catalog."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def compute_concurrently(
    runs: Mapping[object, Callable[[], DataFrame]],
) -> dict[object, Future]:
    """Collect several DataFrames concurrently, since Spark jobs on small tables are mostly idle."""
    with ThreadPoolExecutor(6) as pool:
        return {
            key: pool.submit(lambda run=run: run().toArrow())
            for key, run in runs.items()
        }


def collect_sorted(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows, sorting by non-double columns first so rounding does not affect order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(column.to_pylist() for column in table.columns))

    def sort_key(row):
        exact_key = [
            (v is None, v) for v, t in zip(row, table.schema.types) if t != pa.float64()
        ]
        return exact_key, [(v is None, v) for v in row]

    return sorted(rows, key=sort_key)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, comparing doubles with a tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    schemas = [
        from_arrow_schema(table.schema).simpleString() for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        collect_sorted(actual), collect_sorted(expected)
    ):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def tfidf_matrix(data_dir: str, text_field: str) -> tuple[np.ndarray, np.ndarray]:
    """Return all paper IDs in ascending order and their dense TF-IDF vectors, computed in SQL."""
    ids = np.unique(query(data_dir, "SELECT paper_id FROM papers")["paper_id"])
    entries = query(
        data_dir, f"FROM ({TFIDF_VECTORS}) WHERE text_field = '{text_field}'"
    )
    matrix = np.zeros((len(ids), 1000))
    matrix[np.searchsorted(ids, entries["paper_id"]), entries["bucket"]] = entries[
        "weight"
    ]
    return ids, matrix


def unit_abstract_vectors(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Return paper IDs and L2-normalized vectors, skipping blank abstracts and zero vectors."""
    ids, matrix = tfidf_matrix(data_dir, "abstract")
    non_blank = query(
        data_dir, r"SELECT paper_id FROM papers WHERE abstract ~ '(?s).*[^\t-\r ].*'"
    )
    norms = np.linalg.norm(matrix, axis=1)
    mask = np.isin(ids, non_blank["paper_id"]) & (norms > 0)
    return ids[mask], matrix[mask] / norms[mask, None]


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _values_match(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted
