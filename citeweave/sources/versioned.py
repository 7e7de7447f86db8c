"""Versioned Parquet tables that use numbered commits to make writes idempotent.

Each commit is a subdirectory that becomes visible only once fully written. An interrupted job
rewrites the same commit on retry; streaming jobs derive the commit ID from the batch ID.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.sources.storage import (
    list_complete_tables,
    materialize,
    prefilter_by_keys,
    create_small_table,
    write_table,
)


class AppendTable:
    """An append-only table whose directory can be read by any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path = spark, path
        self.empty = create_small_table(spark, [], schema)

    def commits(self, max_commit: int | None = None) -> list[int]:
        """Return the IDs of completed commits in ascending order."""
        dir_names = list_complete_tables(self.spark, self.path)
        commit_ids = sorted(int(name.removeprefix("commit=")) for name in dir_names)
        return [
            commit_id
            for commit_id in commit_ids
            if max_commit is None or commit_id <= max_commit
        ]

    def append(self, df: DataFrame, commit_id: int) -> DataFrame:
        """Write ``df`` as the given commit and return the stored rows."""
        typed_df = df.select(
            *(F.col(f.name).cast(f.dataType) for f in self.empty.schema)
        )
        return write_table(typed_df, f"{self.path}/commit={commit_id}")

    def append_unseen(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append distinct rows whose keys are not yet in the table, if any, as the next commit."""
        distinct_df = df.select(self.empty.columns).distinct()
        existing_df = prefilter_by_keys(self.read(), df, keys)
        new_df = materialize(distinct_df.join(existing_df, list(keys), "left_anti"))
        if not new_df.isEmpty():
            self.append(new_df, max(self.commits(), default=0) + 1)

    def read(self, max_commit: int | None = None) -> DataFrame:
        """Read all commits, or only those up to and including ``max_commit``."""
        return self.read_commits(self.commits(max_commit)).drop("commit")

    def read_commits(self, commit_ids: Sequence[int]) -> DataFrame:
        """Read the given commits, including the ``commit`` partition column."""
        if not commit_ids:
            return self.empty.withColumn("commit", F.lit(0))
        reader = self.spark.read.schema(self.empty.schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/commit={commit_id}" for commit_id in commit_ids)
        )


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus a change log.

    An upsert writes only the changed rows. Every ``compact_after`` upserts, the changes are
    compacted into a new snapshot to bound read cost. Earlier commits remain readable.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 16,
    ):
        self.keys = list(keys)
        self.compact_after = compact_after
        self.snapshots = AppendTable(spark, f"{path}/snapshots", schema)
        self.changes = AppendTable(spark, f"{path}/changes", schema)

    def is_seeded(self) -> bool:
        """Return whether the initial snapshot has been written."""
        return bool(self.snapshots.commits())

    def seed(self, df: DataFrame) -> None:
        """Write the initial snapshot as commit 0, unless the table is already seeded."""
        if not self.is_seeded():
            self.snapshots.append(df, 0)

    def last_commit(self) -> int:
        """Return the commit ID of the latest upsert, or 0 if there is none."""
        return max(self.changes.commits(), default=0)

    def upsert(self, df: DataFrame, commit_id: int | None = None) -> None:
        """Upsert ``df`` as ``commit_id`` (default: the next commit). Its keys must be unique."""
        commit_id = commit_id or self.last_commit() + 1
        self.changes.append(df, commit_id)
        if commit_id % self.compact_after == 0:
            self.snapshots.append(self._resolve(commit_id - 1, commit_id), commit_id)

    def upsert_any(self, df: DataFrame) -> None:
        """Upsert ``df`` as the next commit, skipping the commit if ``df`` is empty."""
        df = materialize(df)
        if not df.isEmpty():
            self.upsert(df)

    def read(
        self, max_commit: int | None = None, wanted: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state of the table, or its state as of ``max_commit``.

        If ``wanted`` keys are given, nearly all other rows are filtered out before any shuffle.
        """
        return self._resolve(max_commit, max_commit, wanted)

    def _resolve(
        self,
        max_snapshot_commit: int | None,
        max_change_commit: int | None,
        wanted: DataFrame | None = None,
    ) -> DataFrame:
        def prefilter(df: DataFrame) -> DataFrame:
            return df if wanted is None else prefilter_by_keys(df, wanted, self.keys)

        snapshot_ids = self.snapshots.commits(max_snapshot_commit)[-1:]
        snapshot_df = prefilter(
            self.snapshots.read_commits(snapshot_ids).drop("commit")
        )
        change_ids = [
            n
            for n in self.changes.commits(max_change_commit)
            if n > max(snapshot_ids, default=0)
        ]
        if not change_ids:
            return snapshot_df
        changes_df = prefilter(self.changes.read_commits(change_ids))
        latest_df = changes_df.groupBy(self.keys).agg(
            F.max_by(F.struct(*snapshot_df.columns), "commit").alias("latest")
        )
        return latest_df.select("latest.*").unionByName(
            snapshot_df.join(changes_df, self.keys, "left_anti")
        )
