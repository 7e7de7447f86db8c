"""Jaccard set similarity joins that use prefix filtering to avoid an all-pairs comparison.

Input tables have a ``fingerprint`` and a ``members`` array, sorted in one global order with rare
members first. If two sets need an overlap of ``t`` to match, their first ``k`` shared members lie
within the first ``size - t + k`` of each. The sets are therefore joined on the ``k``-subsets of
those prefixes (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012). An optional ``era``
column is included in every join key, so only sets from the same era are compared.

A set is shuffled once per *head*, the first member of a join key. ``set_kernels`` enumerates the
full keys inside the task, so Spark does not sort or spill a row per key. Sets that share a key are
compared in that task, first with a bitmap filter (Sandes, Teodoro and Melo, "Bitmap filter", 2017)
and then exactly. False positives grow quadratically with the number of sets, but they are never
shuffled or stored.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.sets import minhash_sample, intersection_size
from citeweave.functions.vectors import fingerprint
from citeweave.operators import set_kernels
from citeweave.operators.pairs import ENDPOINTS, endpoint_columns
from citeweave.operators.skew import (
    SIGHTINGS,
    get_hot_key_threshold,
    estimate_sort_partitions,
    estimate_tile_counts,
    repartition_if_small,
)
from citeweave.session import ship_package
from citeweave.sources.catalog import PAIR_KEYS
from citeweave.sources.static import StaticTable
from citeweave.sources.storage import materialize, prefilter_by_keys

MAX_DISTANCE = Fraction(7, 10)
MINHASH_SAMPLES = 24
# Two sets that are both larger than this are joined on single-member keys.
LONG_SET_SIZE = 48
# A head is split across tasks once its set count exceeds this multiple of the hot key threshold.
HEAD_FACTOR = 16
# Estimated size of a keyed row, excluding its members.
ROW_BYTES = 150
HEAD_COLUMNS = ["head", "key_size"]
JOIN_KEY_COLUMNS = ["key", *HEAD_COLUMNS]
OVERLAP_COLUMNS = ["shared_buckets", "union_buckets", "distance"]


def add_jaccard_distance(pairs: DataFrame) -> DataFrame:
    """Add the overlap and the Jaccard ``distance`` of ``src_members`` and ``dst_members``."""
    return (
        pairs.withColumn(
            "shared_buckets", intersection_size(*endpoint_columns("members"))
        )
        .selectExpr(
            "*",
            "size(src_members) + size(dst_members) - shared_buckets AS union_buckets",
        )
        .selectExpr("*", "1 - shared_buckets / union_buckets AS distance")
    )


def choose_key_size(num_sets: int) -> int:
    """Return the number of members per join key.

    A third member triples the number of keys, which only pays off with millions of sets.
    """
    return 2 if num_sets < 2_000_000 else 3


@dataclass(frozen=True)
class JaccardJoin:
    """Finds the pairs of non-empty sets whose Jaccard distance is strictly below ``max_distance``.

    The join methods return the fingerprints as ``src_id`` and ``dst_id``, with ``shared_buckets``,
    ``union_buckets`` and the exact ``distance``. Each ``carried`` column ``x`` is passed through as
    ``src_x`` and ``dst_x``, which avoids joining the matches back to the input.
    Set ``plain_fingerprints`` if every fingerprint is derived from the members alone. Fingerprints
    are then recomputed after the shuffle instead of being shuffled with every head.
    """

    max_distance: Fraction = MAX_DISTANCE
    key_size: int = 2
    carried: tuple[str, ...] = ()
    plain_fingerprints: bool = False

    def exact(self, sets: DataFrame) -> DataFrame:
        """Return every matching pair of distinct sets exactly once."""
        return self._self_join(sets, "members")

    def minhash(self, sets: DataFrame, samples: int = MINHASH_SAMPLES) -> DataFrame:
        """Return nearly every matching pair of distinct sets once, keyed on a MinHash sample.

        Keys are built from at most ``samples`` members per set, regardless of its size. They are a
        subset of the keys used by ``exact``, so this never generates more candidate pairs.
        """
        sampled = sets.withColumn("sample", minhash_sample(F.col("members"), samples))
        return self._self_join(sampled, "sample")

    def index(self, sets: DataFrame, pool_column: str = "members") -> DataFrame:
        """Build an inverted index of the join keys needed to find matching sets of any size."""
        return self._keys(self._heads(sets, pool_column)).select("key", "fingerprint")

    def probe(
        self, index: StaticTable, indexed_sets: StaticTable, sets: DataFrame
    ) -> DataFrame:
        """Return all matches from ``indexed_sets`` to ``sets``, using the former's stored index.

        ``index`` is keyed by ``key`` and ``indexed_sets`` by ``fingerprint``. Only the candidate
        sets found in the index are shuffled.
        """
        probe_heads = materialize(self._heads(sets))
        candidate_sets = materialize(
            indexed_sets.read(wanted=index.read(wanted=self._keys(probe_heads)))
        )
        indexed_heads = prefilter_by_keys(
            self._heads(candidate_sets), probe_heads, HEAD_COLUMNS
        )
        src_heads = indexed_heads.withColumns(
            {"src_places": F.size("prefix"), "is_dst": F.lit(False)}
        )
        return self._matches(
            src_heads.unionByName(probe_heads.withColumn("src_places", F.lit(0)))
        )

    def _needed(self, size: str, other_size: str) -> str:
        """Return SQL for the minimum overlap at which sets of these sizes match."""
        numerator, denominator = (1 - self.max_distance).as_integer_ratio()
        return f"int({numerator} * ({size} + {other_size}) DIV {numerator + denominator} + 1)"

    def _smallest_partner(self) -> str:
        """Return SQL for the minimum size of a set that can match one of size ``set_size``."""
        numerator, denominator = (1 - self.max_distance).as_integer_ratio()
        return f"int({numerator} * set_size DIV {denominator} + 1)"

    def _prefix(self, other_size: str) -> str:
        """Return SQL for the prefix length needed to find matches of ``other_size`` or larger."""
        return f"set_size - {self._needed('set_size', other_size)} + key_size"

    def _key_size(self, size: str) -> str:
        """Return SQL for the key size of a pair whose smaller set has the given size.

        Very small sets can match on fewer members than a full key, and large sets would generate
        too many subsets.
        """
        return f"IF({size} > {LONG_SET_SIZE}, 1, least({self.key_size}, {self._needed(size, size)}))"

    def _heads(self, sets: DataFrame, pool_column: str = "members") -> DataFrame:
        """Explode the sets into one row per set, applicable ``key_size`` and key ``head``.

        Keys are drawn from ``prefix``, the leading members that also appear in ``pool_column``.
        The smaller set of a pair is matched against one at least as large, so it needs only the
        first ``src_places`` positions, and only for the key size that its own size determines.
        """

        def prefix_expr(other_size: str) -> str:
            return (
                f"array_intersect(slice(members, 1, {self._prefix(other_size)}), pool)"
            )

        min_match_size = self._smallest_partner()
        key_sizes = f"transform(sequence({min_match_size}, set_size), n -> {self._key_size('n')})"
        src_prefix_length = f"IF(key_size = {self._key_size('set_size')}, size({prefix_expr('set_size')}), 0)"
        prefix_columns = (
            f"{prefix_expr(min_match_size)} AS prefix",
            f"{src_prefix_length} AS src_places",
        )
        return (
            repartition_if_small(sets)
            .select(
                *dict.fromkeys(["fingerprint", "members", *self.carried]),
                F.col(pool_column).alias("pool"),
                (F.col("era") if "era" in sets.columns else F.lit(0))
                .cast("long")
                .alias("era"),
                F.size("members").alias("set_size"),
            )
            .selectExpr("*", f"explode(array_distinct({key_sizes})) AS key_size")
            .selectExpr(
                "*",
                *prefix_columns,
                "true AS is_dst",
                "set_size - size(pool) AS unsampled",
            )
            .selectExpr("*", "posexplode(prefix) AS (place, member)")
            .filter("place + key_size <= size(prefix)")
            .withColumn("head", F.xxhash64("era", "member"))
            .drop("pool", "era", "member")
        )

    def _keys(self, heads: DataFrame) -> DataFrame:
        """Expand each head into one row per ``key``, with its last member's index in ``place``."""
        keys = heads.withColumn("key", F.col("head"))
        for key_length in range(1, self.key_size):
            next_positions = (
                f"sequence(place + 1, size(prefix) - key_size + {key_length})"
            )
            position = F.expr(
                f"explode(IF(key_size > {key_length}, {next_positions}, array(place)))"
            )
            key = F.expr(
                f"xxhash64(key, IF(key_size > {key_length}, prefix[place], NULL))"
            )
            keys = keys.withColumn("place", position).withColumn("key", key)
        return keys

    def _cells(self, heads: DataFrame) -> DataFrame:
        """Partition and sort the sets by ``cell``, the group within which they are compared.

        Each head is one cell unless it is skewed, meaning it has too many sets or a hot key. A
        skewed head gets one cell per key, and a hot key gets one cell per pair of tiles.
        ``missing`` is the number of members still to be appended to complete a key.
        """
        spark = heads.sparkSession
        row_bytes = f"({ROW_BYTES} + 8 * set_size)"
        total_bytes, max_member = heads.selectExpr(
            f"sum({row_bytes})", "max(array_max(members))"
        ).first()
        samples_per_tile = min(SIGHTINGS, get_hot_key_threshold(spark))
        sample_fraction = samples_per_tile / get_hot_key_threshold(spark)
        sampled_heads = materialize(heads.sample(sample_fraction, seed=0))
        hot_keys = materialize(
            estimate_tile_counts(
                self._keys(sampled_heads), JOIN_KEY_COLUMNS, samples_per_tile
            )
        )
        large_heads = estimate_tile_counts(
            sampled_heads, HEAD_COLUMNS, HEAD_FACTOR * samples_per_tile
        )
        skewed_heads = materialize(
            hot_keys.select(HEAD_COLUMNS)
            .union(large_heads.select(HEAD_COLUMNS))
            .distinct()
        )

        def split_skewed_heads(df: DataFrame) -> DataFrame:
            keys = self._keys(
                df.join(F.broadcast(skewed_heads), HEAD_COLUMNS, "left_semi")
            )
            return _replicate_to_cells(
                keys.join(F.broadcast(hot_keys), JOIN_KEY_COLUMNS, "left").fillna(
                    {"tiles": 1}
                )
            )

        cells = heads.withColumns(
            {"cell": F.xxhash64(*HEAD_COLUMNS), "missing": F.col("key_size") - 1}
        )
        if not skewed_heads.isEmpty():
            total_bytes += (
                split_skewed_heads(sampled_heads)
                .selectExpr(f"sum({row_bytes})")
                .first()[0]
                or 0
            ) / sample_fraction
            unsplit_cells = cells.join(
                F.broadcast(skewed_heads), HEAD_COLUMNS, "left_anti"
            )
            cells = unsplit_cells.unionByName(
                split_skewed_heads(heads).select(cells.columns)
            )
        if (max_member or 0) < 2**15:
            downcast_columns = {
                name: F.col(name).cast("array<smallint>")
                for name in ("members", "prefix")
            }
            cells = cells.withColumns(downcast_columns)
        set_id = F.col("fingerprint")
        if self.plain_fingerprints:
            set_id = fingerprint(
                F.col("members").cast(heads.schema["members"].dataType)
            )
            cells = cells.drop("fingerprint")
        return (
            cells.drop("head", "set_size")
            .repartition(estimate_sort_partitions(spark, total_bytes or 0), "cell")
            .sortWithinPartitions("cell")
            .withColumn("id", set_id)
            .drop("fingerprint")
        )

    def _matches(self, heads: DataFrame, predicate: str = "true") -> DataFrame:
        """Return the matches that satisfy ``predicate``, deduplicated by their first shared key."""
        ship_package(heads.sparkSession)
        cells = self._cells(heads)
        dtypes = dict(cells.dtypes)
        field_names = list(dict.fromkeys([*set_kernels.FIELDS, *self.carried]))
        schema_fields = (
            f"{endpoint}_{name} {dtypes[name]}"
            for endpoint in ENDPOINTS
            for name in field_names
        )
        numerator, denominator = (1 - self.max_distance).as_integer_ratio()
        generate_candidates = partial(
            set_kernels.candidates,
            share=numerator / (numerator + denominator),
            fields=field_names,
        )
        prefix_overlap = (
            "size(array_intersect(slice(src_prefix, 1, src_place + 1), dst_prefix))"
        )
        candidates = (
            cells.mapInArrow(
                generate_candidates,
                ", ".join(["key_size int", "src_place int", *schema_fields]),
            )
            .withColumns(
                {
                    f"{endpoint}_size": F.size(f"{endpoint}_members")
                    for endpoint in ENDPOINTS
                }
            )
            .filter(predicate)
            .filter(f"key_size = {self._key_size('least(src_size, dst_size)')}")
            .filter(f"key_size = {prefix_overlap}")
        )
        carried_columns = (
            column for name in self.carried for column in endpoint_columns(name)
        )
        return self._verify(candidates).select(
            *PAIR_KEYS, *OVERLAP_COLUMNS, *carried_columns
        )

    def _self_join(self, sets: DataFrame, pool_column: str) -> DataFrame:
        canonical_order = (
            "src_size < dst_size OR (src_size = dst_size AND src_id < dst_id)"
        )
        return self._matches(self._heads(sets, pool_column), canonical_order)

    def _verify(self, pairs: DataFrame) -> DataFrame:
        numerator, denominator = (1 - self.max_distance).as_integer_ratio()
        return add_jaccard_distance(pairs).filter(
            f"{denominator} * shared_buckets > {numerator} * union_buckets"
        )


def _replicate_to_cells(keys: DataFrame) -> DataFrame:
    """Replicate each row to every ``cell`` that pairs its tile with one of its key's ``tiles``."""
    cell_ids = (
        "array_distinct(array(tile * tiles + other_tile, other_tile * tiles + tile))"
    )
    return (
        keys.withColumn("tile", F.pmod(F.xxhash64("fingerprint"), "tiles"))
        .selectExpr("*", "explode(sequence(0, tiles - 1)) AS other_tile")
        .selectExpr("*", f"explode({cell_ids}) AS cell")
        .withColumn("src_places", F.expr("IF(cell DIV tiles = tile, src_places, 0)"))
        .withColumn("is_dst", F.expr("is_dst AND cell % tiles = tile"))
        .filter("place < src_places OR is_dst")
        .withColumns(
            {"cell": F.xxhash64(*JOIN_KEY_COLUMNS, "cell"), "missing": F.lit(0)}
        )
    )
