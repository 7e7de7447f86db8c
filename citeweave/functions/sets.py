"""Set similarity and MinHash expressions. Sets are arrays of distinct non-negative integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINHASH_SEED = 7


def intersection_size(left: Column, right: Column) -> Column:
    """Return the size of the intersection of two sets."""
    return F.size(F.array_intersect(left, right))


def jaccard_distance(left: Column, right: Column) -> Column:
    """Compute the Jaccard distance (1 - intersection / union). Two empty sets have distance 0."""
    overlap = intersection_size(left, right)
    similarity = F.try_divide(overlap, F.size(left) + F.size(right) - overlap)
    return F.coalesce(1 - similarity, F.lit(0.0))


def minhash_signature(
    members: Column, num_hashes: int, seed: int = MINHASH_SEED
) -> Column:
    """Compute the MinHash signature using ``num_hashes`` independent injective hash functions."""
    hash_indices = F.sequence(F.lit(1), F.lit(num_hashes))
    return F.transform(
        hash_indices, lambda hash_index: _minhash(members, hash_index, seed)
    )


def first_matching_minhash_index(
    left: Column, right: Column, num_hashes: int, seed: int = MINHASH_SEED
) -> Column:
    """Return the first 1-based index where the sets' MinHash signatures match, or null if none do.

    Hashing short-circuits at the first match, which tends to come early for similar sets.
    """

    def keep_first_match(acc: Column, hash_index: Column) -> Column:
        is_match = _minhash(left, hash_index, seed) == _minhash(right, hash_index, seed)
        return F.coalesce(acc, F.when(is_match, hash_index))

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(num_hashes)),
        F.lit(None).cast("int"),
        keep_first_match,
    )


def minhash_sample(members: Column, size: int, seed: int = MINHASH_SEED) -> Column:
    """Return the ``size`` members with the lowest hashes, a bottom-k sample consistent across sets."""
    hashed_members = F.transform(
        members, lambda m: F.struct(_member_hash(m, F.lit(1), seed), m.alias("member"))
    )
    return F.slice(F.sort_array(hashed_members), 1, size)["member"]


def _minhash(members: Column, hash_index: Column, seed: int) -> Column:
    return F.array_min(
        F.transform(members, lambda m: _member_hash(m, hash_index, seed))
    )


def _member_hash(member: Column, hash_index: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), hash_index, member.cast("long"))
