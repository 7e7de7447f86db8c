"""Deterministic sampling based on a hash of the row key.

Results are stable across reruns, repartitioning and executor loss, and rows with the same key
always land in the same split.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SEED = 18


def draw(*key_cols: str, seed: int = SPLIT_SEED) -> Column:
    """Hash the key columns to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11) / float(2**53)


def pair_role(train_fraction: float, seed: int = SPLIT_SEED) -> Column:
    """Assign each pair to ``'train'`` with probability ``train_fraction``, otherwise to ``'test'``."""
    return F.when(
        draw("src_id", "dst_id", seed=seed) < train_fraction, "train"
    ).otherwise("test")


def pair_fold(num_folds: int, seed: int = SPLIT_SEED) -> Column:
    """Assign each pair to a fold from 0 to ``num_folds - 1``."""
    return F.floor(draw("src_id", "dst_id", seed=seed) * num_folds).cast("int")
