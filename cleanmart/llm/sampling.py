"""Deterministic row sampling for training and holdout sets."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_uniform(*keys: Column | str) -> Column:
    """Hash `keys` to a deterministic, uniformly distributed value strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of `doc_id` as a string, mod `n_folds`, is `fold`. False for null ids."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)
