"""Deterministic per-row pseudorandom numbers.

``rand(seed)`` depends on partitioning and row order, so its output can change when a task is
retried or the cluster is resized. These functions hash the row's key instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_PRECISION_BITS = 53


def ticket(key: Sequence[str], seed: int, salt: str) -> Column:
    """Hash the key to a uniformly distributed ``bigint``. Different salts are independent."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key)


def uniform_by_key(key: Sequence[str], seed: int, salt: str) -> Column:
    """Hash the key to a uniformly distributed double in [0, 1)."""
    bits = F.shiftrightunsigned(ticket(key, seed, salt), 64 - _DOUBLE_PRECISION_BITS)
    return bits / float(1 << _DOUBLE_PRECISION_BITS)


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash that, unlike plain ``xxhash64``, is sensitive to null positions."""
    return F.xxhash64(*columns, *(F.isnull(name) for name in columns))
