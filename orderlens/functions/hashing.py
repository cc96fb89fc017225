"""Reproducible pseudo-random numbers from hashes of stable keys.

``rand(seed)`` depends on how rows are partitioned. A hash of (seed, key…)
gives every row the same draw however the data is split or recomputed after
a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def hashed_uniform(seed: int, *keys: Column) -> Column:
    """A uniform draw in [0, 1) determined by (seed, keys)."""
    h = F.xxhash64(F.lit(int(seed)), *keys)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)
