"""A bitmap of fixed size that tells tasks which values can't have a partner in a join.

Its size does not depend on the number of values, so it can be broadcast at any scale; with more values it lets
more rows through, and the join after it drops those.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 27


def bit_filter(df: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """A bitmap of fixed size with the values' last bits; at most ``bits / 64`` rows reach the driver."""
    at = F.shiftright(F.pmod(column, F.lit(bits)), 6).cast("int")
    bit = F.expr(f"shiftleft(1L, cast(pmod({column}, 64) as int))")
    found = df.groupBy(at.alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(bits // 64, dtype=np.uint64)
    bitmap[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def passes(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    slot = values.view(np.uint64) & np.uint64(len(bitmap) * 64 - 1)
    return ((bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1)).astype(bool)
