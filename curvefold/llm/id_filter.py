"""A filter of fixed size for sets of ids of any size.

Tasks that read whole documents use it to drop most of those that a later join
would drop. It never loses an id of the set; the fuller it is, the more others
pass, so the join still has to follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 8 MB, however many ids there are.
BITS = 1 << 26


def id_filter(ids: DataFrame, column: str) -> np.ndarray:
    """The filter for the bigint column ``column``."""
    place = F.pmod(F.col(column), F.lit(BITS))
    words = (ids.where(F.col(column).isNotNull()).groupBy(F.shiftright(place, 6).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod({column}, 64) as int))")).alias("bits")).toPandas())
    out = np.zeros(BITS // 64, np.int64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return out.view(np.uint64)


def may_hold(kept: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which of ``ids`` may be in the set."""
    place = ids.astype(np.int64) % BITS
    return (kept[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1
