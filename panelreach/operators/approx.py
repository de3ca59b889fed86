"""Approximate reach for quick estimates over very many groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sketch of 2**14 cells is off by about 0.8 %, and exact for small groups.
CELLS_LOG2 = 14


def approx_reach(rows: DataFrame, keys: Sequence[str], cells_log2: int = CELLS_LOG2, extra: Sequence = ()) -> DataFrame:
    """Per group: reach_estimate (double), from one scan that shuffles a sketch per group and no household ids."""
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("hh_id", cells_log2))
    return rows.groupBy(*keys).agg(F.coalesce(sketch, F.lit(0)).cast("double").alias("reach_estimate"), *extra)
