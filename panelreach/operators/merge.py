"""Keyed merges: each key keeps the rows of its latest delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts that a day's households are dealt into, so that a busy day is not one task's work.
SHARES = 32


def dealt_by_day(rows: DataFrame, day: str, household: str = "hh_id") -> DataFrame:
    """Rows dealt out by day and a share of its households, in the new column ``share``.

    Work on keys that hold both columns needs no further shuffle, and each day is written by few tasks.
    """
    return rows.withColumn("share", F.pmod(F.xxhash64(household), F.lit(SHARES)).cast("int")).repartition(day, "share")


def merge_latest(deliveries: DataFrame, keys: Sequence[str], delivery: str = "delivery_id") -> DataFrame:
    """The distinct rows of each key's latest delivery; a delivery replaces a key as a whole.

    Merging deliveries one by one, together or again gives the same table. The key is short (one household's
    quarter hour), so a key's rows fit in one task, and the same partitioning serves the removal of repeats.
    """
    latest = F.max(delivery).over(Window.partitionBy(*keys))
    return deliveries.withColumn("_latest", latest).where(F.col(delivery) == F.col("_latest")).drop("_latest").distinct()
