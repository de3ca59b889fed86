"""Household projection: from sample households to population households and minutes.

Viewing rows fanned out to nodes (see operators.selection.by_node) are cut
into slices: quarter hours, content-days or content quarter hours. Per slice
the projection factors are averaged over rows; per node a weighted average
factor (WAF, population households per sample household) scales the node's
distinct sample households. Sums of doubles are exact (functions.fixed_sum),
because averages of four-decimal factors often fall exactly half-way between
two four-decimal results, where summation order must not decide the rounding.

Reach is a distinct count and never adds up across slices or nodes. But of a
household's slices in a node exactly one is the first, so counting first slices
gives the node's reach, and counting a household's very first slice gives that of
the whole selection. All levels come from one pass, and nothing after the
partial sums per household holds a row for each household.

Jobs deal the viewing out by household before repeating it for every node
(nodes_by_household). Each household's rows then stay in one task up to the slice
sums, and only one narrow copy of the feed is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelreach.functions import dec4, exact_share, exact_value, fixed_sum, from_micro, micro_units, ratio, whole, wide_sum
from panelreach.operators.selection import BROADCAST_MAX_ROWS, bounded_broadcast

# Slice grains: quarter hour, content item per broadcast day, content item per quarter hour.
INTERVAL = ("time_id",)
CONTENT_DAY = ("content_id", "broadcast_day")
CONTENT_INTERVAL = ("content_id", "time_id")


#: Viewing rows of one task. Repeated for every node and summed, they take some hundred MB.
ROWS_A_TASK = 200_000


def by_household(viewing: DataFrame, copies: int = 1) -> DataFrame:
    """Tuning or person rows dealt out by household; the later steps keep that partitioning.

    The number of tasks grows with the rows, so that a task's memory does not. Left to Spark, it would follow the
    size of the narrow rows before they are repeated for every node. copies: how many times later steps hold each row in
    memory; a task gets fewer rows in return.
    """
    return viewing.repartition(_tasks(viewing, copies), "hh_id")


def _tasks(viewing: DataFrame, copies: int) -> int:
    return max(viewing.sparkSession.sparkContext.defaultParallelism, math.ceil(viewing.count() * copies / ROWS_A_TASK))


def nodes_by_household(viewing: DataFrame, *lookups: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, copies: int = 1) -> DataFrame:
    """Tuning or person rows joined with lookups by content item (nodes, say), and dealt out by household.

    Lookups within the bound are broadcast to rows that are dealt out already. A larger one makes the join deal rows
    out by content item, so households come after it, in as many tasks: their memory doesn't grow with the feed either.
    """
    sides = [bounded_broadcast(lookup, max_rows) for lookup in lookups]
    small = all(side is not lookup for side, lookup in zip(sides, lookups, strict=True))
    joined = by_household(viewing, copies) if small else viewing
    for side in sides:
        joined = joined.join(side, "content_id")
    return joined if small else joined.repartition(_tasks(viewing, copies), "hh_id")


#: Measures of row_sums, which add up.
SUMS = ("secs", "rf_sum", "rf_rows", "vf_sum", "vf_rows", "row_secs")


def row_sums() -> list[Column]:
    """Aggregates of tuning rows that household slices are made of."""
    return [
        F.sum("seconds").alias("secs"),
        F.sum(micro_units("adj_reach_factor")).alias("rf_sum"),
        F.count("adj_reach_factor").alias("rf_rows"),
        F.sum(micro_units("adj_volume_factor")).alias("vf_sum"),
        F.count("adj_volume_factor").alias("vf_rows"),
        F.sum(micro_units(F.col("seconds") * F.col("adj_volume_factor"))).alias("row_secs"),
    ]


def household_slices(viewing: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Partial sums per (node, slice, household), with marks for first slices.

    ``first`` is true on a household's first slice in the node, ``first_of_all``
    on its first one anywhere. Every row counts, repeats included; ``row_secs``
    sums seconds x the row's own volume factor. If the rows have a depth, its smallest is kept. Rows may also be
    sums of tuning rows already (row_sums), by keys that hold the slice's.
    """
    depth = [F.min("depth").alias("min_depth")] if "depth" in viewing.columns else []
    measures = [F.sum(c).alias(c) for c in SUMS] if "rf_sum" in viewing.columns else row_sums()
    sums = viewing.groupBy("node", *grain, "hh_id").agg(*measures, F.min("network_id").alias("min_network_id"), *depth)
    # Both windows need the same sort, within one household.
    in_node = Window.partitionBy("hh_id", "node").orderBy(*grain)
    anywhere = Window.partitionBy("hh_id").orderBy("node", *grain)
    return sums.withColumn("first", F.row_number().over(in_node) == 1).withColumn(
        "first_of_all", F.row_number().over(anywhere) == 1)


def _slices(hh_slices: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Per (node, slice): hhs counts the households, reach and selection_reach those whose first slice it is."""
    # Factors project a slice to the population, which fits in a long; only totals over slices have no bound.
    depth = [F.min("min_depth").alias("min_depth")] if "min_depth" in hh_slices.columns else []
    g = hh_slices.groupBy("node", *grain).agg(
        F.sum("secs").alias("secs"),
        F.count(F.lit(1)).alias("hhs"),
        *[F.sum(x).alias(x) for x in ("rf_sum", "rf_rows", "vf_sum", "vf_rows")],
        *depth,
        F.min("min_network_id").alias("min_network_id"),
        wide_sum("row_secs").alias("row_secs"),
        F.count_if("first").alias("reach"),
        F.count_if("first_of_all").alias("selection_reach"),
    )
    rf, vf = (ratio(from_micro(f"{x}_sum"), f"{x}_rows") for x in ("rf", "vf"))
    return g.select(
        "node", *grain, "secs", "hhs", rf.alias("rf"), vf.alias("vf"),
        (F.col("hhs") * rf).alias("proj_hhs"),
        (F.col("secs") * vf).alias("proj_secs"),
        "min_network_id", *(["min_depth"] if depth else []),
        exact_share("hhs", "rf_sum", "rf_rows").alias("hh_units"),
        exact_share("secs", "vf_sum", "vf_rows").alias("sec_units"),
        "row_secs", "reach", "selection_reach",
    )


def slice_stats(hh_slices: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Per (node, slice): secs, hhs (distinct households), row means rf and vf, and their products."""
    return _slices(hh_slices, grain).drop("hh_units", "sec_units", "row_secs", "reach", "selection_reach")


def with_min_depth(stats: DataFrame, min_depth: DataFrame) -> DataFrame:
    """Attach each node's smallest hierarchy depth (a per-label lookup)."""
    return stats.join(bounded_broadcast(min_depth), "node", "left")


def _wafs() -> list:
    """num is the sum of projected households, exact and to four places.

    waf_early = dec4(sum / sum_hhs) rounds after dividing; waf_late = num / sum_hhs rounds the numerator.
    """
    num = exact_value("hh_units")
    return [
        dec4(num).alias("num"),
        dec4(F.try_divide(num, F.col("sum_hhs").cast("decimal(20,0)"))).alias("waf_early"),
        ratio(dec4(num).cast("double"), "sum_hhs").alias("waf_late"),
    ]


def node_weighting(slices: DataFrame) -> DataFrame:
    """Per node from slices (node, hhs, and rf_sum and rf_rows in millionths): sum_hhs, num and both WAFs."""
    g = slices.groupBy("node").agg(F.sum(exact_share("hhs", "rf_sum", "rf_rows")).alias("hh_units"), F.sum("hhs").alias("sum_hhs"))
    return g.select("node", "sum_hhs", *_wafs())


def node_totals(hh_slices: DataFrame, grain: Sequence[str]) -> DataFrame:
    """One row per node: reach, both WAFs, projected and row-weighted seconds.

    selection_reach adds up over the nodes to the distinct households of the
    whole selection.
    """
    g = _slices(hh_slices, grain).groupBy("node").agg(
        F.sum("hh_units").alias("hh_units"),
        F.sum("hhs").alias("sum_hhs"),
        exact_value(F.sum("sec_units")).alias("proj_secs"),
        F.sum("reach").alias("reach"),
        F.sum("selection_reach").alias("selection_reach"),
        from_micro(F.sum("row_secs")).alias("row_secs"),
    )
    return g.select("node", "reach", "selection_reach", "proj_secs", "row_secs", "sum_hhs", *_wafs())


def project(totals: DataFrame, rounding: str = "late") -> DataFrame:
    """Node rows of node_totals as reach, waf, proj_households = dec4(reach x waf) and proj_minutes."""
    if rounding not in ("late", "early"):
        raise ValueError("rounding is 'late' or 'early'")
    if rounding == "early":
        waf, households = F.col("waf_early"), F.col("reach") * F.col("waf_early")
    else:
        product = F.col("reach").cast("decimal(12,0)") * F.col("num").cast("decimal(24,4)")
        waf, households = F.col("waf_late"), F.try_divide(product.cast("decimal(26,4)"), F.col("sum_hhs").cast("decimal(18,0)"))
    return totals.select(
        "node",
        "reach",
        waf.alias("waf"),
        dec4(households).alias("proj_households"),
        whole(F.try_divide(F.col("proj_secs"), F.lit(60))).alias("proj_minutes"),
    )


def node_projection(hh_slices: DataFrame, grain: Sequence[str], rounding: str = "late") -> DataFrame:
    """Per node: reach, waf, proj_households = dec4(reach x waf), proj_minutes = trunc(sum(secs x vf) / 60)."""
    return project(node_totals(hh_slices, grain), rounding)


def selection_factor(projection: DataFrame) -> DataFrame:
    """One row: dec4(sum of projected households / sum of reach) over node rows."""
    return projection.agg(
        dec4(ratio(F.sum("proj_households").cast("double"), F.sum("reach"))).alias("factor"))


def distinct_households(rows: DataFrame) -> DataFrame:
    """One row: distinct households among the rows (0 when there are none)."""
    return rows.agg(F.count_distinct("hh_id").alias("reach"))


def row_weighted(viewing: DataFrame) -> DataFrame:
    """Per node: trunc(sum(seconds x adj_volume_factor) / 60), each row weighted by its own factor, and reach."""
    return viewing.groupBy("node").agg(
        whole(ratio(fixed_sum(F.col("seconds") * F.col("adj_volume_factor")), F.lit(60.0))).alias("proj_minutes"),
        F.count_distinct("hh_id").alias("reach"),
    )
