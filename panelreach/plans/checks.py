"""Data checks over the inputs: what the reports drop, double count or resolve by max and min."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelreach.operators import quality as Q
from panelreach.sources.tables import read_table


def household_figure_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household-content pairs whose members disagree on household minutes or weight."""
    return Q.conflicting_figures(read_table(spark, data_dir, "person_viewing"))


def tuning_redelivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broadcast day: exact re-deliveries and keys repeated with differing values."""
    return Q.redelivery_summary(read_table(spark, data_dir, "tuning"))


def orphan_tuning_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuning content items missing from the hierarchy, with their rows, households and seconds."""
    tuning = read_table(spark, data_dir, "tuning")
    known = read_table(spark, data_dir, "hierarchy").select("content_id").distinct()
    return (tuning.join(known, "content_id", "left_anti").groupBy("content_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("hh_id").alias("households"),
                 F.sum("seconds").alias("seconds")))


def hierarchy_depth_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node labels stored at more than one depth."""
    return Q.depth_conflicts(read_table(spark, data_dir, "hierarchy"))


def orphan_tuning_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series ids in tuning that the series lookup lacks."""
    tuning = read_table(spark, data_dir, "tuning").where(F.col("series_id").isNotNull())
    known = read_table(spark, data_dir, "series").select("series_id")
    return (tuning.join(known, "series_id", "left_anti").groupBy("series_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("content_id").alias("content_items")))


FACTOR_COLUMNS = {
    "mkt_reach_factor": "mkt_reach_values",
    "mkt_volume_factor": "mkt_volume_values",
    "nat_reach_factor": "nat_reach_values",
    "nat_volume_factor": "nat_volume_values",
    "universe": "universe_values",
}


def factor_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-days where a projection factor or the universe takes more than one value."""
    # A market-day has few different combinations, so distinct counts of each column see few rows.
    combinations = read_table(spark, data_dir, "tuning").select("market_id", "broadcast_day", *FACTOR_COLUMNS).distinct()
    g = combinations.groupBy("market_id", "broadcast_day").agg(
        *[F.count_distinct(c).alias(out) for c, out in FACTOR_COLUMNS.items()])
    any_conflict = None
    for out in FACTOR_COLUMNS.values():
        cond = F.col(out) >= 2
        any_conflict = cond if any_conflict is None else any_conflict | cond
    return g.where(any_conflict)


# ---- the same checks in DuckDB SQL ------------------------------------------------------------

HOUSEHOLD_FIGURE_CONSISTENCY_SQL = """
SELECT * FROM (
  SELECT hh_id, content_id, count(*) AS rows, count(DISTINCT hh_minutes) AS minutes_values,
         count(DISTINCT hh_weight) AS weight_values,
         count(*) FILTER (WHERE hh_minutes IS NULL) AS null_minutes_rows,
         count(*) FILTER (WHERE hh_weight IS NULL) AS null_weight_rows
  FROM person_viewing GROUP BY hh_id, content_id)
WHERE minutes_values >= 2 OR weight_values >= 2
   OR (null_minutes_rows > 0 AND null_minutes_rows < rows) OR (null_weight_rows > 0 AND null_weight_rows < rows)"""

TUNING_REDELIVERY_SUMMARY_SQL = """
WITH d AS (SELECT broadcast_day, count(*) AS rows FROM tuning GROUP BY broadcast_day),
  x AS (SELECT broadcast_day, count(*) AS n FROM (SELECT DISTINCT * FROM tuning) GROUP BY broadcast_day),
  k AS (SELECT broadcast_day, count(*) AS keys, count(*) FILTER (WHERE n >= 2) AS conflicting_keys
        FROM (SELECT broadcast_day, hh_id, content_id, time_id, count(*) AS n
              FROM (SELECT DISTINCT * FROM tuning) GROUP BY ALL)
        GROUP BY broadcast_day)
SELECT broadcast_day, rows, rows - n AS extra_copies, keys, conflicting_keys
FROM d JOIN x USING (broadcast_day) JOIN k USING (broadcast_day)"""

ORPHAN_TUNING_CONTENT_SQL = """
SELECT content_id, count(*) AS rows, count(DISTINCT hh_id) AS households, sum(seconds) AS seconds
FROM tuning WHERE content_id NOT IN (SELECT content_id FROM hierarchy) GROUP BY content_id"""

HIERARCHY_DEPTH_CONFLICTS_SQL = """
SELECT node, list_sort(list(DISTINCT depth) FILTER (WHERE depth IS NOT NULL)) AS depths,
       count(DISTINCT content_id) AS content_items
FROM hierarchy GROUP BY node HAVING count(DISTINCT depth) >= 2"""

ORPHAN_TUNING_SERIES_SQL = """
SELECT series_id, count(*) AS rows, count(DISTINCT content_id) AS content_items
FROM tuning WHERE series_id IS NOT NULL AND series_id NOT IN (SELECT series_id FROM series)
GROUP BY series_id"""

FACTOR_CONSISTENCY_CHECK_SQL = """
SELECT * FROM (
  SELECT market_id, broadcast_day, count(DISTINCT mkt_reach_factor) AS mkt_reach_values,
         count(DISTINCT mkt_volume_factor) AS mkt_volume_values, count(DISTINCT nat_reach_factor) AS nat_reach_values,
         count(DISTINCT nat_volume_factor) AS nat_volume_values, count(DISTINCT universe) AS universe_values
  FROM tuning GROUP BY market_id, broadcast_day)
WHERE mkt_reach_values >= 2 OR mkt_volume_values >= 2 OR nat_reach_values >= 2 OR nat_volume_values >= 2
   OR universe_values >= 2"""
