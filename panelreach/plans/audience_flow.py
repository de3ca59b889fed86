"""How households move through the schedule: what an airing keeps of the one before it, and viewing sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelreach.functions import ratio
from panelreach.operators.households import by_household
from panelreach.sources.tables import read_table

AIRING = ["network_id", "broadcast_day", "airing_start"]


def lead_in_retention(tuning: DataFrame) -> DataFrame:
    """Per airing: its households, those of the airing before it on the network that day, and those of both.

    A household of both has the lead-in as the last airing that it saw before. So each household only carries
    its own airing before, and counts of such steps, which are as few as the schedule allows, give everything else.
    """
    seen = by_household(tuning.select("hh_id", *AIRING)).distinct()
    own = Window.partitionBy("hh_id", "network_id", "broadcast_day").orderBy("airing_start")
    steps = seen.withColumn("before", F.lag("airing_start").over(own)).groupBy(*AIRING, "before").agg(F.count("*").alias("households"))
    schedule = Window.partitionBy("network_id", "broadcast_day").orderBy("airing_start")
    reach = steps.groupBy(*AIRING).agg(
        F.sum("households").alias("reach"), F.map_from_entries(F.collect_list(F.when(F.col("before").isNotNull(), F.struct("before", "households")))).alias("from"))
    led = reach.select("*", F.lag("airing_start").over(schedule).alias("lead_in_start"), F.lag("reach").over(schedule).alias("lead_in_reach"))
    retained = F.when(F.col("lead_in_start").isNotNull(), F.coalesce(F.try_element_at("from", "lead_in_start"), F.lit(0)))
    return led.select(*AIRING, "reach", "lead_in_start", "lead_in_reach", retained.alias("retained"), (ratio(retained, "lead_in_reach") * 100).alias("retention"))


def airing_lead_in_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many households each airing keeps from the programme before it on the same network, for schedulers."""
    return lead_in_retention(read_table(spark, data_dir, "tuning"))


def viewing_sessions(tuning: DataFrame) -> DataFrame:
    """Per household and unbroken run of quarter hours: its ends, length, networks and seconds.

    Within a run the quarter hour less its rank among the household's own stays the same. Rows are dealt out by
    household once, and both steps keep that.
    """
    rows = by_household(tuning.select("hh_id", "time_id", "network_id", "seconds"))
    rank = F.dense_rank().over(Window.partitionBy("hh_id").orderBy("time_id"))
    return rows.withColumn("run", F.col("time_id") - rank).groupBy("hh_id", "run").agg(
        F.min("time_id").alias("first_time_id"), F.max("time_id").alias("last_time_id"), (F.max("time_id") - F.min("time_id") + 1).alias("quarters"),
        F.count_distinct("network_id").alias("networks"), F.sum("seconds").alias("seconds")).drop("run")


def household_viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken viewing sessions of every household, to see how long it stays and on how many networks."""
    return viewing_sessions(read_table(spark, data_dir, "tuning"))


# ---- the same reports in DuckDB SQL ------------------------------------------------------

AIRING_LEAD_IN_RETENTION_SQL = """
WITH seen AS (SELECT DISTINCT network_id, broadcast_day, airing_start, hh_id FROM tuning),
  airings AS (SELECT network_id, broadcast_day, airing_start, count(*) AS reach FROM seen GROUP BY ALL),
  led AS (SELECT *, lag(airing_start) OVER w AS lead_in_start, lag(reach) OVER w AS lead_in_reach FROM airings
          WINDOW w AS (PARTITION BY network_id, broadcast_day ORDER BY airing_start)),
  kept AS (SELECT l.network_id, l.broadcast_day, l.airing_start, count(*) AS n
           FROM led l JOIN seen a USING (network_id, broadcast_day, airing_start)
             JOIN seen b ON b.network_id = l.network_id AND b.broadcast_day = l.broadcast_day AND b.airing_start = l.lead_in_start AND b.hh_id = a.hh_id
           GROUP BY ALL)
SELECT l.*, CASE WHEN lead_in_start IS NOT NULL THEN coalesce(n, 0) END AS retained,
       CASE WHEN lead_in_start IS NOT NULL THEN coalesce(n, 0) END / lead_in_reach * 100 AS retention
FROM led l LEFT JOIN kept USING (network_id, broadcast_day, airing_start)"""

HOUSEHOLD_VIEWING_SESSIONS_SQL = """
WITH quarters AS (SELECT DISTINCT hh_id, time_id FROM tuning),
  starts AS (SELECT q.hh_id, q.time_id AS first_time_id FROM quarters q ANTI JOIN quarters p ON p.hh_id = q.hh_id AND p.time_id = q.time_id - 1)
SELECT t.hh_id, s.first_time_id, max(t.time_id) AS last_time_id, count(DISTINCT t.time_id) AS quarters,
       count(DISTINCT t.network_id) AS networks, sum(t.seconds) AS seconds
FROM tuning t ASOF JOIN starts s ON t.hh_id = s.hh_id AND t.time_id >= s.first_time_id
GROUP BY t.hh_id, s.first_time_id"""
