"""Planning campaigns: which airings reach the most households together, and households seen on pairs of networks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelreach.session import fresh_dir, materialize
from panelreach.sources.sinks import deliver, read_latest
from panelreach.sources.tables import read_table

#: Airings compared together between two passes over all households that are still open.
CANDIDATES = 200


def maximise_reach(viewing: DataFrame, steps: int = 20, candidates: int = CANDIDATES) -> list[tuple[int, int]]:
    """Airings (content_id) chosen one after another, each with the households (hh_id) that it adds.

    Every step takes the airing with the most households not reached yet; of equals the smallest content_id.

    What an airing adds never grows. So after one count of all airings, those below the leading ones can't win before
    the leaders have fallen to the best of the others. Until then only the leaders matter, and households that saw the
    same of them are one row with a number. Most steps read that small table; all households are only read again when
    others may win. Only the chosen airings come to Spark's driver.
    """
    households = materialize(viewing.groupBy("hh_id").agg(F.collect_set("content_id").alias("seen")))
    plan: list[tuple[int, int]] = []

    def best(rows: DataFrame, limit: int) -> list:
        gains = rows.select(F.explode("seen").alias("content_id"), "households").groupBy("content_id").agg(F.sum("households").alias("gain"))
        return gains.orderBy(F.desc("gain"), "content_id").limit(limit).collect()

    def unreached(rows: DataFrame, since: int) -> DataFrame:
        new = [content for content, _ in plan[since:]]
        return rows.where(~F.arrays_overlap("seen", F.array(*map(F.lit, new)))) if new else rows

    while len(plan) < steps:
        since = len(plan)
        leaders = best(households.withColumn("households", F.lit(1)), candidates + 1)
        if not leaders:
            break
        others = leaders[candidates].gain if len(leaders) > candidates else 0
        plan.append((leaders[0].content_id, leaders[0].gain))
        known = F.array(*[F.lit(r.content_id) for r in leaders[:candidates]])
        groups = households.select(F.array_sort(F.array_intersect("seen", known)).alias("seen")).where(F.size("seen") > 0)
        groups = materialize(groups.groupBy("seen").agg(F.count("*").alias("households")))
        while len(plan) < steps:
            top = best(unreached(groups, since), 1)
            if not top or top[0].gain <= others:
                break
            plan.append((top[0].content_id, top[0].gain))
        if len(plan) < steps:
            households = materialize(unreached(households, since))
    return plan


def reach_maximising_schedule(spark: SparkSession, data_dir: str, steps: int = 20, candidates: int = CANDIDATES) -> DataFrame:
    """A campaign of airings, each adding the most households that those before it don't reach."""
    rows, reached = [], 0
    for step, (content_id, gain) in enumerate(maximise_reach(read_table(spark, data_dir, "tuning"), steps, candidates), 1):
        reached += gain
        rows.append((step, content_id, gain, reached))
    return spark.createDataFrame(rows, "step int, content_id bigint, new_households bigint, reached_households bigint")


#: Sketches keep up to 2 to this power hashes of households, which gives a standard error of 0.6 %.
SKETCH = 15


def daily_households(tuning: DataFrame) -> DataFrame:
    """Per network and broadcast day a sketch of the households that watched, of bounded size."""
    return tuning.groupBy("network_id", "broadcast_day").agg(F.theta_sketch_agg("hh_id", SKETCH).alias("households"))


def shared_reach(summary: DataFrame, from_day: dt.date | str | None = None, to_day: dt.date | str | None = None) -> DataFrame:
    """For each pair of networks, households on either and on both within some days, from `daily_households`.

    Pairs are made of one row for each network.
    """
    for day, keeps in ((from_day, F.col("broadcast_day").__ge__), (to_day, F.col("broadcast_day").__le__)):
        summary = summary if day is None else summary.where(keeps(F.lit(str(day)).cast("date")))
    networks = materialize(summary.groupBy("network_id").agg(F.theta_union_agg("households", SKETCH).alias("households")))
    a, b = (networks.select(F.col("network_id").alias(f"network_{x}"), F.col("households").alias(f"households_{x}")) for x in "ab")
    estimate = F.theta_sketch_estimate
    either, both = F.theta_union("households_a", "households_b", SKETCH), F.theta_intersection("households_a", "households_b")
    return a.join(b, F.col("network_a") < F.col("network_b")).select(
        "network_a", "network_b", *[estimate(sketch).cast("double").alias(name) for sketch, name in (
            ("households_a", "reach_a"), ("households_b", "reach_b"), (either, "combined_reach"), (both, "shared_reach"))])


def network_shared_reach(spark: SparkSession, data_dir: str, from_day: str | None = None, to_day: str | None = None, out_root: str | None = None) -> DataFrame:
    """Households that each pair of networks shares, from a stored summary of every network's days.

    The summary is delivered as ``network_day_households``; `shared_reach` answers other days from it.
    """
    root = out_root or fresh_dir(spark, "network_shared_reach")
    deliver(daily_households(read_table(spark, data_dir, "tuning")), root, "network_day_households")
    return shared_reach(read_latest(spark, root, "network_day_households"), from_day, to_day)
