"""Households and series that go together: segments of similar viewing, and series with shared audiences."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelreach.operators.selection import bounded_broadcast
from panelreach.session import fresh_dir, materialize
from panelreach.sources.sinks import deliver
from panelreach.sources.tables import read_table

SEED = 11


def network_profiles(tuning: DataFrame) -> tuple[DataFrame, list[int]]:
    """Per household its total hours' share on every network, in the order of the list that comes with it."""
    hours = tuning.where("hours > 0").groupBy("hh_id", "network_id").agg(F.sum("hours").alias("hours"))
    networks = [r.network_id for r in tuning.select("network_id").distinct().orderBy("network_id").collect()]  # a fixed list of channels
    own = hours.groupBy("hh_id").agg(F.map_from_entries(F.collect_list(F.struct("network_id", "hours"))).alias("own"), F.sum("hours").alias("total"))
    shares = [F.coalesce(F.try_element_at("own", F.lit(n)), F.lit(0.0)) / F.col("total") for n in networks]
    return own.select("hh_id", F.array(*shares).alias("profile")), networks


def _distance(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x)


def centres(segmented: DataFrame) -> DataFrame:
    """Per segment: its households and their mean profile (centre)."""
    means = segmented.select("segment", F.posexplode("profile").alias("place", "share")).groupBy("segment", "place").agg(
        F.avg("share").alias("share"), F.count("*").alias("households"))
    return means.groupBy("segment").agg(
        F.max("households").alias("households"), F.array_sort(F.collect_list(F.struct("place", "share"))).getField("share").alias("centre"))


def viewing_segments(profiles: DataFrame, k: int = 8) -> DataFrame:
    """Households (hh_id, profile) with the number of their segment, from 1 to k, by k-means.

    If several centres fall together, fewer segments come out than there are different profiles. Then the household
    farthest from its centre starts a new one, and those nearer to it follow, until there are k.
    """
    points = materialize(profiles.withColumn("point", array_to_vector("profile")))
    least = points.select("profile").distinct().limit(k).count()
    if not least:
        return points.select("hh_id", "profile", F.lit(None).cast("int").alias("segment"))
    model = KMeans(k=max(2, least), seed=SEED, maxIter=100, tol=1e-5, featuresCol="point", predictionCol="number").fit(points)
    segmented = materialize(model.transform(points).select("hh_id", "profile", F.col("number").alias("segment")))
    while True:
        means = F.broadcast(centres(segmented))
        found = means.count()
        if found >= least:
            break
        apart = segmented.join(means.select("segment", "centre"), "segment").withColumn("distance", _distance("profile", "centre"))
        far = apart.orderBy(F.desc("distance"), "hh_id").first()
        new = F.array(*map(F.lit, far.profile))
        moves = _distance("profile", "new") < F.col("distance")
        number = segmented.agg(F.max("segment")).first()[0] + 1
        segmented = materialize(apart.withColumn("new", new).select("hh_id", "profile", F.when(moves, number).otherwise(F.col("segment")).alias("segment")))
    order = means.select("segment", F.row_number().over(Window.orderBy(F.desc("households"), "segment")).alias("place"))
    return segmented.join(F.broadcast(order), "segment").select("hh_id", "profile", F.col("place").alias("segment"))


def household_viewing_segments(spark: SparkSession, data_dir: str, k: int = 8, out_root: str | None = None) -> DataFrame:
    """Segments of households with similar viewing across networks, for advertisers and schedulers.

    Delivers ``viewing_segments``: each segment's households and its mean share of every network.
    """
    profiles, networks = network_profiles(read_table(spark, data_dir, "tuning"))
    segmented = materialize(viewing_segments(profiles, k))
    channels = F.array(*map(F.lit, networks)) if networks else F.array().cast("array<int>")
    shares = F.explode(F.arrays_zip(channels.alias("network_id"), F.col("centre").alias("share")))
    summary = centres(segmented).select("segment", "households", shares.alias("x")).select("segment", "households", "x.*")
    deliver(summary, out_root or fresh_dir(spark, "viewing_segments"), "viewing_segments")
    return segmented.select("hh_id", "segment")


#: Series of one household that are paired in one row; households with more are cut into several rows.
TOGETHER = 100


def shared_audiences(tuning: DataFrame, k: int = 10) -> DataFrame:
    """For each series, the k others whose households overlap most with its own.

    Households only carry the list of their series. Pairs are made from these lists and counted within each task
    before anything is shuffled; a very busy household's list is cut, and its parts are dealt out.
    """
    lists = tuning.where(F.col("series_id").isNotNull()).groupBy("hh_id").agg(F.array_sort(F.collect_set("series_id")).alias("seen"))
    lists = materialize(lists)
    reach = lists.select(F.explode("seen").alias("series_id")).groupBy("series_id").agg(F.count("*").alias("reach"))
    parts = F.ceil(F.size("seen") / TOGETHER).cast("int")
    busy = lists.where(F.size("seen") > TOGETHER).select("hh_id", "seen", F.explode(F.sequence(F.lit(0), parts - 1)).alias("i"))
    busy = busy.select("*", F.explode(F.sequence("i", parts - 1)).alias("j")).repartition("hh_id", "i", "j")
    left, right = (F.slice("seen", F.col(n) * TOGETHER + 1, F.lit(TOGETHER)) for n in "ij")
    both = lists.where(F.size("seen") <= TOGETHER).select(F.col("seen").alias("a"), F.col("seen").alias("b")).unionByName(busy.select(left.alias("a"), right.alias("b")))
    pairs = both.select(F.explode("a").alias("a"), "b").select("a", F.explode("b").alias("b")).where("a < b")
    shared = materialize(pairs.groupBy("a", "b").agg(F.count("*").alias("shared_reach")))
    for end in "ab":
        shared = shared.join(bounded_broadcast(reach.toDF(end, f"reach_{end}")), end)
    shared = shared.withColumn("similarity", F.col("shared_reach") / (F.col("reach_a") + F.col("reach_b") - F.col("shared_reach")) * 100)
    ways = F.explode(F.array(*[F.struct(F.col(x).alias("series_id"), F.col(y).alias("other_series_id")) for x, y in ("ab", "ba")]))
    rows = shared.select(ways.alias("pair"), "shared_reach", "similarity").select("pair.*", "shared_reach", "similarity")
    place = F.row_number().over(Window.partitionBy("series_id").orderBy(F.desc("similarity"), "other_series_id"))
    return rows.withColumn("rank", place).where(F.col("rank") <= k).select("series_id", "rank", "other_series_id", "shared_reach", "similarity")


def series_shared_audience(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The series whose households overlap most with those of each series, to place trailers and bundle advertising."""
    return shared_audiences(read_table(spark, data_dir, "tuning"), k)


# ---- the same report in DuckDB SQL -------------------------------------------------------

SERIES_SHARED_AUDIENCE_SQL = """
WITH seen AS (SELECT DISTINCT series_id, hh_id FROM tuning WHERE series_id IS NOT NULL),
  reach AS (SELECT series_id, count(*) AS n FROM seen GROUP BY series_id),
  shared AS (SELECT a.series_id, b.series_id AS other, count(*) AS n FROM seen a JOIN seen b ON a.hh_id = b.hh_id AND a.series_id <> b.series_id GROUP BY ALL),
  ranked AS (SELECT s.series_id, s.other, s.n, s.n / (a.n + b.n - s.n) * 100 AS similarity
             FROM shared s JOIN reach a ON a.series_id = s.series_id JOIN reach b ON b.series_id = s.other)
SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY similarity DESC, other) AS rank, other, n, similarity
FROM ranked QUALIFY rank <= 10"""
