"""Filling the panel's gaps: person minutes where the viewing model has none, and household weights that fit every market."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelreach.functions import ratio
from panelreach.operators.selection import bounded_broadcast
from panelreach.session import materialize
from panelreach.sources.tables import read_table

#: Known factors that a household or content item needs before its own mean counts as much as the general one.
PRIOR = 20
#: Households with more members than this are estimated together.
MOST_MEMBERS = 8


def known_factors(person_viewing: DataFrame) -> DataFrame:
    """Person minutes for each household minute, per household and content item that the model has figures for."""
    factor = ratio(F.sum("model_minutes"), F.max("hh_minutes"))
    return person_viewing.groupBy("hh_id", "content_id").agg(factor.alias("factor")).where(F.col("factor").isNotNull())


def _own_part(gap: str) -> Column:
    """A group's mean gap to what was expected, drawn towards 0 where it rests on few factors."""
    return F.sum(gap) / (F.count(gap) + PRIOR)


def person_minutes(tuning: DataFrame, person_viewing: DataFrame) -> DataFrame:
    """Person minutes of every household and content item in tuning; ``estimated`` where the model has no factor.

    An estimate starts from the mean factor of households with as many members, and adds what is particular to the
    content item and then to the household. Few observations move it little, and it is never negative. Households
    that the model does not know start from the mean of all factors. Without any factor, estimates are null.
    """
    factors = materialize(known_factors(person_viewing))
    mean = factors.agg(F.avg("factor")).first()[0]
    overall = F.lit(mean).cast("double")
    members = F.least(F.count_distinct("person_id"), F.lit(MOST_MEMBERS)).alias("members")
    households = materialize(person_viewing.groupBy("hh_id").agg(members))

    sized = factors.join(households, "hh_id").withColumn("gap", F.col("factor") - overall)
    by_members = F.broadcast(sized.groupBy("members").agg((overall + _own_part("gap")).alias("expected")))  # a row for each household size
    gaps = materialize(sized.join(by_members, "members").select("hh_id", "content_id", (F.col("factor") - F.col("expected")).alias("gap")))
    of_content = bounded_broadcast(gaps.groupBy("content_id").agg(_own_part("gap").alias("of_content")))
    rest = gaps.join(of_content, "content_id").select("hh_id", (F.col("gap") - F.col("of_content")).alias("gap"))
    of_household = rest.groupBy("hh_id").agg(_own_part("gap").alias("of_household"))
    levels = households.join(by_members, "members").join(of_household, "hh_id", "left").select(
        "hh_id", (F.col("expected") + F.coalesce("of_household", F.lit(0.0))).alias("level"))

    viewing = tuning.groupBy("hh_id", "content_id").agg((F.sum("seconds") / 60).alias("household_minutes"))
    rows = viewing.join(factors, ["hh_id", "content_id"], "left").join(levels, "hh_id", "left").join(of_content, "content_id", "left")
    estimate = F.coalesce("level", overall) + F.coalesce("of_content", F.lit(0.0))
    estimate = F.when(estimate < 0, 0.0).otherwise(estimate)
    cvf = F.coalesce("factor", estimate)
    return rows.select("hh_id", "content_id", "household_minutes", cvf.alias("cvf"), (F.col("household_minutes") * cvf).alias("person_minutes"),
                       F.col("factor").isNull().alias("estimated"))


def household_person_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person minutes for all household viewing, so that none drops from person reports for want of a modelled figure."""
    return person_minutes(read_table(spark, data_dir, "tuning"), read_table(spark, data_dir, "person_viewing"))


#: Sizes of households are 1 to this; the last one stands for larger households as well.
LARGEST_SIZE = 4
#: Greatest relative error of a market's or a size's total.
TOLERANCE = 1e-7


class NoSuchWeights(ValueError):
    """No weights add up to all markets' universes and keep the mix of household sizes."""


def weighted_households(tuning: DataFrame, person_viewing: DataFrame) -> DataFrame:
    """Households of both feeds with their market, its universe, their size and their sample weight."""
    universes = tuning.groupBy("market_id").agg(F.max("universe").alias("universe")).where("universe > 0")
    markets = tuning.groupBy("hh_id").agg(F.min("market_id").alias("market_id")).join(bounded_broadcast(universes), "market_id")
    size = F.least(F.count_distinct("person_id"), F.lit(LARGEST_SIZE)).cast("int")
    members = person_viewing.groupBy("hh_id").agg(size.alias("size"), F.max("hh_weight").alias("old_weight")).where("old_weight > 0")
    return markets.join(members, "hh_id")


def balancing_factors(weights: np.ndarray, universes: np.ndarray) -> np.ndarray:
    """Factors (market x size), each a market's times a size's, that make weights add up to universes and keep the sizes' shares.

    ``weights`` holds the sample weight of each market's households by size, without empty rows or columns.

    Given the sizes' factors, those of the markets follow from their universes. The logarithms of the sizes' factors
    are where a convex function has its least value, so Newton's method finds them in a few steps.
    """
    shares, parts = weights.sum(0) / weights.sum(), universes / universes.sum()
    _check_attainable(weights > 0, shares, parts)
    with np.errstate(divide="ignore"):
        logs = np.log(weights)

    def spread(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = logs + at
        x = np.exp(x - x.max(1, keepdims=True))
        x /= x.sum(1, keepdims=True)
        return x, parts @ x - shares

    at = np.zeros(len(shares))
    mix, error = spread(at)
    for _ in range(500):
        slope = np.diag(parts @ mix) - mix.T @ (parts[:, None] * mix)
        step = np.linalg.lstsq(slope, -error, rcond=1e-14)[0]
        while np.abs(step).max() > 1e-15 and np.linalg.norm(spread(at + step)[1]) >= np.linalg.norm(error):
            step = step / 2
        if np.abs(step).max() <= 1e-15:
            break
        at = at + step
        mix, error = spread(at)
    if np.abs(error / shares).max() > TOLERANCE:
        raise NoSuchWeights("the weights of household sizes do not settle")
    sizes = np.exp(at - at.max())
    return (universes / (weights @ sizes))[:, None] * sizes


def _check_attainable(present: np.ndarray, shares: np.ndarray, parts: np.ndarray) -> None:
    """Markets that have only some of the sizes must leave room for the others, for every choice of sizes."""
    for n in range(1, len(shares)):
        for chosen in combinations(range(len(shares)), n):
            some = present[:, chosen].any(1)
            others = np.delete(present, chosen, axis=1).any(1)
            room = shares[list(chosen)].sum() - parts[some & ~others].sum()
            if room <= 1e-12 if (some & others).any() else abs(room) > TOLERANCE * shares[list(chosen)].sum():
                raise NoSuchWeights(f"markets with households of few sizes exceed or miss the share of these sizes by {abs(room):.2%}")


def calibrated_weights(households: DataFrame) -> DataFrame:
    """Households with a new weight: the old one times a factor of their market and one of their size.

    Only the total weight per market and size comes to Spark's driver: at most four numbers for each market.
    """
    households = materialize(households)
    totals = households.groupBy("market_id", "size").agg(F.sum("old_weight").alias("weight"), F.max("universe").alias("universe")).collect()
    markets, sizes = sorted({r.market_id for r in totals}), sorted({r["size"] for r in totals})
    weights, universes = np.zeros((len(markets), len(sizes))), np.zeros(len(markets))
    for r in totals:
        m = markets.index(r.market_id)
        weights[m, sizes.index(r["size"])], universes[m] = r.weight, r.universe
    factors = balancing_factors(weights, universes) if totals else weights
    rows = [(m, s, float(factors[i, j])) for i, m in enumerate(markets) for j, s in enumerate(sizes)]
    table = households.sparkSession.createDataFrame(rows, "market_id int, size int, factor double")
    return households.join(F.broadcast(table), ["market_id", "size"]).select(
        "hh_id", "market_id", "size", "old_weight", (F.col("old_weight") * F.col("factor")).alias("new_weight"))


def household_weights_calibrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample weights that add up to every market's universe and keep the panel's mix of household sizes.

    Fails with NoSuchWeights if no weights do both.
    """
    return calibrated_weights(weighted_households(read_table(spark, data_dir, "tuning"), read_table(spark, data_dir, "person_viewing")))
