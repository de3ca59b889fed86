"""Person projection: from households to people, using modelled person viewing.

Per person, the chance of watching at least one content item of a node is
1 - 10^(sum of log10 miss chances), items taken as independent. Per
household, viewers per viewing household (VPVH) adds those chances, a
chance of exactly 0 counting as one whole viewer. Per household and content
item, the co-viewing factor (CVF) is person minutes per household minute.
Weighted medians of both over households (operators.weighted) turn
projected households and minutes into persons and person minutes. Sums of
measures are exact (functions.household_sum), and VPVH adds probabilities in
units of 1e-15 (functions.probability_sum), so no result depends on the order
in which partitions were added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelreach.functions import (
    dec4,
    LOG_UNITS,
    from_micro,
    household_sum,
    log_sum,
    log_units,
    micro_units,
    probability_from_log,
    probability_sum,
    ratio,
    whole,
    zero_as_one,
)


def person_probability(persons: DataFrame, keys: Sequence[str] = ("node",)) -> DataFrame:
    """Per (keys, household, person): p, summed model minutes, max household minutes and weight."""
    return persons.groupBy(*keys, "hh_id", "person_id").agg(
        probability_from_log(log_sum("log10_miss")).alias("p"),
        household_sum("model_minutes").alias("model_minutes"),
        F.max("hh_minutes").alias("hh_minutes"),
        F.max("hh_weight").alias("hh_weight"),
    )


def household_viewers(probabilities: DataFrame, keys: Sequence[str] = ("node",)) -> DataFrame:
    """Per (keys, household): vpvh, persons, person and household minutes, their ratio, min weight."""
    g = probabilities.groupBy(*keys, "hh_id").agg(
        probability_sum(zero_as_one("p")).alias("vpvh"),
        F.count(F.lit(1)).alias("persons"),
        household_sum("model_minutes").alias("person_minutes"),
        F.max("hh_minutes").alias("hh_minutes"),
        F.min("hh_weight").alias("hh_weight"),
    )
    return g.select(*keys, "hh_id", "vpvh", "persons", "person_minutes", "hh_minutes",
                    ratio("person_minutes", "hh_minutes").alias("minutes_ratio"), "hh_weight")


def household_coviewing(persons: DataFrame, keys: Sequence[str] = ("node",)) -> DataFrame:
    """Per (keys, household, content item): cvf = sum(model minutes) / max(household minutes), min weight."""
    return persons.groupBy(*keys, "hh_id", "content_id").agg(
        ratio(household_sum("model_minutes"), F.max("hh_minutes")).alias("cvf"),
        F.min("hh_weight").alias("hh_weight"),
    )


def pooled_coviewing(persons: DataFrame, keys: Sequence[str] = ("node",)) -> DataFrame:
    """Per (keys, household): CVF pooled over content items, sum(person minutes) / sum(household minutes)."""
    per_item = persons.groupBy(*keys, "hh_id", "content_id").agg(
        F.sum(micro_units("model_minutes")).alias("pm"), F.max("hh_minutes").alias("hm"), F.max("hh_weight").alias("hw"))
    return per_item.groupBy(*keys, "hh_id").agg(
        ratio(from_micro(F.sum("pm")), household_sum("hm")).alias("cvf"), F.min("hw").alias("hh_weight"))


COVIEWING_LEVEL, VIEWER_LEVEL = 1, 2
#: median_entries counts each person row for two medians, and its task holds the sums of two aggregations.
COPIES = 4


def median_entries(persons: DataFrame, coviewing_keys: Sequence[str] = ("node",),
                   viewer_keys: Sequence[str] = ("node",), pooled: bool = False) -> DataFrame:
    """Both median inputs from one pass over the person rows.

    Each row is repeated for both kinds of keys, so that one aggregation yields
    (coviewing_keys, household, item) and (viewer_keys, household, person) rows; one more
    turns the first into co-viewing entries (cvf, min weight) and rolls the
    second up to viewer entries per household (vpvh, min of the persons' max
    weights). ``_level`` tells them apart (COVIEWING_LEVEL, VIEWER_LEVEL);
    columns a level does not group by are NULL on its rows. Per node both
    kinds keep the node; over a whole selection viewers drop it. pooled: viewers
    per household over all nodes come along, without a node.

    All keys hold the household: rows dealt out by household are not shuffled again.
    """
    cols = list(dict.fromkeys([*coviewing_keys, *viewer_keys, "hh_id", "content_id", "person_id"]))
    sets = [[*coviewing_keys, "hh_id", "content_id"], [*viewer_keys, "hh_id", "person_id"]]
    sets += [["hh_id", "person_id"]] if pooled else []
    # Spark's own grouping sets rename every key, so it would no longer know that the rows are dealt out by household.
    repeated = persons.withColumn("_set", F.explode(F.array(*[F.lit(i) for i in range(len(sets))])))
    for c in cols:
        if others := [i for i, keys in enumerate(sets) if c not in keys]:
            repeated = repeated.withColumn(c, F.when(~F.col("_set").isin(others), F.col(c)))
    first = repeated.groupBy(*cols, "_set").agg(
        F.sum(micro_units("model_minutes")).alias("_mm"),
        F.max("hh_minutes").alias("_hm"),
        F.min("hh_weight").alias("_w_min"),
        F.max("hh_weight").alias("_w_max"),
        F.sum(log_units("log10_miss")).alias("_log"),
    ).withColumn("_level", F.when(F.col("_set") == 0, F.lit(COVIEWING_LEVEL)).otherwise(F.lit(VIEWER_LEVEL)))
    viewer = F.col("_level") == VIEWER_LEVEL
    return first.groupBy(*[c for c in cols if c != "person_id"], "_level").agg(
        ratio(from_micro(F.sum("_mm")), F.max("_hm")).alias("cvf"),
        probability_sum(F.when(viewer, zero_as_one(probability_from_log(from_micro("_log", LOG_UNITS))))).alias("vpvh"),
        F.min(F.when(viewer, F.col("_w_max")).otherwise(F.col("_w_min"))).alias("hh_weight"),
    )


def by_measure(entries: DataFrame) -> DataFrame:
    """median_entries with the entry's measure (cvf or vpvh) as a column, and its value."""
    viewer = F.col("_level") == VIEWER_LEVEL
    return entries.select(
        *[c for c in entries.columns if c not in ("_level", "cvf", "vpvh")],
        F.when(viewer, F.lit("vpvh")).otherwise(F.lit("cvf")).alias("measure"),
        F.when(viewer, F.col("vpvh")).otherwise(F.col("cvf")).alias("value"))


def apply_person_factors(households: DataFrame, factors: DataFrame, on: str | Sequence[str] = "node") -> DataFrame:
    """person_minutes = trunc(proj_minutes x cvf), person_reach = trunc(proj_households x vpvh)."""
    joined = households.join(factors, on) if on else households.crossJoin(factors)
    return joined.select(
        "node",
        "proj_minutes",
        dec4("proj_households").alias("proj_households"),
        "cvf",
        "vpvh",
        whole(F.col("proj_minutes") * F.col("cvf")).alias("person_minutes"),
        whole(F.col("proj_households").cast("double") * F.col("vpvh")).alias("person_reach"),
    )
