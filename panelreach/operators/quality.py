"""Data checks and validation: what the reports would silently drop or resolve, made visible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_valid(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Rows passing every rule, and the others with the reasons they failed.

    Each rule is (reason, predicate that marks a row invalid); a NULL
    predicate counts as valid. The quarantine gets a ``reason`` column
    listing every failed rule, separated by '; '.
    """
    flags = [F.when(F.coalesce(pred, F.lit(False)), F.lit(reason)) for reason, pred in rules]
    reason = F.concat_ws("; ", *flags)
    marked = df.withColumn("_reason", reason)
    valid = marked.where(F.col("_reason") == "").drop("_reason")
    quarantine = marked.where(F.col("_reason") != "").withColumnRenamed("_reason", "reason")
    return valid, quarantine


def collapse_copies(df: DataFrame) -> DataFrame:
    """Each distinct row once; rows equal in every column (NULLs equal) collapse."""
    return df.dropDuplicates()


def distinct_values(*columns: str) -> list[Column]:
    return [F.count_distinct(c).alias(c) for c in columns]


def conflicting_figures(person_viewing: DataFrame) -> DataFrame:
    """(household, content) pairs whose members disagree on household minutes or weight."""
    g = person_viewing.groupBy("hh_id", "content_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("hh_minutes").alias("minutes_values"),
        F.count_distinct("hh_weight").alias("weight_values"),
        F.sum(F.col("hh_minutes").isNull().cast("bigint")).alias("null_minutes_rows"),
        F.sum(F.col("hh_weight").isNull().cast("bigint")).alias("null_weight_rows"),
    )
    def some_null(c: str) -> Column:
        return (F.col(c) > 0) & (F.col(c) < F.col("rows"))

    return g.where((F.col("minutes_values") >= 2) | (F.col("weight_values") >= 2)
                   | some_null("null_minutes_rows") | some_null("null_weight_rows"))


def redelivery_summary(tuning: DataFrame) -> DataFrame:
    """Per broadcast day: rows, exact extra copies, distinct keys and keys with differing rows.

    Three aggregations, each partially combined before its shuffle: exact
    rows with their copy counts, then keys with their distinct-row counts,
    then days.
    """
    copies = tuning.groupBy(*tuning.columns).agg(F.count(F.lit(1)).alias("_copies"))
    keys = copies.groupBy("broadcast_day", "hh_id", "content_id", "time_id").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    return keys.groupBy("broadcast_day").agg(
        F.sum("_rows").alias("rows"),
        (F.sum("_rows") - F.sum("_distinct")).alias("extra_copies"),
        F.count(F.lit(1)).alias("keys"),
        F.sum((F.col("_distinct") >= 2).cast("bigint")).alias("conflicting_keys"),
    )


def depth_conflicts(hierarchy: DataFrame) -> DataFrame:
    """Labels stored at two or more depths, with their sorted depths and number of content items."""
    depths = hierarchy.where(F.col("depth").isNotNull()).select("node", "depth").distinct()
    multi = depths.groupBy("node").agg(F.sort_array(F.collect_list("depth")).alias("depths")).where(
        F.size("depths") >= 2)
    items = hierarchy.groupBy("node").agg(F.count_distinct("content_id").alias("content_items"))
    return multi.join(items, "node")
