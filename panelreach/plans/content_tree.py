"""Completing the content tree, so that node reports keep the viewing of content that nobody has placed yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelreach.operators.selection import bounded_broadcast
from panelreach.session import fresh_dir, materialize
from panelreach.sources.sinks import deliver, read_latest
from panelreach.sources.tables import read_table


def unplaced_content(tuning: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Tuned content without any row in the tree, with the smallest series, day, start and network of its viewing."""
    placed = bounded_broadcast(hierarchy.select("content_id").distinct())
    return tuning.join(placed, "content_id", "left_anti").groupBy("content_id").agg(
        *[F.min(c).alias(c) for c in ("series_id", "broadcast_day", "airing_start", "network_id")])


def _same(title: str) -> Column:
    return F.lower(F.trim(title))


def new_labels(unplaced: DataFrame, hierarchy: DataFrame, series: DataFrame, networks: DataFrame) -> DataFrame:
    """Rows of the tree (content_id, node, depth) for unplaced content: its series, the series' day and the telecast.

    A series that the tree already has under another spelling (case, spaces at the ends) keeps the tree's. Content
    without a series name gets no label, and without a network code none for its telecast.
    """
    known = hierarchy.where("depth = 1").groupBy(_same("node").alias("same")).agg(F.min("node").alias("known"))
    names = series.where(F.col("series_name").isNotNull()).withColumn("same", _same("series_name")).join(known, "same", "left")
    names = names.select("series_id", F.coalesce("known", F.trim("series_name")).alias("title"))
    named = unplaced.join(bounded_broadcast(names), "series_id").join(
        bounded_broadcast(networks.select("network_id", "network_code")), "network_id", "left")
    day, start = F.date_format("broadcast_day", "yyyy-MM-dd"), F.date_format("airing_start", "HH:mm")
    labels = [F.col("title"), F.concat("title", F.lit(" | "), day),
              F.concat("title", F.lit(" | "), day, F.lit(" "), start, F.lit(" | "), "network_code")]
    levels = F.array(*[F.struct(label.alias("node"), F.lit(depth).alias("depth")) for depth, label in enumerate(labels, 1)])
    return named.select("content_id", F.inline(levels)).where(F.col("node").isNotNull())


def hierarchy_completed(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The content tree with labels for tuned content that it lacks; ``added`` marks the new rows.

    Delivers the tree as ``hierarchy_completed`` and, as ``unlabelled_content``, the content that stays without labels
    because its series is unknown or has no name. Completing the result again adds nothing.
    """
    root = out_root or fresh_dir(spark, "hierarchy_completed")
    hierarchy = read_table(spark, data_dir, "hierarchy").distinct()
    unplaced = materialize(unplaced_content(read_table(spark, data_dir, "tuning"), hierarchy))
    added = new_labels(unplaced, hierarchy, read_table(spark, data_dir, "series"), read_table(spark, data_dir, "networks"))
    deliver(hierarchy.withColumn("added", F.lit(False)).unionByName(added.withColumn("added", F.lit(True))), root, "hierarchy_completed")
    completed = read_latest(spark, root, "hierarchy_completed")
    deliver(unplaced.join(completed.where("added"), "content_id", "left_anti"), root, "unlabelled_content")
    return completed


# ---- the same tree in DuckDB SQL ---------------------------------------------------------

HIERARCHY_COMPLETED_SQL = """
WITH unplaced AS (SELECT content_id, min(series_id) AS series_id, min(broadcast_day) AS day, min(airing_start) AS start, min(network_id) AS network_id
                  FROM tuning WHERE content_id NOT IN (SELECT content_id FROM hierarchy) GROUP BY content_id),
  named AS (SELECT u.*, network_code, coalesce((SELECT min(node) FROM hierarchy WHERE depth = 1 AND lower(trim(node)) = lower(trim(series_name))),
                                               trim(series_name)) AS title
            FROM unplaced u JOIN series USING (series_id) LEFT JOIN networks USING (network_id) WHERE series_name IS NOT NULL)
SELECT DISTINCT content_id, node, depth, false AS added FROM hierarchy
UNION ALL SELECT content_id, title, 1, true FROM named
UNION ALL SELECT content_id, title || ' | ' || strftime(day, '%Y-%m-%d'), 2, true FROM named
UNION ALL SELECT content_id, title || ' | ' || strftime(day, '%Y-%m-%d') || ' ' || strftime(start, '%H:%M') || ' | ' || network_code, 3, true
          FROM named WHERE network_code IS NOT NULL"""
