"""Selecting nodes of the content hierarchy and fanning viewing out to them.

A node (series, series-day or telecast) contains leaf content items. A
selection is a list of node labels matched exactly; a viewing row belongs to
every selected node that contains its content item, so selected nodes may
overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest lookup, in rows, that is broadcast to every task instead of shuffled.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a lookup for broadcast once its row count is checked to be small.

    Beyond the bound the lookup stays an ordinary join side, and Spark
    shuffles it (adaptive execution may still broadcast it at run time).
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small


def select_nodes(hierarchy: DataFrame, nodes: Sequence[str] | None = None) -> DataFrame:
    """Hierarchy rows of the selected labels (all labels when nodes is None)."""
    if nodes is None:
        return hierarchy
    return hierarchy.where(F.col("node").isin(list(nodes)))


def node_bridge(hierarchy: DataFrame, nodes: Sequence[str] | None = None) -> DataFrame:
    """(content_id, node) pairs of the selection, repeated hierarchy rows once.

    The depth is left out on purpose: a label stored at two depths must not
    count its content twice.
    """
    return select_nodes(hierarchy, nodes).select("content_id", "node").distinct()


def node_min_depth(hierarchy: DataFrame, nodes: Sequence[str] | None = None) -> DataFrame:
    """Per selected label, the smallest depth among its hierarchy rows."""
    return select_nodes(hierarchy, nodes).groupBy("node").agg(F.min("depth").alias("min_depth"))


def selected_content(hierarchy: DataFrame, nodes: Sequence[str] | None = None) -> DataFrame:
    """Content items contained in at least one selected node."""
    return select_nodes(hierarchy, nodes).select("content_id").distinct()


def by_node(rows: DataFrame, bridge: DataFrame) -> DataFrame:
    """Repeat each row once for every selected node containing its content item.

    The bridge comes from the catalogue; it is broadcast after a size check,
    so the fact side is never shuffled for this join.
    """
    return rows.join(bounded_broadcast(bridge), "content_id")


def in_selection(rows: DataFrame, content: DataFrame) -> DataFrame:
    """Rows whose content belongs to any selected node, each row once."""
    return rows.join(bounded_broadcast(content), "content_id", "left_semi")


#: Key of the whole selection where it is treated like a node; keys of labels are even.
SELECTION = 1


def whole_selection(hierarchy: DataFrame, nodes: Sequence[str] | None = None) -> DataFrame:
    """Bridge rows of the selection as a node of its own, which holds each selected content item once."""
    return selected_content(hierarchy, nodes).withColumn("node", F.lit(SELECTION).cast("bigint"))


def node_keys(hierarchy: DataFrame, nodes: Sequence[str] | None = None) -> DataFrame:
    """Selected labels with a bigint key each: (node, node_key).

    Heavy aggregations, sorts and shuffles carry the 8-byte key instead of
    the label, which can be dozens of characters. The key is a 64-bit hash of
    the label; one small job checks that no two selected labels share a key
    (in the astronomically rare case they do, labels are numbered in sort
    order instead: a window over the label list, which the catalogue bounds)
    and counts the labels, so the table comes back marked for broadcast when
    it is within the bound.
    """
    labels = select_nodes(hierarchy, nodes).select("node").distinct()
    hashed = labels.withColumn("node_key", F.xxhash64("node").bitwiseAND(F.lit(-2)))
    counts = hashed.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("node_key").alias("k")).first()
    keys = hashed if counts.n == counts.k else labels.withColumn(
        "node_key", 2 * F.dense_rank().over(Window.orderBy("node")).cast("bigint"))
    # The same job counted the labels, so the broadcast decision needs no further job.
    return F.broadcast(keys) if counts.n <= BROADCAST_MAX_ROWS else keys


def keyed_bridge(hierarchy: DataFrame, keys: DataFrame, nodes: Sequence[str] | None = None, depth: bool = False) -> DataFrame:
    """(content_id, node) pairs of the selection with ``node`` holding the label's key.

    depth: with the smallest depth among the rows that link the two.
    """
    bridge = node_bridge(hierarchy, nodes)
    if depth:
        bridge = select_nodes(hierarchy, nodes).groupBy("content_id", "node").agg(F.min("depth").alias("depth"))
    return bridge.join(keys, "node").select("content_id", F.col("node_key").alias("node"), *(["depth"] if depth else []))


def with_labels(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Swap node keys back for labels, keeping the column order; a small lookup join (keys from node_keys)."""
    lookup = keys.select(F.col("node_key").alias("node"), F.col("node").alias("_label"))
    return df.join(lookup, "node").select(
        *[F.col("_label").alias("node") if c == "node" else F.col(c) for c in df.columns])
