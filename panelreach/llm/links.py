"""Connected components of links between rows; nothing is gathered in one place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelreach.session import materialize

HELD = 1 << 20


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For links a[k] - b[k], every node but the smallest of each connected part, and that smallest one."""
    nodes, number = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = number[: len(a)], number[len(a) :]
    root = np.arange(len(nodes))
    while True:
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        if (high == low).all():
            break
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    child = root != np.arange(len(nodes))
    return nodes[child], nodes[root[child]]


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One forest for the links of a task, put together piece by piece."""
    u, v = np.zeros((2, 0), np.int64)
    fresh = 0
    for batch in batches:
        u, v = (np.concatenate((x, batch.column(n).to_numpy())) for x, n in ((u, "u"), (v, "v")))
        fresh += batch.num_rows
        if fresh >= max(HELD, len(u) // 2):
            (u, v), fresh = forest(u, v), 0
    u, v = forest(u, v)
    for low in range(0, len(u), HELD):
        yield pa.RecordBatch.from_arrays([pa.array(x[low : low + HELD]) for x in (u, v)], ["u", "v"])


def components(links: DataFrame) -> DataFrame:
    """For every id in links (a, b): node, component (the smallest id that it is linked to, through others too).

    Every link points from its larger id to its smaller one. Two steps alternate until each node points at the
    smallest of its component. First, links are dealt out by their larger id and each task joins what hangs
    together there. Then every node points past its parent to its parent's parent, which halves the longest chain.
    A node to which very many others point is only a join key, which Spark splits.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    while True:
        trees = materialize(pairs.repartition("u").mapInArrow(_forests, "u long, v long"))
        parents = trees.groupBy("u").agg(F.min("v").alias("v"), F.max("v").alias("most"))
        # Done when nodes have one parent each and no parent has one itself.
        longer = trees.join(parents.select(F.col("u").alias("v")), "v", "left_semi").select("u")
        if parents.where("v < most").select("u").union(longer).isEmpty():
            break
        up = parents.select(F.col("u").alias("v"), F.col("v").alias("higher"))
        pairs = trees.join(up, "v", "left").select("u", F.coalesce("higher", "v").alias("v"))
    roots = trees.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return parents.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def merge_components(parts: DataFrame, links: DataFrame) -> DataFrame:
    """The components (as `components` returns them) after more links (a, b) between their nodes or new ones.

    Only links between different components are followed, so each further search sees less.
    """
    for end in ("a", "b"):
        links = links.join(parts.select(F.col("node").alias(end), F.col("component").alias(f"part_{end}")), end, "left")
    ends = [F.coalesce(f"part_{end}", end).alias(end) for end in ("a", "b")]
    joined = components(links.select(*ends)).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    both = parts.join(joined, "component", "full")
    return materialize(both.select(F.coalesce("node", "component").alias("node"), F.coalesce("whole", "component").alias("component")))
