"""Bounded samples of labelled documents, on which classifiers are fitted."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def held_out(of: int, rest: int) -> F.Column:
    """Whether the checksum of doc_id leaves this remainder; such rows are never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of == rest, F.lit(False))


def leaders(ids: DataFrame, sizes: DataFrame, label: str, per_label: int, chance: F.Column) -> DataFrame:
    """The first `per_label` rows of each part of a label, among which are the first of the whole label.

    A label (with its size in `sizes`) has as many parts as make a part about as large as what all parts keep.
    """
    parts = F.ceil(F.sqrt(F.col("size") / per_label))
    dealt = ids.join(F.broadcast(sizes), label).withColumn("part", F.pmod(F.hash("doc_id"), parts))
    rank = F.row_number().over(Window.partitionBy(label, "part").orderBy(chance, "doc_id"))
    return dealt.withColumn("rank", rank).where(F.col("rank") <= per_label).select(ids.columns)


def labelled_sample(rows: DataFrame, label: str, per_label: int, longest: int, seed: int = 0) -> pa.Table:
    """At most `per_label` random rows of each label: text, the other columns of `rows`, and `drawn`.

    drawn is the share of the label's rows that were drawn. Of a text with more than `longest` characters a
    random stretch of that length is taken. Rows without a label, text or doc_id aren't drawn. The ids are
    drawn first, and only the few drawn are joined with their texts.
    """
    rows = rows.where(F.col(label).isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    chance = F.xxhash64("doc_id", F.lit(seed))
    sizes = rows.groupBy(label).agg(F.count("*").alias("size"))
    ranked = leaders(rows.select("doc_id", label), sizes, label, per_label, chance).withColumn("rank", F.row_number().over(Window.partitionBy(label).orderBy(chance, "doc_id")))
    drawn = ranked.where(F.col("rank") <= per_label).select("doc_id").distinct()
    start = 1 + F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.greatest(F.lit(1), F.length("text") - longest)).cast("int")
    out = rows.join(F.broadcast(drawn), "doc_id", "left_semi").join(F.broadcast(sizes), label)
    out = out.withColumn("text", F.substring("text", start, F.lit(longest)))
    return out.withColumn("drawn", F.least(F.lit(1.0), per_label / F.col("size"))).drop("size").orderBy(chance, "doc_id").toArrow()
