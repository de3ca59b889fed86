"""Samples of labelled rows: a frequent label is cut down in parts before its rows are ranked together."""

from pyspark.sql import functions as F

from panelreach.llm.samples import labelled_sample, leaders


def test_few_rows_of_a_frequent_label_are_ranked_together(spark):
    rows = spark.range(40_000).select(F.col("id").alias("doc_id"), (F.col("id") % 100 == 0).cast("int").alias("label"), F.lit("text").alias("text"))
    chance = F.xxhash64("doc_id", F.lit(0))
    left = leaders(rows.select("doc_id", "label"), rows.groupBy("label").agg(F.count("*").alias("size")), "label", 100, chance)
    assert left.where("label = 0").count() <= 2000
    want = {r.doc_id for k in (0, 1) for r in rows.where(F.col("label") == k).orderBy(chance, "doc_id").limit(100).collect()}
    assert want <= {r.doc_id for r in left.collect()}
    assert set(labelled_sample(rows, "label", 100, 10).column("doc_id").to_pylist()) == want
