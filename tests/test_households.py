import pytest
from pyspark.sql import functions as F

from panelreach.operators import households as H


def test_larger_feeds_get_more_tasks_not_larger_ones(spark, monkeypatch):
    """Adaptive execution would deal both feeds out to as many tasks as there are cores."""
    monkeypatch.setattr(H, "ROWS_A_TASK", 1000)
    for rows in (100_000, 400_000):
        dealt = H.by_household(spark.range(rows).select((F.col("id") % 50_000).alias("hh_id")))
        largest = dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert largest < 2 * H.ROWS_A_TASK


def test_large_hierarchies_leave_households_dealt_out(spark, monkeypatch):
    """A hierarchy too large to broadcast makes the join deal rows out by content item, here a single one."""
    monkeypatch.setattr(H, "ROWS_A_TASK", 1000)
    viewing = spark.range(40_000).select((F.col("id") % 10_000).alias("hh_id"), F.lit(1).alias("content_id"))
    bridge = spark.createDataFrame([(1, "a"), (1, "b")], "content_id int, node string")
    for bound in (0, 2):
        dealt = H.nodes_by_household(viewing, bridge, max_rows=bound).groupBy("hh_id", F.spark_partition_id().alias("task")).count()
        largest = dealt.groupBy("task").agg(F.sum("count").alias("rows")).agg(F.max("rows")).first()[0]
        assert dealt.count() == 10_000 and largest < 2 * 2 * H.ROWS_A_TASK
