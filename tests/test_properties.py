"""Properties that hold whatever the data: partitioning does not change results, and de-duplicated
totals ignore nodes that add no new content."""

from pyspark.sql import functions as F

from panelreach.plans import persons as PP
from panelreach.sources.tables import read_table
from tests.compare import rows_equal


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_results_do_not_depend_on_shuffle_partitions(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(PP.person_audience_total_deduplicated(spark, sf0001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(PP.person_audience_total_deduplicated(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ok, why = rows_equal(one, many)
    assert ok, why
    assert [tuple(r) for r in sorted(one, key=repr)] == [tuple(r) for r in sorted(many, key=repr)]


def test_adding_a_child_leaves_the_deduplicated_total(spark, sf001):
    hierarchy = read_table(spark, sf001, "hierarchy")
    show = (hierarchy.where("depth = 1").groupBy("node").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "node").first().node)
    child = (hierarchy.where("depth = 2").join(hierarchy.where(F.col("node") == show).select("content_id"),
                                               "content_id", "left_semi")
             .orderBy("node").first().node)

    def total(nodes):
        rows = PP.person_audience_total_deduplicated(spark, sf001, nodes).where("node = 'P1'").collect()
        assert len(rows) == 1
        return rows[0]

    alone, with_child = total([show]), total([show, child])
    assert (alone.proj_minutes, alone.cvf, alone.vpvh) == (with_child.proj_minutes, with_child.cvf,
                                                           with_child.vpvh)
