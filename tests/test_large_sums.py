"""Totals far beyond a 64-bit count of millionths, small chances, and every report filter."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from panelreach.functions import fixed_sum
from panelreach.operators import persons as P


def test_sum_beyond_a_long(spark):
    rows = spark.range(40).select(F.lit(9e11).alias("x"))
    assert rows.agg(fixed_sum("x")).first()[0] == 3.6e13


@pytest.mark.parametrize("miss, viewers", [(-4e-7, 9.210340e-7), (0.0, 1.0)])
def test_only_a_chance_of_exactly_zero_counts_as_one_viewer(spark, miss, viewers):
    rows = spark.createDataFrame([("n", 1, 1, 1, miss, 1.0, 1.0, 1.0)], "node string, hh_id long, person_id long, content_id long, log10_miss double, model_minutes double, hh_minutes double, hh_weight double")
    assert P.household_viewers(P.person_probability(rows)).first().vpvh == pytest.approx(viewers, rel=1e-6)
    entries = P.median_entries(rows).where(F.col("_level") == P.VIEWER_LEVEL)
    assert entries.first().vpvh == pytest.approx(viewers, rel=1e-6)


COLUMNS = ["timeframe_id", "network", "program", "episode", "new_repeat", "daypart", "timeframe_label", "content_type", "platform", "network_group"]
