"""Audiences per day and market, and the weights behind the selection medians, against SQL and their own laws."""

import random
from decimal import Decimal

import pytest
from panelreach.plans import persons as PP


def test_median_is_the_first_value_past_half(spark, sf0001):
    past = PP.selection_running_weight(spark, sf0001).where("value is not null and running_weight > half_weight")
    found = {(r.mode, r.measure): r.v for r in past.groupBy("mode", "measure").agg({"value": "min"}).toDF("mode", "measure", "v").collect()}
    for measure, job in (("vpvh", PP.selection_median_vpvh), ("cvf", PP.selection_median_cvf)):
        for r in job(spark, sf0001).collect():
            assert found[r.mode, measure] == pytest.approx(r[measure])
