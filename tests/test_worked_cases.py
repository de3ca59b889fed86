"""Small hand-worked cases on rows made up for the test: the rounding orders, the strict median rule and
zero-probability viewers."""

import datetime as dt
from decimal import Decimal

import pytest
from panelreach.plans.persons import PER_NODE, DEDUPLICATED, person_audience
from panelreach.schemas import HIERARCHY, PERSON_VIEWING, TUNING


def _tuning(spark, rows):
    base = dict(broadcast_day=dt.date(2017, 10, 16), market_id=517, network_id=33, series_id=1,
                airing_start=dt.datetime(2017, 10, 16, 20), runtime=30, hours=0.25, mkt_reach_factor=1.0,
                mkt_volume_factor=1.0, nat_reach_factor=1.0, nat_volume_factor=1.0, universe=1000)
    full = []
    for hh, content, time_id, seconds, rf, vf in rows:
        r = dict(base, hh_id=hh, content_id=content, time_id=time_id, seconds=seconds,
                 adj_reach_factor=float(rf), adj_volume_factor=float(vf))
        full.append(tuple(r[f.name] for f in TUNING.fields))
    return spark.createDataFrame(full, TUNING)


@pytest.fixture()
def case(spark):
    """Two episodes under one show; all three nodes selected."""
    tuning = _tuning(spark, [(1, 1, 1, 900, 10, 12), (2, 1, 1, 600, 20, 18), (1, 1, 2, 300, 10, 12),
                             (1, 2, 3, 900, 10, 12), (3, 2, 3, 450, 40, 30)])
    hierarchy = spark.createDataFrame([(1, "Ep1", 2), (1, "Show", 1), (2, "Ep2", 2), (2, "Show", 1)], HIERARCHY)
    persons = spark.createDataFrame([(1, 11, 1, -1.0, 18.0, 20.0, 2.0), (1, 12, 1, 0.0, 0.0, 20.0, 2.0),
                                     (1, 11, 2, -1.0, 12.0, 15.0, 2.0), (2, 21, 1, -1.0, 5.0, 10.0, 1.0),
                                     (3, 31, 2, -2.0, 6.0, 8.0, 1.0)], PERSON_VIEWING)
    return tuning, hierarchy, persons


def test_person_audience_and_totals(spark, case):
    tuning, hierarchy, persons = case
    rows = person_audience(tuning, persons, hierarchy).collect()
    got = {r.node: (r.proj_minutes, r.cvf, r.vpvh, r.person_minutes, r.person_reach) for r in rows}
    assert got["Ep1"][0] == 435 and got["Ep1"][1] == pytest.approx(0.9) and got["Ep1"][2] == pytest.approx(1.9)
    assert got["Ep1"][3:] == (391, 50)
    assert got["Ep2"][1:3] == (pytest.approx(0.8), pytest.approx(0.9)) and got["Ep2"][3:] == (377, 45)
    assert got["Show"][1:3] == (pytest.approx(0.8), pytest.approx(1.99)) and got["Show"][3:] == (725, 107)
    per_node = [r for r in person_audience(tuning, persons, hierarchy, total=PER_NODE).collect() if r.node == "P1"]
    assert sorted((r.proj_minutes, r.person_minutes, r.person_reach) for r in per_node) == [
        (405, 324, 74), (420, 336, 74), (825, 660, 111)]
    assert all(r.vpvh == pytest.approx(1.9999) and r.cvf == pytest.approx(0.8) for r in per_node)
    dedup = [r for r in person_audience(tuning, persons, hierarchy, total=DEDUPLICATED).collect() if r.node == "P1"]
    assert len(dedup) == 1
    p1 = dedup[0]
    assert (p1.proj_minutes, p1.proj_households, p1.person_minutes, p1.person_reach) == (
        825, Decimal("56.0001"), 660, 111)
    assert p1.vpvh == pytest.approx(1.99)


MEDIAN_CASES = [
    ([(1.0, 1.0), (2.0, 1.0)], 2.0),
    ([(1.0, 2.5), (2.0, 1.0), (3.0, 1.0)], 1.0),
    ([(1.0, 1.0), (1.0, 1.0), (2.0, 1.0)], 1.0),
    ([(None, 5.0), (2.0, 1.0), (3.0, 2.0)], 2.0),
    ([(1.0, None), (2.0, 1.0)], 2.0),
    ([(1.0, 1.00002), (2.0, 1.0)], 2.0),
    ([(1.0, 0.0), (2.0, 0.0)], None),
    ([(1.0, 2.0), (1.00001, -2.0), (5.0, 1.0)], 1.0),
]
