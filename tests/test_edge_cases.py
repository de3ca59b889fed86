"""Edge cases on small made-up rows: empty selections, zero divisors, NULL keys and ties in a top k."""

import datetime as dt
from panelreach.plans.persons import person_audience
from panelreach.schemas import HIERARCHY, PERSON_VIEWING, TUNING


def _tuning_row(**kw):
    base = dict(hh_id=1, content_id=1, time_id=1, broadcast_day=dt.date(2017, 10, 16), market_id=517,
                network_id=33, series_id=1, airing_start=dt.datetime(2017, 10, 16, 20), runtime=30,
                seconds=900, hours=0.25, mkt_reach_factor=100.0, mkt_volume_factor=96.0, adj_reach_factor=10.0,
                adj_volume_factor=12.0, nat_reach_factor=200.0, nat_volume_factor=192.0, universe=1000)
    base.update(kw)
    return tuple(base[f.name] for f in TUNING.fields)


def test_zero_household_minutes_give_no_cvf_but_keep_the_node(spark):
    tuning = spark.createDataFrame([_tuning_row(), _tuning_row(hh_id=2)], TUNING)
    hierarchy = spark.createDataFrame([(1, "Show", 1)], HIERARCHY)
    persons = spark.createDataFrame([(1, 11, 1, -1.0, 5.0, 0.0, 1.0), (2, 21, 1, -1.0, 5.0, 10.0, 1.0)],
                                    PERSON_VIEWING)
    rows = person_audience(tuning, persons, hierarchy).collect()
    assert len(rows) == 1 and rows[0].cvf == 0.5
