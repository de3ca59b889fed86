"""Audience flow and viewing sessions."""

import datetime as dt

import pytest

from panelreach.plans import audience_flow as A
from tests.compare import assert_matches


@pytest.mark.parametrize("job,sql", [
    (A.airing_lead_in_retention, A.AIRING_LEAD_IN_RETENTION_SQL),
    (A.household_viewing_sessions, A.HOUSEHOLD_VIEWING_SESSIONS_SQL),
], ids=["lead_in", "sessions"])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_match_sql(spark, sf001, odd_dir, job, sql, which):
    data_dir = sf001 if which == "sf" else odd_dir
    assert_matches(job(spark, data_dir), data_dir, sql)


def test_retained_households_by_hand(spark):
    day, at = dt.date(2017, 10, 16), [dt.datetime(2017, 10, 16, h) for h in (20, 21, 23)]
    seen = {at[0]: {1, 2, 3}, at[1]: {2, 3, 4}, at[2]: {1, 4, 5}}
    rows = [(hh, 7, day, start) for start, hhs in seen.items() for hh in hhs for _ in range(2)] + [(1, 8, day, at[1])]
    out = A.lead_in_retention(spark.createDataFrame(rows, "hh_id long, network_id int, broadcast_day date, airing_start timestamp_ntz"))
    got = {(r.network_id, r.airing_start): tuple(r)[3:7] for r in out.collect()}
    assert got == {(7, at[0]): (3, None, None, None), (7, at[1]): (3, at[0], 3, 2), (7, at[2]): (3, at[1], 3, 1), (8, at[1]): (1, None, None, None)}


def test_sessions_with_gaps_repeats_and_midnight(spark):
    midnight = 96 * 17_000 + 72
    rows = [(1, midnight - 1, 5, 100), (1, midnight, 5, None), (1, midnight, 6, 50), (1, midnight, 6, 50), (1, midnight + 2, 5, None), (2, midnight + 1, 5, 9)]
    out = A.viewing_sessions(spark.createDataFrame(rows, "hh_id long, time_id long, network_id int, seconds long"))
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, midnight - 1, midnight, 2, 2, 200), (1, midnight + 2, midnight + 2, 1, 1, None), (2, midnight + 1, midnight + 1, 1, 1, 9)]
