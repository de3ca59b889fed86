"""The greedy schedule against a plain search, and shared reach against exact counts."""

import datetime as dt
import random

import pytest

from panelreach.plans import campaigns as C
from tests.compare import duck


def by_hand(pairs, steps):
    seen = {}
    for content, hh in pairs:
        seen.setdefault(content, set()).add(hh)
    plan, reached = [], set()
    while len(plan) < steps and seen:
        content = min(seen, key=lambda c: (-len(seen[c] - reached), c))
        gain = len(seen[content] - reached)
        if not gain:
            break
        reached |= seen[content]
        plan.append((content, gain))
    return plan


@pytest.mark.parametrize("candidates", [200, 5])
def test_schedule_equals_a_plain_search(spark, sf0001, candidates):
    rows = C.reach_maximising_schedule(spark, sf0001, candidates=candidates).collect()
    want = by_hand(duck(sf0001, "SELECT DISTINCT content_id, hh_id FROM tuning"), 20)
    assert [(r.content_id, r.new_households) for r in rows] == want
    assert [r.reached_households for r in rows] == [sum(n for _, n in want[: k + 1]) for k in range(len(want))]
    assert [r.step for r in rows] == list(range(1, len(want) + 1))


def test_ties_go_to_the_smaller_airing_and_it_ends_when_all_are_reached(spark):
    rng = random.Random(1)
    pairs = [(rng.randrange(60), rng.randrange(40)) for _ in range(150)]
    viewing = spark.createDataFrame(pairs, "content_id long, hh_id long")
    for candidates in (1, 3, 100):
        assert C.maximise_reach(viewing, 50, candidates) == by_hand(pairs, 50)
    assert C.maximise_reach(viewing.limit(0)) == []


def test_shared_reach_near_exact_counts(spark, sf001):
    exact = """WITH s AS (SELECT DISTINCT network_id AS n, hh_id FROM tuning WHERE broadcast_day BETWEEN '{0}' AND '{1}'),
      r AS (SELECT n, count(*) AS reach FROM s GROUP BY n), b AS (SELECT a.n AS x, b.n AS y, count(*) AS shared FROM s a JOIN s b USING (hh_id) WHERE a.n < b.n GROUP BY ALL)
      SELECT a.n, b.n, a.reach, b.reach, a.reach + b.reach - coalesce(shared, 0), coalesce(shared, 0)
      FROM r a JOIN r b ON a.n < b.n LEFT JOIN b ON x = a.n AND y = b.n"""
    summary = C.daily_households(spark.read.parquet(f"{sf001}/tuning.parquet"))
    for days in (("2017-10-09", "2017-11-05"), ("2017-10-14", "2017-10-15")):
        got = {(r.network_a, r.network_b): tuple(r)[2:] for r in C.shared_reach(summary, *days).collect()}
        want = {r[:2]: r[2:] for r in duck(sf001, exact.format(*days))}
        assert got.keys() == want.keys()
        for pair, (a, b, either, both) in want.items():
            for estimate, count, allowed in zip(got[pair], (a, b, either, both), (a, b, either, either), strict=True):
                assert abs(estimate - count) <= 0.03 * allowed


def test_shared_reach_of_stored_days(spark, sf0001, tmp_path):
    from panelreach.sources.sinks import read_latest

    out = C.network_shared_reach(spark, sf0001, out_root=str(tmp_path))
    networks = spark.read.parquet(f"{sf0001}/tuning.parquet").select("network_id").distinct().count()
    assert out.count() == networks * (networks - 1) // 2
    stored = read_latest(spark, str(tmp_path), "network_day_households")
    assert C.shared_reach(stored, dt.date(2017, 10, 9), dt.date(2017, 10, 9)).count() > 0
