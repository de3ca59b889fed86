"""Estimated person minutes on pairs held out, and calibrated weights against plain proportional fitting."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelreach.plans import panel_estimates as E
from panelreach.sources.tables import read_table
from tests.compare import duck

PAIR = ["hh_id", "content_id"]


@pytest.fixture
def feeds(spark, sf001):
    return read_table(spark, sf001, "tuning"), read_table(spark, sf001, "person_viewing")


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_known_factors_and_minutes_are_kept(spark, sf0001, odd_dir, which):
    data_dir = sf0001 if which == "sf" else odd_dir
    want = {r[:2]: r[2:] for r in duck(data_dir, """
        SELECT hh_id, content_id, any_value(minutes), sum(model_minutes) / nullif(max(hh_minutes), 0)
        FROM (SELECT hh_id, content_id, sum(seconds) / 60 AS minutes FROM tuning GROUP BY ALL) LEFT JOIN person_viewing USING (hh_id, content_id)
        GROUP BY ALL""")}
    rows = E.household_person_minutes(spark, data_dir).collect()
    assert len(rows) == len(want)
    for r in rows:
        minutes, factor = want[r.hh_id, r.content_id]
        assert r.household_minutes == minutes or math.isclose(r.household_minutes, minutes)
        assert r.estimated == (factor is None)
        assert r.cvf >= 0 if factor is None else math.isclose(r.cvf, factor, abs_tol=1e-12)
        assert r.person_minutes is None if minutes is None else math.isclose(r.person_minutes, minutes * r.cvf, abs_tol=1e-9)


@pytest.mark.parametrize("seed", [1, 2])
def test_estimates_of_pairs_held_out(feeds, seed):
    tuning, persons = feeds
    known = E.known_factors(persons).join(tuning.select(*PAIR).distinct(), PAIR)
    held = known.orderBy(F.xxhash64(*PAIR, F.lit(seed))).limit(1000).toPandas()
    out = persons.sparkSession.createDataFrame(held[PAIR])
    rest = persons.join(out, PAIR, "left_anti")
    mean = E.known_factors(rest).agg(F.avg("factor")).first()[0]
    found = held.merge(E.person_minutes(tuning, rest).join(out, PAIR).toPandas(), on=PAIR)
    assert len(found) == 1000 and found.estimated.all()
    assert ((found.cvf - found.factor) ** 2).mean() <= 0.7 * ((found.factor - mean) ** 2).mean()


def test_no_known_factor_at_all(feeds):
    tuning, persons = feeds
    rows = E.person_minutes(tuning, persons.withColumn("hh_minutes", F.lit(0.0)))
    assert rows.where("cvf IS NOT NULL OR person_minutes IS NOT NULL OR NOT estimated").count() == 0
    assert rows.count() == tuning.select(*PAIR).distinct().count()
    assert E.person_minutes(tuning.limit(0), persons.limit(0)).count() == 0


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd"])
def test_weights_meet_universes_and_sizes(spark, sf0001, sf001, odd_dir, which):
    data_dir = {"sf0001": sf0001, "sf001": sf001, "odd": odd_dir}[which]
    out = E.household_weights_calibrated(spark, data_dir).toPandas()
    universes = dict(duck(data_dir, "SELECT market_id, max(universe) FROM tuning WHERE market_id IS NOT NULL GROUP BY ALL"))
    households = duck(data_dir, """
        SELECT hh_id, market_id, least(size, 4), weight
        FROM (SELECT hh_id, min(market_id) AS market_id FROM tuning GROUP BY ALL)
        JOIN (SELECT hh_id, count(DISTINCT person_id) AS size, max(hh_weight) AS weight FROM person_viewing GROUP BY ALL) USING (hh_id)
        JOIN (SELECT market_id FROM tuning GROUP BY ALL HAVING max(universe) > 0) USING (market_id) WHERE weight > 0""")
    assert sorted(out[["hh_id", "market_id", "size", "old_weight"]].itertuples(index=False, name=None)) == sorted(households)
    for market, total in out.groupby("market_id").new_weight.sum().items():
        assert math.isclose(total, universes[market], rel_tol=1e-6)
    old, new = (out.groupby("size")[c].sum() / out[c].sum() for c in ("old_weight", "new_weight"))
    assert np.allclose(old, new, rtol=1e-6)


def test_factors_equal_proportional_fitting():
    rng = np.random.default_rng(5)
    weights = rng.gamma(1.0, 100.0, (12, 4)) * (rng.random((12, 4)) < 0.8)
    weights[:, 1] += 1
    universes = weights.sum(1) * rng.uniform(50, 80, 12)
    fitted, target = weights.copy(), weights.sum(0) / weights.sum() * universes.sum()
    for _ in range(20_000):
        fitted *= (universes / fitted.sum(1))[:, None]
        fitted *= target / fitted.sum(0)
    assert np.allclose(E.balancing_factors(weights, universes) * weights, fitted, rtol=1e-6)
    assert np.allclose(E.balancing_factors(2 * weights, universes) * 2 * weights, fitted, rtol=1e-6)


def test_weights_that_cannot_exist():
    with pytest.raises(E.NoSuchWeights):  # the first market alone holds more single households than their share
        E.balancing_factors(np.array([[10.0, 0.0], [10.0, 80.0]]), np.array([900.0, 100.0]))
    with pytest.raises(E.NoSuchWeights):  # two markets without a size in common
        E.balancing_factors(np.array([[10.0, 0.0], [0.0, 10.0]]), np.array([2.0, 1.0]))
    assert np.allclose(E.balancing_factors(np.array([[10.0, 0.0], [0.0, 20.0]]), np.array([1.0, 2.0])).diagonal(), 0.1)


def test_no_households_to_weight(feeds):
    tuning, persons = feeds
    assert E.calibrated_weights(E.weighted_households(tuning, persons.limit(0))).count() == 0
