"""Segments by a direct check of all distances, and series with shared audiences."""

import pytest

from panelreach.plans import segments as S
from panelreach.sources.sinks import read_latest
from panelreach.sources.tables import read_table
from tests.compare import assert_matches


def near_own_centre(rows):
    """Share of households that no other segment's mean profile is nearer to."""
    segments = {}
    for r in rows:
        segments.setdefault(r.segment, []).append(r.profile)
    means = {s: [sum(x) / len(p) for x in zip(*p, strict=True)] for s, p in segments.items()}

    def far(profile, segment):
        return sum((a - b) ** 2 for a, b in zip(profile, means[segment], strict=True))

    return sum(far(r.profile, r.segment) <= min(far(r.profile, s) for s in means) + 1e-12 for r in rows) / len(rows)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_households_are_nearest_to_their_own_segment(spark, sf001, odd_dir, which):
    tuning = read_table(spark, sf001 if which == "sf" else odd_dir, "tuning")
    profiles, _ = S.network_profiles(tuning)
    rows = S.viewing_segments(profiles).collect()
    assert len(rows) == tuning.where("hours > 0").select("hh_id").distinct().count()
    assert {r.segment for r in rows} == set(range(1, 9))
    assert all(abs(sum(r.profile) - 1) < 1e-9 for r in rows)
    assert near_own_centre(rows) >= 0.95


@pytest.mark.parametrize("different", [0, 1, 3, 8, 12])
def test_few_and_lopsided_profiles(spark, different):
    rows = [(k, [0.0] * 12) for k in range(300 if different else 0)]
    for k, profile in rows:
        profile[k % different if k < 3 * different else 0] = 1.0
    out = S.viewing_segments(spark.createDataFrame(rows, "hh_id long, profile array<double>")).collect()
    assert len(out) == len(rows)
    assert {r.segment for r in out} == set(range(1, min(8, different) + 1))


def test_summary_of_segments(spark, sf0001, tmp_path):
    out = S.household_viewing_segments(spark, sf0001, out_root=str(tmp_path))
    summary = read_latest(spark, str(tmp_path), "viewing_segments")
    sizes = {r.segment: r["count"] for r in out.groupBy("segment").count().collect()}
    assert {r.segment: r.households for r in summary.select("segment", "households").distinct().collect()} == sizes
    assert all(abs(r[1] - 1) < 1e-9 for r in summary.groupBy("segment").sum("share").collect())


@pytest.mark.parametrize("together", [100, 4])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_shared_audiences_match_sql(spark, sf0001, odd_dir, monkeypatch, which, together):
    monkeypatch.setattr(S, "TOGETHER", together)
    data_dir = sf0001 if which == "sf" else odd_dir
    assert_matches(S.series_shared_audience(spark, data_dir), data_dir, S.SERIES_SHARED_AUDIENCE_SQL)
