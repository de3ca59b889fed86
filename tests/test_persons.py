import pytest

from panelreach.plans import persons as PP
from tests.compare import assert_matches

REPORTS = [
    (PP.person_view_probability, PP.PERSON_VIEW_PROBABILITY_SQL),
    (PP.household_viewers, PP.HOUSEHOLD_VIEWERS_SQL),
    (PP.household_coviewing, PP.HOUSEHOLD_COVIEWING_SQL),
    (PP.node_median_vpvh, PP.NODE_MEDIAN_VPVH_SQL),
    (PP.node_median_cvf, PP.NODE_MEDIAN_CVF_SQL),
    (PP.node_median_cvf_pooled, PP.NODE_MEDIAN_CVF_POOLED_SQL),
    (PP.selection_household_viewers, PP.SELECTION_HOUSEHOLD_VIEWERS_SQL),
    (PP.selection_median_vpvh, PP.SELECTION_MEDIAN_VPVH_SQL),
    (PP.selection_median_cvf, PP.SELECTION_MEDIAN_CVF_SQL),
    (PP.running_household_weight, PP.RUNNING_HOUSEHOLD_WEIGHT_SQL),
    (PP.weighted_median_household_minutes, PP.WEIGHTED_MEDIAN_HOUSEHOLD_MINUTES_SQL),
    (PP.person_audience_report, PP.PERSON_AUDIENCE_REPORT_SQL),
    (PP.person_audience_content_day_report, PP.PERSON_AUDIENCE_CONTENT_DAY_REPORT_SQL),
    (PP.person_audience_total_per_node, PP.PERSON_AUDIENCE_TOTAL_PER_NODE_SQL),
    (PP.person_audience_total_deduplicated, PP.PERSON_AUDIENCE_TOTAL_DEDUPLICATED_SQL),
    (PP.nodes_without_person_data, PP.NODES_WITHOUT_PERSON_DATA_SQL),
]
IDS = [r[0].__name__ for r in REPORTS]


@pytest.mark.parametrize("job,sql", REPORTS, ids=IDS)
def test_person_reports_match_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", REPORTS, ids=IDS)
def test_person_reports_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


def test_a_certain_viewer(spark):
    """A log chance of minus infinity or far below 0 is a sure view, also next to other items."""
    from panelreach.operators import persons as P
    from panelreach.schemas import PERSON_VIEWING

    rows = [(1, 11, 1, float("-inf"), 5.0, 10.0, 1.0), (1, 11, 2, -0.5, 5.0, 10.0, 1.0), (1, 12, 1, -5000.0, 5.0, 10.0, 1.0)]
    persons = spark.createDataFrame(rows, PERSON_VIEWING).selectExpr("*", "'n' as node")
    assert [r.p for r in P.person_probability(persons).collect()] == [1.0, 1.0]
    assert [r.vpvh for r in P.median_entries(persons).where("vpvh > 0").collect()] == [2.0]


NULLS_AND_REPEATS = [
    ("a", 1, 11, 1, -0.5, 5.0, 10.0, 2.0), ("a", 1, 11, 1, -0.5, 5.0, 10.0, 2.0), ("b", 1, 11, 1, -0.5, 5.0, 10.0, 2.0),
    ("a", 1, 12, 1, 0.0, 7.0, 10.0, 3.0), ("a", 1, None, 2, -0.1, 1.0, 0.0, None), ("a", 2, 21, 2, None, None, None, 1.5),
    ("b", 2, 21, 3, -2.0, 4.0, 8.0, 1.0), ("b", None, 31, 3, -0.3, 2.0, 4.0, 0.0)]


def _median_entries(spark, **kw):
    from panelreach.operators import households as H
    from panelreach.operators import persons as P

    rows = spark.createDataFrame(NULLS_AND_REPEATS, "node string, hh_id long, person_id long, content_id long, log10_miss double, "
                                 "model_minutes double, hh_minutes double, hh_weight double")
    return rows, P.median_entries(H.by_household(rows), **kw)


def test_median_entries_leave_rows_dealt_out_by_household(spark):
    """Summing per household shuffles nothing after the rows were dealt out by household."""
    for pooled in (False, True):
        _, entries = _median_entries(spark, pooled=pooled)
        assert entries._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_median_entries_equal_the_separate_figures(spark):
    """Also with nulls and repeated rows: the one pass gives what co-viewing and viewers give by themselves."""
    from collections import Counter

    from panelreach.operators import persons as P

    rows, entries = _median_entries(spark, pooled=True)
    found = Counter(tuple(r) for r in P.by_measure(entries).select("measure", "node", "hh_id", "content_id", "value", "hh_weight").collect())
    coviewing = P.household_coviewing(rows).selectExpr("'cvf'", "node", "hh_id", "content_id", "cvf", "hh_weight")
    viewers = P.household_viewers(P.person_probability(rows)).selectExpr("'vpvh'", "node", "hh_id", "null", "vpvh", "hh_weight")
    pool = P.household_viewers(P.person_probability(rows, keys=()), keys=()).selectExpr("'vpvh'", "null", "hh_id", "null", "vpvh", "hh_weight")
    assert found == Counter(tuple(r) for r in coviewing.union(viewers).union(pool).collect())
