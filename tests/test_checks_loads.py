import pytest

from panelreach.operators.merge import merge_latest
from panelreach.plans import checks as C
from panelreach.schemas import TUNING
from panelreach.sources.sinks import read_report
from panelreach.sources.tables import SchemaMismatch, check_schema
from tests.compare import duck, rows_equal

CHECKS = [
    (C.household_figure_consistency, C.HOUSEHOLD_FIGURE_CONSISTENCY_SQL),
    (C.tuning_redelivery_summary, C.TUNING_REDELIVERY_SUMMARY_SQL),
    (C.orphan_tuning_content, C.ORPHAN_TUNING_CONTENT_SQL),
    (C.hierarchy_depth_conflicts, C.HIERARCHY_DEPTH_CONFLICTS_SQL),
    (C.orphan_tuning_series, C.ORPHAN_TUNING_SERIES_SQL),
    (C.factor_consistency_check, C.FACTOR_CONSISTENCY_CHECK_SQL),
]


def _plain(rows):
    return [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows]


@pytest.mark.parametrize("job,sql", CHECKS, ids=[c[0].__name__ for c in CHECKS])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_checks_match_sql(spark, sf001, odd_dir, job, sql, which):
    data_dir = sf001 if which == "sf" else odd_dir
    ok, why = rows_equal(_plain(job(spark, data_dir).collect()), _plain(duck(data_dir, sql)))
    assert ok, why


def test_missing_or_retyped_column_fails(spark):
    df = spark.createDataFrame([(1, "a")], "hh_id bigint, content_id string")
    with pytest.raises(SchemaMismatch):
        check_schema(df, TUNING, "tuning")


def test_a_stop_between_the_moves_leaves_a_report(spark, tmp_path):
    from panelreach.sources import sinks

    root = str(tmp_path)
    for n in (1, 2):
        sinks.replace(spark.range(n), root, "report")
    aside = tmp_path / "_replaced" / sinks.run_id()
    aside.mkdir()
    (tmp_path / "report").rename(aside / "report")
    assert read_report(spark, root, "report").count() == 2
    sinks.replace(spark.range(4), root, "report")
    assert read_report(spark, root, "report").count() == 4


def test_a_later_delivery_wins_with_less_or_nothing(spark):
    rows = [(0, 1, 900), (2, 1, 100), (1, 1, 500), (0, 2, 7), (3, 2, None), (3, 2, None), (0, 3, 4), (0, 3, 5), (0, 3, 5)]
    table = spark.createDataFrame(rows, "delivery_id long, k int, seconds int")
    want = [(0, 3, 4), (0, 3, 5), (2, 1, 100), (3, 2, None)]
    assert sorted(map(tuple, merge_latest(table, ["k"]).collect())) == want
    one_by_one = merge_latest(merge_latest(table.where("delivery_id < 2"), ["k"]).unionByName(table.where("delivery_id > 1")), ["k"])
    assert sorted(map(tuple, one_by_one.collect())) == want
