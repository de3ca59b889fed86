"""The completed content tree: against SQL, by hand, and completed a second time."""

import datetime as dt

import pytest

from panelreach.plans import content_tree as C
from panelreach.schemas import HIERARCHY, NETWORKS, SERIES, TUNING
from panelreach.sources.sinks import read_latest
from panelreach.sources.tables import read_table
from tests.compare import assert_matches


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_completed_tree_matches_sql(spark, sf001, odd_dir, tmp_path, which):
    data_dir = sf001 if which == "sf" else odd_dir
    tree = C.hierarchy_completed(spark, data_dir, str(tmp_path))
    assert_matches(tree, data_dir, C.HIERARCHY_COMPLETED_SQL)
    tuned = {r.content_id for r in read_table(spark, data_dir, "tuning").select("content_id").distinct().collect()}
    placed = {r.content_id for r in tree.select("content_id").distinct().collect()}
    left = [r.content_id for r in read_latest(spark, str(tmp_path), "unlabelled_content").collect()]
    assert sorted(left) == sorted(tuned - placed)


@pytest.fixture
def tables(spark):
    start = dt.datetime(2017, 10, 17, 1, 5)
    viewing = [(1, 7, start, 3), (1, 8, start, 4), (2, 8, start, 9), (3, 9, start, 3), (4, 10, start, 3), (5, None, start, 3), (6, 7, start, 3)]
    blank = dict.fromkeys(TUNING.fieldNames())
    tuning = [tuple((blank | {"content_id": c, "series_id": s, "airing_start": a, "network_id": n, "broadcast_day": dt.date(2017, 10, 16)}).values())
              for c, s, a, n in viewing]
    return {
        "tuning": spark.createDataFrame(tuning, TUNING),
        "hierarchy": spark.createDataFrame([(6, "the hill ", 1), (6, "The Hill", 1), (6, "The Hill | 2017-10-02", 2)], HIERARCHY),
        "series": spark.createDataFrame([(7, " THE HILL "), (8, "Études  "), (9, None)], SERIES),
        "networks": spark.createDataFrame([(3, "KOC", "", ""), (4, "ABX", "", "")], NETWORKS),
    }


def test_labels_by_hand(tables):
    unplaced = C.unplaced_content(tables["tuning"], tables["hierarchy"])
    rows = C.new_labels(unplaced, tables["hierarchy"], tables["series"], tables["networks"])
    assert sorted(tuple(r) for r in rows.collect()) == [
        (1, "The Hill", 1), (1, "The Hill | 2017-10-16", 2), (1, "The Hill | 2017-10-16 01:05 | KOC", 3),
        (2, "Études", 1), (2, "Études | 2017-10-16", 2)]


def test_completing_again_adds_nothing(tables):
    tree = tables["hierarchy"]
    for expected in (5, 0):
        labels = C.new_labels(C.unplaced_content(tables["tuning"], tree), tree, tables["series"], tables["networks"])
        assert labels.count() == expected
        tree = tree.union(labels)


def test_empty_tables(tables):
    nothing = {name: table.limit(0) for name, table in tables.items()}
    assert C.unplaced_content(nothing["tuning"], nothing["hierarchy"]).count() == 0
    unplaced = C.unplaced_content(tables["tuning"], nothing["hierarchy"])
    assert unplaced.count() == 6
    assert C.new_labels(unplaced, nothing["hierarchy"], nothing["series"], nothing["networks"]).count() == 0
