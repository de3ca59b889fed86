import datetime as dt

import pytest
from panelreach.schemas import PLATFORM_MAP
from panelreach.sources.lookups import read_platform_map_csv, write_csv
from tests.compare import duck, rows_equal


def test_csv_round_trip_keeps_spaces(spark, tmp_path):
    rows = [("linear ", "TV", 1.0), ("overlap", "Total", -1.0), (" web", "Connected TV", 0.5)]
    df = spark.createDataFrame(rows, PLATFORM_MAP)
    write_csv(df.coalesce(1), str(tmp_path / "m"))
    back = read_platform_map_csv(spark, str(tmp_path / "m"))
    assert back.schema == PLATFORM_MAP
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
