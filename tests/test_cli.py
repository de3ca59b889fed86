from panelreach.__main__ import main


def test_command_line_writes_csv(spark, sf0001, tmp_path):
    out = str(tmp_path / "csv")
    main(["plans.households:node_raw_reach", sf0001, out, "--format", "csv",
          "--param", 'nodes=["Lowynka League Championship Final"]'])
    rows = spark.read.option("header", "true").csv(out).collect()
    assert len(rows) <= 1 and all(r.node == "Lowynka League Championship Final" for r in rows)
