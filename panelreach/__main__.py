"""Run one job from the command line and write its result.

    python -m panelreach plans.ratings:national_network_day_ratings DATA_DIR OUT_DIR [--format csv]
        [--param nodes='["The Velul Hour"]'] [--param market=517]

The job is named as module:function below the panelreach package; parameters are JSON values.
The result is written to OUT_DIR, which must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
import json

from pyspark.sql import SparkSession

from panelreach.sources.lookups import CSV_TEXT_OPTIONS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m panelreach", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function below panelreach, e.g. plans.persons:person_audience_report")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("out_dir", help="where to write the result (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--param", action="append", default=[], help="name=JSON value, repeatable")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"panelreach.{module_name}"), function_name)
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = json.loads(value)

    spark = SparkSession.builder.appName(f"panelreach {args.job}").getOrCreate()
    writer = job(spark, args.data_dir, **params).write.mode("errorifexists")
    if args.format == "csv":
        writer.options(**CSV_TEXT_OPTIONS).csv(args.out_dir)
    else:
        writer.parquet(args.out_dir)


if __name__ == "__main__":
    main()
