"""Parquet tables with declared schemas.

A table lives at ``<data_dir>/<name>.parquet``, as one file or a folder of
files. Loading checks the stored schema against the declared one; the
returned DataFrame has exactly the declared columns in declared order, so
later projections prune the scan to what a report needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelreach import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, declared: StructType, what: str = "table") -> DataFrame:
    """Fail on a missing or mistyped column; return the declared columns in order."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name} ({field.dataType.simpleString()})")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one input table by name and check it against its declared schema."""
    declared = schemas.BY_NAME[name]
    return check_schema(spark.read.parquet(table_path(data_dir, name)), declared, name)
