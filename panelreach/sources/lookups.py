"""Small lookups delivered as comma-separated text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Text options that keep values exactly as written: no trimming, one header line.
CSV_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_platform_map_csv(spark: SparkSession, path: str) -> DataFrame:
    """The platform bridge from a CSV file with a header, types inferred from the text.

    Platform names keep their spaces. The multiplier is a double even when the
    text holds only whole numbers.
    """
    raw = spark.read.options(**CSV_TEXT_OPTIONS).option("inferSchema", "true").csv(path)
    return raw.select(
        F.col("base_platform").cast("string").alias("base_platform"),
        F.col("platform").cast("string").alias("platform"),
        F.col("multiplier").cast("double").alias("multiplier"),
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV text with a header, values exactly as stored."""
    df.write.options(**CSV_TEXT_OPTIONS).mode("errorifexists").csv(path)
