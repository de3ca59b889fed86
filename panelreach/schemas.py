"""Declared schemas of the input tables.

Loads check the stored column names and types against these before any work
starts, so a missing or retyped column fails the job instead of silently
turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Household x content item x quarter hour: the tuning feed.
TUNING = _struct(
    ("hh_id", LongType()),
    ("content_id", LongType()),
    ("time_id", LongType()),
    ("broadcast_day", DateType()),
    ("market_id", IntegerType()),
    ("network_id", IntegerType()),
    ("series_id", IntegerType()),
    ("airing_start", TimestampNTZType()),
    ("runtime", IntegerType()),
    ("seconds", LongType()),
    ("hours", DoubleType()),
    ("mkt_reach_factor", DoubleType()),
    ("mkt_volume_factor", DoubleType()),
    ("adj_reach_factor", DoubleType()),
    ("adj_volume_factor", DoubleType()),
    ("nat_reach_factor", DoubleType()),
    ("nat_volume_factor", DoubleType()),
    ("universe", LongType()),
)

# Household member x content item, from the viewing model.
PERSON_VIEWING = _struct(
    ("hh_id", LongType()),
    ("person_id", LongType()),
    ("content_id", LongType()),
    ("log10_miss", DoubleType()),
    ("model_minutes", DoubleType()),
    ("hh_minutes", DoubleType()),
    ("hh_weight", DoubleType()),
)

# Content item x containing node (series, series-day, telecast).
HIERARCHY = _struct(
    ("content_id", LongType()),
    ("node", StringType()),
    ("depth", IntegerType()),
)

SERIES = _struct(
    ("series_id", IntegerType()),
    ("series_name", StringType()),
)

NETWORKS = _struct(
    ("network_id", IntegerType()),
    ("network_code", StringType()),
    ("network_name", StringType()),
    ("network_group", StringType()),
)

# Period x programme airing x demographic x measured platform.
PLATFORM_AUDIENCE = _struct(
    ("start_date", DateType()),
    ("network_group", StringType()),
    ("timeframe_id", IntegerType()),
    ("timeframe_label", StringType()),
    ("network", StringType()),
    ("program", StringType()),
    ("episode", StringType()),
    ("new_repeat", StringType()),
    ("content_type", StringType()),
    ("daypart", StringType()),
    ("demo", StringType()),
    ("base_platform", StringType()),
    ("minutes", DoubleType()),
    ("viewers", DoubleType()),
    ("total_viewers", DoubleType()),
    ("demo_universe", DoubleType()),
    ("total_universe", DoubleType()),
    ("runtime", IntegerType()),
)

# Measured platform x reported platform, with the weight of one in the other.
PLATFORM_MAP = _struct(
    ("base_platform", StringType()),
    ("platform", StringType()),
    ("multiplier", DoubleType()),
)

BY_NAME = {
    "tuning": TUNING,
    "person_viewing": PERSON_VIEWING,
    "hierarchy": HIERARCHY,
    "series": SERIES,
    "networks": NETWORKS,
    "platform_audience": PLATFORM_AUDIENCE,
    "platform_map": PLATFORM_MAP,
}
