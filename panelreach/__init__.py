"""Audience measurement on Spark.

From a household tuning feed, a content hierarchy and modelled person viewing,
the package computes projected household reach and minutes, person audiences
built on exact weighted medians, market and national ratings, and
cross-platform top-k rankings by demographic. Every operator is a function
from DataFrames to a DataFrame, written with Spark's own expressions so that
Catalyst plans it and it runs at cluster scale.

Layout:
  functions/  column expressions (rounding, safe division, probabilities)
  sources/    declared schemas, validated loads, windowed scans, report sinks
  operators/  node selection, household and person projection, weighted
              medians, ratings, cross-platform metrics, data checks
  plans/      end-to-end reports and jobs over a folder of input tables
  streaming/  incremental ingest and continuously updated reports
"""

__version__ = "0.1.0"
