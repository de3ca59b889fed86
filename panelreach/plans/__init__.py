"""End-to-end reports and jobs.

Each job takes a Spark session and the folder holding the input tables,
loads them with declared schemas and returns the report as a lazy DataFrame;
the caller chooses the action. The SQL constants beside some jobs state the
same report for DuckDB over the same tables, as an independent check.
"""
