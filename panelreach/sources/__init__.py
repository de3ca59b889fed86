"""Reading inputs with declared schemas and delivering finished reports."""

from panelreach.sources.tables import SchemaMismatch, check_schema, read_table, table_path

__all__ = ["SchemaMismatch", "check_schema", "read_table", "table_path"]
