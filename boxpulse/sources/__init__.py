"""Reading source tables: declared-schema scans, per-market inputs, JDBC, data quality."""

from boxpulse.sources.tables import SchemaMismatch, SourceSet, check_schema, read_table

__all__ = ["SchemaMismatch", "SourceSet", "check_schema", "read_table"]
