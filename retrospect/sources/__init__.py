"""Source tables: declared schemas, loading, work folders and sinks."""

from retrospect.sources.schemas import SOURCE_SCHEMAS
from retrospect.sources.tables import Sources, read_table, table_path

__all__ = ["SOURCE_SCHEMAS", "Sources", "read_table", "table_path"]
