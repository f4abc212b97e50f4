"""Raw tables, lookups, table writes and ingest."""

from forumflow.sources.raw import SOURCE_TABLES, Source, read_table
from forumflow.sources.tables import TableStore

__all__ = ["SOURCE_TABLES", "Source", "TableStore", "read_table"]
