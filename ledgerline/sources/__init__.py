"""Source tables: declared schemas, strict loading and table sinks."""

from ledgerline.sources.loader import SourceTables, load_table, read_feed_stream
from ledgerline.sources.schemas import SCHEMAS

__all__ = ["SCHEMAS", "SourceTables", "load_table", "read_feed_stream"]
