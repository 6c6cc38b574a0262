"""Table readers with declared schemas, for batch and streaming, and literal sources."""

from keyfold.sources.literal import source_array, source_rows
from keyfold.sources.tables import SCHEMAS, read_table, stream_table, table_path

__all__ = ["SCHEMAS", "read_table", "stream_table", "table_path", "source_rows", "source_array"]
