"""Raw table schemas, readers and writers."""

from courtlens.sources.schemas import RAW_SCHEMAS
from courtlens.sources.tables import materialize, read_raw, read_raw_stream, table_path

__all__ = ["RAW_SCHEMAS", "materialize", "read_raw", "read_raw_stream", "table_path"]
