"""Sources and sinks: raw folders, CSV files and stored tables."""
from marketlake.sources.raw import conform, read_raw, read_raw_tables
from marketlake.sources.storage import (
    append_table,
    list_files,
    path_exists,
    publish_view,
    read_table,
    register_table,
    write_table,
)

__all__ = [
    "append_table",
    "conform",
    "list_files",
    "path_exists",
    "publish_view",
    "read_raw",
    "read_raw_tables",
    "read_table",
    "register_table",
    "write_table",
]
