"""Reading raw history and writing results."""

from routecast.sources.history import bind_columns, clean_history, load_history, read_table
from routecast.sources.storage import (
    output_path,
    read_published,
    shared_dir,
    table_path,
    write_and_read,
    write_table,
)

__all__ = [
    "bind_columns",
    "clean_history",
    "load_history",
    "read_table",
    "output_path",
    "read_published",
    "shared_dir",
    "table_path",
    "write_and_read",
    "write_table",
]
