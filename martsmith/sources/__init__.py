"""Reading warehouse tables and CSV files, and writing tables safely."""

from martsmith.sources.store import TableStore
from martsmith.sources.tables import (
    materialize,
    new_work_folder,
    read_table,
    read_tables,
    shared_folder,
    table_path,
)

__all__ = [
    "TableStore", "materialize", "new_work_folder", "read_table", "read_tables",
    "shared_folder", "table_path",
]
