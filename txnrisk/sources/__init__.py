"""Reading and writing the transaction tables and the watchlists."""

from txnrisk.sources.tables import (
    append_table,
    ensure_table,
    land_raw,
    read_input,
    read_raw,
    read_table,
    read_table_or_empty,
    read_watchlists,
    replace_table,
)

__all__ = [
    "append_table", "ensure_table", "land_raw", "read_input", "read_raw",
    "read_table", "read_table_or_empty", "read_watchlists", "replace_table",
]
