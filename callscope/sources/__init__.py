"""Readers and writers: Parquet tables, the processed call export and raw CSV logs."""

from callscope.sources.calls import CALL_COLUMNS, load_calls
from callscope.sources.tables import read_call_records, read_log_lines, read_table, read_view_requests

__all__ = [
    "CALL_COLUMNS",
    "load_calls",
    "read_call_records",
    "read_log_lines",
    "read_table",
    "read_view_requests",
]
