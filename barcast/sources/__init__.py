"""Readers for the tables the library works on."""

from barcast.sources.csv_bars import read_bar_csv, write_bar_csv
from barcast.sources.rows import request_rows
from barcast.sources.tables import BAR_LINE_SCHEMA, read_table, read_table_stream

__all__ = ["BAR_LINE_SCHEMA", "read_bar_csv", "read_table", "read_table_stream", "request_rows", "write_bar_csv"]
