"""Readers for landed tables and raw exports, the export catalog, and sinks."""

from folioscope.sources.landed import distinct_lines, latest_export, report_lines, winning_files
from folioscope.sources.tables import fresh_folder, read_table, shared_root

__all__ = [
    "distinct_lines",
    "fresh_folder",
    "latest_export",
    "read_table",
    "report_lines",
    "shared_root",
    "winning_files",
]
