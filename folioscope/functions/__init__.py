"""Column expressions shared by the operators."""

from folioscope.functions.cells import cell_under, header_index, well_formed, zipped_cells
from folioscope.functions.dates import month_ends_between, parse_iso_date
from folioscope.functions.percent import pct, pct_decimal, plain_number, to_double
from folioscope.functions.text import delete_substrings, replace_substrings

__all__ = [
    "cell_under",
    "delete_substrings",
    "header_index",
    "month_ends_between",
    "parse_iso_date",
    "pct",
    "pct_decimal",
    "plain_number",
    "replace_substrings",
    "to_double",
    "well_formed",
    "zipped_cells",
]
