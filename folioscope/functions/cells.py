"""Access to variable-width export lines stored as ``headers`` and ``cells`` arrays.

A landed line keeps the file's raw header fields next to its own fields;
``cells[i]`` sits under ``headers[i]``. A line with more fields than headers
is malformed and is dropped; a missing trailing field reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def well_formed(df: DataFrame, headers: str = "headers", cells: str = "cells") -> DataFrame:
    """Drop lines with more fields than headers."""
    return df.filter(F.size(cells) <= F.size(headers))


def header_index(name: str | Column, headers: str = "headers") -> Column:
    """Zero-based position of the first header equal to ``name``; -1 if absent."""
    target = F.lit(name) if isinstance(name, str) else name
    return F.array_position(F.col(headers), target).cast("int") - 1


def cell_under(name: str | Column, headers: str = "headers", cells: str = "cells") -> Column:
    """The field under the first header equal to ``name``; null if absent or missing."""
    return F.get(F.col(cells), header_index(name, headers))


def zipped_cells(headers: str = "headers", cells: str = "cells") -> Column:
    """``(col_no, header, cell)`` structs for every header position.

    Positions beyond the line's last field get a null cell.
    """
    return F.transform(
        F.col(headers),
        lambda h, i: F.struct(
            i.cast("int").alias("col_no"), h.alias("header"), F.get(F.col(cells), i).alias("cell")
        ),
    )
