"""Literal substring edits used to turn raw export headers into names.

Patterns are plain text, never regular expressions, and are applied one after
another, so their order matters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def delete_substrings(c: str | Column, patterns: Iterable[str]) -> Column:
    """Delete every literal occurrence of each pattern, in order."""
    out = F.col(c) if isinstance(c, str) else c
    for p in patterns:
        out = F.replace(out, F.lit(p), F.lit(""))
    return out


def replace_substrings(c: str | Column, pairs: Iterable[tuple[str, str]]) -> Column:
    """Replace every literal occurrence of each ``(old, new)`` pair, in order."""
    out = F.col(c) if isinstance(c, str) else c
    for old, new in pairs:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out
