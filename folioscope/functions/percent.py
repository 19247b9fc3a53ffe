"""Percent text and plain numbers.

Exports write fractions as percent text such as ``-1.25%``; a value without
the sign means the same (``0.35`` is 0.0035). Parsing goes through an exact
decimal so that sums do not depend on the order rows arrive in, and converts
to double only at the end. Casts are strict: text that is not a number raises
instead of silently becoming null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Exact type for parsed export numbers: 18 integer digits, 12 decimals.
NUMBER_TYPE = DecimalType(30, 12)
ONE_HUNDREDTH = Decimal("0.01")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_decimal(c: str | Column) -> Column:
    """Percent text as an exact decimal fraction; one trailing '%' is optional."""
    return F.regexp_replace(_col(c), "%$", "").cast(NUMBER_TYPE) * F.lit(ONE_HUNDREDTH)


def pct(c: str | Column) -> Column:
    """Percent text as a double fraction: '1.5%' and '1.5' both give 0.015."""
    return pct_decimal(c).cast("double")


def plain_number(c: str | Column) -> Column:
    """Number text read as is, without percent scaling."""
    return _col(c).cast(NUMBER_TYPE).cast("double")


def number_or_null(c: str | Column) -> Column:
    """Number text read as is; text that is not a number reads as null."""
    return _col(c).try_cast("double")


def to_double(c: str | Column) -> Column:
    """Final conversion of an exact sum to double."""
    return _col(c).cast("double")
