"""Small dimensions: countries, benchmark groups, region order, and the size check
that guards every broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension we are willing to copy to every executor.
BROADCAST_ROW_LIMIT = 200_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when it is proven small; otherwise leave it to a shuffle join.

    The count runs on the dimension alone (a few hundred rows for the fixed
    dimensions), so the check is cheap and the broadcast never grows with the
    fact tables.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def country_dimension(country_codes: DataFrame) -> DataFrame:
    """Country names and codes with surrounding white space removed.

    Codes stay text, so Namibia's alpha-2 ``NA`` is never read as a missing
    value; names that cover several codes stay one row per code.
    """
    return country_codes.select(
        F.trim("country").alias("country"),
        F.trim("alpha2").alias("alpha2"),
        F.trim("alpha3").alias("alpha3"),
        F.col("numeric").cast("long").alias("numeric"),
    )
