"""Fixed-point text for the dashboard's KPI tiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_point(x: Column, places: int) -> Column:
    """Render a double with ``places`` decimals.

    Rounds the exact binary value to nearest, ties to even (0.25 -> "0.2",
    450.5 -> "450"), with no digit grouping, a leading minus for negatives and
    no decimal point at 0 places. NULL and NaN give NULL; infinities give
    "inf" and "-inf".
    """
    pattern = "0" if places == 0 else "0." + "0" * places
    text = F.call_function("format_number", x, F.lit(pattern))
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(text)
    )
