"""Exact money sums and key text for prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as a decimal so that the result does not depend on the
# order in which partitions are combined; it is returned as a double.
MONEY_DECIMAL = "decimal(28,10)"


def exact_sum(col: Column | str) -> Column:
    """Order-independent sum of a money column, returned as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(MONEY_DECIMAL)).cast("double")


def repeated_money(decimal_sum: Column, copies: Column) -> Column:
    """An exact decimal money sum counted ``copies`` times, as a double.  The
    product keeps the full scale, so one copy returns the sum unchanged."""
    product = decimal_sum.cast(MONEY_DECIMAL) * copies.cast("decimal(9,0)")
    return product.cast("double")


def plain_decimal_text(col: Column | str) -> Column:
    """Shortest round-trip text of a double written without an exponent
    (2.55, 10.0, 0.00001, 123456789.0)."""
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    expanded = F.regexp_replace(
        F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"0+$", ""),
        r"\.$",
        ".0",
    )
    return F.when(text.contains("E"), expanded).otherwise(text)
