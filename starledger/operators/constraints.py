"""Text-width rules of the warehouse schema, applied to candidate rows.

Parquet enforces no column width, so the DDL's ``VARCHAR(n)`` limits are
checked explicitly: rejected candidates are returned with a reason per broken
rule, and only the accepted rows are loaded.  Null text passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.money import plain_decimal_text
from starledger.schemas import TABLE_KEYS, TEXT_WIDTHS

REJECT_COLUMNS = ["table_name", "key_value", "reason"]


def candidate_key_text(table: str) -> Column:
    """The key of a candidate row as text: the dimension key, or for facts
    ``invoice_id|datetime_id|product_id|customer_id|price``."""
    if table == "fact_invoices":
        return F.concat_ws(
            "|",
            F.col("invoice_id"),
            F.col("datetime_id"),
            F.col("product_id"),
            F.col("customer_id").cast("string"),
            plain_decimal_text("price"),
        )
    return F.col(TABLE_KEYS[table]).cast("string")


def _too_long(col: str, width: int) -> Column:
    return F.coalesce(F.length(F.col(col)) > width, F.lit(False))


def within_widths(table: str) -> Column:
    """True when a row of ``table`` breaks no width rule."""
    ok = F.lit(True)
    for col, width in TEXT_WIDTHS[table].items():
        ok = ok & ~_too_long(col, width)
    return ok


def broken_widths(table: str) -> Column:
    """The width rules a row of ``table`` breaks, as an array of ``<column>_too_long``."""
    reasons = [
        F.when(_too_long(col, width), F.lit(f"{col}_too_long"))
        for col, width in TEXT_WIDTHS[table].items()
    ]
    return F.array_compact(F.array(*reasons))


def width_rejects(candidates: DataFrame, table: str, per: tuple[str, ...] = ()) -> DataFrame:
    """One row per rejected candidate and broken rule: table_name, key_value
    and reason, after the columns named in ``per``."""
    return candidates.where(~within_widths(table)).select(
        *per,
        F.lit(table).alias("table_name"),
        candidate_key_text(table).alias("key_value"),
        F.explode(broken_widths(table)).alias("reason"),
    )


def rejected_rows(candidates: DataFrame, table: str) -> DataFrame:
    """Candidates of ``table`` that break a width rule."""
    return candidates.where(~within_widths(table))


def accepted_rows(candidates: DataFrame, table: str) -> DataFrame:
    """Candidates of ``table`` that break no width rule."""
    return candidates.where(within_widths(table))
