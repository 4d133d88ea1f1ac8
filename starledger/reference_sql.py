"""SQL statements that state, for DuckDB over the same tables, what a job returns.

Each statement lives in a ``<job>.sql`` file beside the code of the job.  The
tables are referenced by their names (``invoice_lines``, ``dim_customer``,
``dim_date``, ``dim_product``, ``fact_invoices``); they are used to check the
Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def all_reference_sql() -> dict[str, str]:
    """Every reference statement, by job name."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}


def reference_sql(name: str) -> str:
    """The reference statement of one job."""
    return all_reference_sql()[name]
