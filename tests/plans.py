"""What Spark plans for a frame: how often it deals rows to other tasks, and how."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count(df: DataFrame, operator: str) -> int:
    """How many times ``operator`` stands in the plan of ``df``."""
    return len(re.findall(rf"\b{operator}\b", physical_plan(df)))
