"""Exact decimal aggregation of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(28,2)"


def sum_amount(amount_expr: str) -> Column:
    """Sum a SQL expression as ``TOTAL_TYPE``, returning 0 for empty or all-null input."""
    return F.expr(f"CAST(coalesce(sum({amount_expr}), 0) AS {TOTAL_TYPE})")
