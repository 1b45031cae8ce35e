"""Exact integer score arithmetic.

All rounding is half-up on exact values: ``rdiv(a, b)`` is
``floor((2a + b) / (2b))`` computed with integer division, never with
doubles (23 of 40 is 58 percent, where a double rounds to 57).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rdiv(a: str, b: str) -> Column:
    """Half-up rounded ``a / b`` for SQL expressions ``a >= 0`` and ``b > 0``."""
    return F.expr(f"CAST((2 * ({a}) + ({b})) DIV (2 * ({b})) AS INT)")


def capped_achievement(plan: str, actual: str, cap: int = 100) -> Column:
    """0 when there is no plan, else ``min(cap, rdiv(100 * actual, plan))``."""
    return F.expr(
        f"CAST(CASE WHEN ({plan}) IS NULL OR ({plan}) = 0 THEN 0 "
        f"ELSE LEAST({int(cap)}, (2 * 100 * ({actual}) + ({plan})) DIV (2 * ({plan}))) END AS INT)")
