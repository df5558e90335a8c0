"""Exact money arithmetic.

Revenue is stored as double. Sums go through ``decimal(38,6)`` so that totals, rounding and
threshold tests do not depend on how rows are split across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,6)"


def exact(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("decimal(20,6)")


def exact_sum(col: Column | str) -> Column:
    """Order-independent sum of a double money column, as decimal."""
    return F.sum(exact(col)).cast(MONEY)


def exact_sum_double(col: Column | str) -> Column:
    """Exact sum returned as double; 0 for an empty group."""
    return F.coalesce(exact_sum(col).cast("double"), F.lit(0.0))


def round_even_long(col: Column) -> Column:
    """Round half to even to a whole number."""
    return F.bround(col, 0).cast("bigint")


def trunc_long(col: Column) -> Column:
    """Truncate toward zero to a whole number."""
    return col.cast("decimal(38,6)").cast("bigint")


def pct_change(cur: Column, pri: Column) -> Column:
    """(cur - pri) / pri * 100; null when pri is 0 or null. The sign of pri is kept."""
    return F.when(pri != 0, (cur - pri) / pri * 100.0)


def share(part: Column, total: Column, empty=0.0) -> Column:
    """part / total * 100, or ``empty`` when total <= 0."""
    return F.when(total > 0, part / total * 100.0).otherwise(F.lit(empty))


def growth(cur: Column, pri: Column) -> Column:
    """cur / pri - 1 when pri > 0, else 0."""
    return F.when(pri > 0, cur / pri - 1.0).otherwise(F.lit(0.0))
