"""Aggregate expressions whose results do not depend on partitioning.

Floating-point sums change with the order in which partial sums meet, so the
same query could return slightly different totals on different clusters.
These helpers add doubles as decimals (exact) and convert once at the end,
and guard every ratio against a zero or null divisor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places kept when adding money (amounts, costs, profits).
MONEY_SCALE = 6
# Decimal places kept when adding ratios and percentages.
RATIO_SCALE = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Sum of a double column computed as a decimal; null when every value is null."""
    return F.sum(_col(c).cast(f"decimal(38,{scale})")).cast("double")


def exact_mean(c: Column | str, scale: int = RATIO_SCALE) -> Column:
    """Mean of the non-null values of a double column; null when there are none."""
    return F.try_divide(exact_sum(c, scale), F.count(_col(c)).cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator * 100; null when the denominator is 0 or null."""
    return ratio(numerator, denominator) * 100
