"""Money arithmetic on sales lines, kept in exact decimals.

Money is ``decimal(18,2)``. Discounts are percentages (10.00 means 10%). The
discount amount is rounded half up to cents before it is subtracted, so that a
line's parts always add up to its net.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def to_money(c: Column) -> Column:
    return c.cast(MONEY)


def revenue(quantity: Column, unit_price: Column) -> Column:
    """Quantity times unit price."""
    return to_money(quantity * unit_price)


def discount_amount(revenue_col: Column, discount_pct: Column) -> Column:
    """Revenue times the discount percentage, rounded half up to cents; NULL for a NULL discount."""
    return to_money(F.round(revenue_col * discount_pct / F.lit(100), 2))


def net_of_discount(revenue_col: Column, discount_col: Column) -> Column:
    """Revenue less the discount amount, a NULL discount counting as zero."""
    return to_money(revenue_col - F.coalesce(discount_col, F.lit(0).cast(MONEY)))


def line_cost(unit_cost: Column, quantity: Column) -> Column:
    return to_money(unit_cost * quantity)


def money_sum(c: Column) -> Column:
    """Sum of a money column as money, 0.00 when every value is NULL or there are none."""
    return to_money(F.coalesce(F.sum(c), F.lit(0)))
