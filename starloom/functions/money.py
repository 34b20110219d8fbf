"""Cleansing rules for amounts, prices and costs. Each rule reads the raw values, never another rule's output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import parse_integer, strip


def repair_sales(sales: Column, quantity: Column, price: Column) -> Column:
    """Return ``abs(price * quantity)``. If either is null, fall back to ``sales`` when it is positive.

    A 64-bit overflow raises an error even when ANSI mode is disabled.
    """
    abs_amount = F.try_multiply(
        F.try_multiply(price, quantity), (F.sign(price) * F.sign(quantity)).cast("long")
    )
    checked_amount = F.coalesce(
        abs_amount, F.raise_error("Price times quantity does not fit 64 bits")
    )
    return F.when(price.isNotNull() & quantity.isNotNull(), checked_amount).when(
        sales > 0, sales
    )


def repair_price(sales: Column, quantity: Column, price: Column) -> Column:
    """Return ``price`` if it is positive, otherwise derive it as ``sales / quantity``."""
    return F.when(price > 0, price.cast("double")).otherwise(
        F.try_divide(sales, quantity)
    )


def default_cost(cost: Column) -> Column:
    """Parse a cost string, defaulting null to 0. Returns null if the string is not an integer."""
    return parse_integer(strip(F.coalesce(cost, F.lit("0"))))


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))
