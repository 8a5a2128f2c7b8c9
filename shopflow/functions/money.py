"""Money arithmetic in whole cents.

Prices arrive as doubles.  A price is taken as its two-decimal value (``DECIMAL(18,2)``,
rounded half away from zero), and line amounts are kept as 64-bit integer cents.  Integer
sums are exact and independent of partition order, run in the fast long-backed
aggregation path, and raise on overflow under ANSI mode instead of losing precision.
Amounts become doubles only at the edge, as ``cents / 100``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def price_cents(price: Column) -> Column:
    """A price as whole cents, after rounding it half away from zero to two decimals."""
    return (price.cast("decimal(18,2)") * 100).cast("bigint")


def line_cents(quantity: Column, price: Column) -> Column:
    """Quantity times the two-decimal price, in cents."""
    return quantity.cast("bigint") * price_cents(price)


def cents_to_amount(cents: Column) -> Column:
    """Cents back to a currency amount with two decimals."""
    return (cents.cast("double") / F.lit(100.0))


def line_amount(quantity: Column, price: Column) -> Column:
    """Quantity times the two-decimal price, rounded to cents, as a double."""
    return cents_to_amount(line_cents(quantity, price))
