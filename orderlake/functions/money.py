"""Money arithmetic for revenue.

Prices are doubles, but revenue is summed exactly: each counted price is rounded
to cents (half away from zero, on the price's shortest decimal form) and summed
as a decimal, so a total never depends on row order or partitioning.  A price
counts when it is not NULL, not NaN and below 1e16 in magnitude (the largest
magnitude whose cents fit the exact decimal).  The total is returned as a double
and is NULL when a group has no counted price.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices at or above this magnitude are skipped: their cents no longer fit decimal(18,2).
PRICE_LIMIT = 1e16
CENTS_TYPE = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def counts_as_price(price: Column | str) -> Column:
    """True when a price takes part in revenue: not NULL, not NaN, magnitude below 1e16."""
    p = _col(price)
    return p.isNotNull() & ~F.isnan(p) & (F.abs(p) < F.lit(PRICE_LIMIT))


def counted_cents(price: Column | str) -> Column:
    """The price rounded to cents as an exact decimal, or NULL when it does not count."""
    p = _col(price)
    return F.when(counts_as_price(p), F.round(p, 2).cast(CENTS_TYPE))


def counted_price(price: Column | str) -> Column:
    """The counted price rounded to cents, as a double (NULL when it does not count)."""
    return counted_cents(price).cast("double")


def revenue_total(price: Column | str) -> Column:
    """Aggregate: exact sum of counted cents, as a double; NULL when nothing counts."""
    return F.sum(counted_cents(price)).cast("double")


def cents_sum(price: Column | str) -> Column:
    """Aggregate: exact sum of counted cents kept as a decimal, for re-aggregation."""
    return F.sum(counted_cents(price))
