"""Line tax measures of the sales and order facts.

net = price x quantity, tax = price x rate/100 x quantity and
gross = (1 + rate/100) x quantity x price, each rounded half up to cents.

Prices keep their full width. Spark reduces the scale of a decimal product only
when its precision would exceed 38, and price x quantity x rate stays within
that. It is rounded half up to a whole number, then multiplied by 1/100, which
gives whole cents. A rate too large for a percentage gives NULL, which
completeness checks report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PRICE = "decimal(18,2)"
_RATE = "decimal(7,3)"
_QTY = "decimal(10,0)"
_CENTS = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_cents(product: Column) -> Column:
    """A product with a percentage, divided by 100 and rounded half up to cents."""
    return (F.round(product, 0) * F.lit(0.01).cast("decimal(2,2)")).cast(_CENTS)


def net_amount(price: Column | str, qty: Column | str) -> Column:
    return (_col(price).cast(_PRICE) * _col(qty).cast(_QTY)).cast(_CENTS)


def tax_amount(price: Column | str, qty: Column | str, rate: Column | str) -> Column:
    return _in_cents(_col(price).cast(_PRICE) * _col(qty).cast(_QTY) * _col(rate).try_cast(_RATE))


def gross_amount(price: Column | str, qty: Column | str, rate: Column | str) -> Column:
    hundred_plus_rate = F.lit(100).cast("decimal(3,0)") + _col(rate).try_cast(_RATE)
    return _in_cents(_col(price).cast(_PRICE) * _col(qty).cast(_QTY) * hundred_plus_rate)


def line_tax_measures(price: Column | str, qty: Column | str, rate: Column | str,
                      names: tuple[str, str, str] = ("total_excluding_tax", "tax_amount",
                                                     "total_including_tax")) -> list[Column]:
    """The three measures as aliased columns; a NULL price gives NULLs."""
    return [net_amount(price, qty).alias(names[0]),
            tax_amount(price, qty, rate).alias(names[1]),
            gross_amount(price, qty, rate).alias(names[2])]


def line_value(price: Column | str, qty: Column | str) -> Column:
    """Unrounded net value price x quantity with an exact decimal type."""
    return _col(price).cast(_PRICE) * _col(qty).cast(_QTY)
