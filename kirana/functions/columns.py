"""Column expressions used across the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters removed from scraped price text before it is parsed:
#: the rupee sign, the thousands separator and a stray double quote.
PRICE_STRIP_TOKENS = ("₹", ",", '"')

#: A plain decimal number: optional sign, digits with at most one point,
#: optional exponent.  Anything else (``12d``, ``0x1p3``, ``nan``,
#: ``1.2.3``, ``Rs. 2499``, empty) is not a price.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

#: Leading or trailing white space, Unicode aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_money_sum(c) -> Column:
    """Sum of money amounts, exact to the cent.

    Amounts are summed as ``decimal(18,2)`` so the result does not depend
    on partitioning or summation order, then returned as double.  Null
    when every input is null, like SQL ``SUM``.
    """
    return F.sum(_col(c).cast("decimal(18,2)")).cast("double")


def nan_to_null(c) -> Column:
    """NaN means missing: turn it into NULL so aggregates skip it."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def parse_price(c, tokens=PRICE_STRIP_TOKENS) -> Column:
    """Parse scraped price text into a double; unparseable text gives NULL.

    Every token is removed literally, the value is trimmed of blanks and
    then read only if it is a plain decimal number.
    """
    text = _col(c).cast("string")
    for token in tokens:
        text = F.replace(text, F.lit(token), F.lit(""))
    text = F.trim(text)
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def price_tier(c, low: float = 1000, high: float = 3000) -> Column:
    """Budget below ``low``, Mid-Range from ``low`` to ``high`` inclusive,
    Premium above ``high`` and NULL for a NULL price (no catch-all branch)."""
    price = _col(c)
    return (F.when(price < low, F.lit("Budget"))
            .when((price >= low) & (price <= high), F.lit("Mid-Range"))
            .when(price > high, F.lit("Premium")))


def round_half_even(c, digits: int = 2) -> Column:
    """Scale by 10**digits, round exact halves to the even digit, scale back."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * scale) / scale


def trimmed(c) -> Column:
    """Text without surrounding white space of any kind."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalized_key(c) -> Column:
    """Matching key for free text: surrounding white space removed, lower case."""
    return F.lower(trimmed(c))


def line_value(quantity="quantity", price="price", discount="discount_pct") -> Column:
    """Value of an order line at list price after its discount percent.

    A missing discount means 0: the line predates the discount column.
    """
    return (_col(quantity) * _col(price)
            * (F.lit(1.0) - F.coalesce(_col(discount), F.lit(0.0)) / 100.0))
