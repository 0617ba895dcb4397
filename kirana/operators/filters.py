"""Row filters written so Catalyst pushes them into the Parquet scan.

Comparisons are plain column-vs-literal predicates (``PushedFilters`` in
the plan); a year is expressed as a half-open date range rather than
``year(col) = y``, which the Parquet reader could not use to skip data.
A NULL on either side never matches.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.operators.common import qcol


def _date(value) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(str(value))


def filter_greater(df: DataFrame, col: str, threshold) -> DataFrame:
    """Rows with ``col`` strictly above ``threshold``."""
    return df.where(qcol(col) > F.lit(threshold))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows with ``col`` exactly equal to ``value`` (case and blanks matter)."""
    return df.where(qcol(col) == F.lit(value))


def filter_category_price(products: DataFrame, category: str, above: float,
                          category_col: str = "category", price_col: str = "price") -> DataFrame:
    """Products of one exact category priced strictly above ``above``."""
    return products.where((qcol(category_col) == F.lit(category)) & (qcol(price_col) > F.lit(above)))


def filter_like_prefix(df: DataFrame, date_col: str, prefix: str, state_col: str,
                       state: str) -> DataFrame:
    """Rows whose date, written ``YYYY-MM-DD``, starts with ``prefix`` and whose state matches.

    When the prefix begins with a four-digit year, a redundant range on
    that year is added so the scan can skip row groups of other years.
    """
    text = F.date_format(qcol(date_col), "yyyy-MM-dd")
    cond = text.startswith(F.lit(prefix)) & (qcol(state_col) == F.lit(state))
    if len(prefix) >= 4 and prefix[:4].isdigit() and int(prefix[:4]) >= 1:
        year = int(prefix[:4])
        cond = (qcol(date_col) >= F.lit(_dt.date(year, 1, 1))) & \
               (qcol(date_col) <= F.lit(_dt.date(year, 12, 31))) & cond
    return df.where(cond)


def filter_between_excluding(df: DataFrame, date_col: str, lo, hi, status_col: str,
                             status: str) -> DataFrame:
    """Rows with ``lo <= date <= hi`` and a non-null status different from ``status``."""
    return df.where((qcol(date_col) >= F.lit(_date(lo))) & (qcol(date_col) <= F.lit(_date(hi)))
                    & (qcol(status_col) != F.lit(status)))


def filter_year_range(df: DataFrame, col: str, year: int) -> DataFrame:
    """Rows dated in calendar ``year``, as the half-open range [Jan 1, next Jan 1)."""
    return df.where((qcol(col) >= F.lit(_dt.date(year, 1, 1)))
                    & (qcol(col) < F.lit(_dt.date(year + 1, 1, 1))))


def filter_in_list(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Rows whose ``col`` is one of ``values``."""
    return df.where(qcol(col).isin(list(values)))
