"""Cleaning: median and text filling, price parsing, derived columns, de-duplication.

The catalog flow fills numbers first, then gives every text column (the
raw price included) ``Unknown``, then parses the price -- so a missing
price ends up as NULL again after parsing, and duplicate checks see
filled values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.functions import PRICE_STRIP_TOKENS, nan_to_null, parse_price, price_tier
from kirana.operators.common import first_per_key, qcol
from kirana.operators.profiling import numeric_columns, text_columns
from kirana.operators.quantiles import exact_medians_of_columns


def column_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column (NaN as missing), as a small dict.

    The medians come from one distributed job; only one number per column
    reaches the Spark driver, the way a fitted imputer keeps its surrogates.
    """
    clean = df.select(*[nan_to_null(qcol(c).cast("double")).alias(c) for c in cols])
    found = {r["column_name"]: r["median"] for r in exact_medians_of_columns(clean, cols).collect()}
    return {c: found.get(c) for c in cols}


def fill_median(df: DataFrame, cols: Sequence[str] | None = None,
                medians: dict[str, float | None] | None = None) -> DataFrame:
    """Fill each numeric column's missing values (NULL or NaN) with its exact median.

    Filled columns become double, so a median of 9.5 is not truncated in
    an integer column; an all-missing column stays NULL.
    """
    cols = list(cols or numeric_columns(df))
    medians = medians if medians is not None else column_medians(df, cols)
    out = []
    for f in df.schema.fields:
        c = qcol(f.name)
        if f.name in cols:
            value = nan_to_null(c.cast("double"))
            fill = medians.get(f.name)
            c = F.coalesce(value, F.lit(fill).cast("double")) if fill is not None else value
        out.append(c.alias(f.name))
    return df.select(*out)


def fill_unknown(df: DataFrame, value: str = "Unknown", cols: Sequence[str] | None = None) -> DataFrame:
    """Replace NULL in text columns (all of them by default) with ``value``."""
    cols = list(cols or text_columns(df))
    return df.select(*[(F.coalesce(qcol(f.name), F.lit(value)) if f.name in cols else qcol(f.name))
                       .alias(f.name) for f in df.schema.fields])


def strip_currency(df: DataFrame, col: str, tokens: Sequence[str] = PRICE_STRIP_TOKENS) -> DataFrame:
    """Cast to text and remove every token literally."""
    text = qcol(col).cast("string")
    for t in tokens:
        text = F.replace(text, F.lit(t), F.lit(""))
    return df.withColumn(col, text)


def to_numeric(df: DataFrame, col: str) -> DataFrame:
    """Parse text as a plain decimal number (double); anything else becomes NULL."""
    return df.withColumn(col, parse_price(qcol(col), tokens=()))


def add_constant(df: DataFrame, name: str, value, dtype: str | None = None) -> DataFrame:
    """A literal column, e.g. a quantity of 1 on every catalog row."""
    lit = F.lit(value)
    return df.withColumn(name, lit.cast(dtype) if dtype else lit)


def derive_total_amount(df: DataFrame, price: str = "final_price", quantity: str = "quantity",
                        name: str = "total_amount") -> DataFrame:
    """price x quantity; a missing price gives a missing total."""
    return df.withColumn(name, qcol(price) * qcol(quantity))


def derive_popularity(df: DataFrame, rating: str = "rating", count: str = "ratings_count",
                      name: str = "popularity_score") -> DataFrame:
    """rating x number of ratings."""
    return df.withColumn(name, qcol(rating) * qcol(count))


def with_price_tier(df: DataFrame, col: str = "price", low: float = 1000, high: float = 3000,
                    name: str = "price_tier") -> DataFrame:
    """Label rows Budget, Mid-Range or Premium by ``col`` (NULL for a NULL price)."""
    return df.withColumn(name, price_tier(qcol(col), low, high))


def stamp_current_date(df: DataFrame, col: str, as_of=None) -> DataFrame:
    """Fill a missing date with ``as_of`` (a date or ISO text) or today's date."""
    today: Column = F.lit(as_of).cast("date") if as_of is not None else F.current_date()
    return df.withColumn(col, F.coalesce(qcol(col), today))


def drop_duplicates(df: DataFrame, subset: Sequence[str] | None = None,
                    order_by: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per group of equal values (NULL equals NULL, NaN equals NaN).

    With ``order_by`` the kept row is the first under that order
    (ascending); without it any one row of the group is kept.
    """
    subset = list(subset or df.columns)
    if not order_by:
        return df.dropDuplicates(subset)
    return first_per_key(df, subset, [qcol(c).asc_nulls_first() for c in order_by])


#: Numeric catalog columns filled with their median.
CATALOG_NUMERIC = ("rating", "ratings_count", "discount")


def clean_catalog(df: DataFrame, numeric: Sequence[str] = CATALOG_NUMERIC,
                  price: str = "final_price", dedupe_order: Sequence[str] | None = None,
                  medians: dict[str, float | None] | None = None) -> DataFrame:
    """The whole catalog clean-up.

    Fill numbers with medians, fill text with ``Unknown``, parse the price,
    add ``quantity`` (1), ``total_amount`` and ``popularity_score``.  With
    ``dedupe_order`` repeated rows are dropped (keeping the first under
    that order, the order columns themselves ignored when comparing).
    """
    out = fill_median(df, numeric, medians)
    out = fill_unknown(out)
    out = out.withColumn(price, parse_price(qcol(price)))
    out = add_constant(out, "quantity", 1, "bigint")
    out = derive_total_amount(out, price, "quantity")
    out = derive_popularity(out)
    if dedupe_order:
        subset = [c for c in out.columns if c not in dedupe_order]
        out = drop_duplicates(out, subset, dedupe_order)
    return out
