"""Top co-occurring item pairs without pairing every item of a large basket.

The count of a pair is the number of baskets holding both items, and never
more than the number of baskets that hold the rarer one.  So:

1. count the baskets of each item and pair only the few most frequent ones;
   the ``n``-th best of these exact counts is a lower bound for the result;
2. look for pairs that are found together more often in a tenth of the
   baskets, and count the best of them in all baskets; the ``n``-th best of
   these exact counts is a lower bound too, and mostly a far higher one;
3. drop every item that occurs in fewer baskets than that bound, and pair
   what is left in all baskets alike.

The result is exact whichever pairs the bound comes from.  Ties are
broken by the pair itself, ascending, so it is also unique.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.operators.common import checkpoint_by_key, ranked, task_count
from kirana.session import checkpoint_root


#: Up to so many frequent items are sent to all tasks.  More than that only remain if hardly any pair is frequent.
FEW_ITEMS = 1_000_000


def distinct_items(df: DataFrame, basket_col: str, item_col: str, tasks: int | None = None) -> DataFrame:
    """``(basket, item)``: every item of a basket once, dealt out by basket to as many tasks as the rows need."""
    return (df.select(F.col(basket_col).alias("basket"), F.col(item_col).alias("item"))
            .where(F.col("basket").isNotNull() & F.col("item").isNotNull())
            .repartition(tasks or task_count(df), "basket").distinct())


def _pairs_within(baskets: DataFrame, tasks: int) -> DataFrame:
    """``item_a < item_b`` pairs inside each basket, counted over baskets."""
    baskets = baskets.repartition(tasks, "basket")
    x, y = baskets.alias("x"), baskets.alias("y")
    pairs = x.join(y, (F.col("x.basket") == F.col("y.basket")) & (F.col("x.item") < F.col("y.item")))
    return pairs.groupBy(F.col("x.item").alias("item_a"), F.col("y.item").alias("item_b")).agg(
        F.count(F.lit(1)).alias("together"))


def _nth_best(pairs: DataFrame, n: int) -> int:
    """How often the ``n``-th best of these pairs is found together; 1 if there are fewer pairs."""
    return (pairs.orderBy(F.desc("together")).limit(n)
            .agg(F.when(F.count(F.lit(1)) == n, F.min("together")).alias("bound")).first()["bound"] or 1)


def _frequent_only(baskets: DataFrame, counts: DataFrame, bound: int) -> DataFrame:
    """The baskets without items that occur in fewer than ``bound`` of them."""
    frequent = counts.where(F.col("_baskets") >= bound).select("item")
    if frequent.count() <= FEW_ITEMS:  # a join by item would sort all baskets of the best seller in one task
        frequent = F.broadcast(frequent)
    return baskets.join(frequent, "item", "left_semi")


def top_pairs(df: DataFrame, basket_col: str, item_col: str, n: int = 1000) -> DataFrame:
    """The ``n`` item pairs found together in the most baskets.

    Returns ``rank, item_a, item_b, together`` with ``item_a < item_b``;
    NULL baskets and items are ignored and repeated rows count once.
    """
    checkpoint_root(df.sparkSession)
    tasks = task_count(df)
    baskets = checkpoint_by_key(distinct_items(df, basket_col, item_col, tasks), tasks, "basket")
    counts = baskets.groupBy("item").agg(F.count(F.lit(1)).alias("_baskets")).checkpoint(eager=True)
    # Twice as many items as it takes to form n pairs; a fixed number for a given n.
    start = counts.orderBy(F.desc("_baskets"), "item").limit(2 * math.isqrt(2 * n) + 2).select("item")
    bound = _nth_best(_pairs_within(baskets.join(F.broadcast(start), "item", "left_semi"), tasks), n)

    # Twice as many pairs as needed, since some are found together often in this tenth only.
    some = baskets.where(F.pmod(F.xxhash64("basket"), F.lit(10)) == 0)
    likely = (_pairs_within(_frequent_only(some, counts, bound), tasks)
              .orderBy(F.desc("together")).limit(2 * n).select("item_a", "item_b").checkpoint(eager=True))
    items = likely.select(F.explode(F.array("item_a", "item_b")).alias("item")).distinct()
    counted = (_pairs_within(baskets.join(F.broadcast(items), "item", "left_semi"), tasks)
               .join(F.broadcast(likely), ["item_a", "item_b"], "left_semi"))
    bound = max(bound, _nth_best(counted, n))

    pairs = _pairs_within(_frequent_only(baskets, counts, bound), tasks).where(F.col("together") >= bound)
    order = [F.desc("together"), F.asc("item_a"), F.asc("item_b")]
    return ranked(pairs, order, n).select("rank", "item_a", "item_b", "together")
