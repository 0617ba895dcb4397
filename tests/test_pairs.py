"""Top item pairs against brute force, with baskets large enough to take every path."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from kirana.operators.common import checkpoint_by_key
from kirana.operators.pairs import distinct_items, top_pairs


def _brute(rows, n):
    baskets = {}
    for b, i in rows:
        if b is not None and i is not None:
            baskets.setdefault(b, set()).add(i)
    c = Counter()
    for items in baskets.values():
        c.update(combinations(sorted(items), 2))
    ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:n]
    return [(r + 1, a, b, k) for r, ((a, b), k) in enumerate(ranked)]


def _rows(seed, giant):
    rng = np.random.default_rng(seed)
    rows = []
    for basket in range(400):
        size = int(rng.integers(1, 6))
        rows += [(basket, int(p)) for p in rng.choice(60, size, replace=False)]
    rows += rows[:50]                                  # repeated lines
    rows += [(None, 1), (5, None)]                     # missing keys
    for g in range(giant):                             # large baskets
        rows += [(1000 + g, int(p)) for p in range(0, 80, 1 + g)]
    return rows


@pytest.mark.parametrize("seed,giant,n", [(1, 0, 50), (2, 2, 50), (3, 3, 2000), (4, 1, 10)])
def test_top_pairs_match_brute_force(spark, seed, giant, n):
    rows = _rows(seed, giant)
    df = spark.createDataFrame(rows, "basket long, item long")
    got = [tuple(r) for r in top_pairs(df, "basket", "item", n).collect()]
    assert sorted(got) == _brute(rows, n)


def test_stored_baskets_are_joined_without_another_shuffle(spark):
    rows = spark.createDataFrame(_rows(1, 2), "order_id long, product_id long")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    baskets = checkpoint_by_key(distinct_items(rows, "order_id", "product_id", 5), 5, "basket")
    assert spark.conf.get("spark.sql.adaptive.enabled") == adaptive
    sizes = baskets.groupBy("basket").count()
    assert "Exchange" not in sizes._jdf.queryExecution().executedPlan().toString()
    assert {r["basket"]: r["count"] for r in sizes.collect()} == {
        b: len({i for x, i in _rows(1, 2) if x == b and i is not None}) for b, _ in _rows(1, 2) if b is not None}


def test_items_rarer_than_the_top_pairs_are_left_out(spark):
    rows = [(1000 * item + b, item) for item in range(8) for b in range(300)]  # best sellers, each bought alone
    rows += [(100_000 * a + b, item) for a in (10, 20, 30, 40) for b in range(200) for item in (a, a + 1)]
    rows += [(10_000_000 + b, 100 + b + i) for b in range(500) for i in range(3)]  # hardly ever bought
    top = top_pairs(spark.createDataFrame(rows, "order_id long, product_id long"), "order_id", "product_id", 3)
    assert re.findall(r"together#\d+L >= (\d+)", top._jdf.queryExecution().executedPlan().toString()) == ["200"]
    assert sorted(map(tuple, top.collect())) == [(1, 10, 11, 200), (2, 20, 21, 200), (3, 30, 31, 200)]
