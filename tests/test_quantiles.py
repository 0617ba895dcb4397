"""Exact quantiles against numpy, including a group holding most rows."""

import numpy as np
import pytest

from kirana.operators.quantiles import exact_quantiles


def _numpy_quantile(values, p):
    return float(np.quantile(np.asarray(values, dtype=float), p, method="linear"))


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_grouped_quantiles_match_numpy(spark, partitions):
    rng = np.random.default_rng(5)
    rows = []
    # One hot group with most rows and many repeated values, several small ones,
    # a NULL group, NULL values and a group with no values at all.
    rows += [("hot", float(v)) for v in rng.integers(0, 50, 3000)]
    rows += [("wide", float(v)) for v in rng.normal(100, 30, 501)]
    rows += [("pair", 1.0), ("pair", 10.0), ("one", -5.0), (None, 2.0), (None, 4.0),
             ("hot", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, "v", ["g"], probs, partitions=partitions).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g]["n"] == len(values)
        for p in probs:
            name = f"q{int(round(p * 100))}"
            assert got[g][name] == pytest.approx(_numpy_quantile(values, p), rel=1e-12, abs=1e-12)


def test_global_median_even_and_odd(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    assert exact_quantiles(df, "v", [], [0.5], ["m"]).first()["m"] == 2.5
    df = spark.createDataFrame([(1.0,), (2.0,), (10.0,)], "v double")
    assert exact_quantiles(df, "v", [], [0.5], ["m"]).first()["m"] == 2.0


def test_no_reuse_of_shuffles_is_needed(spark):
    rng = np.random.default_rng(6)
    values = rng.normal(size=4000)
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(7)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        for partitions in (8, 64):
            got = exact_quantiles(df, "v", [], [0.5], ["m"], partitions=partitions).first()["m"]
            assert got == pytest.approx(np.median(values), rel=1e-12)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
