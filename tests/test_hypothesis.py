"""Generated inputs: price parsing against a plain-Python rule, quantiles against numpy,
ordered lookups against a plain scan."""

import math
import re

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kirana.functions import parse_price
from kirana.operators.common import previous_in_key, running_max_before
from kirana.operators.quantiles import exact_quantiles

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _reference_parse(text):
    if text is None:
        return None
    for token in ("₹", ",", '"'):
        text = text.replace(token, "")
    text = text.strip(" ")
    return float(text) if NUMBER.fullmatch(text) else None


price_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.,₹\" +-eERs/Na", max_size=12),
    st.builds(lambda n, q, s: (q + "₹" + f"{n:,}" + s + q), st.integers(0, 10**7),
              st.sampled_from(["", '"']), st.sampled_from(["", ".00", ".5"])),
)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(price_text, min_size=1, max_size=40))
def test_parse_price_matches_plain_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r[0] for r in df.select(parse_price(F.col("p"))).collect()]
    for text, value in zip(texts, got):
        want = _reference_parse(text)
        assert (value is None and want is None) or (
            value is not None and want is not None and (value == want or math.isclose(value, want))), text


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                          st.one_of(st.none(), st.integers(-5, 5).map(float),
                                    st.floats(-1e6, 1e6, allow_nan=False))),
                min_size=1, max_size=60),
       st.integers(1, 5))
def test_quantiles_match_numpy(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.3, 0.5, 0.99, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, "v", ["g"], probs, partitions=parts).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        for p in probs:
            want = float(np.quantile(np.array(values), p))
            have = got[g][f"q{int(round(p * 100))}"]
            assert math.isclose(have, want, rel_tol=1e-9, abs_tol=1e-9), (g, p, values)


ordered_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b", "c"])),  # key, often repeated
              st.integers(0, 5),                                      # order value, with ties
              st.one_of(st.none(), st.integers(-20, 20))),            # value, sometimes NULL
    min_size=1, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(ordered_rows)
def test_previous_in_key_matches_a_plain_scan(spark, rows):
    data = [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, t int, id int, v int")
    got = {r["id"]: r["previous_v"] for r in
           previous_in_key(df, ["k"], [F.asc("t"), F.asc("id")], ["v"]).collect()}
    want, last = {}, {}
    for k, t, i, v in sorted(data, key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2])):
        want[i] = last[k][0] if k in last else None
        last[k] = (v,)
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(ordered_rows)
def test_running_max_before_matches_a_plain_scan(spark, rows):
    data = [(t, i, v) for i, (_, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "t int, id int, v int")
    got = {r["id"]: r["max_before"] for r in
           running_max_before(df, [F.asc("t"), F.asc("id")], "v").collect()}
    want, best = {}, None
    for t, i, v in sorted(data):
        want[i] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == want
