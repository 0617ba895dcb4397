"""Previous-row lookup and change-log audit against direct computations."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kirana.operators.changes import change_log_audit, merge_latest
from kirana.operators.common import previous_in_key, running_max_before


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_previous_in_key_matches_a_window(spark, partitions):
    # One key holds most rows so it spans many range partitions; NULL keys
    # form their own group; equal order values are split by the unique id.
    rows = [("hot", i // 3, i, float(i % 7)) for i in range(400)]
    rows += [("cold", 5, 1000, 1.0), ("cold", 5, 1001, 2.0), ("cold", 1, 1002, None)]
    rows += [(None, 2, 2000, 3.0), (None, 1, 2001, 4.0), ("solo", 0, 3000, 9.0)]
    df = spark.createDataFrame(rows, "k string, t int, id int, v double").repartition(13)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = previous_in_key(df, ["k"], [F.asc("t"), F.asc("id")], ["v", "id"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("k", "t", "id", "v", F.lag("v").over(w).alias("previous_v"),
                     F.lag("id").over(w).alias("previous_id")).collect()
    assert len(got) == len(rows)
    assert sorted(repr(tuple(r)) for r in got) == sorted(repr(tuple(r)) for r in want)


def test_change_log_audit_counts(spark):
    t0 = dt.datetime(2026, 1, 1)
    later = t0 + dt.timedelta(days=10)
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, name string")
    log = spark.createDataFrame([
        # id, key, city, state, updated_at
        (10, 1, "X", None, later),          # newest city for key 1
        (11, 1, "Y", "S1", t0),             # late: city beaten, but the only state -> applied
        (11, 1, "Y", "S1", t0),             # exact copy
        (12, 1, "Z", None, t0),             # late and beaten on its only value
        (13, 2, None, None, t0),            # carries nothing
        (14, 2, "P", None, t0),             # same time as 15; lower id loses
        (15, 2, "Q", None, t0),
        (16, 9, "U", "S9", t0),             # unknown key
        (16, 9, "U", "S9", t0),
    ], "update_id long, id long, city string, state string, updated_at timestamp")
    got = {r["id"]: r.asDict() for r in
           change_log_audit(target, log, "id", ["city", "state"]).collect()}
    assert set(got) == {1, 2, 9}
    assert got[1] == dict(id=1, known=True, deliveries=4, changes=3, repeated=1,
                          applied=2, superseded=1, set_aside=0)
    assert got[2] == dict(id=2, known=True, deliveries=3, changes=3, repeated=0,
                          applied=1, superseded=2, set_aside=0)
    assert got[9] == dict(id=9, known=False, deliveries=2, changes=1, repeated=1,
                          applied=0, superseded=0, set_aside=1)
    merged = {r["id"]: (r["city"], r["state"]) for r in
              merge_latest(target.withColumn("city", F.lit(None).cast("string"))
                           .withColumn("state", F.lit(None).cast("string")),
                           log, "id", ["city", "state"]).collect()}
    assert merged[1] == ("X", "S1") and merged[2] == ("Q", None)


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_running_max_before_matches_a_scan(spark, partitions):
    # Values rise and fall, some are NULL, and the first row has nothing before it.
    rows = [(i, None if i % 11 == 0 else (i * 37) % 101) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, v int").repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = {r["id"]: r["max_before"] for r in
               running_max_before(df, [F.asc("id")], "v").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    best, want = None, {}
    for i, v in rows:
        want[i] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == want
