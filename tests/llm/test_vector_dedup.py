"""Groups of nearly equal vectors against a comparison of all pairs."""

import numpy as np
import pytest

from kirana.llm import vector_dedup
from kirana.llm.vector_dedup import link_near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string, bucket int"


def _brute_force(rows, similarity=0.93):
    usable = [(i, np.array(v, float), label) for i, v, label, *_ in rows
              if v and label is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    links, roots = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    near = []
    for n, (i, x, label) in enumerate(usable):
        for j, y, other in usable[n + 1:]:
            if label == other and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= similarity:
                near.append((i, j))
                links[i] += 1
                links[j] += 1
    for _ in rows:
        before = dict(roots)
        for i, j in near:
            roots[i] = roots[j] = min(roots[i], roots[j])
        if roots == before:
            break
    return {i: (links[i], roots[i], roots[i] == i) for i in links}


def _found(spark, rows):
    return {r[0]: tuple(r)[1:] for r in link_near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}


def _near(random, x, cosine):
    z = random.normal(size=len(x))
    x = x / np.linalg.norm(x)
    z -= (z @ x) * x
    return cosine * x + np.sqrt(1 - cosine * cosine) * z / np.linalg.norm(z)


def test_groups_pairs_and_single_vectors(spark):
    random, rows = np.random.default_rng(1), []
    for cosine, copies in [(0.99, 60), (0.965, 40), (0.95, 12), (0.97, 1), (0.97, 1), (0.96, 1), (0.9, 1), (0.9, 3)]:
        centre = random.normal(size=64)
        rows += [centre, *(_near(random, centre, cosine) * 3 for _ in range(copies))]
    rows += list(random.normal(size=(200, 64)))
    rows = [(int(i), [float(x) for x in np.float32(v)], int(i) % 2 if i > 110 else 1, "x", 1)
            for i, v in zip(random.permutation(len(rows)), rows)]
    assert _found(spark, rows) == _brute_force(rows)


def test_group_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 16)
    random = np.random.default_rng(2)
    centre = random.normal(size=32)
    rows = [(i, [float(x) for x in np.float32(_near(random, centre, 0.97))], 1, "x", 1) for i in range(150)]
    assert _found(spark, rows) == _brute_force(rows)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0, 3.0], 1, None, None), (2, [2.0, 4.0, 6.0], 1, None, None), (3, [1.0, 2.0, 3.0], 1, None, None),
            (4, [1.0, 2.0, 3.0], None, None, None), (5, [1.0, 2.0, 3.0], 2, None, None), (6, None, 1, None, None),
            (7, [], 1, None, None), (8, [0.0, 0.0, 0.0], 1, None, None), (9, [1.0, None, 3.0], 1, None, None),
            (10, [1.0, nan, 3.0], 1, None, None), (11, [1.0, inf, 3.0], 1, None, None), (12, [5.0], 1, None, None),
            (13, [6.0], 1, None, None), (14, [-6.0], 1, None, None), (15, [1.0, 2.0, 3.0, 0.0], 1, None, None)]
    found = _found(spark, rows)
    assert found == _brute_force(rows)
    assert found[1] == (2, 1, True) and found[3] == (2, 1, False)


def test_empty_table_and_missing_id(spark):
    assert _found(spark, []) == {}
    rows = [(None, [1.0, 2.0], 1, None, None), (5, [1.0, 2.0], 1, None, None)]
    assert _found(spark, rows) == {None: (0, None, True), 5: (0, 5, True)}


@pytest.mark.parametrize("cosine", [0.93, 0.95])
def test_pairs_at_the_threshold_share_a_bucket(cosine):
    random = np.random.default_rng(3)
    left = random.normal(size=(2000, 64))
    right = np.stack([_near(random, x, cosine) for x in left])
    a, b = (vector_dedup.buckets(vector_dedup._units(list(side))) for side in (left, right))
    assert (a[:, :, None] == b[:, None, :]).any(axis=(1, 2)).mean() > 0.98
