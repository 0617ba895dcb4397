"""Near-duplicate groups against comparing every document with every other one."""

import random
import re

import numpy as np
import pytest

from kirana.llm.components import connected_components
from kirana.llm.near_dedup import label_near_copies, shared_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, node string, kept int, label binary"


def shingle_set(text):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """Union-find over all pairs that share a shingle."""
    sets = {i: shingle_set(text) for i, text in rows}
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = {}
    for i, found in sets.items():
        for shingle in found:
            holders.setdefault(shingle, []).append(i)
    partners = {}
    for i, found in sets.items():
        for j in {j for shingle in found for j in holders[shingle] if j < i}:
            both = len(found & sets[j])
            if 100 * both >= 75 * (len(found) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return sorted((i, len(sets[i]), find(i), find(i) == i) for i in sets)


def labelled(docs):
    return sorted(map(tuple, label_near_copies(docs).collect()))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3), (1, 2), (2, 1)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(200, 260)}, 7: 7, 1: 1, 2: 1}


def test_group_held_together_by_one_text(spark):
    rng = random.Random(4)
    base = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    rows = [(5000, " ".join(base))]
    for i in range(400):  # copies with up to six changed words: most are linked through the base only
        copy = list(base)
        for at in rng.sample(range(150), 1 + i % 6):
            copy[at] = f"x{rng.randrange(10**9)}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame([(*r, "", 0, b"") for r in rows], SCHEMA).repartition(6)
    assert labelled(docs) == expected(rows)


def test_groups_of_two_sets_of_closer_copies(spark):
    rng, rows = random.Random(8), []
    changed = lambda words, at: [f"x{rng.randrange(10**9)}" if i in at else w for i, w in enumerate(words)]
    for group in range(30):  # copies are nearer to those of their own version, but linked to the other's too
        first = [f"w{rng.randrange(10**6)}" for _ in range(300)]
        second = changed(first, range(20, 300, 60))
        rows += [(1000 * group + i, " ".join(changed(version, [rng.randrange(300)])))
                 for i, version in enumerate([first, second] * 8)]
    docs = spark.createDataFrame([(*r, "", 0, b"") for r in rows], SCHEMA).repartition(6)
    assert labelled(docs) == expected(rows)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t"), (4, "One two"), (5, "one  TWO"), (6, "two one"), (7, "word " * 50_000),
            (8, "word " * 7), (9, "a b c d e"), (10, "a b c d e f"), (11, "Ä b c d e"), (12, "ä b c d e")]
    docs = spark.createDataFrame([(*r, None, 1, None) for r in rows], SCHEMA)
    assert labelled(docs) == expected(rows)
    assert labelled(docs.limit(0)) == []
    twice = docs.where("doc_id = 4").selectExpr("CAST(NULL AS long) AS doc_id", "text")
    got = label_near_copies(docs.select("doc_id", "text").union(twice).union(docs.where("doc_id = 9").select("doc_id", "text")))
    assert [tuple(r) for r in got.where("doc_id IS NULL").collect()] == [(None, 1, None, True)]
    assert [tuple(r) for r in got.where("doc_id = 9").collect()] == [(9, 1, 9, True)] * 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert labelled(docs) == expected(rows)


def test_every_link_among_many_texts_of_one_template(spark):
    # All texts share 70% of their shingles; every other pair of neighbours shares 77%.
    rng, rows = random.Random(3), []
    template = " ".join(f"t{i}" for i in range(60))
    for pair in range(4000):
        start = [f"p{pair}x{i}" for i in range(3)]
        for half in range(2):
            tail = start if pair % 2 else [f"h{half}p{pair}x{i}" for i in range(3)]
            rows.append((2 * pair + half, f"{template} {' '.join(tail)} " + " ".join(f"u{rng.randrange(10**12)}" for _ in range(9))))
    assert len(shingle_set(rows[0][1]) & shingle_set(rows[5][1])) / len(shingle_set(rows[0][1]) | shingle_set(rows[5][1])) == 0.7
    docs = spark.createDataFrame([(*r, "", 0, b"") for r in rows], SCHEMA).repartition(8)
    assert labelled(docs) == [(i, 68, i - i % 2 if i // 2 % 2 else i, not (i % 2 and i // 2 % 2)) for i in range(8000)]


def test_shared_counts():
    source = np.random.default_rng(6)
    sets = [np.unique(source.integers(0, 300, source.integers(0, 200)).astype(np.uint64)) for _ in range(60)]
    got = shared_counts(sets)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            assert i == j or got[i, j] == len(set(a.tolist()) & set(b.tolist()))
