"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from kirana.llm.spelling import group_variants, words_in


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _brute_force(words, length=6, count=5, dominance=5):
    n = {w: c for w, c in Counter(w for w in words if w is not None).items() if len(w) >= length and c >= count}
    forms, out = {}, {}
    for word in n:
        near = [v for v in n if _near(word, v)]
        best = min(near, key=lambda v: (-n[v], v), default=None)
        forms[word] = best if best and n[best] >= dominance * n[word] else None
        out[word] = [len(near)]
    for word in n:
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (forms[word], root, n[word], out[word][0], n[forms[word]] if forms[word] else None)
    return out


def _found(spark, words, **settings):
    # The columns next to the word have the names that the operator uses itself.
    rows = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, root string")
    got = group_variants(rows, **settings).collect()
    assert len({r.word for r in got}) == len(got)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got}


def test_random_words_over_a_small_alphabet(spark):
    source = random.Random(5)
    words = ["".join(source.choices("aabé", k=source.randint(3, 6))) for _ in range(150)]
    words = [w for w in words for _ in range(source.choice([1, 2, 3, 12, 70]))]
    assert _found(spark, words, least_length=3, least_count=2) == _brute_force(words, 3, 2)


def test_chain_of_forms_and_ties(spark):
    words = (["colours"] * 700 + ["colors"] * 130 + ["colos"] * 25 + ["colouurs"] * 130 + ["colouurz"] * 6
             + ["letters"] * 30 + ["lettars"] * 30 + ["lettirs"] * 6 + ["shorts"] * 4 + [None, ""] * 9)
    found = _found(spark, words)
    assert found == _brute_force(words)
    assert found["colouurz"][:2] == ("colouurs", "colours") and found["lettirs"][0] == "lettars"


def test_hot_word_and_empty_table(spark):
    words = ["frequent"] * 20000 + ["frequant"] * 5
    assert _found(spark, words)["frequant"] == ("frequent", "frequent", 5, 1, 20000)
    assert _found(spark, []) == {}


def test_words_of_texts(spark):
    long = "Straße Été " * 50000
    docs = spark.createDataFrame([(1, "Don't PANIC-now 你好 naïve"), (2, None), (3, ""), (4, long)],
                                 "doc_id long, text string")
    counts = {(r.doc_id, r.word): r["count"] for r in words_in(docs).groupBy("doc_id", "word").count().collect()}
    assert counts == {**{(1, w): 1 for w in ["don", "t", "panic", "now", "naïve"]},
                      (4, "straße"): 50000, (4, "Été"): 50000}
