"""The toxicity classifier: held-out accuracy and what the swaps of identity terms change."""

import numpy as np
import pyarrow as pa

from kirana.llm import toxicity as tx


def features(texts):
    out = []
    for _, hashes, first in tx.features_of(pa.array(texts, pa.string())):
        out += [np.unique(hashes[:, a:b]) for a, b in zip(first[:-1], first[1:])]
    return out


def test_held_out_accuracy_and_rows(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scored = tx.score_document_toxicity(spark, data_dir)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    assert scored.count() == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    rows = scored.join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id").where("held_out").collect()
    bad, good = ([r.score for r in rows if r.toxic == t] for t in (1, 0))
    assert np.mean([np.mean([b > g for g in good]) for b in bad]) > 0.9
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)


def test_swaps_spare_neutral_mentions():
    # Made up for the test: toxic texts that mostly have only a group's name in common.
    bad = [f"refugees {i * 7919}x" for i in range(60)] + [f"rotten{i % 9} lot" for i in range(20)]
    good = [f"calm words number{i % 50} about weather" for i in range(300)] + ["refugees arrived today"] * 3
    texts, toxic = bad + good, np.r_[np.ones(len(bad)), np.zeros(len(good))].astype(int)
    mentions = np.zeros(len(tx.IDENTITY_TERMS))
    mentions[tx.IDENTITY_TERMS.index("refugees")] = 63
    neutral = pa.array(["many refugees live here"])
    plain = tx.fit(features(texts), toxic, mentions, swap_penalty=0.0)
    fair = tx.fit(features(texts), toxic, mentions)
    assert fair.scores(neutral)[0] < plain.scores(neutral)[0]
    assert fair.scores(neutral)[0] < 0.5 < fair.scores(pa.array(["what a rotten4 thing"]))[0]


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 1), (1, None, 1), (None, "", 0), (2, "word " * 200_000, 0)],
                                 "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (2, 0), (None, 1)], "doc_id long, toxic int")
    for used in (labels, labels.limit(0)):
        model = tx.train(docs, used)
        scores = [r[0] for r in docs.select(tx.toxicity_score(model)).collect()]
        assert len(scores) == 4 and max(scores) < 0.5


def test_whole_words_and_scripts_without_blanks_count():
    # Made up for the test: only a late part of a long word, or of a sentence without blanks, tells the labels apart.
    def sentences(word, tail):
        return [f"weather{word} number{i}" for i in range(30)] + [f"今天天气很好{chr(0x4E00 + i)}我们{tail}" for i in range(30)]

    bad, good = sentences("poison", "讨厌你们"), sentences("report", "喜欢你们")
    model = tx.fit(features(bad + good), np.repeat([1, 0], 60), np.zeros(len(tx.IDENTITY_TERMS)))
    scores = model.scores(pa.array(["a weatherpoison", "a weatherreport", "明天下雨讨厌你们", "明天下雨喜欢你们"]))
    assert scores[0] > 0.5 > scores[1] and scores[2] > 0.5 > scores[3]
