"""The cleaning steps on a small table with odd rows."""

import random

import corpus_pipeline as cp


def test_each_stage_keeps_clean_documents_and_drops_the_rest(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rng = random.Random(1)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    item = spark.read.parquet(f"{data_dir}/benchmark.parquet").first().text
    near = words(100)
    clean = [(i, words(60)) for i in range(20)] + [(None, words(30)), (7, words(30))]
    rows = clean + [(100, "Twice " + clean[0][1]), (101, "twice " + clean[0][1]), (102, near), (103, near + " more"),
                    (104, words(20) + " " + item + " " + words(20)), (105, None), (106, "")]
    docs = spark.createDataFrame([(*r, "en", "s", 0, "extra") for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, row string")
    for name, stage in cp.STAGES[:-1]:
        before = docs
        docs = spark.createDataFrame(stage(spark, docs, data_dir).collect(), docs.schema)
        assert docs.columns == before.columns
    left = sorted((repr(r.doc_id), r.text or "") for r in docs.collect() if r.text)
    # "Twice ..." is a near copy of the first clean text, so one of the three is left.
    first = {clean[0][1], rows[len(clean) + 1][1]}
    assert sum(t in first for _, t in left) == 1
    assert sum(t.startswith(near) for _, t in left) == 1
    assert [x for x in left if x[1] not in first and not x[1].startswith(near)] == sorted(
        (repr(i), t) for i, t in clean[1:])
    encoded = cp.encode(spark, docs, data_dir)
    assert encoded.count() == docs.count()


def test_stages_take_an_empty_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for name, stage in cp.STAGES:
        assert stage(spark, docs, small_dir).collect() == []


def test_whole_run(spark, odd_dir):
    done = cp.run(spark, odd_dir)
    n = done.count()
    assert 0 < n < spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert done.where("doc_id IS NULL").count() == 0 and done.select("doc_id").distinct().count() == n
