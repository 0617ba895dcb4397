"""Prefix token counts against the tokenizer library."""

import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kirana.llm import token_counts as tc

PATH = os.path.join(os.environ["TOKENIZER_DIR"], tc.MODEL_FILE)
ODD = ["", " ", "  two  blanks ", "line\nbreak\r\n\ttab", "<s>not special</s><0x0A>", "▁ mark▁", "naïve Ärger 漢字かな",
       "aaaaaaaaaaaaaaaaaaaaaaa", "𝒳🎉🎉", "\x00zero\x00", "1234567890" * 30, "=" * 200, "x" * 5000]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


@pytest.fixture(scope="module")
def counter():
    with open(PATH, "rb") as f:
        return tc.PrefixCounter.load(f.read())


def check(library, counter, text):
    got = np.cumsum(np.frombuffer(counter.tables([text])[0], np.int8), dtype=int).tolist()
    assert got == [len(library.encode(text[:n])) for n in range(1, len(text) + 1)]


@pytest.mark.parametrize("text", ODD)
def test_every_prefix_of_odd_texts(library, counter, text):
    check(library, counter, text[:400])
    assert np.frombuffer(counter.tables([text])[0], np.int8).sum(dtype=int) == len(library.encode(text))


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet="aetnoshri lE.,-\n0é▁", max_size=40) | st.text(max_size=20))
def test_every_prefix_of_any_text(library, counter, text):
    check(library, counter, text)


def test_all_documents_of_a_table(spark, small_dir, library):
    got = {r.doc_id: r for r in tc.count_document_tokens(spark, small_dir).collect()}
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    assert len(got) == len(docs)
    for d in docs:
        n = len(library.encode(d.text or ""))
        assert got[d.doc_id][1:] == (len((d.text or "").encode()), n, n > 4096)


def test_budget_questions_and_odd_rows(spark, library):
    rows = [(1, "some words to cut off", 0), (1, "some words to cut off", 0), (None, None, 0), (2, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = tc.count_prefixes(docs, PATH).select(
        "doc_id", tc.fit_budget("prefix_tokens", 3).alias("cut"),
        tc.tokens_before("prefix_tokens", F.lit(10).cast("long")).alias("ten")).collect()
    want = max(n for n in range(22) if len(library.encode(rows[0][1][:n])) <= 3)
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(1, want, len(library.encode("some words")))] * 2 + [(None, 0, 0), (2, 0, 0)], key=repr)
    assert tc.count_prefixes(docs.limit(0), PATH).collect() == []
