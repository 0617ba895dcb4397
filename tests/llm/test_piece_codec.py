"""Piece encoding against the tokenizer library in its best-sum mode, and exact round trips."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2

from kirana.llm import piece_codec as pc

PATH = os.path.join(os.environ["TOKENIZER_DIR"], pc.MODEL_FILE)


@pytest.fixture(scope="module")
def codec():
    with open(PATH, "rb") as f:
        return pc.PieceCodec(f.read())


@pytest.fixture(scope="module")
def library():
    with open(PATH, "rb") as f:
        proto = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    library = sentencepiece.SentencePieceProcessor()
    library.load_from_serialized_proto(proto.SerializeToString())
    return library


def ids_of(codec, text):
    packed = codec.encode([text and pc.SPACE + text.replace(" ", pc.SPACE)])[0]
    return np.frombuffer(packed, np.int32).tolist()


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet="aetnoshri lE.,-\n0é", max_size=40) | st.text(max_size=20))
def test_as_good_as_the_library_and_exact_round_trip(codec, library, text):
    ids, other = ids_of(codec, text), library.encode(text)
    # Pieces that the file all but rules out are counted, the others' scores added up.
    scores = lambda found: [library.get_score(i) for i in found if i > 258]
    score = lambda found: (sum(s < -1e6 for s in scores(found)), sum(s for s in scores(found) if s > -1e6))
    assert len([i for i in ids if i <= 258]) == len([i for i in other if i <= 258])  # byte pieces
    assert score(ids) == score(other)
    assert codec.decode(ids) == text.replace(pc.SPACE, " ")


def test_any_chunk_size_gives_the_same_pieces(spark):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choice("aetnoshri    lé漢\n") for _ in range(rng.randrange(700))), "") for i in range(60)]
    rows += [(100, "theinternationalisation" * 40, ""), (101, None, ""), (102, "", ""), (None, "no id " * 30, ""),
             (103, " " * 300, ""), (104, "x y", ""), (104, "x y", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    results = []
    for chunk in (20, 57, pc.CHUNK):
        encoded = pc.encode_texts(docs, PATH, chunk=chunk)
        results.append(sorted((repr(r.doc_id), sorted(r.pieces), r.text) for r in
                              encoded.withColumn("text", pc.decoded("pieces", PATH)).collect()))
    assert results[0] == results[1] == results[2]
    assert [(i, t) for i, _, t in results[0]] == sorted((repr(i), t or "") for i, t, _ in rows)
    assert pc.encode_texts(docs.limit(0), PATH).collect() == []


def test_all_documents_read_back(spark, small_dir):
    import hashlib
    got = {r.doc_id: r.decoded_sha256 for r in pc.encode_documents(spark, small_dir).collect()}
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    assert got == {r.doc_id: hashlib.sha256((r.text or "").encode()).hexdigest() for r in docs}
