"""Exact token counts of every prefix of a text, by dynamic programming over prefixes.

For a byte-pair vocabulary the encoding of a prefix ends in one piece, and what stands before that
piece is the encoding of a shorter prefix.  So the count of a prefix is the count of that shorter
prefix plus one, and the right last piece is the one that may follow the shorter prefix's last
piece: the tokenizer keeps the two apart when it encodes them together.  The counts are stored as
one signed byte per character (the change from the prefix before), which answers how many tokens a
prefix has and where a text must be cut to fit a budget, without encoding anything again.

Counts are those of the SentencePiece library without begin, end or padding tokens; texts that
spell a special token are ordinary text.  A null text counts as empty and has no tokens.  Rows are
independent: repeated rows and missing ids give one result each.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a blank inside pieces
#: Word tables that a Python worker remembers before it starts afresh; only a matter of speed.
REMEMBERED_WORDS = 500_000
TEXTS_AT_ONCE = 500


class PrefixCounter:
    """Counts tokens of every prefix for one SentencePiece byte-pair model."""

    _loaded: dict[bytes, PrefixCounter] = {}

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or proto.normalizer_spec.name != "identity":
            raise ValueError("needs a byte-pair model that does not normalise its text")
        self.prefix = SPACE if proto.normalizer_spec.add_dummy_prefix else ""
        self.pieces = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == p.NORMAL}
        self.tails = {p[i:] for p in self.pieces for i in range(len(p))}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.pieces):
            raise ValueError("needs a model whose pieces never reach into the next word")
        # Pieces are compared as they stand, so the encoder must not put a blank before them.
        proto.normalizer_spec.add_dummy_prefix = False
        self.encoder = sentencepiece.SentencePieceProcessor()
        self.encoder.load_from_serialized_proto(proto.SerializeToString())
        self.follows: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}
        self.split = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n").findall

    @classmethod
    def load(cls, model: bytes) -> PrefixCounter:
        """The counter of a model, kept for later tasks of the same Python worker."""
        if model not in cls._loaded:
            cls._loaded[model] = cls(model)
        return cls._loaded[model]

    def may_follow(self, before: str, piece: str) -> bool:
        """Whether the encoder keeps ``piece`` whole and apart from the piece before it."""
        want = [self.pieces[p] for p in (before, piece) if p]
        known = self.follows[before, piece] = self.encoder.encode(before + piece) == want
        return known

    def learn(self, words: set[str]) -> None:
        """Store for each word the changes of the token count along it, a signed byte per character.

        Words are taken in order, so that each goes on from the prefix it shares with the last one.
        """
        pieces, tails, follows = self.pieces, self.tails, self.follows
        counts, last, changes, previous = [0], [""], [], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(word, previous):
                if a != b:
                    break
                shared += 1
            del counts[shared + 1:], last[shared + 1:], changes[shared:]
            for end in range(shared + 1, len(word) + 1):
                start = end - 1
                while start >= 0 and (piece := word[start:end]) in tails:
                    if piece in pieces:
                        before = last[start]
                        fits = follows.get((before, piece))
                        if fits or (fits is None and self.may_follow(before, piece)):
                            counts.append(counts[start] + 1)
                            last.append(piece)
                            break
                    start -= 1
                else:  # a character without a piece becomes one token per byte
                    counts.append(counts[-1] + len(word[end - 1].encode()))
                    last.append("")
                changes.append((counts[end] - counts[end - 1]) & 255)
            self.words[word] = bytes(changes)
            previous = word

    def tables(self, texts: list[str]) -> list[bytes]:
        """Changes of the token count along each text, one signed byte per character.

        The blank that the model puts before a text is counted with the first character.
        """
        split = [self.split(self.prefix + text.replace(" ", SPACE)) if text else [] for text in texts]
        here = set().union(*split)
        if len(self.words) > REMEMBERED_WORDS:
            self.words = {word: self.words[word] for word in here if word in self.words}
            self.follows.clear()
        self.learn({word for word in here if word not in self.words})
        tables = [b"".join(map(self.words.__getitem__, words)) for words in split]
        if self.prefix:
            tables = [t and bytes([(t[0] + t[1]) & 255]) + t[2:] for t in tables]
        return tables


def count_prefixes(docs: DataFrame, model_path: str, id_column: str = "doc_id",
                   text_column: str = "text", keep_tables: bool = True) -> DataFrame:
    """``(<id_column>, n_bytes, n_tokens, prefix_tokens)`` of every text.

    ``prefix_tokens`` is the table that :func:`tokens_before` and :func:`fit_budget` read; it is
    null when ``keep_tables`` is false.  The model is read once and sent to the tasks.
    """
    model = Path(model_path).read_bytes()
    id_type = docs.select(id_column).schema[0].dataType

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter.load(model)
        for batch in batches:
            for low in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(low, TEXTS_AT_ONCE)
                texts = [text or "" for text in part.column(1).to_pylist()]
                tables = counter.tables(texts)
                totals = [int(np.frombuffer(t, np.int8).sum(dtype=np.int64)) for t in tables]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                     pa.array(totals, pa.int64()),
                     pa.array(tables if keep_tables else [None] * len(tables), pa.binary())],
                    ["id", "n_bytes", "n_tokens", "prefix_tokens"])

    schema = T.StructType([T.StructField(id_column, id_type), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType()),
                           T.StructField("prefix_tokens", T.BinaryType())])
    return docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).mapInArrow(count, schema)


@F.arrow_udf(T.LongType())
def tokens_before(table: pa.Array, characters: pa.Array) -> pa.Array:
    """Tokens of the prefix with that many characters, from a stored table."""
    return pa.array([None if t is None or n is None else
                     int(np.frombuffer(t, np.int8)[: max(n, 0)].sum(dtype=np.int64))
                     for t, n in zip(table.to_pylist(), characters.to_pylist())], pa.int64())


def fit_budget(table: Column, budget: int) -> Column:
    """Characters of the longest prefix that has at most ``budget`` tokens."""

    @F.arrow_udf(T.LongType())
    def fit(tables: pa.Array) -> pa.Array:
        out = []
        for t in tables.to_pylist():
            if t is not None:
                counts = np.cumsum(np.frombuffer(t, np.int8), dtype=np.int64)
                fits = np.flatnonzero(counts <= budget)
                t = int(fits[-1]) + 1 if len(fits) else 0
            out.append(t)
        return pa.array(out, pa.int64())

    return fit(table)


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Token count of every document, and whether it is over the limit of one training sequence.

    ``tokenizer_dir`` holds the vocabulary file and defaults to the setting ``TOKENIZER_DIR``.
    """
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    counts = count_prefixes(spark.read.parquet(f"{data_dir}/documents.parquet"), model, keep_tables=False)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
