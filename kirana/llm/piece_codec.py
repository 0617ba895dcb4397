"""SentencePiece encoding and decoding, with giant texts cut up for many tasks.

A text is encoded as the pieces of a SentencePiece vocabulary whose scores add up to the most.
Texts of more than ``CHUNK`` characters are cut into chunks.  A piece may reach over a cut, so each
chunk yields a matrix: the best score for every number of characters that a piece of the chunk
before takes from it, and every number that its own last piece takes from the next one.  Such
matrices combine associatively under (max, +).  Combining them settles what crosses each cut, and
each chunk is then encoded on its own.  Where the cuts are changes neither the score nor the
pieces, only at times their order in runs, such as blanks, where every order scores the same.

The scores are those of the vocabulary file, also if it was made for byte-pair merges.  Characters
without a piece become one piece per byte.  Decoding gives the text back exactly, except that the
character "▁", which stands for a blank in pieces, comes back as a blank.  A null text counts as empty
and has no pieces.  Rows are independent of each other, ids are passed through as they are, and an
empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.llm.storage import in_small_batches
from kirana.session import fresh_dir

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Characters of a text that are encoded in one go.
CHUNK = 32_768
#: Words that a task remembers before it starts afresh; only a matter of speed.
REMEMBERED_WORDS = 50_000
#: Texts, and chunks of giant ones, whose words a task holds at once.
TEXTS_AT_ONCE, CHUNKS_AT_ONCE = 100, 8
#: Characters of words that are learnt many at once; longer ones are learnt one by one.
USUAL_WORD = 48
#: Up to so many words are quicker learnt one by one.
FEW_WORDS = 40
LEAST_SCORE = -1_000_000
_NEVER = -(1 << 61)


class PieceTree:
    """The pieces as a prefix tree in arrays, which looks up many places of a text at once."""

    def __init__(self, weights: dict[str, int], ids: dict[str, int]):
        nodes = {"": 0}
        for piece in weights:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        edges = sorted((nodes[start[:-1]] << 21 | ord(start[-1]), node) for start, node in nodes.items() if start)
        self.edges, self.targets = (np.array(column, np.int64) for column in zip(*edges))
        #: Node of each single character.
        self.first = np.full(max(map(ord, filter(lambda start: len(start) == 1, nodes))) + 2, len(nodes), np.int32)
        for start, node in nodes.items():
            if len(start) == 1:
                self.first[ord(start)] = node
        #: Of each node; the last entry stands for texts that no piece begins with.
        self.weights = np.array([*(weights.get(start, _NEVER) for start in nodes), _NEVER])
        self.ids = np.array([*(ids.get(start, -1) for start in nodes), -1], np.int32)

    def pieces_at(self, codes: np.ndarray, ends: np.ndarray, longest: int) -> np.ndarray:
        """Row n - 1 holds the node of the n characters from each place on, which do not go past ``ends``."""
        found = np.full((longest, len(codes)), len(self.ids) - 1, np.int32)
        found[0] = self.first.take(codes, mode="clip")
        at = np.flatnonzero((found[0] < len(self.ids) - 1) & (np.arange(1, len(codes) + 1) < ends))
        nodes = found[0, at].astype(np.int64)
        for n in range(1, longest):
            keys = nodes << 21 | codes[at + n]
            edge = np.minimum(np.searchsorted(self.edges, keys), len(self.edges) - 1)
            there = self.edges[edge] == keys
            at, nodes = at[there], self.targets[edge[there]]
            found[n, at] = nodes
            more = at + n + 1 < ends[at]
            at, nodes = at[more], nodes[more]
        return found


class PieceCodec:
    """Encodes and decodes texts with the pieces of one SentencePiece model.

    It is made once and sent to the tasks, each of which learns words in a copy of its own.  Python workers
    outlive their tasks, and an executor can have many of them, so nothing is kept after a task.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if proto.normalizer_spec.name != "identity" or not proto.trainer_spec.byte_fallback:
            raise ValueError("needs a model with byte pieces that does not normalise its text")
        usable = [(i, p) for i, p in enumerate(proto.pieces) if p.type == p.NORMAL]
        if any(SPACE in p.piece.lstrip(SPACE) for _, p in usable):
            raise ValueError("needs a model whose pieces never reach into the next word")
        # Scores become whole numbers; their last 16 bits differ by piece, so that no two ways tie.
        # Pieces that the file all but rules out (a billion below the others) weigh ``LEAST_SCORE``.
        weigh = lambda score, piece: ((int(max(score, LEAST_SCORE) * 65536) << 16)
                                      - (zlib.crc32(piece.encode()) & 65535))
        self.weights = {p.piece: weigh(p.score, p.piece) for _, p in usable}
        self.unknown = min(self.weights.values()) - (10 << 32)
        self.ids = {p.piece: i for i, p in usable}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == p.BYTE}
        for byte in range(128):  # a character of one byte has that byte's piece for its own
            if chr(byte) not in self.weights:
                self.weights[chr(byte)], self.ids[chr(byte)] = self.unknown, self.byte_ids[byte]
        self.longest = max(map(len, self.ids))
        self.tree = PieceTree(self.weights, self.ids)
        self.tails = {p[i:] for p in self.ids for i in range(len(p))}
        self.bytes_of = {i: p.replace(SPACE, " ").encode() for p, i in self.ids.items()}
        self.bytes_of |= {i: bytes([b]) for b, i in self.byte_ids.items()}
        self.words: dict[str, bytes] = {}
        self.split = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+").findall

    def reach(self, text: str, start: int, cut: int, end: int,
              known: tuple[list[int], list[int]] | None = None) -> tuple[list[int], list[int]]:
        """Best score from ``start`` to each place up to ``end``, and where its last piece begins.

        Every piece begins before ``cut``; a place that cannot be reached has no score.  What is
        ``known`` of the first places is gone on from.
        """
        scores, begins = known or ([0], [start])
        for stop in range(start + len(scores), end + 1):
            best, begin, at = None, stop - 1, stop - 1
            while at >= start and (piece := text[at:stop]) in self.tails:
                weight = self.weights.get(piece)
                if weight is not None and at < cut and (before := scores[at - start]) is not None:
                    if best is None or before + weight > best:
                        best, begin = before + weight, at
                at -= 1
            if stop <= cut and text[stop - 1] not in self.weights:
                best = scores[-1] + self.unknown
            scores.append(best)
            begins.append(begin)
        return scores, begins

    def learn(self, words: set[str]) -> None:
        """Find the best pieces of each word, as packed ids."""
        if len(words) > FEW_WORDS:
            self._learn_together(sorted((word for word in words if len(word) <= USUAL_WORD), key=len, reverse=True))
            words = words - self.words.keys()
        for word in words:
            scores, begins = self.reach(word, 0, len(word), len(word))
            stop, ids = len(word), []
            while stop:
                piece = word[begins[stop]:stop]
                ids += [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in reversed(piece.encode())]
                stop = begins[stop]
            self.words[word] = np.array(ids[::-1], np.int32).tobytes()

    def _learn_together(self, words: list[str]) -> None:
        """Learn many words, given longest first, at once; those with unknown characters are left out."""
        if not words:
            return
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        pieces = self.tree.pieces_at(codes, np.repeat(starts + sizes, sizes), self.longest)
        # best[n]: scores of the first n characters of every word that has as many; last[n]: size of the last piece.
        best, last = [np.zeros(len(words), np.int64)], [np.zeros(len(words), np.int8)]
        for stop in range(1, int(sizes[0]) + 1):
            begins = starts[: np.searchsorted(-sizes, -stop, "right")] + stop
            score, size = np.full(len(begins), _NEVER), np.zeros(len(begins), np.int8)
            for n in range(1, min(stop, self.longest) + 1):
                way = best[stop - n][: len(begins)] + self.tree.weights.take(pieces[n - 1].take(begins - n))
                better = way > score
                np.copyto(score, way, where=better)
                np.copyto(size, n, where=better)
            best.append(score)
            last.append(size)
        known = np.logical_and.reduceat(self.tree.ids[pieces[0]] >= 0, starts)
        # Go back through all words together; each piece's id is put at the place of its last character.
        ids = np.full(len(codes), -1, np.int32)
        last = np.concatenate(last)
        rows = np.cumsum([0, *map(len, best)])
        at, stops = np.flatnonzero(known), sizes[known]
        while len(at):
            size = last[rows[stops] + at].astype(np.int64)
            ends = starts[at] + stops
            ids[ends - 1] = self.tree.ids[pieces[size - 1, ends - size]]
            stops = stops - size
            at, stops = at[stops > 0], stops[stops > 0]
        packed = ids[ids >= 0].tobytes()
        ends = np.cumsum(np.add.reduceat(ids >= 0, starts, dtype=np.int64)) * 4
        for word, fine, begin, end in zip(words, known.tolist(), [0, *ends.tolist()], ends.tolist()):
            if fine:
                self.words[word] = packed[begin:end]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The piece ids of each text, packed as 32-bit integers; blanks are given as "▁"."""
        split = [self.split(text) for text in texts]
        here = set().union(*split)
        if len(self.words) > REMEMBERED_WORDS:
            self.words = {word: self.words[word] for word in here if word in self.words}
        self.learn(here - self.words.keys())
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def score(self, text: str) -> int:
        """The score of a text's best pieces."""
        return sum(self.reach(word, 0, len(word), len(word))[0][-1] for word in self.split(text))

    def matrix(self, text: str, cut: int) -> np.ndarray:
        """Best scores of a chunk that ends at ``cut`` and is followed by the next one's first characters.

        Row: characters that were taken from the chunk; column: characters taken from the next one.
        """
        bounds = [m.start() + 1 for m in re.finditer(f"[^{SPACE}](?={SPACE})", text[: cut + 1])]
        end = min(len(text), cut + self.longest - 1)
        if bounds:
            # A piece never reaches over the beginning of a word, so the two sides are independent.
            behind = self.reach(text, bounds[-1], cut, end)[0][cut - bounds[-1]:]
            rows = [[None if score is None else score + self.score(text[taken: bounds[0]]) for score in behind]
                    for taken in range(min(self.longest, bounds[0] + 1))]
        else:
            rows = [self.reach(text, taken, cut, end)[0][cut - taken:] for taken in range(min(self.longest, cut + 1))]
        most = max(score for row in rows for score in row if score is not None)
        out = np.full((self.longest, self.longest), _NEVER, np.int64)
        for taken, row in enumerate(rows):  # only differences matter, so the best way counts as 0
            out[taken, : len(row)] = [_NEVER if score is None else score - most for score in row]
        return out

    def decode(self, ids: list[int]) -> str:
        """The text that a list of piece ids stands for."""
        return joined_pieces(self.piece_bytes(), np.array(ids, np.int32), np.array([0, len(ids)]))[0]

    def piece_bytes(self) -> pa.Array:
        """What each piece id stands for."""
        return pa.array([self.bytes_of.get(i, b"") for i in range(max(self.bytes_of) + 1)], pa.large_binary())


def joined_pieces(piece_bytes: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
    """The texts of lists of piece ids that follow each other, without the blank that every encoded text begins with."""
    pieces = piece_bytes.take(pa.array(ids))
    places = np.frombuffer(pieces.buffers()[1], np.int64)[bounds] if len(ids) else np.zeros(len(bounds), np.int64)
    joined = memoryview(pieces.buffers()[2] or b"")
    return [str(joined[begin:end], errors="replace")[1:] for begin, end in zip(places.tolist(), places[1:].tolist())]


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The matrix of two neighbouring chunks together: their (max, +) product."""
    total = left[:, :, None] + right[None, :, :]
    total[(left[:, :, None] <= _NEVER) | (right[None, :, :] <= _NEVER)] = _NEVER
    return total.max(axis=1)


def crossings(matrices: list[np.ndarray]) -> list[int]:
    """Characters that the best pieces take over each cut: before the first chunk, ..., after the last."""
    best = [np.where(np.arange(len(matrices[0])) == 0, 0, _NEVER)[None, :]]
    for m in matrices:
        row = combine(best[-1], m)
        best.append(np.where(row > _NEVER, row - row.max(), _NEVER))  # only differences matter
    taken = [0]
    for before, m in zip(reversed(best[:-1]), reversed(matrices)):
        ways = np.where((before[0] > _NEVER) & (m[:, taken[-1]] > _NEVER), before[0] + m[:, taken[-1]], _NEVER)
        taken.append(int(ways.argmax()))
    return taken[::-1]


def _lists(packed: list[bytes]) -> pa.Array:
    """Packed integers as lists."""
    ends = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def encode_texts(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text",
                 chunk: int = CHUNK) -> DataFrame:
    """``(<id_column>, pieces)``: the piece ids of every text, at most ``chunk`` characters at once."""
    docs = in_small_batches(docs).select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    id_field = T.StructField(id_column, docs.schema["id"].dataType)
    codec = PieceCodec(Path(model_path).read_bytes())
    longest = codec.longest

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(low, TEXTS_AT_ONCE)
                texts = [text and SPACE + text.replace(" ", SPACE) for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), _lists(codec.encode(texts))], [id_column, "pieces"])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [codec.matrix(text, min(chunk, len(text))).tobytes() for text in (value.as_py() for value in batch.column(2))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.binary())], ["row", "part", "matrix"])

    def settle(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by("part")
        taken = crossings([np.frombuffer(m, np.int64).reshape(longest, longest) for m in chunks["matrix"].to_pylist()])
        return pa.table({"row": chunks["row"], "part": chunks["part"], "enter": taken[:-1], "leave": taken[1:]})

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), CHUNKS_AT_ONCE):
                part = batch.slice(low, CHUNKS_AT_ONCE)
                texts = [text[enter: min(chunk, len(text)) + leave]
                         for text, enter, leave in zip(*(c.to_pylist() for c in part.columns[2:]))]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], _lists(codec.encode(texts))], ["row", "part", "pieces"])

    short = docs.where(F.length("text") < chunk).mapInArrow(
        encode, T.StructType([id_field, T.StructField("pieces", T.ArrayType(T.IntegerType()))]))
    # The chunks of a text are stored before they are used, with a number for the text.
    path = fresh_dir(docs.sparkSession, "text-chunks")
    (docs.where(F.length("text") >= chunk)
     .select(F.monotonically_increasing_id().alias("row"), "id",
             F.concat(F.lit(SPACE), F.translate("text", " ", SPACE)).alias("text"))
     # All chunks are cut in one pass over the text; each gets the first characters of the next one as well.
     .withColumn("parts", F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk}}}"), F.lit(0)))
     .selectExpr("row", "id", f"""posexplode(transform(parts, (part, i) ->
         concat(part, left(coalesce(get(parts, i + 1), ''), {longest - 1})))) AS (part, text)""")
     .withColumn("part", F.col("part").cast("long"))
     .repartition("row", "part").write.parquet(path))
    chunks = docs.sparkSession.read.parquet(path)
    states = (chunks.select("row", "part", "text").mapInArrow(weigh, "row long, part long, matrix binary")
              .groupBy("row").applyInArrow(settle, "row long, part long, enter long, leave long"))
    parts = chunks.join(states, ["row", "part"]).select("row", "part", "text", "enter", "leave").mapInArrow(
        encode_chunks, "row long, part long, pieces array<int>")
    giant = (parts.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("part", "pieces"))).alias("parts"))
             .join(chunks.where("part = 0").select("row", "id"), "row")
             .select(F.col("id").alias(id_column), F.expr("flatten(parts.pieces)").alias("pieces")))
    return short.unionByName(giant)


def decoded(pieces: str, model_path: str):
    """Column with the text that a column of piece ids stands for."""
    piece_bytes = PieceCodec(Path(model_path).read_bytes()).piece_bytes()

    @F.arrow_udf(T.StringType())
    def decode(ids: pa.Array) -> pa.Array:
        bounds = np.cumsum([0, *(len(i) if i.is_valid else 0 for i in ids)])
        texts = joined_pieces(piece_bytes, ids.flatten().to_numpy(), bounds)
        return pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))

    return decode(F.col(pieces))


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as piece ids, with their number and a checksum of the text they decode to.

    ``tokenizer_dir`` holds the vocabulary file and defaults to the setting ``TOKENIZER_DIR``.
    """
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    encoded = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), model)
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces",
                          F.sha2(decoded("pieces", model), 256).alias("decoded_sha256"))
