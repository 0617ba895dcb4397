"""Benchmark passages in training texts, found by spaced seeds.

A seed hashes the words at some positions of a stretch of text and ignores the others, as a fixed
mask says.  Replaced words thus leave enough seeds untouched to meet those of the benchmark.  Where
a text and a benchmark item share a seed, their words are laid side by side, and the text counts as
contaminated if at least ``EQUAL`` of some ``WINDOW`` consecutive words agree.

Words are compared in lower case and split at white space.  Items with fewer than ``WINDOW``
words count only where they stand whole and unchanged.  Missing and empty texts match nothing.  Repeated rows
give repeated results, and ids are passed through as they are.  Columns other than those named are
never looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.llm.storage import in_small_batches
from kirana.llm.words import mix, shingles, words_of

#: Positions that count (1) and are ignored (0).  However three of 13 words are replaced, at least
#: one of these fits between them.
MASKS = ("111011", "1010000111", "1100100011")
WINDOW, EQUAL = 13, 10
#: Words of benchmark items that are sent to the tasks at once; more take further passes.
BLOCK_WORDS = 500_000
_FILTER_BITS = 24


def seeds(words: np.ndarray, mask: int) -> np.ndarray:
    """The hash of each position's seed under one of the masks."""
    n = len(words) - len(MASKS[mask]) + 1
    out = np.full(max(n, 0), mask + 1, np.uint64)
    for place, counts in enumerate(MASKS[mask]):
        if counts == "1" and n > 0:
            out = out * np.uint64(0xD6E8FEB86659FD93) + words[place: n + place]
            out ^= out >> np.uint64(32)
    return mix(out)


def _before(own: np.ndarray, starts: np.ndarray, nothing: int) -> np.ndarray:
    """The seed one place earlier; ``nothing`` where a text starts."""
    out = np.concatenate([own[:1], own[:-1]])
    out[starts[starts < len(own)]] = nothing
    return out


class Benchmark:
    """Seeds and words of a block of benchmark items."""

    def __init__(self, items: list[np.ndarray]):
        self.items = items
        parts = [(seeds(words if len(words) >= WINDOW else words[:0], m), i) for i, words in enumerate(items) for m in range(len(MASKS))]
        none = np.zeros(0, np.uint64)
        hashes = np.concatenate([p for p, _ in parts] + [none])
        before = np.concatenate([_before(p, np.zeros(1, int), 0) for p, _ in parts] + [none])
        self.seeds, number = np.unique(hashes, return_inverse=True)
        keys = self._keys(number, before)
        order = np.argsort(keys)
        self.keys, self.first = keys[order], np.searchsorted(number[order], np.arange(len(self.seeds) + 1))
        self.item = np.repeat([i for _, i in parts], [len(p) for p, _ in parts]).astype(np.int64)[order]
        self.place = np.concatenate([np.arange(len(p)) for p, _ in parts] + [np.zeros(0, np.int64)])[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.seeds >> np.uint64(64 - _FILTER_BITS)] = True
        self.short = {}
        for size in sorted({len(words) for words in items if 0 < len(words) < WINDOW}):
            own = np.array([i for i, words in enumerate(items) if len(words) == size])
            hashes = np.concatenate([shingles(items[i], size) for i in own])
            order = np.argsort(hashes)
            self.short[size] = hashes[order], own[order]

    def whole(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Like :meth:`overlaps`, for short items: where each stands first in a text."""
        for size, (hashes, items) in self.short.items():
            if len(words) < size:
                continue
            runs = shingles(words, size)
            low = np.searchsorted(hashes, runs)
            at = np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == runs)
            text = np.searchsorted(first, at, side="right") - 1
            inside = at + size <= first[text + 1]
            at, text = at[inside], text[inside]
            _, once = np.unique(np.stack([text, low[at]], axis=1), axis=0, return_index=True)
            for t, place in zip(text[once].tolist(), at[once].tolist()):
                for item in items[low[place]: np.searchsorted(hashes, runs[place], side="right")].tolist():
                    yield t, item, int(place - first[t]), size

    @staticmethod
    def _keys(number: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Sort key of a seed: its number, then the seed before it."""
        return number.astype(np.uint64) << np.uint64(36) | before >> np.uint64(28)

    def hits(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word, item and the item's word where a run of shared seeds begins.

        Where the seeds before are equal as well, the run began earlier, with the same shift between text
        and item.  Leaving these out keeps a word that is repeated in both from meeting itself every time.
        """
        found = []
        for mask in range(len(MASKS)):
            own = seeds(words, mask)
            at = np.flatnonzero(self.filter[own >> np.uint64(64 - _FILTER_BITS)])
            number = np.searchsorted(self.seeds, own[at])
            known = number < len(self.seeds)
            known[known] = self.seeds[number[known]] == own[at[known]]
            at, number = at[known], number[known]
            keys = self._keys(number, _before(own, first, 1 << 63)[at])
            # Entries of the same seed, but for the part of them that has the same seed before it.
            spans = ((self.first[number], np.searchsorted(self.keys, keys, side="left")),
                     (np.searchsorted(self.keys, keys, side="right"), self.first[number + 1]))
            for low, high in spans:
                times = high - low
                entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
                found.append((np.repeat(at, times), self.item[entry], self.place[entry]))
        return tuple(np.concatenate(c) for c in zip(*found))

    def overlaps(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(text, item, first equal word, equal words)`` of contaminated texts, the best of each pair."""
        at, item, place = self.hits(words, first)
        text = np.searchsorted(first, at, side="right") - 1
        # Seeds with the same shift between text and item belong to one alignment.
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for t, i, shift in np.unique(np.stack([text, item, at - place], axis=1), axis=0).tolist():
            own = self.items[i]
            low, high = max(first[t], shift), min(first[t + 1], shift + len(own))
            equal = np.concatenate([[0], np.cumsum(words[low:high] == own[low - shift: high - shift])])
            if high - low >= WINDOW:
                inside = np.flatnonzero(equal[WINDOW:] - equal[:-WINDOW] >= EQUAL)
                if len(inside):
                    n = int(equal[inside[-1] + WINDOW] - equal[inside[0]])
                    best[t, i] = max(best.get((t, i), (0, 0)), (n, -int(low - first[t] + inside[0])))
        for (t, i), (n, start) in best.items():
            yield t, i, -start, n
        yield from self.whole(words, first)


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and words of the items, in blocks of a bounded number of words."""
    ids, items, size = [], [], 0
    for row in benchmark.toLocalIterator():
        for _, words in words_of(pc.utf8_lower(pa.array([row[1]], pa.string()))):
            if len(words.hashes):
                ids.append(row[0])
                items.append(words.hashes)
                size += len(words.hashes)
        if size >= BLOCK_WORDS:
            yield ids, items
            ids, items, size = [], [], 0
    yield ids, items


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``(<id_column>, <item_column>, first_word, equal_words)`` for each text that holds part of an item.

    Clean texts have no row.  ``first_word`` is the place in the text where the overlap begins.
    """
    docs = in_small_batches(docs).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    benchmark = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text"))
    schema = T.StructType([T.StructField(id_column, docs.schema["id"].dataType),
                           T.StructField(item_column, benchmark.schema["item"].dataType),
                           T.StructField("first_word", T.LongType()), T.StructField("equal_words", T.LongType())])

    def search(ids: list, items: list[np.ndarray]) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Benchmark(items)
            for batch in batches:
                found = [(low + text, ids[item], start, n) for low, words in words_of(pc.utf8_lower(batch.column(1)))
                         for text, item, start, n in known.overlaps(words.hashes, words.first)]
                text, item, start, n = zip(*found) if found else ((),) * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text, pa.int64())), pa.array(item, item_type),
                     pa.array(start, pa.int64()), pa.array(n, pa.int64())], names)

        return docs.mapInArrow(find, schema)

    item_type = pa.int64() if isinstance(schema[1].dataType, (T.LongType, T.IntegerType)) else pa.string()
    names = schema.names
    out = None
    for ids, items in _blocks(benchmark):
        part = search(ids, items)
        out = part if out is None else out.unionByName(part)
    return out


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the size of the overlap."""
    return find_contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                              spark.read.parquet(f"{data_dir}/benchmark.parquet"))
