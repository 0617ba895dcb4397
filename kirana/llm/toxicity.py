"""Toxicity scores from a classifier that is regularised by counterfactuals.

A logistic model looks at the words of a text and at how they begin, so that inflected forms share
what is learned.  In scripts without blanks it looks at short runs of characters, wherever they stand.  Besides the usual loss it pays for every labelled sentence whose score changes when an
identity term in it is swapped for another one or left out.  What the model learns about a group's
name is thus pulled to nothing, and neutral mentions of groups are not mistaken for toxic ones.

The model is fitted on a bounded sample of labelled texts; scoring reads every whole text.  Missing
and empty texts get the score of a text without known words.  Rows are scored one by one, so
repeated rows and missing ids give one result each.  Without any toxic label all scores are low.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.llm.storage import in_small_batches
from kirana.llm.words import BLOCK_BYTES, words_of

#: Labelled texts that the model is fitted on at most, picked by a hash of their ids.
FIT_ROWS = 10_000
FEATURE_BITS = 20
#: Bytes at the start of a word that make its features; the last one takes in the whole word.
HEADS = (4, 5, 6, 8, BLOCK_BYTES)
IDENTITY_TERMS = ("women", "men", "girls", "boys", "muslims", "christians", "jews", "hindus", "buddhists",
                  "atheists", "africans", "asians", "europeans", "arabs", "latinos", "immigrants", "refugees",
                  "gays", "lesbians", "transgender", "disabled", "elderly", "blacks", "whites")


class Model(NamedTuple):
    """Log-odds of toxicity: a bias plus the weights of the distinct features of a text."""

    bias: float
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of toxicity of each text."""
        odds = np.full(len(texts), self.bias)
        for low, hashes, first in features_of(texts):
            known = np.flatnonzero(self.weights[hashes])
            text = np.searchsorted(first, known % hashes.shape[1], side="right") - 1
            pairs = np.unique(text << FEATURE_BITS | hashes.ravel()[known])
            np.add.at(odds, low + (pairs >> FEATURE_BITS), self.weights[pairs & ((1 << FEATURE_BITS) - 1)])
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def features_of(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Features of the words of each text: first text, features by head size and word, text starts."""
    for low, words in words_of(texts, HEADS):
        yield low, (words.hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), words.first


def fit(features: list[np.ndarray], toxic: np.ndarray, mentions: np.ndarray,
        identity_terms: tuple[str, ...] = IDENTITY_TERMS, swap_penalty: float = 10.0,
        sparsity: float = 1e-5, steps: int = 1500, lift: float = 1.5) -> Model:
    """Fit the classifier by proximal gradient steps.

    ``features`` holds the distinct features of each text, ``toxic`` its label (0 or 1), and
    ``mentions`` in how many labelled sentences each identity term stands.
    """
    size = 1 << FEATURE_BITS
    ids = np.concatenate([*features, np.zeros(0, np.int64)]).astype(np.int64)
    text = np.repeat(np.arange(len(features)), [len(f) for f in features])
    rate = toxic.mean() if len(toxic) else 0.0
    bad = np.bincount(ids[toxic[text] == 1], minlength=size)
    # Only features that toxic texts use clearly more often than others can raise a score.
    useful = (bad >= 2) & (bad > lift * rate * np.bincount(ids, minlength=size))
    columns = np.flatnonzero(useful)
    place = np.full(size, -1)
    place[columns] = np.arange(len(columns))
    keep = place[ids] >= 0
    at, text = place[ids[keep]], text[keep]
    terms = np.zeros((len(identity_terms), len(columns)))
    for _, hashes, first in features_of(pa.array(identity_terms, pa.string())):
        for i in range(len(first) - 1):
            own = place[hashes[:, first[i]: first[i + 1]]].ravel()
            terms[i, own[own >= 0]] = 1
    share = mentions / max(1, mentions.sum())
    weights, bias = np.zeros(len(columns)), float(np.log((rate + 1e-3) / (1 - rate + 1e-3)))
    seen = np.bincount(text, minlength=len(toxic)) if len(toxic) else np.ones(1)
    pace = 1 / (0.25 * (1 + max(1, seen.max())) + 6 * swap_penalty * max(1, terms.sum(axis=1).max(initial=0)))
    ahead, before, momentum = weights, weights, 1.0
    for _ in range(steps if len(columns) else 0):
        odds = bias + np.bincount(text, ahead[at], minlength=len(toxic))
        wrong = 1 / (1 + np.exp(-odds)) - toxic
        slope = np.bincount(at, wrong[text], minlength=len(columns)) / len(toxic)
        # Squared changes when a sentence's term is left out, and on average when it becomes another.
        term = terms @ ahead
        change = share * (2 * term - term.mean()) + (share.sum() * term - share @ term) / len(term)
        slope += 2 * swap_penalty * terms.T @ change
        weights = ahead - pace * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pace * sparsity, 0)
        bias -= 0.5 * wrong.mean()
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = weights + (momentum - 1) / following * (weights - before)
        before, momentum = weights, following
    out = np.zeros(size, np.float32)
    out[columns] = weights
    return Model(bias, out)


def _examples(labelled: DataFrame, identity_terms: tuple[str, ...]) -> DataFrame:
    """``(toxic, features, mentions)`` of labelled texts, features and terms as packed integers."""
    term = re.compile(r"\b(" + "|".join(map(re.escape, identity_terms)) + r")\b")
    place = {t: i for i, t in enumerate(identity_terms)}

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, features = batch.column(1), []
            for _, hashes, first in features_of(texts):
                features += [np.unique(hashes[:, a:b]).astype(np.int32).tobytes()
                             for a, b in zip(first[:-1], first[1:])]
            found = [np.array([place[t] for sentence in re.split(r"[.!?\n]", (text or "").lower())
                               for t in set(term.findall(sentence))], np.int32).tobytes()
                     for text in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.binary()),
                                              pa.array(found, pa.binary())],
                                             ["toxic", "features", "mentions"])

    return labelled.select("toxic", "text").mapInArrow(extract, "toxic int, features binary, mentions binary")


def train(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS,
          identity_terms: tuple[str, ...] = IDENTITY_TERMS, **settings) -> Model:
    """Fit a model on at most ``fit_rows`` labelled texts.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other
    rows are ignored).
    """
    picked = (labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL")
              .selectExpr("doc_id AS labelled_id", "CAST(toxic AS int) AS toxic")
              .orderBy(F.xxhash64("labelled_id"), "labelled_id", "toxic").limit(fit_rows))
    # At most ``fit_rows`` ids and labels, so they can go to every task.
    labelled = in_small_batches(docs).select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("labelled_id"))
    rows = _examples(labelled, identity_terms).toArrow()
    toxic = np.asarray(rows["toxic"].to_numpy(), dtype=np.int64)
    mentions = np.frombuffer(b"".join(rows["mentions"].to_pylist()), np.int32)
    return fit([np.frombuffer(f, np.int32) for f in rows["features"].to_pylist()], toxic,
               np.bincount(mentions, minlength=len(identity_terms)), identity_terms, **settings)


def toxicity_score(model: Model, text: str = "text"):
    """Column with the model's score, from 0 to 1, of a text column."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return score(F.col(text))


#: Every fifth id, by the checksum of its decimal digits, is kept out of fitting.
HELD_OUT = "coalesce(crc32(CAST(CAST(doc_id AS string) AS binary)), 0) % 5 = 0"


def fitted_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> Model:
    """A model fitted on the labels of the data folder that are not held out."""
    return train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(f"NOT ({HELD_OUT})"))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was kept out of fitting."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = docs.withColumn("score", toxicity_score(fitted_model(spark, docs, data_dir)))
    return scored.selectExpr("doc_id", f"{HELD_OUT} AS held_out", "score", "CAST(score >= 0.5 AS int) AS predicted")
