"""Licence texts and notices in documents, found by looking up canonical digests.

A text is made canonical: copyright lines go, letters become lower case, equivalent spellings
become one, and only words and digits are left.  Its digest is then joined to the digests of known
licences.  The whole text of a document is looked up, and so is each of its paragraphs and lines, since
notices mostly stand on a line of their own.  Licences of several lines are looked up wherever their first
and last words stand as far apart as they should, so a title before them or other text around them does
not matter.

Missing and empty texts match nothing.  Rows that share an id are taken together, also those
without an id.  An empty table gives an empty result, and columns other than the id and the text are
never looked at.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.llm.license_texts import TITLES, known_texts
from kirana.llm.storage import in_small_batches

#: Spellings that mean the same.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "acknowledgement": "acknowledgment", "noncommercial": "non commercial", "noninfringement": "non infringement",
    "gplv2": "gpl version 2", "gplv3": "gpl version 3", "lgplv3": "lgpl version 3", "agplv3": "agpl version 3",
    "v2": "version 2", "v3": "version 3", "organisation": "organization", "favour": "favor", "whilst": "while",
    "holder": "owner", "holders": "owners", "https": "http",
}
#: Words that do not tell licences apart.
FILLERS = ("the", "a", "an", "of", "terms", "and", "or")
_WRITTEN = SPELLINGS | dict.fromkeys(FILLERS, "")
#: List items of licences that begin with "(c)" are no copyright lines.
_COPYRIGHT = re.compile(r"\W*(copyright\W*(\(c\)|©|\d{4})|\(c\)(?! (?:you must|under patent) )|©|all rights reserved)")
_WORD = re.compile(r"[^\W_]+")


def canonical_lines(text: str) -> list[str]:
    """The words of each line that tell licences apart; a copyright line has none."""
    return ["" if _COPYRIGHT.match(line) else
            " ".join(filter(None, [_WRITTEN.get(w, w) for w in _WORD.findall(line)]))
            for line in text.lower().splitlines()]


def canonical(lines: list[str]) -> str:
    """Canonical lines as one text."""
    return " ".join(filter(None, lines))


def parts_of(text: str) -> tuple[str, set[str]]:
    """The canonical text, and those of its paragraphs and lines."""
    lines, inner = canonical_lines(text), set()
    start = 0
    for end, line in enumerate([*text.splitlines(), ""]):
        if not line.strip():
            inner.add(canonical(lines[start:end]))
            start = end
    return canonical(lines), inner | set(lines)


#: Letters at either end of a licence that have to agree before its digest is taken.
ENDS = 40


def runs_of(full: str, shapes: list[tuple[str, str, int]]) -> Iterator[tuple[int, int]]:
    """Where a canonical text may hold a licence, given the first letters, last letters and length of each."""
    for head, tail, length in shapes:
        at = full.find(head)
        while at >= 0:
            end = at + length
            if full.endswith(tail, at, end) and full[at - 1: at] in ("", " ") and full[end: end + 1] in ("", " "):
                yield at, end
            at = full.find(head, at + 1)


def digest_of(canonical_text: str) -> bytes:
    """The digest that licences are looked up by."""
    return hashlib.sha256(canonical_text.encode()).digest()


def find_licenses(docs: DataFrame, known: list[tuple[str, str]] | None = None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``(<id_column>, license, whole_text)`` for every licence in a text.

    ``whole_text`` tells whether the text is nothing but the licence.  ``known`` holds licence ids
    and texts and defaults to those of :mod:`kirana.llm.license_texts`.
    """
    spark = docs.sparkSession
    texts = sorted({(parts_of(text)[0], licence) for licence, text in known or known_texts()})
    table = spark.createDataFrame([(bytearray(digest_of(t)), licence) for t, licence in texts],
                                  "digest binary, license string")
    lengths = {len(t) for t, _ in texts} - {0}  # only a text of one of these lengths can be a known one
    long = {parts_of(text)[0] for _, text in known or known_texts() if "\n" in text.strip()} - {""}
    shapes = sorted({(t[:ENDS], t[-ENDS:], len(t)) for t in long})
    titles = {"", *(parts_of(title)[0] for title in TITLES)}
    docs = in_small_batches(docs).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, whole = [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                full, inner = parts_of(text or "")
                for part in inner | {full}:
                    if len(part) in lengths:
                        rows.append(row)
                        found.append(digest_of(part))
                        whole.append(part == full)
                for start, end in runs_of(full, shapes):
                    rows.append(row)
                    found.append(digest_of(full[start:end]))
                    whole.append(end == len(full) and full[:start].strip() in titles)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(found, pa.binary()),
                 pa.array(whole, pa.bool_())], ["id", "digest", "whole"])

    schema = T.StructType([docs.schema["id"], T.StructField("digest", T.BinaryType()),
                           T.StructField("whole", T.BooleanType())])
    # The table of known licences has a fixed size of some hundred rows.
    return (docs.mapInArrow(parts, schema).join(F.broadcast(table), "digest")
            .groupBy(F.col("id").alias(id_column), "license").agg(F.max("whole").alias("whole_text")))


def find_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are, or hold, a known licence or licence notice."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
