"""Groups spelling variants of words: the frequent form and the rare ones that differ by one character.

Two words are near when one inserted, deleted or replaced character turns one into the other.  Every
word is marked with a terminator and written in all its rotations, so that the character at any place
of the word comes last in one of them.  Among the sorted rotations, words that differ only in that
character share everything before it, and so does the word that lacks the character, whose whole
rotation is that prefix.  A scan of each run of equal prefixes therefore meets all near words, and it
writes one row per word and run: how many neighbours the word has there, and the most frequent one.  A
run holds one word per character of the alphabet at most, so no run grows with the data.

Missing words are left out, an empty table gives an empty result, and columns other than the word are
never looked at.  Words may hold any character but the terminator, a line feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.storage import stored

#: Words with fewer characters or occurrences are left out.
LEAST_LENGTH, LEAST_COUNT = 6, 5
#: A word's form occurs this many times as often as the word, at least.
DOMINANCE = 5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_in(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(<id_column>, word)``: every run of Latin letters in the texts, with A-Z in lower case."""
    text = F.translate(F.col(text_column), _UPPER, _LOWER)
    return docs.select(id_column, F.explode(F.regexp_extract_all(text, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def near_words(counted: DataFrame) -> DataFrame:
    """``(word, n, n_near, form, form_n)`` of distinct words ``(word, n)``.

    ``n_near`` counts the near words; ``form`` is the most frequent of them, the smallest in code-point
    order if several are, and ``form_n`` its count.
    """
    marked = counted.withColumn("marked", F.concat("word", F.lit("\n"))).withColumn("size", F.length("word"))
    rotation = F.expr("concat(substring(marked, at + 2), substring(marked, 1, at))")
    # The character at the place is what a near word may have otherwise; the word as a whole lacks one there.
    edited = marked.withColumn("at", F.explode(F.expr("sequence(0, size - 1)"))).select(
        "word", "n", rotation.alias("prefix"), F.expr("substring(marked, at + 1, 1)").alias("last"))
    lacking = marked.withColumn("at", F.explode(F.expr("sequence(0, size)"))).select(
        "word", "n", F.expr("concat(substring(marked, at + 1), substring(marked, 1, at))").alias("prefix"),
        F.lit(None).cast("string").alias("last"))

    run = Window.partitionBy("prefix")
    scan = run.orderBy(F.desc("n"), "word")
    # Within a row of equal characters it makes no difference which one is missing: only the first counts.
    first_of_equals = F.expr("last <> right(prefix, 1)")
    met = edited.unionByName(lacking).select(
        "word", "n", "last", first_of_equals.alias("counts"),
        F.count("last").over(run).alias("edited"), F.count_if(first_of_equals).over(run).alias("longer"),
        F.bool_or(F.col("last").isNull()).over(run).alias("shorter"), F.row_number().over(scan).alias("rank"),
        F.struct(-F.first("n").over(scan.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
                 F.first("word").over(scan.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("top"),
        F.when(F.lead("n").over(scan).isNotNull(), F.struct(-F.lead("n").over(scan), F.lead("word").over(scan))).alias("next"))
    return (met.withColumn("near", F.expr("if(last IS NULL, longer, edited - 1 + int(shorter AND counts))"))
            .withColumn("best", F.when(F.col("rank") == 1, F.col("next")).otherwise(F.col("top")))
            .groupBy("word", "n").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
            .selectExpr("word", "n", "n_near", "best.col2 AS form", "-best.col1 AS form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``(word, form)``: the last word that following the forms leads to.

    Every form must be more frequent than its word, so that no chain closes.  Each round doubles the
    steps taken, so a chain needs as many rounds as the logarithm of its length.
    """
    ahead = stored(forms.selectExpr("word", "form AS root").where("root IS NOT NULL"), "spelling-roots")
    while True:
        after = ahead.selectExpr("word AS root", "root AS later")
        if ahead.join(after, "root", "left_semi").isEmpty():
            return ahead
        ahead = stored(ahead.join(after, "root", "left").selectExpr("word", "coalesce(later, root) AS root"), "spelling-roots")


def group_variants(words: DataFrame, word_column: str = "word", least_length: int = LEAST_LENGTH,
                   least_count: int = LEAST_COUNT, dominance: float = DOMINANCE) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each distinct word of a table with one row per occurrence.

    Only words with at least ``least_length`` characters and ``least_count`` occurrences (``n``) count.
    ``form`` is the most frequent near word if it occurs at least ``dominance`` times as often, else
    null; ``root`` is the last word that following the forms leads to, the word itself if it has none.
    """
    word = F.col(word_column)
    counted = stored(words.select(word.alias("word")).where(F.length(word) >= least_length)
                     .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count), "spelling-words")
    near = near_words(counted)
    follows = F.col("form_n") >= dominance * F.col("n")
    formed = stored(near.select("word", "n", "n_near", F.when(follows, F.col("form")).alias("form"),
                                F.when(follows, F.col("form_n")).alias("form_n")), "spelling-forms")
    return (formed.join(roots(formed), "word", "left")
            .selectExpr("word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"))


def group_document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_variants(words_in(spark.read.parquet(f"{data_dir}/documents.parquet")))
