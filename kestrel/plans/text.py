"""Jobs over a free text file (``text_lines``: line, line_no). Words are the
maximal runs of characters other than space, comma and tab, compared
exactly (case and Unicode kept)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import words
from ..sources import read_feed


def line_tokens(spark: SparkSession, base: str) -> DataFrame:
    """One row per word occurrence: line_no, pos (0-based within the line), word."""
    tl = read_feed(spark, base, "text_lines")
    return (tl.select("line_no", F.posexplode(words("line")).alias("pos", "word"))
            .where(F.col("word") != "").select("line_no", F.col("pos").cast("int"), "word"))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each word over all lines (map-side combined per task,
    so frequent words do not concentrate rows in one task)."""
    tl = read_feed(spark, base, "text_lines")
    return (tl.select(F.explode(words("line")).alias("word")).where(F.col("word") != "")
            .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))


def distinct_words_first_seen(spark: SparkSession, base: str) -> DataFrame:
    """Each word once, at its first occurrence (line_no, then position)."""
    first = (line_tokens(spark, base).groupBy("word")
             .agg(F.min(F.struct("line_no", "pos")).alias("_f")))
    return first.select("word", "_f.line_no", "_f.pos")


def keyword_lines(spark: SparkSession, base: str, keyword: str = "stream") -> DataFrame:
    """Lines containing ``keyword`` as a case-sensitive substring."""
    tl = read_feed(spark, base, "text_lines")
    return tl.where(F.col("line").contains(keyword)).select("line_no", "line")
