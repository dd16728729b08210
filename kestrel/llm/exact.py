"""Exact deduplication of documents by recipes of content-defined chunks.

A text is cut where its own content says so (at the first sentence or line end
after ``CHUNK`` characters), so equal stretches of different texts give equal
chunks. Each chunk gets a short identifier, verified against the chunk's SHA-256
over the whole corpus, and a document is compared as the ordered list of its
chunks' identifiers. Texts are read once and never shuffled; everything runs on
SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.rows import col
from kestrel.session import stage

# Least characters of a chunk; one without a sentence end is cut at eight times as many.
CHUNK = 2048
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """A-Z in lower case, all else as it is; null becomes empty. Texts of ASCII
    alone take the faster general function."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _LOWER))


def chunks(text: Column, least: int = CHUNK) -> Column:
    """The chunks of a text in order; together they are the text."""
    most = 8 * least
    pattern = f"(?s).{{{least},{most}}}?[\\n.!?]|.{{1,{most}}}"
    return F.when(F.char_length(text) <= least, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = CHUNK) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    Returns one row per document: the id, ``keep_id`` (the group's largest id),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text. A
    document is an (id, text) pair: a row repeated as a whole counts once, while
    one id with two texts makes two documents. Null texts are empty; a null id
    stays only if no copy has an id. Other columns are ignored.
    """
    text = normalised(col(text_col))
    recipes = (docs.select(col(id_col).alias("id"), text.alias("text"))
               .select("id", F.sha2("text", 256).alias("text_sha256"), chunks(F.col("text"), least).alias("chunks"))
               .select("id", "text_sha256", F.transform("chunks", lambda c: F.struct(
                   F.xxhash64(c).alias("chunk"), F.unhex(F.sha2(c, 256)).alias("digest"))).alias("recipe")))
    recipes = stage(recipes, "recipes")

    # Verify the identifiers: one that stands for two different chunks (64 bits make
    # that rare) doesn't decide, and texts that hold it are told apart by their digest.
    parts = recipes.select("text_sha256", F.explode("recipe").alias("part")).select("text_sha256", "part.*")
    unclear = parts.groupBy("chunk").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
    doubtful = (parts.join(unclear.where("low <> high"), "chunk", "left_semi")
                .select("text_sha256", F.col("text_sha256").alias("exact")).distinct())

    documents = (recipes.select("id", "text_sha256", F.col("recipe.chunk").alias("recipe")).distinct()
                 .join(doubtful, "text_sha256", "left").withColumn("exact", F.coalesce("exact", F.lit(""))))
    groups = documents.groupBy("recipe", "exact").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return (documents.join(groups, ["recipe", "exact"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of docs that :func:`find_copies` keeps, a repeated row once, with their columns."""
    def key(sha: Column) -> Column:
        return F.concat_ws(":", sha, F.coalesce(col(id_col).cast("string"), F.lit("no id")))
    kept = find_copies(docs, id_col, text_col).where("kept").select(key(F.col("text_sha256")).alias("_key"))
    keyed = docs.select(key(F.sha2(normalised(col(text_col)), 256)).alias("_key"), F.struct("*").alias("row"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select("row.*")
