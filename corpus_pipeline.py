"""From raw documents to training sequences: drop toxic documents, exact copies and
near-duplicates, replace personal data, and pack what is left.

Each stage is a function of (spark, docs, base) that works on what the stage before
it kept; ``base`` is the folder of tables, which holds the labels. All but the last return
the columns of docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import exact, minhash, packing, privacy, toxicity
from kestrel.llm.jobs import privacy_key, table
from kestrel.session import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return toxicity.drop_toxic(docs, toxicity.fit(docs, table(spark, base, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return exact.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return minhash.drop_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    changed = privacy.replace_personal(docs, privacy_key(spark))
    return changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return packing.pack(packing.pieces(docs))


STAGES = [("toxicity", drop_toxic), ("exact dedup", drop_copies), ("near-duplicates", drop_near_duplicates),
          ("personal data", replace_personal_data), ("packing", pack_sequences)]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents table, each written to the shared work folder and read again."""
    docs = table(spark, base, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, base), "corpus-" + name.replace(" ", "-"))
    return docs
