"""The corpus operators as jobs over a folder of tables: each is a function of
(spark, folder) that reads the whole table it is meant for."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import (bpe, exact, minhash, neighbours, packing, privacy, ranking, substrings, subwords, toxicity,
                         whitening)

# Session setting that holds the secret key of surrogates.
PRIVACY_KEY = "kestrel.privacy.key"


def privacy_key(spark: SparkSession) -> str:
    """The session's key. Where none is set, a new secret one is drawn, so surrogates agree
    within a run only."""
    return spark.conf.get(PRIVACY_KEY, "") or token_hex(32)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = table(spark, base, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What removing passages of 100 bytes that occurred before leaves of each document."""
    return substrings.remove_repeats(table(spark, base, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, base: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return minhash.near_duplicates(table(spark, base, "documents"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 1024."""
    pieces = packing.pieces(table(spark, base, "documents"))
    return packing.pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def documents_without_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Every document with personal data replaced, and what was found."""
    return privacy.replace_personal(table(spark, base, "documents").select("doc_id", "text"),
                                    privacy_key(spark), entities_col="entities")


def word_codes(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's word-level codes and of the text they decode to."""
    return bpe.encode(table(spark, base, "documents").select("doc_id", "text")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of a fifth of them."""
    docs, held_out = table(spark, base, "documents").select("doc_id", "text"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, table(spark, base, "labels").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each that stays."""
    return exact.find_copies(table(spark, base, "documents"))


def matching_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return ranking.rank(table(spark, base, "documents"), table(spark, base, "benchmark"))


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every usable vector along the sixteen main components, with the figures of the fit."""
    rows, fit = whitening.whiten(table(spark, base, "embeddings").select("vec_id", "embedding"))
    explained = F.array(*map(F.lit, fit.explained)).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), "whitened", F.get(explained, F.col("at")).alias("explained"),
        F.lit(fit.identity_error).cast("double").alias("identity_error"))


def piece_codes(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's ids in a SentencePiece vocabulary and of the text they decode to."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return subwords.encode(table(spark, base, "documents").select("doc_id", "text")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
