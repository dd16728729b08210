"""How much text a Python worker gets at once, on made-up texts."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from kestrel.llm import minhash, packing, toxicity
from kestrel.llm.rows import map_batches

SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture()
def default_size(spark):
    """Spark's own batch size, as in a new session."""
    before = spark.conf.get(SIZE)
    spark.conf.unset(SIZE)
    yield
    spark.conf.set(SIZE, before)


def largest_batch(docs):
    def run(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], names=["size"])
    return docs.mapInArrow(run, "size long").agg(F.max("size")).first()[0]


def test_texts_come_in_small_batches(spark, default_size):
    docs = spark.range(0, 6000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("some text "), 200).alias("text"))
    assert largest_batch(docs) > 10_000_000

    def run(batches):
        for batch in batches:
            yield [pa.array([batch.nbytes])]
    sizes = [r["size"] for r in map_batches(docs, run, [StructField("size", LongType())]).collect()]
    assert sum(sizes) > 12_000_000 and max(sizes) < 5_000_000


@pytest.mark.parametrize("operator", [
    packing.pieces, minhash.near_duplicates,
    lambda docs: toxicity.fit(docs, docs.select("doc_id", F.lit(1).alias("toxic")))])
def test_operators_ask_for_small_batches(spark, default_size, operator):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    operator(docs)
    assert largest_batch(spark.range(0, 6000, 1, 1).select(F.repeat(F.lit("some text "), 200))) < 5_000_000
