"""Streams read in steps: each micro-batch settles what it can and hands the rest on.

A step takes the new rows and those left open before, and gives every row a ``kind``. Rows of
kind ``open`` meet the next batch; all others are results, each kind in a folder of its own.
What stays open is bounded by the job's delay, not by the length of the stream, so steps are
ordinary DataFrame code that Spark spreads and spills as in any batch job.

The rows of a batch lie in the folder of its number. A batch that failed half-way runs again
from the same rows and writes the same results once more; readers count equal rows of one
batch once. So a stop or failure at any point neither loses nor doubles a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OPEN = "open"
_DONE = "done"  # one empty row that every batch writes, so that the last one is known
PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str | int]) -> Iterator[None]:
    """Session settings for the queries started within."""
    before = {k: spark.conf.get(k) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def run(query_builder, timeout_s: float | None = None):
    """Start a query and wait for it to finish its available input."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination(timeout_s) if timeout_s else q.awaitTermination()
    if q.isActive:
        q.stop()
    return q


class StepTable:
    """The rows that a stream's steps wrote to a folder. ``schema`` leaves out ``kind`` and
    ``batch``. Rows of a batch count once if they are equal, or equal in ``key`` if given."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: list[str] | None = None):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), f"{schema}, kind string"
        self.key = key and [*key, "kind"]
        self.write(spark.createDataFrame([], self.schema), -1)  # what the first batch finds

    def write(self, rows: DataFrame, batch_id: int) -> None:
        done = self.spark.createDataFrame([(_DONE,)], "kind string")
        rows.unionByName(done, allowMissingColumns=True).write.mode("append").partitionBy("kind").parquet(
            f"{self.path}/batch={batch_id}")

    def _read(self) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, batch long").parquet(self.path)

    def results(self, before: int | None = None) -> DataFrame:
        """What all batches settled, or those before one."""
        rows = self._read().where(~F.col("kind").isin(OPEN, _DONE))
        rows = rows if before is None else rows.where(F.col("batch") < before)
        return rows.dropDuplicates(self.key and [*self.key, "batch"])

    def last(self) -> int:
        return self._read().where(F.col("kind") == _DONE).agg(F.max("batch")).first()[0]

    def left_open(self, batch_id: int) -> DataFrame:
        """What a batch handed on."""
        rows = self.spark.read.schema(self.schema).parquet(f"{self.path}/batch={batch_id}")
        return rows.where(F.col("kind") == OPEN).dropDuplicates(self.key).drop("kind")


def run_steps(stream: DataFrame, path: str, schema: str,
              step: Callable[[DataFrame, DataFrame, Callable[[], DataFrame]], DataFrame],
              key: list[str] | None = None, checkpoint: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Run ``step(new rows, open rows, results)`` over everything available in the stream, going
    on from the last run over the same path; ``results()`` reads what earlier batches settled.
    Returns the results so far (with ``kind`` and ``batch``) and the rows still open."""
    table = StepTable(stream.sparkSession, path + "/rows", schema, key)

    def add(batch: DataFrame, batch_id: int) -> None:
        table.write(step(batch, table.left_open(batch_id - 1), lambda: table.results(batch_id)), batch_id)
    run(stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint or path + "/checkpoint"))
    return table.results(), table.left_open(table.last())
