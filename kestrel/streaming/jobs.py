"""Continuous jobs on Structured Streaming: a resumable word count, CSV-to-JSON
topic ETL, and daily deduplication with keyed state.

Each job reads a stream, keeps its source position and state in a
checkpoint folder, and writes through an idempotent sink, so it can be
stopped or fail at any point and be started again from the checkpoint
without losing or double counting input. ``run`` drives a query to the end
of the data available now (``availableNow``), which is also how a
scheduled incremental run works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import parse_reading, words
from ..session import shuffle_partitions
from ..sinks import topic as topic_sink
from .steps import PARTITIONS, StepTable, run, settings


# ---- resumable word count -------------------------------------------------------

def word_counts_stream(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Running word counts of a stream of text lines."""
    return (lines.select(F.explode(words(line_col)).alias("word")).where(F.col("word") != "")
            .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))


def resumable_word_count(lines: DataFrame, out_path: str, checkpoint: str,
                         line_col: str = "line") -> DataFrame:
    """Run the word count over everything available, resuming from the checkpoint, and return
    the counts. Each batch writes the new totals of its own words; a word's highest one stands."""
    spark = lines.sparkSession
    table = StepTable(spark, out_path, "word string, cnt long", ["word"])
    # Every batch opens and commits each partition of the stored counts, however small it is.
    with settings(spark, {PARTITIONS: min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)}):
        run(word_counts_stream(lines, line_col).writeStream.outputMode("update")
            .foreachBatch(lambda counts, batch_id: table.write(counts.withColumn("kind", F.lit("count")), batch_id))
            .option("checkpointLocation", checkpoint))
    return table.results().groupBy("word").agg(F.max("cnt").alias("cnt"))


# ---- CSV readings to JSON records -----------------------------------------------

def readings_to_json(lines: DataFrame, keep_id: str, line_col: str = "line",
                     key_col: str = "line_no") -> DataFrame:
    """Parse CSV reading lines, keep valid lines of one sensor, and shape
    them as messages: the JSON value has id, ts (as written) and temperature."""
    p = lines.select(key_col, parse_reading(line_col).alias("p"))
    kept = p.where(F.col("p.valid") & (F.col("p.id") == keep_id))
    value = F.to_json(F.struct(F.col("p.id").alias("id"), F.col("p.ts_raw").alias("ts"),
                               F.col("p.temperature").alias("temperature")))
    return topic_sink.messages(kept, F.col("p.id"), value, {key_col: F.col(key_col)})


def topic_etl(lines: DataFrame, keep_id: str, topic_path: str, checkpoint: str) -> None:
    """Continuously filter CSV readings to JSON records on an output topic."""
    topic_sink.publish(readings_to_json(lines, keep_id), topic_path, checkpoint)


# ---- daily deduplication with keyed state ---------------------------------------------

DEDUP_OUT = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("ts", T.LongType()),
    T.StructField("vc", T.DoubleType()), T.StructField("seq", T.LongType()),
    T.StructField("proc_ms", T.LongType())])
DEDUP_STATE = T.StructType([T.StructField("last_kept", T.LongType())])


def dedup_daily_stream(readings: DataFrame, silence: int = 86_400_000) -> DataFrame:
    """Streaming form of first-then-silence deduplication: per sensor, the
    state is the read time of the last kept reading; each micro-batch's rows
    are folded in arrival order. The state lives in the checkpoint, so a
    restart keeps suppressing."""

    def fn(key, pdfs, state):
        import pandas as pd
        last = state.get[0] if state.exists else None
        pdf = pd.concat(list(pdfs)).sort_values("seq", kind="stable")
        keep = []
        for i, c in enumerate(pdf["proc_ms"].tolist()):
            if last is None or c >= last + silence:
                keep.append(i)
                last = c
        if last is not None:
            state.update((int(last),))
        yield pdf.iloc[keep][[f.name for f in DEDUP_OUT.fields]]

    return readings.groupBy("id").applyInPandasWithState(
        fn, DEDUP_OUT, DEDUP_STATE, "append", "NoTimeout")


# ---- hot items on a stream --------------------------------------------------------

RANKED = "window_start long, window_end long, item_id long, cnt long, rk int"


def hot_items_stream(behavior: DataFrame, out_path: str, checkpoint: str, delay_s: int = 2,
                     n: int = 3):
    """Streaming form of the hot-item ranking: page views counted per item in
    30 s windows sliding by 10 s with a watermark of ``delay_s``; each window
    is ranked once, when the watermark closes it, and written to
    ``out_path``. Returns the finished query."""
    from .windows import rank_closed_windows, window_aggregate_stream
    pv = behavior.where(F.col("behavior") == "pv").select("item_id", "ts")
    counts = window_aggregate_stream(pv, ["item_id"], "ts", "s", 30, 10, delay_s,
                                     [F.count(F.lit(1)).alias("cnt")])

    table = StepTable(behavior.sparkSession, out_path, RANKED)

    def sink(ranked, batch_id):
        table.write(ranked.withColumn("kind", F.lit("ranking")), batch_id)

    return run(counts.writeStream.outputMode("append")
               .foreachBatch(rank_closed_windows(counts, "item_id", n, sink))
               .option("checkpointLocation", checkpoint))


def read_ranked_batches(spark: SparkSession, out_path: str) -> DataFrame:
    """The rankings written by :func:`hot_items_stream`."""
    return StepTable(spark, out_path, RANKED).results().drop("kind", "batch")
