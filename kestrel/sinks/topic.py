"""Topics: publish rows as keyed messages and read them back.

With the Kafka connector on the classpath a topic is a Kafka topic
(``kafka.bootstrap.servers`` given). Without it, a topic is a folder written
by Spark's file sink: each message is a row (key, value, headers) and the
sink's commit log gives the same no-loss, no-duplicate guarantee across
restarts as a transactional producer with a checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
])


def to_json_value(*cols: str) -> Column:
    """A JSON object of the given columns; nulls are written as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def messages(df: DataFrame, key: Column | None, value: Column,
             headers: dict[str, Column] | None = None) -> DataFrame:
    """Shape rows as messages: string key, string value, string headers."""
    h = (F.create_map(*[x for k, c in headers.items() for x in (F.lit(k), c.cast("string"))])
         if headers else F.lit(None).cast(MESSAGE["headers"].dataType))
    return df.select((key.cast("string") if key is not None else F.lit(None).cast("string"))
                     .alias("key"), value.cast("string").alias("value"), h.alias("headers"))


def publish(msgs: DataFrame, topic_path: str, checkpoint: str,
            kafka_servers: str | None = None, topic: str | None = None) -> None:
    """Write messages to a topic. Streaming inputs run to the end of their
    available data with a checkpoint, so a restart resumes without loss or
    duplicates."""
    if kafka_servers:
        headers = F.transform(F.map_entries("headers"), lambda h: F.struct(
            h["key"].alias("key"), h["value"].cast("binary").alias("value")))
        kmsgs = msgs.select("key", "value", headers.alias("headers"))
        if msgs.isStreaming:
            (kmsgs.writeStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
             .option("topic", topic).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start().awaitTermination())
        else:
            (kmsgs.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
             .option("topic", topic).save())
        return
    if msgs.isStreaming:
        q = (msgs.writeStream.format("json").option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start(topic_path))
        q.awaitTermination()
    else:
        msgs.write.mode("append").json(topic_path)


def read_topic(spark: SparkSession, topic_path: str) -> DataFrame:
    """All committed messages of a file-backed topic."""
    return spark.read.schema(MESSAGE).json(topic_path)


def stream_topic(spark: SparkSession, topic_path: str) -> DataFrame:
    """A file-backed topic as a stream of messages."""
    return spark.readStream.schema(MESSAGE).json(topic_path)


def read_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
               stream: bool = True) -> DataFrame:
    """A Kafka topic as (key, value, partition, offset, timestamp) strings and
    numbers; needs the Kafka connector on the classpath. ``starting`` is
    earliest or latest (a streaming checkpoint then carries the position)."""
    r = spark.readStream if stream else spark.read
    df = (r.format("kafka").option("kafka.bootstrap.servers", servers)
          .option("subscribe", topic).option("startingOffsets", starting).load())
    return df.select(F.col("key").cast("string").alias("key"),
                     F.col("value").cast("string").alias("value"),
                     "partition", "offset", "timestamp")
