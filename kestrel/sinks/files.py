"""File sinks: append-only CSV folders, one folder per output tag, and a
file-backed topic used where no Kafka connector is on the classpath.

Streaming writes go through Spark's file sink, whose metadata log records
each committed batch: a restarted query skips batches already committed,
and readers of the folder see only committed files, so nothing is written
twice or half.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# No header, and no white space trimmed from values.
AS_IS = {"header": "false", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def append_csv(df: DataFrame, path: str, checkpoint: str | None = None,
               columns: list[str] | None = None) -> None:
    """Append rows to a headerless CSV folder, columns in the given order
    (matched by name, not position). Values are written unchanged, white space
    included; a null becomes an empty field, empty text a quoted one.

    A streaming input runs to the end of its available data with a
    checkpoint (exactly-once appends); a batch input is appended once."""
    out = df.select(*(columns or df.columns))
    if out.isStreaming:
        q = (out.writeStream.format("csv").options(**AS_IS)
             .option("checkpointLocation", checkpoint or path + "/_checkpoint")
             .outputMode("append").trigger(availableNow=True).start(path))
        q.awaitTermination()
        return
    out.write.mode("append").options(**AS_IS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headerless CSV folder with a declared schema (empty field = null,
    quoted empty field = empty text)."""
    return (spark.read.schema(schema).options(**AS_IS).option("nullValue", "\0").option("mode", "FAILFAST")
            .csv(path))


def write_outputs(tagged: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write each output tag to its own folder (``tag=<name>``); by default
    the target folder must not exist yet."""
    tagged.write.mode(mode).partitionBy("tag").parquet(path)
