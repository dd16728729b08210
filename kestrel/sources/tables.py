"""Readers for the feeds, batch and streaming, always with a declared schema.

A feed lives at ``<base>/<name>.parquet`` (a file or a folder of parts).
Reading with the declared schema keeps column pruning and filter pushdown
intact: Catalyst trims the scan to the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .schemas import FEEDS


def feed_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, base: str, name: str,
              schema: T.StructType | None = None) -> DataFrame:
    """Batch read of a feed with its declared schema."""
    return spark.read.schema(schema or FEEDS[name]).parquet(feed_path(base, name))


def stream_feed(spark: SparkSession, base: str, name: str,
                schema: T.StructType | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The same feed as an unbounded stream (file source: each new file is new data)."""
    path = feed_path(base, name)
    r = spark.readStream.schema(schema or FEEDS[name])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    # A single-file feed is streamed through a glob over its folder.
    return r.parquet(_stream_glob(spark, path))


def _stream_glob(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent, leaf = path.rsplit("/", 1)
        return f"{parent}/{leaf[:-1]}[{leaf[-1]}]"
    return path


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder (``value`` column)."""
    return spark.read.text(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
             on_error: str = "fail") -> DataFrame:
    """Headerless delimited files as a typed table.

    ``on_error="fail"`` stops the job at the first malformed line;
    ``"keep"`` keeps every line and puts unparsable ones in ``_corrupt``.
    """
    r = spark.read.schema(schema).option("sep", sep).option("header", "false")
    if on_error == "fail":
        r = r.option("mode", "FAILFAST")
    else:
        schema = T.StructType(schema.fields + [T.StructField("_corrupt", T.StringType())])
        r = (spark.read.schema(schema).option("sep", sep).option("header", "false")
             .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt"))
    return r.csv(path)
