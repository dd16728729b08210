"""Keyed stores written from executors: a search index (documents replaced
by id) and a key-value hash (field -> value).

Spark reduces the input to the latest row per id first. Each write carries the
row's position as its version, and the highest version of an id stands, so the
store ends in the same state however often and in whatever order batches come. Writers run per partition through a client, sending
chunks of ``bulk_size`` actions. A client is created by a factory on each
executor; the default file clients write the bulk payloads (newline-delimited
JSON actions, or hash commands) into a shared folder, which is also what a
bulk-load job would ship to the real service.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class FileBulkIndex:
    """Search-index client writing bulk ``index`` actions to files."""

    def __init__(self, folder: str, index: str):
        self.folder, self.index = folder, index
        os.makedirs(folder, exist_ok=True)

    def bulk(self, docs: list[tuple[str, int, dict]]) -> None:
        name = os.path.join(self.folder, f"bulk-{uuid.uuid4().hex}.ndjson")
        tmp = name + ".tmp"
        with open(tmp, "w", encoding="utf-8") as f:
            for doc_id, version, body in docs:
                f.write(json.dumps({"index": {"_index": self.index, "_id": doc_id, "version": version,
                                              "version_type": "external"}}) + "\n")
                f.write(json.dumps(body) + "\n")
        os.replace(tmp, name)

    def close(self) -> None:
        pass


class FileHash:
    """Key-value client writing ``HSET name field value`` commands to files, with a version for
    each field."""

    def __init__(self, folder: str):
        self.folder = folder
        os.makedirs(folder, exist_ok=True)

    def hset_many(self, name: str, items: list[tuple[str, int, str]]) -> None:
        path = os.path.join(self.folder, f"hset-{uuid.uuid4().hex}.jsonl")
        tmp = path + ".tmp"
        with open(tmp, "w", encoding="utf-8") as f:
            for field, version, value in items:
                f.write(json.dumps({"name": name, "field": field, "version": version, "value": value}) + "\n")
        os.replace(tmp, path)

    def close(self) -> None:
        pass


def latest_per_id(df: DataFrame, id_col: str, order: str, cols: list[str]) -> DataFrame:
    m = F.max(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in cols]))
    return df.groupBy(id_col).agg(m.alias("_m")).select(
        id_col, F.col("_m._o").alias("version"), *[F.col(f"_m.{c}").alias(c) for c in cols if c != id_col])


def index_documents(docs: DataFrame, id_col: str, client_factory: Callable,
                    bulk_size: int = 500) -> None:
    """Send documents as bulk index actions, replacing those of a lower version by id.
    ``docs`` holds the id column, ``version`` and string fields."""
    fields = [c for c in docs.columns if c not in (id_col, "version")]

    def send(rows):
        client = client_factory()
        try:
            batch = []
            for r in rows:
                batch.append((r[id_col], r["version"], {f: r[f] for f in fields}))
                if len(batch) >= bulk_size:
                    client.bulk(batch)
                    batch = []
            if batch:
                client.bulk(batch)
        finally:
            client.close()

    docs.foreachPartition(send)


def hset_rows(rows_df: DataFrame, name: str, field_col: str, value_col: str,
              client_factory: Callable, chunk: int = 500) -> None:
    """``HSET name field value`` for every row with its ``version``, chunked per partition."""

    def send(rows):
        client = client_factory()
        try:
            batch = []
            for r in rows:
                batch.append((r[field_col], r["version"], r[value_col]))
                if len(batch) >= chunk:
                    client.hset_many(name, batch)
                    batch = []
            if batch:
                client.hset_many(name, batch)
        finally:
            client.close()

    rows_df.foreachPartition(send)


ACTION = T.StructType([T.StructField("index", T.StructType([
    T.StructField("_index", T.StringType()), T.StructField("_id", T.StringType()), T.StructField("version", T.LongType())]))])


def read_index(spark: SparkSession, folder: str, fields: list[str]) -> DataFrame:
    """Index contents from the bulk files. Each file is read whole (they are
    bounded by ``bulk_size``); an action line is followed by its document
    line. Of an id's documents, that of the highest version stands."""
    raw = spark.read.text(folder + "/*.ndjson", wholetext=True)
    lines = F.filter(F.split("value", "\n"), lambda x: F.length(x) > 0)
    pairs = F.transform(F.sequence(F.lit(0), (F.size(lines) / 2).cast("int") - 1),
                        lambda i: F.struct(F.element_at(lines, i * 2 + 1).alias("a"),
                                           F.element_at(lines, i * 2 + 2).alias("d")))
    doc_schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    x = raw.select(F.explode(pairs).alias("p")).select(
        F.from_json("p.a", ACTION)["index"].alias("a"), F.col("p.d").alias("_doc"))
    one = x.groupBy(F.col("a._id").alias("doc_id")).agg(F.max_by("_doc", "a.version").alias("_doc"))
    return one.select("doc_id", F.from_json("_doc", doc_schema).alias("d")).select("doc_id", "d.*")


def read_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Contents of the hashes: name, field, value."""
    schema = T.StructType([T.StructField("name", T.StringType()),
                           T.StructField("field", T.StringType()),
                           T.StructField("version", T.LongType()),
                           T.StructField("value", T.StringType())])
    rows = spark.read.schema(schema).json(folder + "/*.jsonl")
    return rows.groupBy("name", "field").agg(F.max_by("value", "version").alias("value"))
