"""Change logs: decode an envelope of (pos, op, ts_ms, source, before,
after) into flat change rows, and materialise a keyed table from them.

Operations: ``r`` snapshot read, ``c`` insert, ``u`` update, ``d`` delete.
A delete carries the old row in ``before``; every other operation carries
the new row in ``after``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .schemas import CHANGE_LOG

IMAGE_FIELDS = ["id", "name", "phone_num"]


def decode_changes(log: DataFrame, tables: list[str]) -> DataFrame:
    """Flat change rows of the chosen tables. Records delivered twice (equal
    ``pos``) are one record; the copy kept is the smallest full record, so
    the choice does not depend on partitioning."""
    x = log.where(F.col("source.tbl").isin(tables))
    img = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    flat = x.select("pos", "op", "ts_ms", F.col("source.tbl").alias("tbl"),
                    *[img[f].alias(f) for f in IMAGE_FIELDS],
                    (F.col("op") == "d").alias("is_delete"))
    rec = F.min(F.struct(*[F.col(c) for c in flat.columns if c != "pos"]))
    one = flat.groupBy("pos").agg(rec.alias("_r"))
    return one.select("pos", "_r.*")


def decode_json_changes(raw: DataFrame, col: str = "value") -> DataFrame:
    """Change records arriving as JSON text (for example a topic's value) in
    the same envelope."""
    return raw.select(F.from_json(F.col(col), CHANGE_LOG).alias("e")).select("e.*")


def materialize(changes: DataFrame, pk: list[str], order: str, cols: list[str]) -> DataFrame:
    """Current table contents: per key, the change with the largest ``order``
    decides; a delete removes the row (deleting an unseen key removes
    nothing). ``max(struct)`` is a partial aggregate, so a frequently
    changed key sends one row per task."""
    last = changes.groupBy(*pk).agg(
        F.max(F.struct(F.col(order), F.col("is_delete"), *[F.col(c) for c in cols])).alias("_l"))
    return last.where(~F.col("_l.is_delete")).select(*pk, *[F.col(f"_l.{c}").alias(c) for c in cols])


ENVELOPE = CHANGE_LOG
__all__ = ["decode_changes", "decode_json_changes", "materialize", "ENVELOPE"]
