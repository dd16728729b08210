"""Deduplication and keyed first/last rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import chain
from .fold import keyed_fold


def first_per_key(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """The whole row with the smallest ``order`` for each key (nulls in keys
    form their own group). ``min(struct(order, ...))`` is a partial
    aggregate: each task sends one row per key, so hot keys are cheap."""
    m = F.min(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in cols if c != order],
                       F.col(order)))
    g = df.groupBy(*keys).agg(m.alias("_m"))
    return g.select(*keys, *[F.col("_m")[c].alias(c) for c in cols if c not in keys])


def last_per_key(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """The whole row with the largest ``order`` for each key."""
    m = F.max(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in cols if c != order],
                       F.col(order)))
    g = df.groupBy(*keys).agg(m.alias("_m"))
    return g.select(*keys, *[F.col("_m")[c].alias(c) for c in cols if c not in keys])


def drop_copies(df: DataFrame, same: list[str], order: str) -> DataFrame:
    """Keep one row per group of copies (equal in ``same``, nulls equal):
    the earliest by ``order``."""
    cols = [c for c in df.columns]
    return first_per_key(df, same, order, cols).select(*cols)


def first_then_silence(df: DataFrame, keys: list[str], order: str, clock: str,
                       silence: int) -> DataFrame:
    """Per key in ``order``: keep a row if it is the key's first or its
    ``clock`` is at least ``silence`` after the last *kept* row's clock.
    Suppressed rows do not extend the silence.

    The test is against the last kept row, so it is a sequential fold. Keys
    of ordinary size stream through partitions sorted by (key, order),
    carrying one value per key (:mod:`fold`); only key, order and clock travel
    to Python. Hot keys (more rows than ``kestrel.fold.maxRowsPerKey``) whose
    clock never decreases along ``order`` are solved in parallel as a greedy
    chain (:mod:`chain`). Kept rows are joined back to the full rows. The
    streaming form keeps the same value per key in state
    (``kestrel.streaming.jobs.dedup_daily_stream``)."""
    slim = df.select(*keys, order, clock)
    hot = split_hot(slim, keys, order, clock)
    if hot is None:
        kept = _fold_silence(slim, keys, order, clock, silence)
    else:
        hot_rows, cold_rows = hot
        chained = chain.greedy_chain(hot_rows, keys, clock, order, silence).select(*keys, order)
        kept = _fold_silence(cold_rows, keys, order, clock, silence).unionByName(chained)
    return df.join(kept, [*keys, order], "left_semi")


def _fold_silence(slim: DataFrame, keys: list[str], order: str, clock: str,
                  silence: int) -> DataFrame:
    key_fields = [slim.schema[k] for k in keys]
    out_schema = T.StructType(key_fields + [T.StructField(order, slim.schema[order].dataType)])

    def step(key, rows):
        last = None
        for r in rows:
            c = r[clock]
            if last is None or c >= last + silence:
                last = c
                yield {**dict(zip(keys, key)), order: r[order]}

    return keyed_fold(slim, keys, [order], step, out_schema)


MAX_ROWS_CONF = "kestrel.fold.maxRowsPerKey"
DEFAULT_MAX_ROWS = 5_000_000


def split_hot(rows: DataFrame, keys: list[str], order: str, clock: str
              ) -> tuple[DataFrame, DataFrame] | None:
    """Split ``rows`` into (hot keys whose clock never decreases along
    ``order``, all other keys), or None when no key is hot. A hot key has
    more than ``kestrel.fold.maxRowsPerKey`` rows, so there are at most
    rows / that many of them: the key list is small and is broadcast."""
    limit = int(rows.sparkSession.conf.get(MAX_ROWS_CONF, str(DEFAULT_MAX_ROWS)))
    hot = chain.hot_groups(rows, keys, limit)
    if hot.limit(1).count() == 0:
        return None
    hot_rows = rows.join(F.broadcast(hot), keys, "left_semi")
    mono = chain.monotone_groups(hot_rows, keys, clock, order).where("monotone").select(*keys)
    mono = F.broadcast(mono)
    return (rows.join(mono, keys, "left_semi"), rows.join(mono, keys, "left_anti"))
