"""Sequential per-key folds (state machines) that stream through sorted
partitions.

Spark shuffles rows by key and sorts each partition by (key, order); a
small Python state machine then walks the partition's Arrow batches once,
keeping only the current key's state. Memory stays at one batch plus one
key's state however many rows a key has, and there is one Python call per
batch, not per group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..session import shuffle_partitions

OUT_BATCH = 10_000


def keyed_fold(df: DataFrame, keys: list[str], order: list[str],
               fold: Callable[[tuple, Iterator[dict]], Iterable[dict]],
               schema: T.StructType, partitions: int | None = None) -> DataFrame:
    """Run ``fold(key, rows)`` for every key; ``rows`` yields the key's rows
    as dicts in ``order`` and ``fold`` yields output dicts matching ``schema``."""
    if not keys:
        raise ValueError("a keyed fold needs at least one key column")
    n = partitions or shuffle_partitions(df.sparkSession)
    parts = df.repartition(n, *keys).sortWithinPartitions(*keys, *order)

    def run(batches: Iterator) -> Iterator:
        import itertools

        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)

        def table(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([r.get(f.name) for r in rows], f.type) for f in arrow], schema=arrow)

        rows = (row for batch in batches for row in batch.to_pylist())
        out = []
        for key, grp in itertools.groupby(rows, key=lambda r: tuple(r[k] for k in keys)):
            for o in fold(key, grp):
                out.append(o)
                if len(out) >= OUT_BATCH:
                    yield table(out)
                    out = []
        if out:
            yield table(out)

    return parts.mapInArrow(run, schema)
