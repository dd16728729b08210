"""Row-level transforms: routing to named outputs, unions, co-maps, and
maps with per-partition setup and teardown."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def split_outputs(df: DataFrame, routes: dict[str, Column], keep_main: bool = False,
                  main: str = "main") -> DataFrame:
    """Tag rows with the named outputs they go to: a row goes to every route
    whose condition holds, and to ``main`` when no route takes it (or always,
    with ``keep_main``). One row per (row, output), with a ``tag`` column;
    :func:`outputs` splits it into one DataFrame per tag and
    ``kestrel.sinks.files.write_outputs`` writes one folder per tag."""
    taken = None
    tags = []
    for name, cond in routes.items():
        c = F.coalesce(cond, F.lit(False))
        tags.append(F.when(c, F.lit(name)))
        taken = c if taken is None else taken | c
    stay = F.lit(True) if keep_main else ~taken
    tags.append(F.when(stay, F.lit(main)))
    arr = F.filter(F.array(*tags), lambda t: t.isNotNull())
    return df.select(F.explode(arr).alias("tag"), *df.columns)


def outputs(tagged: DataFrame, names: list[str]) -> dict[str, DataFrame]:
    """One DataFrame per output tag."""
    return {n: tagged.where(F.col("tag") == n).drop("tag") for n in names}


def union_all(*dfs: DataFrame) -> DataFrame:
    """Merge same-shaped inputs by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def co_map(left: DataFrame, right: DataFrame) -> DataFrame:
    """Two differently typed inputs, each already mapped to the common shape
    by a select, as one frame (missing columns become null)."""
    return left.unionByName(right, allowMissingColumns=True)


class TaskTally:
    """A per-task resource: opened with the task index, counts the rows it
    sees, and is closed exactly once."""

    def __init__(self, task_index: int):
        self.task_index, self.rows, self.closed = task_index, 0, False

    def close(self) -> None:
        self.closed = True


def rich_map(df: DataFrame, fn: Callable | None = None,
             setup: Callable | None = None, teardown: Callable | None = None,
             schema: T.StructType | None = None) -> DataFrame:
    """Map Arrow batches with a resource opened once per partition and closed
    at the end, also when the task fails. ``fn(batch, resource, task_index)``
    returns the mapped pandas batch; by default it adds ``task_index``."""
    out_schema = schema or T.StructType(df.schema.fields + [
        T.StructField("task_index", T.IntegerType())])

    def default_fn(pdf, resource, task_index):
        if resource is not None and hasattr(resource, "rows"):
            resource.rows += len(pdf)
        pdf = pdf.copy()
        pdf["task_index"] = task_index
        return pdf

    f = fn or default_fn

    def run(batches: Iterator) -> Iterator:
        from pyspark import TaskContext
        ctx = TaskContext.get()
        task_index = ctx.partitionId() if ctx else 0
        resource = setup(task_index) if setup else None
        try:
            for pdf in batches:
                yield f(pdf, resource, task_index)
        finally:
            if teardown:
                teardown(resource)

    return df.mapInPandas(run, out_schema)
