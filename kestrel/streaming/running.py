"""Running aggregates on a stream, emitted after every row.

Spark's update mode emits once per key and micro-batch; jobs that need the
value after each row keep (count, sum, max, min) per key in the state store
and fold each micro-batch's rows of the key in arrival order. The batch form
is :func:`kestrel.operators.scan.running`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

OUT = ["cnt", "n_values", "sum_value", "avg_value", "max_value", "min_value"]
STATE = T.StructType([T.StructField("cnt", T.LongType()), T.StructField("n", T.LongType()),
                      T.StructField("s", T.DoubleType()), T.StructField("mx", T.DoubleType()),
                      T.StructField("mn", T.DoubleType())])


def running_stream(stream: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """One row per input row: key, order, rows so far (cnt), non-null values
    so far, their sum, mean, maximum and minimum (null while none)."""
    schema = T.StructType([stream.schema[key], stream.schema[order]] + [
        T.StructField("cnt", T.LongType()), T.StructField("n_values", T.LongType()),
        T.StructField("sum_value", T.DoubleType()), T.StructField("avg_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()), T.StructField("min_value", T.DoubleType())])

    def fn(k, pdfs, state):
        import pandas as pd
        cnt, n, s, mx, mn = state.get if state.exists else (0, 0, 0.0, None, None)
        pdf = pd.concat(list(pdfs)).sort_values(order, kind="stable")
        rows = []
        for o, v in zip(pdf[order].tolist(), pdf[value].tolist()):
            cnt += 1
            if v is not None and v == v:
                n += 1
                s += v
                mx = v if mx is None else max(mx, v)
                mn = v if mn is None else min(mn, v)
            rows.append((k[0], o, cnt, n, s if n else None, s / n if n else None, mx, mn))
        state.update((cnt, n, s, mx, mn))
        yield pd.DataFrame(rows, columns=[key, order, *OUT])

    return stream.groupBy(key).applyInPandasWithState(fn, schema, STATE, "append", "NoTimeout")
