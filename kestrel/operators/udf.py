"""User-defined functions callable by name from SQL: a scalar hash, a mean
aggregate that merges partial states, a table function and a table
aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import STRING_HASH_SQL, split_nonempty


def register_string_hash(spark: SparkSession, name: str = "string_hash13",
                         factor: int = 13) -> None:
    """Register ``name(s STRING) RETURNS INT`` as a temporary SQL function
    (JVM-side: no Python per row)."""
    body = STRING_HASH_SQL.format(s="s", factor=int(factor))
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT "
              f"RETURN CASE WHEN s = '' THEN 0 ELSE {body} END")


# Partial-state mean: the first phase (built-in sum and count per sensor and
# salt bucket) runs as a map-side aggregate; the registered aggregate merges
# the few partial states of each sensor, so no group ever holds all of a
# sensor's readings.
MEAN_NAME = "mean_of_partials"
SALT_BUCKETS = 64
SQL_MEAN_BY_SENSOR = f"""
SELECT id, {MEAN_NAME}(part_sum, part_cnt) AS avg_temperature
FROM (
  SELECT id, pmod(hash(seq), {SALT_BUCKETS}) AS salt,
         sum(CAST(temperature AS DOUBLE)) AS part_sum, count(temperature) AS part_cnt
  FROM temperature_feed
  GROUP BY id, pmod(hash(seq), {SALT_BUCKETS})
)
GROUP BY id
"""


def register_mean_aggregate(spark: SparkSession, name: str = MEAN_NAME) -> None:
    """Register a grouped-aggregate pandas UDF ``name(sum, count)`` that
    merges partial (sum, count) states into a mean (null when count is 0)."""
    import math

    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    def mean_of_partials(s, n):
        tot = int(n.sum())
        if tot == 0:
            return None
        return math.fsum(v for v, m in zip(s, n) if m) / tot

    # Series-to-scalar type hints make it a grouped aggregate (set explicitly
    # because this module postpones annotation evaluation).
    mean_of_partials.__annotations__ = {"s": pd.Series, "n": pd.Series, "return": float}
    spark.udf.register(name, pandas_udf(mean_of_partials, "double"))


def register_mean(spark: SparkSession, name: str = "mean_value") -> None:
    """Register the aggregate ``name(value)`` for SQL: the mean of a group's non-null values,
    null without any. A group's values meet in one task, so for groups of any size use
    :data:`SQL_MEAN_BY_SENSOR`, which merges partial sums."""
    import math

    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    def mean_value(values):
        values = values.dropna()
        return math.fsum(values) / len(values) if len(values) else None
    mean_value.__annotations__ = {"values": pd.Series, "return": float}
    spark.udf.register(name, pandas_udf(mean_value, "double"))


def split_pieces(df: DataFrame, col: str, sep: str = "_") -> DataFrame:
    """Table function: one row per non-empty piece of ``col`` split on
    ``sep``, with its 0-based position and length (lateral join by explode)."""
    return df.select("*", F.posexplode(split_nonempty(col, sep)).alias("pos", "word")).withColumn(
        "length", F.length("word"))


def register_split_udtf(spark: SparkSession, name: str = "split_pieces") -> None:
    """Register a table function ``name(s, sep)`` for ``LATERAL`` joins in
    SQL: one row (pos, word, length) per non-empty piece of ``s``. A Python
    table function runs per input row; jobs use the built-in
    :func:`split_pieces` and keep this for SQL users."""
    from pyspark.sql.functions import udtf

    class SplitPieces:
        def eval(self, s, sep="_"):
            if s is None:
                return
            pos = 0
            for piece in s.split(sep):
                if piece:
                    yield pos, piece, len(piece)
                    pos += 1

    spark.udtf.register(name, udtf(SplitPieces, returnType="pos: int, word: string, length: int"))


def table_aggregate(df: DataFrame, keys: list[str], value: str, n: int = 2) -> DataFrame:
    """Table aggregate: the ``n`` highest values per key with their rank;
    repeats count separately, any sign."""
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    return (df.where(F.col(value).isNotNull()).withColumn("rk", F.row_number().over(w))
            .where(F.col("rk") <= n).select(*keys, F.col("rk").cast("int"), value))
