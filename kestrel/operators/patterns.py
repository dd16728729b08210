"""Event-sequence detection: strictly consecutive stages, relaxed
repetition, timeouts of partial matches, keyed or over the whole stream.

A pattern of ``n`` strictly consecutive stages within a time limit is a
condition on a row and its next ``n - 1`` rows in the key's order, so it is
evaluated with :func:`scan.neighbours` (lead values that cross bucket edges)
instead of an automaton. Overlapping matches are all reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import scan


def match_sequence(df: DataFrame, keys: list[str], order: list[str], stage: str,
                   stages: list[str], ts: str, within: int, cols: list[str]) -> DataFrame:
    """Rows starting a run of ``len(stages)`` adjacent rows (per key, in
    ``order``) whose ``stage`` values equal ``stages`` in turn, with last ts -
    first ts < ``within``. Adds ``next{k}_{c}`` for the following rows."""
    n = len(stages)
    need = list(dict.fromkeys([stage, ts, *cols]))
    x = scan.neighbours(df, keys, order, need, leads=n - 1)
    cond = F.col(stage) == F.lit(stages[0])
    for k in range(1, n):
        cond = cond & (F.col(f"next{k}_{stage}") == F.lit(stages[k]))
    cond = cond & (F.col(f"next{n - 1}_{ts}") - F.col(ts) < F.lit(within))
    return x.where(F.coalesce(cond, F.lit(False)))


def match_timeouts(df: DataFrame, keys: list[str], order: list[str], stage: str,
                   first: str, second: str, ts: str, within: int) -> DataFrame:
    """Rows of stage ``first`` whose two-stage partial match ran out of time:
    the key's next row is missing or at least ``within`` later. A next row of
    stage ``second`` within the limit completes the match; any other next row
    within the limit breaks the partial match, which is discarded."""
    x = scan.neighbours(df, keys, order, [stage, ts], leads=1)
    nts = F.col(f"next1_{ts}")
    timed_out = nts.isNull() | (nts - F.col(ts) >= F.lit(within))
    return x.where((F.col(stage) == F.lit(first)) & timed_out)


def relaxed_pairs(df: DataFrame, keys: list[str], order: list[str], keep: Column, ts: str,
                  within: int, cols: list[str]) -> DataFrame:
    """Two rows satisfying ``keep`` less than ``within`` apart, other rows
    allowed in between: drop the other rows, then take adjacent pairs."""
    kept = df.where(keep)
    need = list(dict.fromkeys([ts, *cols]))
    x = scan.neighbours(kept, keys, order, need, leads=1)
    return x.where(F.col(f"next1_{ts}") - F.col(ts) < F.lit(within))
