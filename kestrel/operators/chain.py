"""Greedy chains, in parallel: per group, the first candidate, then
repeatedly the first candidate whose clock is at least the previous one's
clock plus ``gap``.

This is the state machine behind "keep a row, then stay silent for a
while" (daily deduplication) and "a timer set at a rise fires after a
while" (rise alerts). Folding it row by row puts a whole group in one task.
Here it is solved without a per-group sort:

1. ``next(u)``, the first candidate at or after ``clock(u) + gap``, is found
   for every candidate at once: probe rows at ``clock + gap`` are merged
   with the candidates and a running minimum over descending clock (a
   :func:`scan.running` scan, split into ranges) gives each probe its
   successor.
2. The chain from each group's first candidate is collected by pointer
   doubling: after round k the set holds the first 2^k chain elements and
   the jump table maps each candidate to its 2^k-th successor. Rounds stop
   when the set stops growing, so there are about log2(chain length) rounds,
   each a join on candidate ids (no key skew) whose inputs are written to the
   shared work folder to keep plans flat.

The first candidate in clock order must also be the next in the group's
processing order, so callers use this only where the clock never decreases
along that order (a read clock along arrival); see :func:`monotone_groups`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage
from . import scan


def successors(cands: DataFrame, group: list[str], clock: str, order: str,
               gap: int) -> DataFrame:
    """(group, node, nxt): for each candidate node = struct(clock, order), the
    first candidate (by clock, then order) with clock >= clock + gap, or null."""
    node = F.struct(F.col(clock).alias("c"), F.col(order).alias("o"))
    real = cands.select(*group, F.col(clock).alias("_at"), F.lit(0).alias("_t"),
                        node.alias("_node"), F.lit(None).cast(node_type(cands, clock, order))
                        .alias("_src"))
    probe = cands.select(*group, (F.col(clock) + F.lit(gap)).alias("_at"), F.lit(1).alias("_t"),
                         F.lit(None).cast(node_type(cands, clock, order)).alias("_node"),
                         node.alias("_src"))
    u = real.unionByName(probe).withColumn("_neg", -F.col("_at"))
    # Descending clock, real rows before probes at equal clock: the running
    # minimum at a probe covers exactly the candidates at or after it.
    u = scan.running(u, group, ["_neg", "_t"], {"_nxt": ("min", F.col("_node"))})
    return u.where(F.col("_t") == 1).select(*group, F.col("_src").alias("node"),
                                            F.col("_nxt").alias("nxt"))


def node_type(df: DataFrame, clock: str, order: str) -> str:
    return (f"struct<c:{df.schema[clock].dataType.simpleString()},"
            f"o:{df.schema[order].dataType.simpleString()}>")


def greedy_chain(cands: DataFrame, group: list[str], clock: str, order: str,
                 gap: int) -> DataFrame:
    """(group, c, o) of every chain element (c its clock, o its order)."""
    jump = stage(successors(cands, group, clock, order, gap), "chain-jump")
    node = F.struct(F.col(clock).alias("c"), F.col(order).alias("o"))
    chain = stage(cands.groupBy(*group).agg(F.min(node).alias("node")), "chain-set")
    size = chain.count()
    while True:
        at = jump.select(*[F.col(g).alias(f"_j_{g}") for g in group],
                         F.col("node").alias("_jn"), "nxt")
        cond = F.col("node") == F.col("_jn")
        for g in group:
            cond = cond & F.col(g).eqNullSafe(F.col(f"_j_{g}"))
        reached = (chain.join(at, cond).where(F.col("nxt").isNotNull())
                   .select(*group, F.col("nxt").alias("node")))
        grown = stage(chain.unionByName(reached).distinct(), "chain-set")
        new_size = grown.count()
        chain = grown
        if new_size == size:
            break
        size = new_size
        # Square the jump table: node -> nxt(nxt(node)).
        far = jump.select(*[F.col(g).alias(f"_b_{g}") for g in group],
                          F.col("node").alias("_mid"), F.col("nxt").alias("_far"))
        cond = F.col("nxt") == F.col("_mid")
        for g in group:
            cond = cond & F.col(g).eqNullSafe(F.col(f"_b_{g}"))
        jump = stage(jump.join(far, cond, "left").select(*group, "node",
                                                          F.col("_far").alias("nxt")),
                     "chain-jump")
    return chain.select(*group, F.col("node.c").alias(clock), F.col("node.o").alias(order))


def monotone_groups(df: DataFrame, group: list[str], clock: str, order: str) -> DataFrame:
    """(group, monotone): whether ``clock`` never decreases along ``order``
    within the group."""
    x = scan.neighbours(df.select(*group, clock, order), group, [order], [clock], lags=1,
                        prefix="_m_")
    dec = F.col(clock) < F.col(f"_m_prev1_{clock}")
    return x.groupBy(*group).agg((F.sum(F.when(dec, 1).otherwise(0)) == 0).alias("monotone"))


def hot_groups(df: DataFrame, group: list[str], max_rows: int) -> DataFrame:
    """Groups holding more than ``max_rows`` rows (at most rows/max_rows of them)."""
    return (df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > max_rows).select(*group))
