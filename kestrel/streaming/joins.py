"""Stream-stream joins with bounded state.

Both inputs declare a watermark on their event time; the join condition
bounds how far apart matching rows may be, so Spark can drop join state
once the watermarks pass that bound. Inner joins emit each pair once;
left and full outer joins emit a null-padded row once the bound has passed
without a match (the final state of the retracting outer join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def interval_join_stream(left: DataFrame, right: DataFrame, on: str, left_ts: str,
                         right_ts: str, lower: int, upper: int, delay: int,
                         how: str = "inner") -> DataFrame:
    """Pairs with equal ``on`` and ``left_ts + lower <= right_ts <= left_ts +
    upper`` (epoch seconds); each side watermarked with ``delay`` seconds."""
    lt, rt = f"_l_{left_ts}", f"_r_{right_ts}"
    lw = (left.withColumn(lt, F.timestamp_seconds(left_ts))
          .withWatermark(lt, f"{delay} seconds").alias("l"))
    rw = (right.withColumn(rt, F.timestamp_seconds(right_ts))
          .withWatermark(rt, f"{delay} seconds").alias("r"))
    cond = ((F.col(f"l.{on}") == F.col(f"r.{on}"))
            & (F.col(f"r.{rt}") >= F.col(f"l.{lt}") + F.expr(f"INTERVAL {lower} SECONDS"))
            & (F.col(f"r.{rt}") <= F.col(f"l.{lt}") + F.expr(f"INTERVAL {upper} SECONDS")))
    return lw.join(rw, cond, how)


RECONCILE_STATE = T.StructType([T.StructField("pending", T.StringType())])


def reconcile_stream(pays: DataFrame, receipts: DataFrame) -> DataFrame:
    """Streaming reconciliation of payments with receipts by tx_id: per
    transaction the state store keeps at most one pending row per side
    (serialised as JSON); rows of a micro-batch are taken in arrival order
    (seq), a row pairs with the other side's pending row or replaces its own
    side's. Output rows have the columns of the batch form
    (:func:`kestrel.operators.joins.reconcile`), which it equals when micro-
    batches follow arrival order."""
    import json

    from ..operators.joins import PAIR_SCHEMA, _pair, tagged_union

    names = [f.name for f in PAIR_SCHEMA.fields]

    def fn(key, pdfs, state):
        import pandas as pd
        pending = json.loads(state.get[0]) if state.exists else {"0": None, "1": None}
        pdf = pd.concat(list(pdfs)).sort_values(["seq", "side"], kind="stable")
        pdf = pdf.astype(object).where(pdf.notna(), None)
        out = []
        for rec in pdf.to_dict("records"):
            rec = {k: (int(v) if k in ("seq", "ts", "order_id", "side") and v is not None else v)
                   for k, v in rec.items()}
            side, other = str(rec["side"]), str(1 - rec["side"])
            o = pending[other]
            if o is not None:
                p, r = (rec, o) if side == "0" else (o, rec)
                out.append(_pair(p, r))
                pending[other] = None
            else:
                pending[side] = rec
        state.update((json.dumps(pending),))
        yield pd.DataFrame(out, columns=names)

    u = tagged_union(pays, receipts)
    return u.groupBy("tx_id").applyInPandasWithState(fn, PAIR_SCHEMA, RECONCILE_STATE,
                                                     "append", "NoTimeout")
