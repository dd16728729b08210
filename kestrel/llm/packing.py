"""Packing of tokenised documents into training sequences of one length.

Documents are cut at full windows; what remains of each is a piece shorter than a
window. Only the histogram of piece lengths decides how these combine: all
combinations of up to ``DEPTH`` lengths that fill a window are enumerated, non-negative
least squares finds how often to use each, and the rounded solution leaves few pieces,
which are packed greedily. The plan's size depends on the window alone, and every piece
finds its place from its number among those of its length, so no task sees more than
its own pieces.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField

from kestrel.llm.rows import col, map_batches, small_batches, text_buffer, whole_rows
from kestrel.session import stage

WINDOW, DEPTH = 1024, 3
# Lengths are counted in so many steps of equal size; a piece is rounded up to the next.
STEPS = 256
VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}
# The vocabulary's published split pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# The pattern takes white space up to the last character before a word. It can't match very
# long runs, so these are found here; their last character stays with the text behind.
LONG_SPACE = regex.compile(r"\p{White_Space}{2000,}+")


class Tokenizer:
    """Byte-level tokenizer from a rank file."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as f:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.words = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens=SPECIAL)

    @cached_property
    def whole(self):
        """Takes a text as one word. Few texts need it, and it is as large as the other."""
        import tiktoken

        return tiktoken.Encoding("one_word", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) >= 2000 else ():
            end = run.end() if run.end() == len(text) or text.startswith("<|endoftext|>", run.end()) else run.end() - 1
            parts += [self.words.encode_to_numpy(text[at:run.start()], allowed_special="all"),
                      np.array(self.whole.encode_ordinary(text[run.start():end]), np.uint32)]
            at = end
        parts.append(self.words.encode_to_numpy(text[at:], allowed_special="all"))
        return np.concatenate(parts) if len(parts) > 1 else parts[0]


@cache
def tokenizer(path: str | None = None) -> Tokenizer:
    """The tokenizer of a rank file, by default that of the folder which the environment
    variable TOKENIZER_DIR names; one for each Python process."""
    return Tokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0, window: int = WINDOW,
           path: str | None = None) -> DataFrame:
    """Tokenise every text, add ``end_id``, and cut the ids at full windows. Returns one
    row per piece: the id, ``start`` (ids before it), ``length``, ``doc_tokens`` and
    ``ids`` (binary: little-endian 32-bit integers). Null texts are empty, so each row
    has one id at least. Other columns are ignored."""
    small_batches(docs.sparkSession)
    docs = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(path).encode
        for batch in batches:
            _, at = text_buffer(batch.column(1))
            for i, j in whole_rows(at, 1 << 21):
                ids = [np.append(encode(t or ""), end_id).astype("<u4")
                       for t in batch.column(1).slice(i, j - i).to_pylist()]
                size = np.array([len(x) for x in ids])
                row = np.repeat(np.arange(j - i), -(-size // window))
                start = (np.arange(len(row)) - np.searchsorted(row, row)) * window
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(row + i)), start, np.minimum(size[row] - start, window), size[row],
                     pa.array([ids[r][s:s + window].tobytes() for r, s in zip(row, start)], pa.binary())],
                    names=["id", "start", "length", "doc_tokens", "ids"])
    return docs.mapInArrow(run, f"id {kind}, start long, length long, doc_tokens long, ids binary").withColumnRenamed(
        "id", id_col)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that makes ``a @ x`` nearest to b, by active sets."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    small = 1e-9 * max(1.0, np.abs(b).max(initial=0))
    for _ in range(3 * a.shape[0]):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        best = int(np.argmax(gain))
        if gain[best] <= small:
            break
        used[best] = True
        while True:
            own = np.flatnonzero(used)
            new = np.linalg.lstsq(a[:, own], b, rcond=None)[0]
            bad = new <= 0
            if not bad.any():
                x[own] = new
                break
            old = x[own]
            share = np.min(old[bad] / np.maximum(old[bad] - new[bad], 1e-300))
            x[own] = old + share * (new - old)
            out = own[bad & (x[own] <= small)] if (bad & (x[own] <= small)).any() else own[bad]
            x[out], used[out] = 0, False
            if not used.any():
                break
    return x


def _combinations(steps: int, depth: int, least: int = 1) -> Iterator[tuple[int, ...]]:
    """Ascending lengths that add up to ``steps``, at most ``depth`` of them."""
    yield (steps,)
    if depth > 1:
        for first in range(least, steps // 2 + 1):
            for rest in _combinations(steps - first, depth - 1, first):
                yield (first, *rest)


def plan(histogram: np.ndarray, depth: int = DEPTH) -> list[tuple[dict[int, int], int]]:
    """How to pack pieces, ``histogram[k]`` of them k steps long, into windows of
    ``len(histogram) - 1`` steps: (length -> number in the sequence, sequences like it)."""
    steps, left, out = len(histogram) - 1, histogram.astype(np.int64).copy(), []

    def use(mixed: dict[int, int], times: int) -> None:
        times = min([times, *(left[k] // n for k, n in mixed.items())])
        if times > 0:
            out.append((mixed, int(times)))
            for k, n in mixed.items():
                left[k] -= n * times

    use({steps: 1}, int(left[steps]))
    if left.any():
        ways = [c for c in _combinations(steps, depth) if len(c) > 1 and all(left[k] for k in c)]
        if ways:
            a = np.zeros((steps + 1, len(ways)))
            for j, c in enumerate(ways):
                np.add.at(a[:, j], list(c), 1)
            x = non_negative_least_squares(a, left.astype(float))
            for j in np.argsort(-x, kind="stable"):
                use({int(k): int(a[k, j]) for k in np.flatnonzero(a[:, j])}, int(round(x[j])))
    while left.any():  # the longest first, each time filled up with the longest that fit
        mixed, room = {}, steps
        for k in np.flatnonzero(left)[::-1]:
            n = int(min(left[k], room // k))
            if n:
                mixed[int(k)] = n
                room -= n * int(k)
        use(mixed, int(left.max()))
    return out


def pack(table: DataFrame, window: int = WINDOW) -> DataFrame:
    """Give every piece its place: the rows of ``table`` (as made by :func:`pieces`; only
    ``length``, 1 to ``window``, is read) with ``sequence_id`` and ``offset``, which replace
    columns of these names. Pieces of a sequence follow each other without gaps from offset 0.

    Places are worked out from the lengths alone; the pieces themselves move once, to theirs."""
    spark = table.sparkSession
    unit = -(-window // STEPS)
    table = table.drop("sequence_id", "offset")
    names = table.columns
    # Own columns go by numbers, so that they clash with none.
    fields = [StructField(f"c{k}", f.dataType) for k, f in enumerate(table.schema)]
    fields += [StructField("_part", IntegerType()), StructField("_steps", IntegerType()), StructField("_nth", LongType()),
               StructField("_row", LongType())]
    at = names.index("length")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        part, seen = TaskContext.get().partitionId(), np.zeros(window // unit + 2, np.int64)
        rows = part << 40
        for batch in batches:
            steps = -(-batch.column(at).to_numpy() // unit)
            order = np.argsort(steps, kind="stable")
            count = np.bincount(steps, minlength=len(seen))
            nth = np.empty(len(steps), np.int64)
            nth[order] = np.arange(len(steps)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(seen, count)
            seen += count
            yield [*batch.columns, pa.array(np.full(len(steps), part, np.int32)), pa.array(steps.astype(np.int32)), pa.array(nth),
                   pa.array(np.arange(rows, rows + len(steps)))]
            rows += len(steps)
    table = stage(map_batches(table, number, fields), "pieces")

    counts = table.groupBy("_part", "_steps").agg(F.count("*").alias("n"))
    before = Window.partitionBy("_steps").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_part", "_steps", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    histogram = np.zeros(-(-window // unit) + 1, np.int64)
    for k, n in counts.groupBy("_steps").agg(F.sum("n")).collect():  # a row for each length
        histogram[k] = n
    places, first, taken = [], 0, np.zeros(len(histogram), np.int64)
    for mixed, times in plan(histogram):
        slot = 0
        for k, n in mixed.items():
            places.append((k, int(taken[k]), int(taken[k]) + n * times, first, n, slot))
            taken[k] += n * times
            slot += n
        first += times
    places = spark.createDataFrame(places, "_steps int, _from long, _to long, _first long, _times int, _slot int")

    nth = F.col("_nth") + F.col("_before")
    inner = Window.partitionBy("sequence_id").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    placed = (table.select("_row", "_part", "_steps", "_nth", F.col(f"c{at}").alias("length")).join(before, ["_part", "_steps"])
              .withColumn("_nth", nth)
              .join(F.broadcast(places.withColumnRenamed("_steps", "_s")),  # a few rows for each length
                    (F.col("_steps") == F.col("_s")) & (F.col("_nth") >= F.col("_from")) & (F.col("_nth") < F.col("_to")))
              .withColumn("_nth", F.col("_nth") - F.col("_from"))
              .withColumn("sequence_id", F.col("_first") + F.expr("_nth div _times"))
              .withColumn("_place", F.col("_slot") + F.expr("_nth % _times"))
              .select("_row", "sequence_id", F.coalesce(F.sum("length").over(inner), F.lit(0)).alias("offset")))
    return table.drop("_part", "_steps", "_nth").join(placed, "_row").drop("_row").toDF(*names, "sequence_id", "offset")
