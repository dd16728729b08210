"""Removal of long passages that repeat anywhere in a corpus.

Every byte covered by a ``length``-byte string that also starts earlier
(in a document with a smaller id, or earlier in the same one) is removed.

The method is a sparse suffix array. Sorting a suffix for every byte would
move the corpus a hundred times over, so suffixes are taken only at anchors:
in each window of ``length`` bytes, the position whose leading
``GRAM`` bytes hash lowest. Equal windows choose equal anchors, so every
repeat meets itself under its anchor.

1. Runs of windows with one anchor are range-partitioned at sampled splitters
   by their suffix's leading bytes (as a fingerprint), then by position, so
   that a passage found in a third of all documents spans many tasks. Runs
   equal to an earlier neighbour are repeats. What is left are the runs at the
   edges of repeated passages, a few hundredths of all.
2. The texts of these runs are partitioned the same way, and each bucket sorts
   its windows by content, eight bytes at a time (multikey sort).
3. Anchors cut by a bucket's boundary send the windows that are first in their
   bucket to a last comparison across buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.rows import blocks, col, mix, powers, small_batches, text_buffer, whole_rows
from kestrel.session import shuffle_partitions, stage

# Leading bytes of a suffix that choose anchors.
GRAM = 32
# Bytes hashed at a time.
BLOCK = 1 << 18
# Bytes of runs whose windows are sorted together. Text with a short period has long runs.
PART = 1 << 18
_MULTIPLIER = 0x9E3779B97F4A7C15


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    n = 1
    while n * 2 <= width:
        values = np.minimum(values[:-n], values[n:])
        n *= 2
    return np.minimum(values[:len(values) - (width - n)], values[width - n:]) if n < width else values


class _Anchors:
    """Finds runs of windows that share an anchor."""

    def __init__(self, length: int):
        self.length, self.gram = length, min(GRAM, length)
        self.codes = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
        self.up = powers(_MULTIPLIER, BLOCK + length + 1)
        self.down = powers(pow(_MULTIPLIER, -1, 2**64), BLOCK + length + 1)

    def runs(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """data: bytes of some texts; ends: where each ends. Returns the text's
        index, the first window's start in data, the number of windows, the
        fingerprint of the anchor's leading bytes and that of the run."""
        n, size, k = len(data) - self.length + 1, self.length, self.gram
        if n <= 0:
            return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.up[:len(data)], out=sums[1:])
        grams = mix((sums[k:] - sums[:-k]) * self.down[:len(data) - k + 1])
        # The lowest fingerprint of a window, ties to the left: its place in the low bits.
        low = np.uint64((1 << int(len(grams)).bit_length()) - 1)
        lowest = _lowest(grams & ~low | np.arange(len(grams), dtype=np.uint64), size - k + 1)
        gram = grams[(lowest & low).astype(np.int64)]
        text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:n]
        whole = np.arange(n) + size <= ends[text]
        new = np.ones(n, bool)
        new[1:] = (gram[1:] != gram[:-1]) | (text[1:] != text[:-1])
        # Text with a short period repeats its anchor within a run. Split there: the two
        # parts then share an anchor, which calls for the comparison of their windows.
        moved = np.flatnonzero(lowest[1:] != lowest[:-1]) + 1
        starts = np.flatnonzero(new)
        split = np.searchsorted(moved, starts, side="right")
        split = moved[split[split < len(moved)]]
        new[split] = True
        first = np.flatnonzero(new & whole)
        stop = np.flatnonzero(np.append(new[1:] | ~whole[1:], True)) + 1
        after = stop[np.searchsorted(stop, first, side="right")]
        body = mix((sums[after - 1 + size] - sums[first]) * self.down[first])
        return text[first], first, after - first, gram[first], body


def _runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = _Anchors(length)
        for batch in batches:
            data, at = text_buffer(batch.column(1))
            for i, j, lo, hi in blocks(at, BLOCK, length - 1):
                ends = np.minimum(at[i + 1:j + 1], hi) - lo
                text, first, count, gram, body = anchors.runs(data[lo:hi], ends)
                if len(text):
                    yield pa.record_batch(
                        [gram.view(np.int64), body.view(np.int64), batch.column(0).take(pa.array(text + i)),
                         first + lo - at[text + i], count.astype(np.int32)],
                        names=["gram", "body", "id", "start", "windows"])
    return run


def _equal_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over runs sorted by (gram, body, position): those equal to the run
    before, marked ``repeated``, and those whose anchor also heads different
    runs. A batch's first and last anchor may go on in its neighbours, so
    their runs count as such too."""
    for batch in batches:
        gram, body = (batch.column(i).to_numpy() for i in (0, 1))
        if not len(gram):
            continue
        new_gram = np.append(True, gram[1:] != gram[:-1])
        new = new_gram | np.append(True, body[1:] != body[:-1])
        mixed = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_gram)) > 1
        mixed[[0, -1]] = True
        keep = np.flatnonzero(~new | mixed[np.cumsum(new_gram) - 1])
        rows = batch.take(pa.array(keep))
        yield pa.record_batch([rows.column(i) for i in (0, 2, 3, 4)] + [pa.array(~new[keep])],
                              names=["gram", "id", "start", "windows", "repeated"])


def _snippets(length: int):
    """The text of every listed run of a document."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column(2).flatten()
            text = np.repeat(np.arange(batch.num_rows), batch.column(2).value_lengths().to_numpy())
            start, windows, gram = (runs.field(i) for i in range(3))
            data, at = text_buffer(batch.column(1))
            lo = at[text] + start.to_numpy()
            hi = np.minimum(lo + windows.to_numpy() + length - 1, at[text + 1])
            whole = data.tobytes()  # slices of a memoryview would stay in memory for good
            for i, j in whole_rows(np.append(0, np.cumsum(np.maximum(hi - lo, 0)))):
                part = slice(i, j)
                yield pa.record_batch(
                    [gram[part], batch.column(0).take(pa.array(text[part])), start[part],
                     pa.array([whole[a:max(a, b)] for a, b in zip(lo[part], hi[part])], pa.binary())],
                    names=["gram", "id", "start", "body"])
    return cut


def _equal_windows(data: np.ndarray, window: np.ndarray, group: np.ndarray, length: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Multikey sort of the strings of ``length`` bytes that start at ``window``,
    within groups: eight bytes at a time, keeping only those still tied. Returns
    the tied ones in order and the number of their tie; order within a tie is
    that of ``window``."""
    words = np.zeros(len(data) + 8, np.uint64)
    words[:len(data)] = data
    for step, bits in ((1, 8), (2, 16), (4, 32)):
        words = (words[:-step] << np.uint64(bits)) | words[step:]
    at = sorted({*range(0, length - 7, 8), max(length - 8, 0)}, key=lambda x: (min(x, length - 8 - x), x))
    left = np.arange(len(window))
    for offset in at:  # from both ends inwards: runs differ there
        key = words[window[left] + offset]
        if length < 8:
            key = key >> np.uint64(8 * (8 - length))
        order = np.lexsort((key, group))
        left, group, key = left[order], group[order], key[order]
        new = np.append(True, (group[1:] != group[:-1]) | (key[1:] != key[:-1]))[:len(left)]
        group = np.cumsum(new) - 1
        tied = np.bincount(group, minlength=1)[group] > 1
        left, group = left[tied], group[tied]
    return left, group


def _repeated_windows(length: int):
    """Over snippets sorted by (gram, position): the windows equal to an earlier
    one, and those of the first and last anchor of each ``PART`` bytes with their text, since
    neighbouring parts may hold equal ones."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, j - i) for b in batches for i, j in whole_rows(text_buffer(b.column(3))[1], PART)):
            data, at = text_buffer(batch.column(3))
            count = np.maximum(np.diff(at) - length + 1, 0)
            if not count.sum():
                continue
            row = np.repeat(np.arange(len(count)), count)
            within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            gram = batch.column(0).to_numpy()
            group = np.cumsum(np.append(True, gram[1:] != gram[:-1])) - 1
            left, tie = _equal_windows(data, at[row] + within, group[row], length)
            later = np.zeros(len(row), bool)
            later[left[1:][tie[1:] == tie[:-1]]] = True
            open_ = ~later & ((group[row] == 0) | (group[row] == group[-1]))
            # Windows next to each other make one span.
            new = later & ~np.append(False, later[:-1] & (row[1:] == row[:-1]))
            last = later & ~np.append(later[1:] & (row[1:] == row[:-1]), False)
            whole = data.tobytes()
            begin = np.concatenate([np.flatnonzero(new), np.flatnonzero(open_)])
            size = np.concatenate([np.flatnonzero(last) - np.flatnonzero(new) + 1,
                                   np.ones(int(open_.sum()), np.int64)])
            place = np.append(np.full(int(new.sum()), -1), (at[row] + within)[open_])
            start = batch.column(2).to_numpy()[row[begin]] + within[begin]
            for k in range(0, len(begin), 10_000):
                part = slice(k, k + 10_000)
                body = [whole[a:a + length] if a >= 0 else None for a in place[part].tolist()]
                yield pa.record_batch(
                    [batch.column(1).take(pa.array(row[begin[part]])), start[part], size[part].astype(np.int32),
                     pa.array(body, pa.binary())], names=["id", "start", "windows", "body"])
    return find


def _cut(batch: pa.RecordBatch, data: np.ndarray, at: np.ndarray, length: int) -> pa.RecordBatch:
    spans = batch.column(2)
    start, windows = (spans.flatten().field(i).to_numpy() for i in range(2))
    text = np.repeat(np.arange(batch.num_rows), spans.value_lengths().fill_null(0).to_numpy())
    lo = np.minimum(at[text] + start, at[text + 1])
    hi = np.minimum(lo + windows + length - 1, at[text + 1])
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, lo, 1)
    np.add.at(change, hi, -1)
    gone = np.cumsum(change[:-1], dtype=np.int32) > 0
    first = gone & ~np.append(False, gone[:-1])[:len(gone)]
    inner = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    first[inner] = gone[inner]
    n_removed, n_spans = (np.diff(np.append(0, np.cumsum(x, dtype=np.int64))[at]) for x in (gone, first))
    kept = data[~gone].tobytes()
    end = np.append(0, np.cumsum(np.diff(at) - n_removed))
    return pa.record_batch([batch.column(0), pa.array([kept[a:b] for a, b in zip(end[:-1], end[1:])], pa.binary()),
                            np.diff(at), n_removed, n_spans], names=["id", "kept", "n_bytes", "n_removed", "n_spans"])


def _kept(length: int):
    """Cut the repeated windows out of each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, ends = text_buffer(batch.column(1))
            for i, j in whole_rows(ends, 4 * BLOCK):
                yield _cut(batch.slice(i, j - i), whole[ends[i]:ends[j]], ends[i:j + 1] - ends[i], length)
    return cut


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Cut out of every text the bytes covered by a string of ``length`` bytes
    that also starts earlier in the corpus, in order of (id, start); strings are
    judged on the texts as given, and never cross texts.

    Returns one row per input row: the id, ``kept`` (the bytes that are left, as
    binary: a cut may fall inside a character), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (maximal removed runs). Null texts count as empty. Ids should be
    unique: rows that share one are taken as copies of one document, so none of
    them repeats another, and a null id comes before all others. Other columns
    are ignored.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    spark = docs.sparkSession
    small_batches(spark)
    n = shuffle_partitions(spark)
    docs = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()

    runs = docs.mapInArrow(_runs(length), f"gram long, body long, id {kind}, start long, windows int")
    runs = runs.repartitionByRange(n, "gram", "body", "id", "start").sortWithinPartitions(
        "gram", "body", "id", "start")
    runs = stage(runs.mapInArrow(_equal_runs, f"gram long, id {kind}, start long, windows int, repeated boolean"),
                 "repeated-runs")

    edges = runs.where(~F.col("repeated")).groupBy("id").agg(
        F.collect_list(F.struct("start", "windows", "gram")).alias("runs"))
    texts = docs.join(edges, docs["id"].eqNullSafe(edges["id"])).select(docs["id"], "text", "runs")
    windows = (texts.mapInArrow(_snippets(length), f"gram long, id {kind}, start long, body binary")
               .repartitionByRange(n, "gram", "id", "start").sortWithinPartitions("gram", "id", "start"))
    windows = stage(windows.mapInArrow(_repeated_windows(length), f"id {kind}, start long, windows int, body binary"),
                    "repeated-windows")

    # One row for each bucket that holds a window, so no key is hot here.
    order = Window.partitionBy("body").orderBy("id", "start")
    across = windows.where(F.col("body").isNotNull()).withColumn("nth", F.rank().over(order)).where("nth > 1")
    spans = (runs.where("repeated").select("id", "start", "windows")
             .unionByName(windows.where(F.col("body").isNull()).select("id", "start", "windows"))
             .unionByName(across.select("id", "start", "windows"))
             .groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("spans")))
    return (docs.join(spans, docs["id"].eqNullSafe(spans["id"]), "left").select(docs["id"], "text", "spans")
            .mapInArrow(_kept(length), f"id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")
            .withColumnRenamed("id", id_col))
