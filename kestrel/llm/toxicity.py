"""Toxicity scores from a sparse linear model.

Logistic regression over the words, word pairs and skip-pairs of a text, hashed
into a fixed number of slots and trained online with FTRL-proximal: every slot has
its own learning rate, and the L1 term leaves most weights at zero, so the model
that is sent to the tasks stays small whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from kestrel.llm.rows import col, map_batches, small_batches, text_buffer, whole_rows
from kestrel.llm.words import grams, word_hashes
from kestrel.session import stage

# (words, words skipped between them)
FEATURES = ((1, 0), (2, 0), (2, 1))
SLOTS = 1 << 20
# Labelled texts that a model is fitted on, and the features they may have together.
TRAIN_ROWS, TRAIN_FEATURES = 10_000, 1 << 24


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For groups of rows: the slot and row of every feature, and the row count."""
    data, at = text_buffer(column)
    for i, j in whole_rows(at, 1 << 20):
        words, text = word_hashes(data[at[i]:at[j]], at[i:j + 1] - at[i])
        parts = [grams(words, text, n, skip) for n, skip in FEATURES]
        yield (np.concatenate([h for h, _ in parts]) % np.uint64(SLOTS)).astype(np.int64), np.concatenate(
            [t for _, t in parts]), j - i


@dataclass(frozen=True)
class Model:
    """Non-zero weights by slot (ascending), and the bias. A text's score is the
    logistic function of the bias plus the weights of the slots that occur in it."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        table = np.zeros(SLOTS)
        table[self.slots] = self.weights
        out = []
        for slot, row, n in features(column):
            live = table[slot] != 0
            pairs = np.unique(row[live] * SLOTS + slot[live])  # each slot counts once a text
            out.append(np.bincount(pairs // SLOTS, table[pairs % SLOTS], n))
        z = np.concatenate(out) if out else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(z + self.bias, -35, 35)))


def distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's slots, once each; the other columns stay."""
    for batch in batches:
        first = 0
        for slot, row, n in features(batch.column(0)):
            pairs = np.unique(row * SLOTS + slot)
            ends = np.searchsorted(pairs // SLOTS, np.arange(n + 1)).astype(np.int32)
            yield pa.record_batch([pa.ListArray.from_arrays(pa.array(ends), pa.array((pairs % SLOTS).astype(np.int32))),
                                   *(c.slice(first, n) for c in batch.columns[1:])], names=["slots", *batch.schema.names[1:]])
            first += n


def train(slots: np.ndarray, ends: np.ndarray, labels: np.ndarray, passes: int = 4, alpha: float = 8.0, beta: float = 1.0,
          l1: float = 0.18, l2: float = 1.0) -> Model:
    """Fit a model to texts labelled 0 or 1, ``passes`` times in an order that
    depends on their number only. Text i has ``slots[ends[i]:ends[i + 1]]``. The L1 term is
    ``l1`` times the root of their number, as chance alone moves a weight that far."""
    l1 *= np.sqrt(len(labels))
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)  # the last is the bias, without L1

    def weight(slot: np.ndarray) -> np.ndarray:
        penalty = np.where(slot < SLOTS, l1, 0.0)
        own = z[slot]
        return np.where(np.abs(own) <= penalty, 0.0,
                        -(own - np.sign(own) * penalty) / ((beta + np.sqrt(n[slot])) / alpha + l2))

    order = np.random.default_rng(len(labels))
    for _ in range(passes):
        for i in order.permutation(len(labels)):
            slot = np.append(slots[ends[i]:ends[i + 1]], SLOTS)
            w = weight(slot)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            step = (np.sqrt(n[slot] + gradient**2) - np.sqrt(n[slot])) / alpha
            z[slot] += gradient - step * w
            n[slot] += gradient**2
    w = weight(np.arange(SLOTS + 1))
    live = np.flatnonzero(w[:SLOTS])
    return Model(live, w[live], float(w[SLOTS]))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        max_rows: int = TRAIN_ROWS, max_features: int = TRAIN_FEATURES) -> Model:
    """Train on texts of docs that ``labels`` (the id and a label of 0 or 1) marks: those of
    ``max_rows`` labels, the first by a hash of the id, as far as they have ``max_features``
    features in all. Texts count whole, whatever their length. Other labels and null ids take
    no part. Without rows, every text scores 0.5."""
    small_batches(docs.sparkSession)
    nth = F.xxhash64("_id")
    sample = (labels.select(col(id_col).alias("_id"), col(label_col).cast("int").alias("_label"))
              .where(F.col("_label").isin(0, 1) & F.col("_id").isNotNull()).orderBy(nth, "_id", "_label").limit(max_rows))
    rows = stage(docs.select(col(id_col).alias("_key"), F.coalesce(col(text_col), F.lit("")).alias("text"))
                 .join(F.broadcast(sample), F.col("_key") == F.col("_id"))  # max_rows rows
                 .select("text", nth.alias("nth"), F.col("_label").alias("label"))
                 .mapInArrow(distinct_features, "slots array<int>, nth long, label int"), "labelled-features")
    sizes = rows.select("nth", F.size("slots").alias("size")).orderBy("nth", "size").limit(max_rows).toArrow()
    n = int(np.searchsorted(np.cumsum(sizes["size"].to_numpy()), max_features, side="right")) if sizes.num_rows else 0
    if not n:
        return Model(np.zeros(0, np.int64), np.zeros(0), 0.0)
    table = rows.where(F.col("nth") <= int(sizes["nth"][n - 1].as_py())).orderBy("nth", F.size("slots"), "label").limit(n).toArrow()
    slots = table["slots"].combine_chunks()
    return train(slots.flatten().to_numpy(), np.append(0, np.cumsum(slots.value_lengths().to_numpy())), table["label"].to_numpy())


def score(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """The rows of docs with the probability that their text is toxic; null and empty
    texts get that of a text without known words. A column of the name ``score_col``
    is replaced."""
    at = docs.columns.index(text_col)
    rest = [k for k, c in enumerate(docs.columns) if c != score_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [*(batch.column(k) for k in rest), pa.array(model.score(batch.column(at)))]
    return map_batches(docs, run, [*(docs.schema.fields[k] for k in rest), StructField(score_col, DoubleType())])


def drop_toxic(docs: DataFrame, model: Model, limit: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of docs whose text scores below ``limit``, columns unchanged."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(batch.column(at)) < limit)).columns
    return map_batches(docs, run, docs.schema.fields)
