"""Near-duplicate documents by DartMinHash signatures.

A text is the set of its shingles (five words in a row), each with a weight. For
every shingle, hashed darts fall on the plane of weight and rank, the same ones in
every text that holds it; those within the shingle's weight count. A signature has
``BANDS * ROWS`` coordinates, each keeping the dart of lowest rank that hit it, so two
texts agree on a coordinate as often as their weighted Jaccard similarity says. The
number of darts thrown depends on the signature's length, not on the text's.

Texts that agree on a whole band are candidates. In each bucket of candidates all are
compared with the most central one, by exact similarity, and links join into classes; that
settles buckets of like texts with one comparison each. Where a bucket still holds several
classes, the texts outside of its largest class meet all others in blocks, which compare the
sets of shingles themselves and return only which classes belong together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import components
from kestrel.llm.rows import col, mix, small_batches, text_buffer, whole_rows
from kestrel.llm.words import grams, word_hashes
from kestrel.session import stage

WORDS, SIMILARITY = 5, 0.8
# Two texts of similarity 0.8 miss each other in all bands with probability 0.0007.
BANDS, ROWS = 24, 6
# Texts that a block compares, and the shingles that these hold together (a longer text alone).
BLOCK, BLOCK_SHINGLES = 1024, 1 << 22


def shingles(data: np.ndarray, at: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of some texts: hash, text (ascending) and number of
    occurrences. A text of fewer words has one shingle of all of them."""
    word, text = word_hashes(data, at)
    value, row = grams(word, text, words)
    count = np.bincount(text, minlength=len(at) - 1)
    short = np.flatnonzero((count > 0) & (count < words))
    if len(short):
        first = np.cumsum(count) - count
        extra = np.zeros(len(short), np.uint64)
        for k in range(words - 1):
            has = count[short] > k
            extra[has] = mix(extra[has] + word[first[short[has]] + k] + np.uint64(k + 1))
        value, row = np.append(value, extra), np.append(row, short)
    order = np.lexsort((value, row))
    value, row = value[order], row[order]
    new = np.append(True, (value[1:] != value[:-1]) | (row[1:] != row[:-1]))[:len(value)]
    first = np.flatnonzero(new)
    return value[new], row[new], np.diff(np.append(first, len(value)))


def _uniform(h: np.ndarray) -> np.ndarray:
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def signatures(value: np.ndarray, row: np.ndarray, weight: np.ndarray, n: int, size: int) -> np.ndarray:
    """DartMinHash: ``size`` coordinates for each of ``n`` weighted sets, given as
    elements (hash, set, weight > 0). Sets without elements get zeros.

    An element's weight axis is cut at 1, 2, 4 ...; within such a region the darts
    come in order of rank, at exponential distances."""
    lowest = np.full(n * size, np.iinfo(np.uint64).max)
    total = np.bincount(row, weight, n)
    reach = np.zeros(n)
    np.divide(size * (np.log(size) + 2), total, out=reach, where=total > 0)
    todo = total > 0
    while todo.any():
        live = np.flatnonzero(todo[row])
        low, high = 0.0, 1.0
        while len(live):
            inside = live
            h = mix(value[inside] + np.uint64(int(high) * 0x632BE59BD9B4E019 % 2**64))
            rank = np.zeros(len(inside))
            while len(inside):
                h = mix(h + np.uint64(0x9E3779B97F4A7C15))
                rank = rank - np.log(_uniform(h)) / (high - low)
                near = rank <= reach[row[inside]]
                inside, h, rank = inside[near], h[near], rank[near]
                dart = mix(h ^ np.uint64(0xD6E8FEB86659FD93))
                hit = low + _uniform(dart) * (high - low) < weight[inside]
                place = row[inside[hit]] * size + (mix(dart[hit]) % np.uint64(size)).astype(np.int64)
                # Rank above, the dart's own bits below: ordered by rank, equal for equal darts.
                key = rank[hit].view(np.uint64) & ~np.uint64(0xFFFF) | dart[hit] & np.uint64(0xFFFF)
                np.minimum.at(lowest, place, key)
            low, high = high, high * 2
            live = live[weight[live] > low]
        missing = (lowest.reshape(n, size) == np.iinfo(np.uint64).max).any(axis=1)
        todo &= missing
        reach[todo] *= 2
    lowest = lowest.reshape(n, size)
    lowest[total == 0] = 0
    return lowest


def _sketch(weighted: bool):
    """Per text: a digest of its weighted shingles, and its bands' keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_buffer(batch.column(1))
            for i, j in whole_rows(at):
                value, row, count = shingles(data[at[i]:at[j]], at[i:j + 1] - at[i])
                weight = count if weighted else np.ones(len(count), np.int64)
                own = mix(value + weight.astype(np.uint64))
                digest = np.zeros((2, j - i), np.uint64)
                np.add.at(digest[0], row, own)
                np.add.at(digest[1], row, mix(own))
                bands = signatures(value, row, weight.astype(float), j - i, BANDS * ROWS).reshape(j - i, BANDS, ROWS)
                key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (j - i, BANDS))
                for k in range(ROWS):
                    key = mix(key * np.uint64(31) + bands[:, :, k])
                some = np.flatnonzero(np.bincount(row, minlength=j - i))
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(some + i)), digest[0][some].view(np.int64), digest[1][some].view(np.int64),
                     pa.FixedSizeListArray.from_arrays(key[some].ravel().view(np.int64), BANDS).cast(pa.list_(pa.int64()))],
                    names=["id", "d1", "d2", "bands"])
    return run


def _sets(weighted: bool):
    """Per text: its shingles; with weights, the k-th occurrence is an element of its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_buffer(batch.column(1))
            for i, j in whole_rows(at):
                value, row, count = shingles(data[at[i]:at[j]], at[i:j + 1] - at[i])
                if weighted:
                    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    value, row = mix(np.repeat(value, count) + nth.astype(np.uint64)), np.repeat(row, count)
                ends = np.append(0, np.cumsum(np.bincount(row, minlength=j - i)))
                yield pa.record_batch([batch.column(0).slice(i, j - i), pa.ListArray.from_arrays(
                    ends.astype(np.int32), value.view(np.int64))], names=["id", "shingles"])
    return run


def joined_groups(sizes: np.ndarray, values: np.ndarray, group: np.ndarray, similarity: float) -> np.ndarray:
    """The lowest group that each set's group is joined to by links of at least ``similarity``.
    Set i has the next ``sizes[i]`` of ``values``; groups count from 0."""
    n = len(sizes)
    _, place, count = np.unique(values, return_inverse=True, return_counts=True)
    common = np.full((n, n), np.sum(count == n), np.float32)
    some = np.flatnonzero((count[place] > 1) & (count[place] < n))  # held by one set or by all: nothing to count
    row, (_, column) = np.repeat(np.arange(n), sizes)[some], np.unique(place[some], return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for first in range(0, int(column.max(initial=-1)) + 1, 4096):
        a, b = np.searchsorted(column, (first, first + 4096))
        held = np.zeros((n, 4096), np.float32)
        held[row[a:b], column[a:b] - first] = 1
        common += held @ held.T
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common)
    label, before = group.copy(), None
    while before is None or (label != before).any():
        before = label
        lowest = np.where(linked, label[None, :], n).min(axis=1)
        of_group = np.full(group.max() + 1, n)
        np.minimum.at(of_group, group, np.minimum(lowest, label))
        label = of_group[group]
    return label


def _merged(similarity: float):
    """Over members sorted by block (first column): pairs of classes that belong together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merge(table: pa.Table, first: np.ndarray) -> Iterator[pa.RecordBatch]:
            for a, b in zip(first[:-1], first[1:]):
                own = table["class_id"].slice(a, b - a).combine_chunks().dictionary_encode()
                if len(own.dictionary) > 1:
                    sets, group = table["shingles"].slice(a, b - a).combine_chunks(), own.indices.to_numpy()
                    label = joined_groups(sets.value_lengths().to_numpy(), sets.flatten().to_numpy(), group, similarity)
                    pairs = np.unique(np.column_stack([group, label])[label != group], axis=0)
                    yield pa.record_batch([own.dictionary.take(pa.array(pairs[:, k])) for k in (0, 1)], names=["a", "b"])
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            block = held["block"].to_numpy()
            first = np.append(0, np.flatnonzero(block[1:] != block[:-1]) + 1)
            if len(first) > 1:
                yield from merge(held.slice(0, first[-1]), first)
                held = held.slice(first[-1])
        if held is not None:
            yield from merge(held, np.array([0, held.num_rows]))
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY, weighted: bool = False) -> DataFrame:
    """Classes of documents that are joined by links of at least ``similarity``.

    The similarity is Jaccard's over the sets of five-word shingles, or over their
    counts if ``weighted``. Returns one row per distinct id: the id, ``class_id`` (the
    class's smallest id) and ``kept`` (it is that one). Texts without words are alone.
    Ids should be unique: texts that share one are links of one document. Rows with a
    null id are left out. Other columns are ignored.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(col(id_col).alias("id"), col(text_col).alias("text")).where("id IS NOT NULL")
    kind = docs.schema["id"].dataType.simpleString()
    sketches = stage(docs.mapInArrow(_sketch(weighted), f"id {kind}, d1 long, d2 long, bands array<long>"), "sketches")

    # Texts of equal shingles need one comparison together.
    equal = stage(sketches.groupBy("d1", "d2").agg(F.min_by(F.struct("id", "bands"), "id").alias("first"))
                  .select("d1", "d2", "first.*"), "distinct-sketches")
    copies = sketches.select("d1", "d2", F.col("id").alias("b")).join(
        equal.select("d1", "d2", F.col("id").alias("a")), ["d1", "d2"]).where("a <> b").select("a", "b")

    members = equal.select("id", F.explode("bands").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stage(members.join(crowded, "bucket"), "bands")
    # A text that shares many large buckets is central to its like.
    members = stage(members.join(members.groupBy("id").agg(F.sum("size").alias("weight")), "id")
                    .select("bucket", "id", "weight").distinct(), "members")
    # Joins with texts and their sets shuffle both sides at any size: the other side grows with the corpus.
    sets = docs.join(members.select("id").distinct().hint("merge"), "id", "left_semi")
    sets = stage(sets.mapInArrow(_sets(weighted), f"id {kind}, shingles array<long>"), "shingles")

    common = F.size(F.array_intersect("x", "y"))

    left, right = sets.withColumnsRenamed({"shingles": "x"}), sets.withColumnsRenamed({"id": "centre", "shingles": "y"})
    centres = members.groupBy("bucket").agg(F.max_by("id", F.struct("weight", "id")).alias("centre"))
    starred = members.join(centres, "bucket").where("id <> centre")
    linked = stage(starred.select("id", "centre").distinct().join(left.hint("merge"), "id").join(right.hint("merge"), "centre")
                   .where(common >= similarity * (F.size("x") + F.size("y") - common)).select("id", "centre"), "centre-links")
    pairs = copies.unionByName(linked.select(F.col("id").alias("a"), F.col("centre").alias("b")))
    classes = stage(docs.select("id").distinct().join(components(pairs), "id", "left")
                    .select("id", F.coalesce("component", "id").alias("class_id")), "classes")

    # Buckets with members of several classes; of those with the same members, one.
    members = stage(members.select("bucket", "id").join(classes, "id").join(sets.select("id", F.size("shingles").alias("n")), "id"),
                    "classed-members")
    open_ = (members.groupBy("bucket")
             .agg(F.bit_xor(F.xxhash64("id")).alias("same"), F.count("*").alias("size"), F.mode("class_id", True).alias("main"),
                  F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low <> high")
             .groupBy("same", "size").agg(F.min_by(F.struct("bucket", "main"), "bucket").alias("b")).select("b.*"))
    members = members.join(open_, "bucket").withColumn("other", F.col("class_id") != F.col("main"))
    # Members of the largest class and others are each cut into parts of half a block. Every part
    # of others meets all parts: of the members, only those of one class never meet.
    def parts(own: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(own) * 2 / BLOCK), F.ceil(F.sum(F.when(own, F.col("n"))) * 2 / BLOCK_SHINGLES))
    cut = members.groupBy("bucket").agg(parts(~F.col("other")).alias("mains"), parts(F.col("other")).alias("others"))
    own = F.pmod(F.xxhash64("id", F.lit(1)), F.when(F.col("other"), F.col("others")).otherwise(F.col("mains")))

    def numbers(n: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    meets = F.when(~F.col("other"), F.transform(numbers("others"), lambda k: F.xxhash64("bucket", "own", k))).otherwise(F.concat(
        F.transform(numbers("mains"), lambda k: F.xxhash64("bucket", k, "own")),
        F.transform(F.filter(numbers("others"), lambda k: k != F.col("own")),
                    lambda k: F.xxhash64("bucket", F.least(k, "own"), F.greatest(k, "own"), F.lit(1)))))
    blocks = members.join(cut, "bucket").withColumn("own", own).select(F.explode(meets).alias("block"), "id", "class_id")
    merged = stage(blocks.join(sets.hint("merge"), "id").select("block", "class_id", "shingles").repartition("block")
                   .sortWithinPartitions("block").mapInArrow(_merged(similarity), f"a {kind}, b {kind}"), "merged-classes")
    classes = (classes.join(components(merged).withColumnRenamed("id", "class_id"), "class_id", "left")
               .select("id", F.coalesce("component", "class_id").alias("class_id")))
    return (classes.select(F.col("id").alias(id_col), "class_id")
            .withColumn("kept", F.col("class_id") == col(id_col)))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of docs without those that :func:`near_duplicates` doesn't keep; rows without an id stay."""
    gone = near_duplicates(docs, id_col, text_col).where("NOT kept").select(col(id_col).alias("_gone"))
    return docs.join(gone, docs["`" + id_col.replace("`", "``") + "`"] == gone["_gone"], "left_anti")
