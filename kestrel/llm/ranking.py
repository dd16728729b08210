"""Lexical search: the documents that match each query best, by weighted terms.

A term found tf times in a document of n terms gives ``w * (10**9 * tf div (1000 * tf + 8 * m))``,
where w falls with the number of documents that hold the term, and m grows with n. The index
puts documents of equal m together, a stratum, and lists each term's documents by tf within
it, so what a term gives is computed once per stratum and tf. The most that a stratum can
give a query orders the visits, which end when no stratum left can change the best found.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.rows import col
from kestrel.session import stage

# Queries searched together, and documents held in memory at once.
BLOCK_QUERIES, BLOCK_DOCS = 5_000, 32_768
# Share of a document's length in m, in percent.
LENGTH_SHARE = 75
_TERMS = re.compile(rb"[0-9a-z\x80-\xff]+")


def terms(text: str | None) -> Counter[bytes]:
    """How often each term occurs: runs of ASCII letters and digits and of all characters
    beyond ASCII. Only A-Z are lower-cased."""
    data = (text or "").encode().lower()  # bytes: changes A-Z alone
    return Counter(_TERMS.findall(data) if len(data) < 1 << 20 else (found[0] for found in _TERMS.finditer(data)))


def _count(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Documents with a term at least: id, number of terms, and those of the vocabulary with their tf."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.keys()
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                ids, sizes, found, tf = [], [], [], []
                for doc, text in zip(*(batch.column(c).slice(i, 1000).to_pylist() for c in (0, 1))):
                    own = terms(text)
                    if own:
                        hits = known & own.keys()
                        ids.append(doc)
                        sizes.append(own.total())
                        found.append([vocabulary[t] for t in hits])
                        tf.append([own[t] for t in hits])
                yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                                       pa.array(tf, pa.list_(pa.int64()))], names=["id", "n", "terms", "tf"])
    return docs.mapInArrow(run, "id long, n long, terms array<int>, tf array<long>")


class Strata:
    """Index of some documents, which come sorted by m."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, row: np.ndarray, term: np.ndarray, tf: np.ndarray, weight: np.ndarray):
        self.ids = ids
        levels, stratum = np.unique(m, return_inverse=True)
        order = np.lexsort((tf, stratum[row], term))
        self.row, term, tf = row[order], term[order], tf[order]
        own = stratum[self.row]
        changed = (np.diff(term, prepend=-1) != 0) | (np.diff(own, prepend=-1) != 0)
        group = np.flatnonzero(changed | (np.diff(tf, prepend=-1) != 0))
        gives = weight[term[group]] * (10**9 * tf[group] // (1000 * tf[group] + 8 * levels[own[group]]))
        self.gives = np.repeat(gives, np.diff(np.append(group, len(tf))))
        # Lists of one term in one stratum, those of a term together. The last entry has the highest tf.
        self.first = np.flatnonzero(changed)
        self.after = np.append(self.first[1:], len(tf))[:len(self.first)]
        self.stratum, self.most = own[self.first], self.gives[self.after - 1] if len(tf) else self.gives
        self.lists = np.searchsorted(term[self.first], np.arange(len(weight) + 1))
        self.levels = len(levels)

    def search(self, query: np.ndarray, times: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]
               ) -> tuple[np.ndarray, np.ndarray]:
        """The k best (scores, ids) for a query's terms, together with those found elsewhere."""
        sizes = self.lists[query + 1] - self.lists[query]
        own = np.repeat(self.lists[query] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        times, stratum = np.repeat(times, sizes), self.stratum[own]
        bound = np.zeros(self.levels, np.int64)
        np.add.at(bound, stratum, self.most[own] * times)
        order = np.argsort(-bound, kind="stable")
        place = np.empty(self.levels, np.int64)
        place[order] = np.arange(self.levels)
        seen, step = 0, 4
        while seen < self.levels and bound[order[seen]] >= max(best[0][-1] if len(best[0]) == k else 1, 1):
            now = np.flatnonzero((place[stratum] >= seen) & (place[stratum] < seen + step))
            a, length = self.first[own[now]], self.after[own[now]] - self.first[own[now]]
            at = np.repeat(a - np.cumsum(length) + length, length) + np.arange(length.sum())
            score = np.zeros(len(self.ids), np.int64)
            np.add.at(score, self.row[at], self.gives[at] * np.repeat(times[now], length))
            hit = np.flatnonzero(score)
            if len(best[0]) == k:
                hit = hit[score[hit] >= best[0][-1]]
            score, ids = np.append(best[0], score[hit]), np.append(best[1], self.ids[hit])
            top = np.lexsort((ids, -score))[:k]
            best = score[top], ids[top]
            seen, step = seen + step, step * 2
        return best


def _search(indexed: DataFrame, queries: dict[int, tuple[np.ndarray, np.ndarray]], weight: np.ndarray, k: int) -> DataFrame:
    """indexed: id, m, terms and tf, sorted by m within partitions; queries: terms and how often
    they occur, by id. Returns each partition's best."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            for i in range(0, batch.num_rows, BLOCK_DOCS):
                ids, m, found, tf = batch.slice(i, BLOCK_DOCS).columns
                row = np.repeat(np.arange(len(ids)), found.value_lengths().to_numpy())
                strata = Strata(ids.to_numpy(), m.to_numpy(), row, found.flatten().to_numpy(), tf.flatten().to_numpy(), weight)
                best = [strata.search(*query, k, own) for query, own in zip(queries.values(), best)]
        sizes = [len(score) for score, _ in best]
        yield pa.record_batch([np.repeat(list(queries), sizes), np.concatenate([ids for _, ids in best]),
                               np.concatenate([score for score, _ in best])], names=["query_id", "id", "score"])
    return indexed.mapInArrow(run, "query_id long, id long, score long")


def rank(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
         query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: the query's id,
    rank from 1, the document's id, score. Equal scores go to the smaller id. Ids are whole
    numbers; other columns are ignored.

    Null and empty texts have no terms. Documents without a term count in no statistic, and
    rows without an id take no part. Rows that repeat a document's id are documents of their
    own. Rows that share a query's id form one query of all their terms; copies of a row
    count once. Queries are searched in blocks of ``BLOCK_QUERIES``, whose terms pass
    through the driver, and each block reads all documents.
    """
    spark = docs.sparkSession
    docs = docs.select(col(id_col).cast("long").alias("id"), col(text_col).alias("text")).where("id IS NOT NULL")
    queries = (queries.select(col(query_col).cast("long").alias("query_id"), col(query_text_col).alias("text"))
               .where("query_id IS NOT NULL AND text IS NOT NULL").distinct())
    blocks, out = -(-queries.count() // BLOCK_QUERIES), None
    for block in range(blocks):
        asked: dict[int, Counter[bytes]] = {}
        for query, text in queries.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toLocalIterator():
            asked.setdefault(query, Counter()).update(terms(text))
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*asked.values())))}
        counted = stage(_count(docs, vocabulary), "term-counts")
        n_docs, n_terms = counted.agg(F.count("*"), F.sum("n")).first()
        held = np.zeros(len(vocabulary))
        for term, count in counted.select(F.explode("terms").alias("t")).groupBy("t").count().toLocalIterator():
            held[term] = count
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held], np.int64)

        # Equal m may hold many documents, so their ids split them further.
        m = F.expr(f"{100 - LENGTH_SHARE} + {LENGTH_SHARE} * cast(n as decimal(38, 0)) * {n_docs} div {n_terms or 1}")
        indexed = counted.select("id", m.cast("long").alias("m"), "terms", "tf").repartitionByRange("m", "id").sortWithinPartitions("m")
        found = _search(indexed, {query: (np.array([vocabulary[t] for t in own], np.int64), np.array(list(own.values()), np.int64))
                                  for query, own in asked.items()}, weight, k)
        out = found if out is None else out.unionByName(found)
    if out is None:
        out = spark.createDataFrame([], "query_id long, id long, score long")
    nth = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return out.withColumn("rank", nth).where(F.col("rank") <= k).select(
        F.col("query_id").alias(query_col), "rank", F.col("id").alias(id_col), "score")
