"""Byte-pair encoding and decoding of texts with a published vocabulary.

A word's symbols form a doubly linked list, and a priority queue holds the merges
that neighbours allow, by rank. The best is taken and its symbols joined; entries
whose symbols have changed since are skipped. Decoding puts the vocabulary's strings
together again.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField

from kestrel.llm.rows import map_batches

VOCABULARY = "word_bpe_49k.json"
# Words kept with their codes in each Python worker; when full, they are forgotten.
REMEMBER = 400_000
# White space for Python, symbols for the vocabulary's split pattern.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def _byte_names() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    itself where it prints, else the next free code point from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(other)}


class WordEncoder:
    """Encoder for a vocabulary with word ends: texts are composed (NFC) and
    lower-cased, white space separates words, and each word is split by the
    vocabulary's pattern before its bytes are merged."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            data = json.load(f)
        model = data["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.special = special
        self.names = {i: s for s, i in (vocab | special).items()}
        self.codes = {i: i.to_bytes(4, "little") for i in self.names}
        names = _byte_names()
        self.inner = [vocab[names[b]] for b in range(256)]
        self.last = [vocab[names[b] + end] for b in range(256)]
        self.end = max(self.names) + 1
        self.ranks = [{} for _ in range(self.end + 1)]  # left id -> right id -> rank
        self.joins = []  # by rank: left, right and joined id
        for rank, (a, b) in enumerate(model["merges"]):
            self.ranks[vocab[a]][vocab[b]] = rank
            self.joins.append((vocab[a], vocab[b], vocab[a + b]))
        split = data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(split).findall
        self.spaces = regex.compile(r"[\p{White_Space}]+")
        self.controls = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
        self.words: dict[str, tuple[bytes, str]] = {}

    def merge(self, data: bytes) -> list[int]:
        """Ids of one word."""
        ranks, joins = self.ranks, self.joins
        ids = [*map(self.inner.__getitem__, data), self.end]  # the end joins with nothing
        n = len(data)
        ids[n - 1] = self.last[data[-1]]
        queue = []
        for i in range(n - 1):
            rank = ranks[ids[i]].get(ids[i + 1])
            if rank is not None:
                queue.append(rank << 32 | i)
        heapify(queue)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        while queue:
            best = heappop(queue)
            i = best & 0xFFFFFFFF
            left, right, joined = joins[best >> 32]
            j = after[i]
            if ids[i] != left or ids[j] != right:
                continue  # stale: one of the two has been joined to another
            ids[i], ids[j] = joined, -1
            j = after[i] = after[j]
            before[j] = i
            rank = ranks[joined].get(ids[j])
            if rank is not None:
                heappush(queue, rank << 32 | i)
            j = before[i]
            rank = ranks[ids[j]].get(joined)
            if rank is not None:
                heappush(queue, rank << 32 | j)
        ids.pop()
        return [i for i in ids if i >= 0]

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.names.__getitem__, ids))

    def _word(self, word: str) -> tuple[bytes, str]:
        parts = [word] if word.isascii() and word.isalpha() else self.split(word)
        if parts == [word]:
            ids = self.merge(word.encode())
            found = b"".join([self.codes[i] for i in ids]), self.decode(ids)
        else:
            codes, strings = zip(*[self.words.get(p) or self._word(p) for p in parts])
            found = b"".join(codes), " ".join(strings)
        if len(self.words) >= REMEMBER:
            self.words.clear()
        self.words[word] = found
        return found

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids as little-endian 32-bit integers, and the text they decode to."""
        codes, strings = [], []
        known, word = self.words.get, self._word
        for part in self.controls.split(text) if "<|" in text else (text,):
            if part in self.special:
                codes.append(self.codes[self.special[part]])
                strings.append(part)
                continue
            # A sigma stays the same at a word's end.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for w in self.spaces.split(part) if _SEPARATORS.search(part) else part.split():
                if w:
                    found = known(w) or word(w)
                    codes.append(found[0])
                    strings.append(found[1])
        return b"".join(codes), " ".join(strings)


@cache
def encoder(path: str | None = None) -> WordEncoder:
    """The encoder of a vocabulary file, by default that of the folder which the
    environment variable TOKENIZER_DIR names; one for each Python process."""
    return WordEncoder(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def encode(docs: DataFrame, text_col: str = "text", path: str | None = None, ids_col: str = "ids",
           decoded_col: str = "decoded") -> DataFrame:
    """The rows of docs with their text's ids (binary: little-endian 32-bit integers)
    and the text decoded from these. Null texts are empty and give empty results.
    Columns of these two names are replaced; ``path`` must exist on every executor."""
    at = docs.columns.index(text_col)
    rest = [k for k, c in enumerate(docs.columns) if c not in (ids_col, decoded_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        own = encoder(path)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                out = [own.encode(t or "") for t in part.column(at).to_pylist()]
                yield [*(part.column(c) for c in rest), pa.array([x[0] for x in out], pa.binary()),
                       pa.array([x[1] for x in out], pa.string())]
    return map_batches(docs, run, [*(docs.schema.fields[k] for k in rest), StructField(ids_col, BinaryType()),
                                   StructField(decoded_col, StringType())])
