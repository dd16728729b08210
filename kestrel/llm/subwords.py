"""Encoding and decoding of texts with a published SentencePiece vocabulary of merge type.

Merging joins the neighbours that form the best piece until none do. The same pieces come
from a search: take the longest piece that starts at each place, shorter ones where two
neighbours would have merged otherwise, and step back where none fits. Neighbours agree if
merging their joined text gives just these two; a sequence in which all neighbours agree
is the one that merging makes. Places from which no sequence reached further are marked in
a bit field and never tried again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from kestrel.llm.rows import map_batches, text_buffer, whole_rows

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
# Parts of texts kept with their ids in each Python worker; when full, they are forgotten.
REMEMBER = 400_000
# Kinds of pieces as the model file numbers them.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


class PieceEncoder:
    """Encoder for a vocabulary without normalisation that writes spaces as a character of
    their own, puts one before each text, and spells unknown characters in bytes."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        form, kinds = model.normalizer_spec, {p.type for p in model.pieces}
        if (model.trainer_spec.model_type != 2 or form.precompiled_charsmap or form.remove_extra_whitespaces
                or not form.add_dummy_prefix or not kinds <= {NORMAL, UNKNOWN, CONTROL, BYTE}):
            raise ValueError(f"not a vocabulary of merge type without normalisation: {path}")
        self.names = [p.piece for p in model.pieces]
        self.kinds = [p.type for p in model.pieces]
        self.score = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        self.ids = {name: i for i, name in enumerate(self.names) if self.kinds[i] == NORMAL}
        self.codes = {name: i.to_bytes(4, "little") for name, i in self.ids.items()}
        self.bytes = [i for i, kind in enumerate(self.kinds) if kind == BYTE]
        self.byte_of = {i: b for b, i in enumerate(self.bytes)}
        self.end = self.names.index(model.trainer_spec.eos_piece)
        self.unknown = model.trainer_spec.unk_surface

        self.matcher = ahocorasick.Automaton()
        for name in self.ids:
            self.matcher.add_word(name, name)
        self.matcher.make_automaton()
        # The longest piece that each piece starts with, itself left out.
        self.shorter = {name: next((name[:n] for n in range(len(name) - 1, 0, -1) if name[:n] in self.ids), None)
                        for name in self.ids}
        # No piece crosses from another character to a space, nor holds a character that only
        # stands alone, so texts are encoded in parts that end there.
        if any(SPACE in name.lstrip(SPACE) for name in self.ids):
            raise ValueError(f"pieces hold spaces inside: {path}")
        inner = "".join(re.escape(c) for c in sorted({c for name in self.ids if len(name) > 1 for c in name} - {SPACE}))
        self.parts = re.compile(f"{SPACE}*[{inner}]+|{SPACE}+|[^{inner}{SPACE}]").findall
        self.agreed: dict[tuple[str, str], bool] = {}
        self.known: dict[str, tuple[bytes, str]] = {}

    def merge(self, text: str) -> list[str]:
        """Join the best-scored neighbours, the first of equal ones, until none form a piece."""
        symbols, score = list(text), self.score
        while True:
            best, at = None, 0
            for k in range(len(symbols) - 1):
                own = score.get(symbols[k] + symbols[k + 1])
                if own is not None and (best is None or own > best):
                    best, at = own, k
            if best is None:
                return symbols
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]

    def agree(self, left: str, right: str) -> bool:
        """Whether merging leaves these two pieces beside each other (left may be empty)."""
        if len(self.agreed) >= REMEMBER:
            self.agreed.clear()
        found = self.agreed[left, right] = self.merge(left + right) == ([left, right] if left else [right])
        return found

    def search(self, part: str) -> list[str]:
        """The pieces of a part whose characters are all known."""
        longest = [""] * len(part)
        for last, name in self.matcher.iter(part):  # of pieces with one start, the longest ends last
            longest[last - len(name) + 1] = name
        failed, size, agreed = bytearray(len(part) // 8 + 1), len(part), self.agreed
        out, at, last, piece = [], 0, "", longest[0]
        while True:
            after = at + len(piece)
            if not failed[after >> 3] >> (after & 7) & 1:
                fits = agreed.get((last, piece))
                if self.agree(last, piece) if fits is None else fits:
                    out.append(piece)
                    if after == size:
                        return out
                    at, last, piece = after, piece, longest[after]
                    continue
            piece = self.shorter[piece]
            if piece is None:
                failed[at >> 3] |= 1 << (at & 7)
                piece = out.pop()
                at -= len(piece)
                last = out[-1] if out else ""

    def _part(self, part: str) -> tuple[bytes, str]:
        if len(part) == 1 and part not in self.ids:
            ids = [self.bytes[b] for b in part.encode()]
            found = np.array(ids, "<i4").tobytes(), self._text(ids)
        else:
            names = self.search(part)
            found = b"".join([self.codes[name] for name in names]), "".join(names).replace(SPACE, " ")
        if len(self.known) >= REMEMBER:
            self.known.clear()
        if len(part) < 100:
            self.known[part] = found
        return found

    def _text(self, ids: list[int]) -> str:
        """The text of ids, with the space before it."""
        out, spelled = [], bytearray()
        for i in [*ids, self.end]:
            kind = self.kinds[i]
            if kind == BYTE:
                spelled.append(self.byte_of[i])
                continue
            if spelled:
                out.append(_characters(bytes(spelled)))
                spelled.clear()
            if kind != CONTROL:
                out.append(self.unknown if kind == UNKNOWN else self.names[i].replace(SPACE, " "))
        return "".join(out)

    def decode(self, ids: list[int]) -> str:
        """The text of ids: one space at the start is left out, control ids have no text, and
        bytes that are no character give a replacement character each."""
        text = self._text(ids)
        first = next((i for i in ids if self.kinds[i] != CONTROL), None)
        return text[1:] if first is not None and self.names[first].startswith(SPACE) else text

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids as little-endian 32-bit integers, the end id last, and the text they decode to."""
        if not text:
            return self.end.to_bytes(4, "little"), ""
        known, part = self.known.get, self._part
        found = [known(p) or part(p) for p in self.parts(SPACE + text.replace(" ", SPACE))]
        return (b"".join([x[0] for x in found]) + self.end.to_bytes(4, "little"),
                "".join([x[1] for x in found])[1:])


def _characters(data: bytes) -> str:
    """UTF-8 text in which every byte outside of a whole character is replaced."""
    return "".join(c if c < "\udc80" or c > "\udcff" else "�" for c in data.decode("utf-8", "surrogateescape"))


@cache
def encoder(path: str | None = None) -> PieceEncoder:
    """The encoder of a model file, by default that of the folder which the environment
    variable TOKENIZER_DIR names; one for each Python process."""
    return PieceEncoder(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def encode(docs: DataFrame, text_col: str = "text", path: str | None = None, ids_col: str = "ids",
           decoded_col: str = "decoded") -> DataFrame:
    """The rows of docs with their text's ids (array of int, the end id last) and the text
    decoded from these. Null and empty texts have the end id alone and decode to an empty
    text; repeated rows stay. Texts of any length are encoded whole, in time that grows
    with their length. Columns of these two names are replaced; ``path`` must exist on
    every executor."""
    at = docs.columns.index(text_col)
    rest = [k for k, c in enumerate(docs.columns) if c not in (ids_col, decoded_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        own = encoder(path)
        for batch in batches:
            for i, j in whole_rows(text_buffer(batch.column(at))[1], 1 << 20):
                part = batch.slice(i, j - i)
                out = [own.encode(t or "") for t in part.column(at).to_pylist()]
                ends = np.cumsum([0, *(len(x[0]) // 4 for x in out)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join([x[0] for x in out]), "<i4")))
                yield [*(part.column(c) for c in rest), ids, pa.array([x[1] for x in out], pa.string())]
    return map_batches(docs, run, [*(docs.schema.fields[k] for k in rest), StructField(ids_col, ArrayType(IntegerType())),
                                   StructField(decoded_col, StringType())])
