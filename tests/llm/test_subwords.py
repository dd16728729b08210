"""Encoding and decoding in pieces against the sentencepiece library, on made-up texts."""

import os
import random

import sentencepiece

from kestrel.llm.subwords import VOCABULARY, encode, encoder


def _library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def test_equals_library(spark):
    r = random.Random(6)
    chars = [chr(c) for c in [*range(1, 0x250), 0x3A3, 0x2581, 0x2028, 0x3000, 0x200B, 0x1F600, 0x4E2D, 0x301, 0xFEFF, 0x1100]]
    chars += ["ing", "tion", " ", "  ", "\n", "the", "</s>", "<0x0A>", "er", "an", "aaa"] * 25
    texts = ["".join(r.choices(chars, k=r.randint(0, 30))) for _ in range(4000)]
    texts += ["".join(r.choices("aeinrst ", k=r.randint(1, 60))) for _ in range(4000)]
    texts += [None, "", " ", "▁", " a", "internationalisation " * 9000] + [c * n for c in " a\n)-=é中" for n in (1, 15, 16, 17, 33, 5001)]
    known = _library()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "`a.b` long, text string, ids string")
    got = encode(df).collect()
    assert len(got) == len(texts) and list(got[0].asDict()) == ["a.b", "text", "ids", "decoded"]
    for x in got:
        ids = known.encode(x["text"] or "", add_eos=True)
        assert x["ids"] == ids, x["text"][:80]
        assert x["decoded"] == known.decode(ids)
    assert encode(df.where("false")).count() == 0


def test_decodes_any_ids():
    r, own, known = random.Random(7), encoder(), _library()
    for _ in range(3000):
        ids = r.choices([*range(300), *range(300, 32000, 97)], k=r.randint(0, 8))
        assert own.decode(ids) == known.decode(ids), ids


def test_long_runs_take_linear_time():
    own, known = encoder(), _library()
    for c in " a\n)":
        text = c * 1_000_000 + "b"
        codes, decoded = own.encode(text)
        assert decoded == text and len(codes) // 4 == len(known.encode(text, add_eos=True))
