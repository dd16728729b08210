"""Encoding and decoding against the tokenizers library, on made-up texts."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from kestrel.llm.bpe import VOCABULARY, encode


def test_equals_library(spark):
    r = random.Random(6)
    chars = [chr(c) for c in [*range(0x250), 0x3A3, 0x3C2, 0x130, 0x2028, 0x3000, 0x200B, 0x1F600, 0x4E2D, 0x301, 0xFB01, 0x2160,
                              0x660, 0x1E9E, 0xFEFF, 0x1100, 0x1161, 0x180E]]
    chars += ["'s", "'RE", "ing", "tion", " ", "\n", "<|endoftext|>", "<|startoftext|>", "<|"] * 25
    texts = ["".join(r.choices(chars, k=r.randint(0, 30))) for _ in range(3000)] + [None, "", " ", "internationalisation " * 9000]
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "`a.b` long, text string, ids string")
    got = encode(df).collect()
    assert len(got) == len(texts) and list(got[0].asDict()) == ["a.b", "text", "ids", "decoded"]
    for x in got:
        ids = known.encode(x["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(x["ids"]), "<u4").tolist() == ids
        assert x["decoded"] == known.decode(ids, skip_special_tokens=False)
    assert encode(df.where("false")).count() == 0
