"""The corpus jobs over whole tables, against the libraries and figures they stand for."""

import hashlib
import os

import numpy as np
import sentencepiece

from conftest import data_dir
from kestrel.llm import jobs


def test_piece_codes(spark):
    known = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    base = data_dir() + "/odd"
    texts = {r["doc_id"]: r["text"] or "" for r in jobs.table(spark, base, "documents").collect()}
    got = jobs.piece_codes(spark, base).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = known.encode(texts[r["doc_id"]], add_eos=True)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), known.decode(ids))]
        assert [r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]] == [len(ids), *digests]


def test_whitened_vectors(spark):
    base = data_dir() + "/odd"
    whole = jobs.table(spark, base, "embeddings").where("embedding IS NOT NULL")
    got = jobs.whitened_vectors(spark, base).toPandas()
    assert len(got) == 16 * whole.count() and set(got["component"]) == set(range(1, 17))
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-6
    fitted = whole.dropDuplicates(["embedding"]).select("vec_id")
    wide = got.pivot(index="vec_id", columns="component", values="whitened").loc[[r[0] for r in fitted.collect()]]
    assert np.abs(np.cov(wide.to_numpy().T, bias=True) - np.eye(16)).max() < 1e-6
