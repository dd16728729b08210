"""Passage removal against a search of every string, on small made-up texts."""

import random

import pytest

from kestrel.llm.substrings import remove_repeats


def brute(rows, length):
    seen, out = set(), {}
    for i, text in sorted(rows):
        b = (text or "").encode()
        gone = [False] * len(b)
        for s in range(len(b) - length + 1):
            w = b[s:s + length]
            if w in seen:
                gone[s:s + length] = [True] * length
            seen.add(w)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (bytes(c for c, g in zip(b, gone) if not g), len(b), sum(gone), spans)
    return out


@pytest.mark.parametrize("length", [20, 100])
def test_equals_brute_force(spark, length):
    r = random.Random(length)
    words = ["".join(r.choices("abcdefgé", k=r.randint(2, 7))) for _ in range(40)]
    passages = [" ".join(r.choices(words, k=k)) for k in (5, 25, 60, 90)]
    rows = []
    for i in range(160):
        parts = [" ".join(r.choices(words, k=r.randint(0, 60))) for _ in range(3)]
        parts.insert(r.randint(0, 3), r.choice(passages))
        rows.append((i, " ".join(parts)))
    rows += [(200 + k, rows[k][1]) for k in range(20)]
    rows += [(300, None), (301, ""), (302, "x" * 500), (303, "x" * 99), (304, "ab" * 300), (305, "é" * 50 + "x" * 70)]
    r.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {x[0]: (bytes(x[1]), *x[2:]) for x in remove_repeats(df, length).collect()}
    assert got == brute(rows, length)


def test_hot_passage_over_many_batches(spark):
    """One passage with different words around it in every text, cut into tiny batches."""
    r = random.Random(3)
    hot = "the same long notice stands in each of these made-up documents and never changes at all, not even once here"
    word = lambda: "".join(r.choices("klmnop", k=6))
    rows = [(i, " ".join([word() for _ in range(9)] + [hot] + [word() for _ in range(9)])) for i in range(300)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        got = {x[0]: (bytes(x[1]), *x[2:]) for x in remove_repeats(
            spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == brute(rows, 100)


def test_long_text_and_odd_rows(spark, monkeypatch):
    import kestrel.llm.substrings as m
    monkeypatch.setattr(m, "BLOCK", 1000)
    r = random.Random(5)
    text = "".join(r.choices("abcde ", k=7000))
    rows = [(1, text), (2, text[3000:] + "tail"), (3, text[:90]), (None, text[:200])]
    df = spark.createDataFrame([(*x, "extra") for x in rows], "`a.id` long, gram string, start string")
    got = {x[0]: (bytes(x[1]), *x[2:]) for x in remove_repeats(df, 100, "a.id", "gram").collect()}
    want = brute([(-1 if i is None else i, t) for i, t in rows], 100)
    assert got == {None if i == -1 else i: v for i, v in want.items()}
    assert remove_repeats(df.where("false"), 100, "a.id", "gram").count() == 0
