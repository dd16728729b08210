"""Exact deduplication against plain grouping of normalised texts."""

import hashlib
import random
from collections import defaultdict

from kestrel.llm.exact import find_copies

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_groups_equal_texts(spark):
    r = random.Random(1)
    texts = ["", "É", "é", "A b", "a B", "a b ", "İi", "ii"] + [
        "".join(r.choices("abC dé.\n", k=r.choice([5, 99, 100, 101, 950, 3000]))) for _ in range(30)]
    rows = [(i, r.choice(texts)) for i in range(200)] + [(500, None), (501, ""), (502, texts[-1][:-1] + "#")]
    df = spark.createDataFrame([(*x, "extra") for x in rows], "doc_id long, text string, recipe string")
    groups = defaultdict(list)
    for i, t in rows:
        groups[(t or "").translate(LOWER)].append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    got = find_copies(df, least=100).collect()
    assert len(got) == len(rows) and {tuple(x) for x in got} == want


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "x"), (None, "x"), (1, "X"), (1, "y"), (2, "y"), (2, "y"), (None, None)],
                               "`a.b` long, `t` string")
    got = {tuple(x)[:4] for x in find_copies(df, "a.b", "t").collect()}
    assert got == {(None, 1, 2, False), (1, 1, 2, True), (1, 2, 2, False), (2, 2, 2, True), (None, None, 1, True)}
    assert find_copies(df.where("false"), "a.b", "t").count() == 0
