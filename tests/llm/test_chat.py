"""Chat reconstruction and rendering: exact round trips, on made-up turns."""

import random

from pyspark.sql import functions as F

from kestrel.llm.chat import events_of, read_back, reconstruct, render


def test_events_fold_into_messages(spark):
    log = [(1, 1, 1, "delta", "user", "Hi"), (1, 2, 2, "delta", "assistant", "Hel"), (1, 3, 2, "delta", None, "lo"),
           (1, 4, 1, "edit", None, "Hi there"), (1, 5, 2, "regenerate", None, "ignored"), (1, 6, 2, "delta", None, "Good "),
           (1, 7, 2, "delta", None, "day"), (1, 8, 1, "delta", None, "!"), (2, 1, 1, "edit", "user", None),
           (2, 2, 2, "regenerate", "assistant", None), (3, 1, 1, None, None, None)]
    df = spark.createDataFrame(log, "conv_id long, seq long, turn long, kind string, role string, text string")
    assert {tuple(x) for x in reconstruct(df).collect()} == {
        (1, 1, "user", "Hi there!"), (1, 2, "assistant", "Good day"), (2, 1, "user", ""), (2, 2, "assistant", ""), (3, 1, None, "")}


def test_round_trip_of_control_strings(spark):
    r = random.Random(2)
    bits = ["<", "|", ">", "\\", "[", "]", "/", "s>", "</s>", "<|end|>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "end",
            "<\\|", "[\\INST]", "x", " ", "\n", "é", "\U0001F600", "$1", "&lt;"]
    make = lambda n: "".join(r.choices(bits, k=r.randint(0, n)))
    turns = [(c, t, r.choice(["user", "assistant", "system", None, make(4)]), make(12)) for c in range(60) for t in range(6)]
    df = spark.createDataFrame([(*x, 0) for x in turns], "conv_id long, turn int, role string, text string, formatted int")
    out = render(df)
    got = out.select("conv_id", read_back(F.col("formatted")).alias("t")).collect()
    assert {(x[0], k, t[0], t[1], t[2]) for x in got for k, t in enumerate(x[1])} == {
        (c, t, role or "", text, role == "assistant") for c, t, role, text in turns}
    for x in out.collect():
        assert x[1].count("<|end|>") == 6 and "</s>" not in x[1] and "[INST]" not in x[1] and "<<SYS>>" not in x[1]


def test_tied_turns_and_nulls(spark):
    df = spark.createDataFrame([(1, 1, "user", "b"), (1, 1, "user", "a"), (1, 1, "user", "a"), (None, None, None, None)],
                               "conv_id long, turn int, role string, text string")
    got = {x[0]: x[1] for x in render(reconstruct(events_of(df))).collect()}
    assert got == {1: "<|user|>a<|end|><|user|>a<|end|><|user|>b<|end|>", None: "<||><|end|>"}
    assert render(df.where("false")).count() == 0
