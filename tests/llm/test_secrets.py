"""Secret search and its false-positive filter: held-out accuracy on made-up credentials."""

import random

from kestrel.llm.secrets import classify, find_candidates, train


def test_candidates(spark):
    rows = [(1, 'set token = "24be64439e3e49cf46b2" and go'), (2, "plain words only, incomprehensibilities"), (3, None), (4, ""),
            (None, "a1b2c3d4e5f6g7h8i9"), (5, "x 1234567890123456 " * 3)]
    df = spark.createDataFrame([(*x, "p") for x in rows], "`d.i` long, text string, before string")
    got = {tuple(x) for x in find_candidates(df, "d.i", path_col="before").collect()}
    assert got == {(1, 2, "24be64439e3e49cf46b2", "set token", "and", "p"), (None, 0, "a1b2c3d4e5f6g7h8i9", "", "", "p")}


def test_assigned_values_of_any_form(spark):
    # Made-up passwords.
    rows = [("password = hunter2", "hunter2"), ('db_password: "p@ss w&rd!#$"', "p@ss w&rd!#$"), ("PWD='correcthorse'", "correcthorse"),
            ("?token=ab&c!&page=2", "ab&c!"), ('{"secret": "x"}', "x"), ("secret => wordsonly, then", "wordsonly"), ("a = b", None)]
    df = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(rows)], "doc_id int, text string")
    got = {x["doc_id"]: x["candidate"] for x in find_candidates(df, path_col=None).collect()}
    assert got == {k: v for k, (_, v) in enumerate(rows) if v}


def test_long_runs_take_linear_time(spark):
    df = spark.range(1).selectExpr("id AS doc_id", "concat('token = ab', repeat(')', 2000000)) AS text")
    assert [x["candidate"] for x in find_candidates(df, path_col=None).collect()] == ["ab"]


def test_held_out_accuracy(spark):
    r = random.Random(3)
    hexes = lambda n: "a1" + "".join(r.choices("0123456789abcdef", k=n))

    def text(secret):
        if secret:
            return f"{r.choice(['token', 'api_key', 'password'])} = {hexes(38)} {r.choice(['next', 'and'])}"
        return r.choice([f"commit {hexes(38)} by", f"see user_profile_image_version_{r.randrange(99)}_large here", f"sha256: {hexes(62)} ok"])
    df = spark.createDataFrame([(i, text(i % 2), "src", bool(i % 2)) for i in range(800)],
                               "doc_id long, text string, source string, secret boolean")
    found = find_candidates(df).join(df.select("doc_id", "secret"), "doc_id")
    model = train(found.where("doc_id < 500"))
    got = classify(found.where("doc_id >= 500").withColumnRenamed("secret", "label"), model).collect()
    assert len(got) == 300 and sum(x["secret"] == x["label"] for x in got) > 290
    assert train(found.where("secret")) is None and train(found.where("false")) is None
    assert classify(found.drop("secret"), None).where("secret").count() == 800
    assert classify(found.drop("secret").where("false"), model).count() == 0


def test_rare_labels_are_learnt(spark):
    rows = [(f"{k:032x}", "p", "commit", "", False) for k in range(3000)] + [(f"Zq{k}!xW", "p", "token", "", True) for k in range(5)]
    df = spark.createDataFrame(rows, "candidate string, path string, before string, after string, secret boolean")
    assert train(df, max_rows=100) is not None
