"""Surrogates, on made-up personal data."""

import random
import re

from kestrel.llm.privacy import GIVEN_NAMES, PATTERN, Surrogates, replace_personal


def test_surrogates_are_distinct_and_keep_form():
    s, r = Surrogates("k"), random.Random(1)
    make = {"email": lambda: f"{r.choice('abcdeiou')}{r.choice('stx')}{r.randrange(30)}@mail{r.randrange(3)}.{r.choice(['example', 'acme'])}.com",
            "ip": lambda: ".".join(str(r.choice([10, 172, 192, 168, 16, r.randrange(256)])) for _ in range(4)),
            "phone": lambda: f"+1 ({r.randrange(200, 220)}) 555-{r.randrange(9999):04}",
            "card": lambda: f"4{r.randrange(10**15):015}", "identity": lambda: f"{r.randrange(100, 999)}-{r.randrange(10, 99)}-{r.randrange(9999):04}"}
    for kind, new in make.items():
        values = {new() for _ in range(700)}
        out = {v: getattr(s, kind)(v) for v in values}
        assert len(set(out.values())) == len(values) and all(v != w for v, w in out.items())
        assert all(PATTERN.fullmatch(w)[kind] for w in out.values())
        assert all(getattr(Surrogates("k"), kind)(v) == out[v] for v in list(values)[:20])
        assert any(getattr(Surrogates("other"), kind)(v) != out[v] for v in values)
    assert s.ip("10.1.2.3").startswith("10.") and s.ip("192.168.0.7").startswith("192.168.")
    assert s.email("Ann@ACME.com").lower() == s.email("ann@acme.com")
    luhn = lambda n: sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(n))) % 10
    assert luhn(s.card("4111111111111111")) == 0 and luhn(s.card("4111111111111112")) == 1
    for small in range(2, 40):  # a single circle through all values
        assert sorted(s.next(k, small, "t") for k in range(small)) == list(range(small))
        assert all(s.next(k, small, "t") != k for k in range(small))


def test_texts(spark):
    texts = ["Mail anna@corp.org, or ANNA@corp.org; call +1 (017) 555-7713 from 97.51.17.173.", "card 4111 1111 1111 1111 end",
             "Maria Schmidt met Mr. Smith and Иван Петров", "The Hague, version 1.2.3, 3.14159, 2024-01-02, a@b, 12345678", "", None]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "`id.x` long, text string, found string")
    got = [x.asDict() for x in replace_personal(df, "k", entities_col="found").orderBy("text").collect()]
    by = {x["id.x"]: x for x in got}
    a, b = re.findall(r"[\w.]+@[\w.]+\w", by[0]["text"])
    assert a.lower() == b.lower() != "anna@corp.org" and "97.51.17.173" not in by[0]["text"] and "7713" not in by[0]["text"]
    assert [e["kind"] for e in by[0]["found"]] == ["email", "email", "phone", "ip"]
    assert re.fullmatch(r"card 4\d{3} \d{4} \d{4} \d{4} end", by[1]["text"]) and by[1]["text"] != texts[1]
    words = by[2]["text"].split()
    assert words[0] in GIVEN_NAMES["latin, female"].split() and words[0] != "Maria" and words[1] != "Schmidt"
    assert words[3] == "Mr." and words[4] != "Smith" and words[6] in GIVEN_NAMES["cyrillic, male"].split()
    assert by[3]["text"] == texts[3] and by[4]["text"] == "" and by[5]["text"] is None
    assert replace_personal(df.where("false"), "k").columns == df.columns


def test_full_names_of_many_forms(spark):
    # Made-up mentions of people.
    names = ["Carlos Álvarez", "Stefan Östlund", "Άννα Παππά", "John F. Kennedy", "Priya Patel", "MARIA SCHMIDT", "Ludwig van Houten",
             "Dr. Maria Schmidt", "Sarah O'Brien", "Xolani Dlamini"]
    df = spark.createDataFrame([(i, f"Then {n} said so in New York.") for i, n in enumerate(names)], "id long, text string")
    for x in replace_personal(df, "k").collect():
        assert x["text"].startswith("Then ") and x["text"].endswith(" said so in New York.")
        kept = set(re.findall(r"\w{3,}", names[x["id"]])) & set(re.findall(r"\w{3,}", x["text"]))
        assert kept <= {"van"}, x


def test_single_mentions_agree_with_full_names(spark):
    # Made-up mentions of people.
    text = "SCHMIDT wrote. Maria Schmidt called. Schmidt said that Maria's card and Schmidtberg are lost; ask schmidt@corp.org."
    df = spark.createDataFrame([(1, text), (2, "Schmidt and Maria")], "id long, text string")
    got = {x["id"]: x["text"] for x in replace_personal(df, "k").collect()}
    first, last = re.search(r"wrote\. (\w+) (\w+) called", got[1]).groups()
    assert got[1].startswith(f"{last.upper()} wrote. {first} {last} called. {last} said that {first}'s card and Schmidtberg are")
    assert "schmidt@" not in got[1] and got[2] == "Schmidt and Maria"


def test_ordinary_words_stay(spark):
    # Made-up mentions of people whose names are words too.
    texts = ["Will Smith called. Will you come? I saw Will.", "Mark Brown called. Mark the box brown. Mark said so."]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    first, second = (x["text"] for x in replace_personal(df, "k").orderBy("id").collect())
    new = first.split()[0]
    assert new != "Will" and first.endswith(f"called. Will you come? I saw {new}.")
    new = second.split()[0]
    assert new != "Mark" and second.endswith(f"called. Mark the box brown. {new} said so.")


def test_letters_of_any_script_change():
    own = Surrogates("k")
    for name in ("Żółć", "Արմեն", "Петросян", "ÇELİK", "Łukasz"):
        new = own.family_name(name)
        assert all(a != b for a, b in [(name, new)]) and len(new) == len(name)
        assert sum(a != b for a, b in zip(name, new)) >= len(name) // 2, (name, new)
