"""Personal data, against Python's own expressions. All names, numbers and addresses are made up for the tests."""

import random
import re

import pytest

from barwise.llm.personal_data import find_personal_data

SCHEMA = "doc_id long, text string, key string, matches int, kind string"
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def is_valid(kind, value):
    digits = re.sub(r"[^0-9]", "", value)
    return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else None,
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def by_form(text):
    return [(kind, m.start(), m.end()) for kind, form in FORMS.items() for m in re.finditer(form, text or "") if is_valid(kind, m[0])]


def odd_texts():
    rng = random.Random(8)
    pieces = ["a@b.c", "x_d@e-f.g.h", "@", ".", "+1 (017) 555-7713", "+", "1", "23", "4539 1488 0343 6467", "4539148803436467", "-", " ",
              "256.1.1.1", "1.2.3.4", "001.02.255.0", "é日", "😀", "%", "\n", "\x00", "+49", "(", "00000000000000000"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 14))) for _ in range(600)]
    return [*texts, None, "", " ", "a" * 2000, "1" * 2000, "x@y" + ".z" * 400, "1 " * 2000, "+1" + "." * 2000, texts[0], texts[0]]


def test_known_forms_are_found_where_plain_expressions_match(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "k", 1, "x") for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert [(s["kind"], s["start"], s["stop"]) for s in found[i] if s["by_form"]] == by_form(text), text[:100]


def test_very_long_runs_take_no_square_time_and_no_stack(spark):
    texts = {"a" * 300_000: 0, "1" * 300_000: 0, "x@y" + ".z" * 50_000: 1, "+1" + "." * 100_000: 0, "1." * 60_000: 15_000, "a@b.c " * 20_000: 20_000}
    docs = spark.createDataFrame([(i, t, "k", 1, "x") for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: sum(s["by_form"] for s in r["spans"]) for r in find_personal_data(docs).collect()}
    assert list(texts.values()) == [found[i] for i in range(len(texts))]


@pytest.fixture(scope="module")
def letters():
    """Some give their numbers in the usual form, some do not; the other numbers are no personal data."""
    rng = random.Random(4)
    number = lambda n: "".join(rng.choice("123456789") for _ in range(n))
    texts = [f"dear all, please call me on +49 {number(3)} {number(6)} before noon" for _ in range(12)]
    texts += ["hello, please call me on 0171/5550-123 before noon", "reach her mobile: 0171/5550-123.", "room 123456 is free"]
    texts += [f"the order {number(8)} was sent" for _ in range(20)]
    return texts


def test_surroundings_give_other_numbers_away(spark, letters):
    docs = spark.createDataFrame([(i, t, "k", 1, "x") for i, t in enumerate(letters)], SCHEMA)
    found = [(r["doc_id"], s["kind"], letters[r["doc_id"]][s["start"]:s["stop"]])
             for r in find_personal_data(docs).collect() for s in r["spans"] if not s["by_form"]]
    assert sorted(found) == [(12, "phone", "0171/5550-123"), (13, "phone", "0171/5550-123")]


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "1.2.3.4", "k", 1, "x"), (None, None, "k", 1, "x")], SCHEMA)
    assert sorted(len(r["spans"]) for r in find_personal_data(docs).collect()) == [0, 1]
    assert find_personal_data(docs.limit(0)).count() == 0
