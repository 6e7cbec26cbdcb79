"""Small tables of documents; all texts are made up for the tests."""

import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "sha", "é", "vo") for b in ("n", "rin", "sk", "dle", "mor", "ß", "ti", "x")]
SCHEMA = "doc_id long, text string, id string, key int, n_words string, kept string, row int, hash int"


def prose(rng: random.Random, n: int) -> str:
    """Random words with a line break now and then."""
    return "".join(rng.choice(WORDS) + rng.choice("       \n") for _ in range(n)).strip()


@pytest.fixture(scope="session")
def passage() -> str:
    return prose(random.Random(5), 60)


@pytest.fixture(scope="session")
def rows(passage) -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, repetition, and nulls, in no order."""
    rng = random.Random(11)
    texts: list[str | None] = [prose(rng, rng.randint(1, 400)) for _ in range(40)]
    texts += [f"{t[:300]} {passage} {t[300:]}" for t in texts[:12]]
    texts += [texts[3], texts[3], texts[20] + " lorin", texts[21].replace("karin", "karix", 1)]
    texts += [None, "", " ", "\n\n", "x", "lo " * 300, "ab" * 500, prose(rng, 12000), "É ß \x00\x1c日本 <|endoftext|>"]
    found = list(enumerate(texts))
    found += [found[0], (None, texts[5]), (None, None)]
    rng.shuffle(found)
    return found


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows with further columns whose names operators may use inside."""
    return spark.createDataFrame([(i, t, "a", 1, "b", None, 2, 3) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
