"""Documents made up for the tests, odd ones among them."""

import random

import pytest

WORDS = "the of and to in is that river stone light walks slowly under green hills every morning while children sing".split()
ODD_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, id long, label int, removed string, word string"


def prose(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "", str(draw.randrange(900)), ","]) for _ in range(n))


def table(spark, texts):
    """Texts as documents with columns whose names the operators use too."""
    rows = [(i, t, "en", "made up", None, 0.5, 7, 1, "x", "y") for i, t in texts]
    return spark.createDataFrame(rows, ODD_COLUMNS)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty and blank texts, one word, repeated rows, a null id, odd characters, one very long text."""
    return table(spark, [(1, None), (2, ""), (3, " \n\t"), (4, "word"), (5, prose(80, 1)), (5, prose(80, 1)), (6, prose(80, 1)), (None, prose(60, 2)), (7, "½ \x1c 字 a b Ⅷ!! " * 20), (8, prose(60_000, 3)), (9, "x" * 50_000)]).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return table(spark, [])
