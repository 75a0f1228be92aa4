"""Runs of repeated words, benchmark passages and ranked search agree with plain readings of the same texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from spacetile.llm.leaks import find_leaks
from spacetile.llm.periodic_runs import collapse_runs
from spacetile.llm.ranked_search import Postings, search_documents

from .conftest import ODD_COLUMNS, prose

LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _words(text):
    return LETTERS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _texts(spark, texts):
    return spark.createDataFrame([(i, t, "en", "made up", None, 0.5, 7, 1, "x", "y") for i, t in texts], ODD_COLUMNS)


def _plain_runs(words):
    """Every run by trying all periods at all places."""
    runs = {}
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                runs.setdefault((i - q, j - i + q), q)
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in runs.items())


def _repetitive(draw):
    """Made-up text of few words, parts of which repeat with small and large periods."""
    words = []
    while len(words) < draw.randrange(1, 150):
        turn = [draw.choice("a b c Aa".split()) for _ in range(draw.choice([1, 2, 3, 4, 5, 7, 13, 20, 40]))]
        words += (turn * draw.randrange(1, 7))[: draw.randrange(1, 200)]
    return draw.choice([" ", "\n", "\t "]).join(words)


def test_runs_of_repeated_words(spark):
    draw = random.Random(3)
    texts = [(i, _repetitive(draw)) for i in range(400)] + [(900, None), (901, ""), (902, " \n"), (903, "x " * 5), (904, "x " * 6), (904, "x " * 6), (None, "é ½ " * 9), (905, "one two " * 50_000)]
    found = sorted(collapse_runs(_texts(spark, texts)).collect(), key=lambda r: str(r.doc_id))
    assert len(found) == len(texts)
    for row, (_, text) in zip(found, sorted(texts, key=lambda r: str(r[0]))):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _plain_runs(words) if len(words) < 5000 else [(0, 100_000, 2)]
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert [tuple(r) for r in row.runs] == runs
        assert (row.n_words, row.collapsed) == (len(words), " ".join(w for i, w in enumerate(words) if i not in gone))
    assert collapse_runs(_texts(spark, [])).count() == 0


ITEMS = [(1, prose(40, 1)), (2, prose(30, 2) + " " + " ".join(prose(40, 1).split()[5:25])), (3, "Seven short words, and no more here."), (4, "rare"), (5, ""), (None, "of the"), (6, None), (7, prose(10, 9)), (7, prose(10, 9))]


def _documents():
    """Made-up texts; some quote items with other marks and capitals, some miss a quotation by one word."""
    quote = prose(40, 1).split()
    yield from [(1, None), (2, ""), (3, " ,.;"), (4, "Rare."), (5, prose(80, 5)), (5, prose(80, 5)), (None, prose(50, 6) + " rare ½")]
    yield 6, prose(30, 7) + "; " + " – ".join(w.upper() for w in quote[3:13]) + "! " + prose(9, 8)
    yield 7, prose(30, 7) + " " + " ".join(quote[3:12]) + " other " + " ".join(quote[13:22])
    yield 8, "seven SHORT words and no more here" * 2 + " seven short words (and no) more here"
    yield 9, " ".join([prose(10, 9)] * 3000)
    for k in range(60):
        yield 10 + k, prose(5 + 3 * k, k % 7) + " " + " ".join(quote[: k % 25])


@pytest.mark.parametrize("most", [1 << 24, 60])
def test_leaks_of_benchmark_items(spark, most):
    docs = list(_documents())
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = find_leaks(_texts(spark, docs), items, most).collect()
    windows = {}
    for item, text in ITEMS:
        words = _words(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if item and size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    want = []
    for doc, text in docs:
        words, hit, seen = _words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    seen |= own
        want.append((str(doc), len(words), [w for i, w in enumerate(words) if i in hit], sorted(seen)))
    text_of = {str(i): t for i, t in docs}
    got = [(str(r.doc_id), r.n_words, [w for a, b in r.spans for w in _words(text_of[str(r.doc_id)][a:b])], r.items) for r in found]
    assert sorted(got) == sorted(want)
    assert all(r.n_hit == len(w) for r, (*_, w, _) in zip(sorted(found, key=lambda r: str(r.doc_id)), sorted(got, key=lambda r: r[0])))


def test_leaks_without_items_or_documents(spark):
    items, none = spark.createDataFrame(ITEMS, "item_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert {(r.n_hit, len(r.items)) for r in find_leaks(_texts(spark, _documents()), none).collect()} == {(0, 0)}
    assert find_leaks(_texts(spark, []), items).count() == 0


def test_ranked_search(spark):
    docs = list(_documents())
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    words = [(i, _words(t)) for i, t in docs]
    n, total = sum(bool(w) for _, w in words), sum(len(w) for _, w in words)
    held = Counter(t for _, w in words for t in set(w))
    want = []
    for item, text in ITEMS:
        scores = []
        for doc, own in words:
            length, times = 10 + 90 * len(own) * n // total, Counter(own)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * times[t] // (1000 * times[t] + 8 * length)) for t in set(_words(text)) if times[t])
            scores.append((-score, doc is None, doc))
        best = [(d, -s) for s, _, d in sorted(scores)[:10] if s < 0]
        want += [(str(item), rank + 1, *found) for rank, found in enumerate(best) if item]
    got = [tuple(r) for r in search_documents(_texts(spark, docs), items).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert search_documents(_texts(spark, []), items).count() == 0
    assert search_documents(_texts(spark, docs), items.limit(0)).count() == 0


def test_search_in_parts_finds_the_same():
    """Documents searched part by part, with many equal scores, give the best of all of them."""
    rng = np.random.default_rng(5)
    ids = np.sort(rng.choice(10_000, 900, replace=False))
    term, doc = np.divmod(np.flatnonzero(rng.random(12 * 900) < 0.3), 900)
    impact = rng.integers(0, 4, len(doc))
    totals = np.bincount(doc, impact, 900).astype(int)
    want = sorted(zip(-totals, ids))[:10]
    found = (np.zeros(0, np.int64), np.zeros(0, np.int64))
    part = rng.integers(0, 3, 900)
    for k in range(3):
        own = np.flatnonzero(part == k)
        here = part[doc] == k
        postings = Postings(ids[own], term[here], np.searchsorted(own, doc[here]), impact[here])
        found = postings.search(np.arange(12), 10, found)
    assert [(-s, i) for s, i in zip(*found)] == want
