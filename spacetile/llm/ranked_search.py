"""Ranked word search: the documents that fit a question best, without scoring them all.

For each word of the questions, every task lists its documents that hold it and
what the word adds to their scores. A sparse table over each list tells the
greatest addition within any interval of documents in two look-ups. A question's
search starts with the interval of all documents. The interval that promises
most, by the sum of its words' greatest additions, is split at the document of
the greatest one: that document is scored, and the two intervals beside it wait
with their own, lower sums. The search ends when no interval promises more than
the documents found already.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spacetile.llm.documents import in_blocks
from spacetile.llm.words import MARKS, blocks, split_words
from spacetile.sources.storage import read_table

#: Entries of posting lists that a task searches at once.
POSTINGS = 1 << 20
#: Intervals that are split at once.
SPLIT = 64
#: Shares, in percent, of a word count's weight that depend on the length of the document.
LENGTH_SHARE = 90
_NO_ID = np.iinfo(np.int64).max


class Questions:
    """The distinct words of a set of texts, and those of each text by number."""

    def __init__(self, items: list[tuple[str, str]]):
        self.ids, terms, owner = [i for i, _ in items], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for first, data, offsets in blocks(pa.array([text for _, text in items], pa.string())):
            words = split_words(data, offsets, between=MARKS)
            terms.append(words.hashes)
            owner.append(first + words.owners())
        self.terms, term = np.unique(np.concatenate(terms), return_inverse=True)
        pairs = np.unique(np.column_stack([np.concatenate(owner), term]), axis=0)
        self.own = np.split(pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(1, len(items))))

    def count(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(first row, words of each row, then row, term and number of its occurrences) of a part of the texts."""
        for first, data, offsets in blocks(texts):
            words = split_words(data, offsets, between=MARKS)
            place = np.searchsorted(self.terms, words.hashes)
            here = np.flatnonzero(self.terms[np.minimum(place, len(self.terms) - 1)] == words.hashes) if len(self.terms) else np.zeros(0, int)
            pair, times = np.unique(words.owners()[here] * max(1, len(self.terms)) + place[here], return_counts=True)
            yield first, np.diff(words.rows), pair // max(1, len(self.terms)), pair % max(1, len(self.terms)), times


class Corpus(NamedTuple):
    """What scores need to know of all documents."""

    documents: int  # with a word
    words: int
    weights: np.ndarray  # of each term, the greater the fewer documents hold it


def measure(texts: DataFrame, questions: Questions) -> Corpus:
    """Counts over all documents; only the questions' own words come back to the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(questions.terms) + 2, np.int64)
        for batch in batches:
            for _, size, _, term, _ in questions.count(batch["text"]):
                total += np.r_[np.bincount(term, minlength=len(questions.terms)), (size > 0).sum(), size.sum()]
        seen = np.flatnonzero(total)
        yield pa.record_batch({"key": pa.array(seen, pa.int64()), "n": pa.array(total[seen])})

    counts = texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(questions.terms) + 2, np.int64)
    total[counts["key"].to_numpy()] = counts["n"].to_numpy()
    *held, documents, words = total.tolist()
    return Corpus(documents, words, np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held], np.int64))


class Postings:
    """Posting lists of some documents, with a sparse table for the greatest impact in any part of a list."""

    def __init__(self, ids: np.ndarray, term: np.ndarray, doc: np.ndarray, impact: np.ndarray):
        """``term, doc, impact`` of every entry; documents are numbered by their place in the sorted ``ids``."""
        key = term * len(ids) + doc
        order = np.argsort(key)
        end = [np.iinfo(np.int64).max]  # an entry that no list has, behind the last one
        self.ids, self.n, self.doc = ids, len(ids), np.r_[doc[order], 0]
        self.key, self.impact = np.r_[key[order], end], np.r_[impact[order], 0]
        longest = int(np.bincount(term).max(initial=1))
        self.level = np.zeros(longest + 1, np.int64)
        for k in range(1, longest.bit_length()):
            self.level[1 << k :] = k
        greatest = [np.arange(len(self.doc), dtype=np.int32)]
        for k in range(1, longest.bit_length()):
            before, step = greatest[-1], 1 << (k - 1)
            a, b = before, np.r_[before[step:], before[len(before) - step :]][: len(before)]
            greatest.append(np.where(self.impact[a] >= self.impact[b], a, b))
        self.greatest = np.stack(greatest)

    def promise(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For intervals given by each word's entries ``low:high``, a line a word: the most that a document can score, and the document to split at."""
        size = high - low
        level = self.level[size]
        a, b = self.greatest[level, low], self.greatest[level, high - (1 << level)]  # of an empty list, something to be ignored
        first, second = self.impact[a], self.impact[b]
        value = np.maximum(first, second) * (size > 0)
        word, interval = value.argmax(0), np.arange(value.shape[1])
        best = np.where(first >= second, a, b)[word, interval]
        return value.sum(0), self.doc[best]

    def search(self, terms: np.ndarray, most: int, found: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """(scores, ids) of the ``most`` best documents for these words, among these and those already ``found``."""
        scores, ids = found
        base = terms[:, None] * self.n
        first, low, high = np.zeros(1, np.int64), np.searchsorted(self.key, base), np.searchsorted(self.key, base + self.n)
        bound, split = self.promise(low, high)
        while True:
            if len(scores) == most:  # equal scores rank by id
                order = np.flatnonzero((bound > scores[-1]) | ((bound == scores[-1]) & (self.ids[np.minimum(first, self.n - 1)] < ids[-1])))
            else:
                order = np.flatnonzero(bound)
            if not len(order):
                return scores, ids
            if len(order) > SPLIT:
                order = order[np.argpartition(-bound[order], SPLIT)]
            now, rest = order[:SPLIT], order[SPLIT:]
            now = now[np.argsort(split[now])]  # keys in order are found faster
            key = base + split[now]
            at = np.searchsorted(self.key[:-1], key)
            held = self.key[at] == key
            scores, ids = np.r_[scores, (self.impact[at] * held).sum(0)], np.r_[ids, self.ids[split[now]]]
            top = np.lexsort((ids, -scores))[:most]
            scores, ids = scores[top], ids[top]
            new_low, new_high = np.concatenate([low[:, now], at + held], 1), np.concatenate([at, high[:, now]], 1)
            new_bound, new_split = self.promise(new_low, new_high)
            first = np.r_[first[rest], first[now], split[now] + 1]
            low, high = np.concatenate([low[:, rest], new_low], 1), np.concatenate([high[:, rest], new_high], 1)
            bound, split = np.r_[bound[rest], new_bound], np.r_[split[rest], new_split]


def _best(texts: DataFrame, questions: Questions, corpus: Corpus, most: int) -> DataFrame:
    """``question, item_id, doc_id, score`` of the best documents of each task."""

    def impacts(size: np.ndarray, term: np.ndarray, times: np.ndarray) -> np.ndarray:
        length = 100 - LENGTH_SHARE + LENGTH_SHARE * size * corpus.documents // max(1, corpus.words)
        return corpus.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in questions.ids]
        ids, entries, documents, size = [], [], 0, 0

        def search_all() -> None:
            own = np.concatenate(ids)
            order = np.argsort(own, kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            doc, term, impact = (np.concatenate(c) for c in zip(*entries))
            postings = Postings(own[order], term, place[doc], impact)
            for k, terms in enumerate(questions.own):
                if len(terms):
                    found[k] = postings.search(terms, most, found[k])

        for batch in batches:
            given = batch["doc_id"].fill_null(_NO_ID).to_numpy()
            for first, lengths, row, term, times in questions.count(batch["text"]):
                ids.append(given[first : first + len(lengths)])
                entries.append((documents + row, term, impacts(lengths[row], term, times)))
                documents, size = documents + len(lengths), size + len(row)
                if size >= POSTINGS:
                    search_all()
                    ids, entries, documents, size = [], [], 0, 0
        if size:
            search_all()
        question = np.repeat(np.arange(len(found)), [len(s) for s, _ in found])
        score, doc = (np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        kept = score > 0
        yield pa.record_batch(
            {
                "question": pa.array(question[kept]),
                "item_id": pa.array(questions.ids, pa.string()).take(pa.array(question[kept])),
                "doc_id": pa.array(doc[kept], mask=doc[kept] == _NO_ID),
                "score": pa.array(score[kept]),
            }
        )

    return texts.mapInArrow(search, "question long, item_id string, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each row of ``items`` (``item_id, text``) its ``most`` best rows of ``docs`` (``doc_id, text``).

    Words are letters, digits and other characters beyond ASCII, A to Z as a to z. Each distinct word of an item adds to
    the score of the documents that hold it: more, the fewer documents do, the oftener it occurs and the shorter the
    document is. Only scores above 0 count; equal ones rank by id, a missing id last. Null and empty texts are found by
    nothing and find nothing; items without an id are left out, and their ids come back as text. Repeated rows count each.
    The documents are read twice for every block of items.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ranked = None
    for block in in_blocks(items):
        questions = Questions(block)
        best = _best(texts, questions, measure(texts, questions), most)
        place = F.row_number().over(Window.partitionBy("question").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        part = best.withColumn("rank", place).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
        ranked = part if ranked is None else ranked.union(part)
    return ranked


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    items = read_table(spark, data_dir, "benchmark")
    found = search_documents(read_table(spark, data_dir, "documents"), items)
    return found.withColumn("item_id", F.col("item_id").cast(items.schema["item_id"].dataType))
