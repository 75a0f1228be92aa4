"""Benchmark passages in documents, found by winnowed fingerprints.

Of every few neighbouring word runs, the one with the least hash is a
fingerprint. Two texts with ``WINDOW`` words in a row in common choose the same
run within them, wherever they stand, so a document that quotes a benchmark item
shares a fingerprint with it. Only around shared fingerprints are documents
compared with the items, window by window, and neighbouring windows grow into
whole quoted passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetile.llm.documents import in_blocks
from spacetile.llm.words import MARKS, Words, blocks, sequence_hashes, split_words
from spacetile.sources.storage import checkpoint, read_table

#: Words in a row that a document shares with an item at the least. A shorter item counts as a whole.
WINDOW = 10
#: Words of a fingerprint.
GRAM = 5


def winnow(digests: np.ndarray, among: int) -> np.ndarray:
    """Which of these digests in a row is the least of any ``among`` neighbouring ones. Equal ones are all chosen."""

    def slide(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
        width = 1
        while width < among:
            step = min(width, among - width)
            values, width = pick(values[:-step], values[step:]), width + step
        return values

    if len(digests) < among:
        return np.zeros(len(digests), bool)
    least = np.pad(slide(digests, np.minimum), among - 1)  # one for each window, and zeros for those beyond the ends
    return slide(least, np.maximum) == digests


def _runs(words: Words, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of the starts from which ``size`` words lie in one text, and the hashes of these words."""
    row = np.searchsorted(words.rows, starts, "right") - 1
    starts = starts[(starts >= 0) & (starts + size <= words.rows[np.clip(row, 0, None) + 1 if len(row) else row])]
    return starts, sequence_hashes(words, starts, starts + size)


def _fingerprints(words: Words, gram: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the runs of ``gram`` words that stand for windows of ``size`` words."""
    starts = np.arange(max(0, len(words.hashes) - gram + 1))
    digests = sequence_hashes(words, starts, starts + gram)
    chosen = winnow(digests, size - gram + 1)
    return starts[chosen], digests[chosen]


class _Known:
    """A set of hashes with a table that most others already fail at."""

    def __init__(self, hashes: np.ndarray):
        self.sorted = np.unique(hashes)
        self.table = np.zeros(1 << 20, bool)
        self.table[self.sorted >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are known, and as which."""
        here = np.flatnonzero(self.table[hashes >> np.uint64(44)])
        place = np.searchsorted(self.sorted, hashes[here])
        same = self.sorted[np.minimum(place, len(self.sorted) - 1)] == hashes[here] if len(here) else np.zeros(0, bool)
        return here[same], place[same]


class Items:
    """Windows and fingerprints of benchmark items, ready to look up."""

    def __init__(self, items: list[tuple[str, str]]):
        names, item = np.unique(np.array([i for i, _ in items], object), return_inverse=True)
        self.names = pa.array(names, pa.string())
        windows, owners, prints, self.kinds = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], []
        for first, data, offsets in blocks(pa.array([text for _, text in items], pa.string())):
            words = split_words(data, offsets, between=MARKS)
            size = np.diff(words.rows)
            for length in np.unique(np.minimum(size[size > 0], WINDOW)).tolist():
                gram = min(GRAM, length) if length == WINDOW else length
                self.kinds.append((gram, length))
                starts, digests = _runs(words, np.arange(len(words.hashes)), length)
                row = np.searchsorted(words.rows, starts, "right") - 1
                own = (size[row] == length) | (length == WINDOW)
                windows.append(digests[own])
                owners.append(item[first + row[own]])
                prints.append(_fingerprints(words, gram, length)[1])
        self.kinds = sorted(set(self.kinds))
        self.prints, self.windows = _Known(np.concatenate(prints)), _Known(np.concatenate(windows))
        pairs = np.unique(np.column_stack([np.searchsorted(self.windows.sorted, np.concatenate(windows)), np.concatenate(owners)]), axis=0)
        self.owner, self.bounds = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(self.windows.sorted) + 1))

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Which words lie in a window of an item, and the distinct (row, item) whose windows occur."""
        change, seen = np.zeros(len(words.hashes) + 1, np.int64), [np.zeros((0, 2), np.int64)]
        for gram, length in self.kinds:
            at, digests = _fingerprints(words, gram, length)
            at = at[self.prints.find(digests)[0]]
            starts, digests = _runs(words, np.unique(at[:, None] - np.arange(length - gram + 1)), length)
            here, window = self.windows.find(digests)
            change += np.bincount(starts[here], minlength=len(change)) - np.bincount(starts[here] + length, minlength=len(change))
            seen.append(np.column_stack([np.searchsorted(words.rows, starts[here], "right") - 1, window]))
        row, window = np.unique(np.concatenate(seen), axis=0).T
        many = self.bounds[window + 1] - self.bounds[window]
        each = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - self.bounds[window], many)
        return np.cumsum(change[:-1]) > 0, np.unique(np.column_stack([np.repeat(row, many), self.owner[each]]), axis=0)


def _lists(rows: np.ndarray, n: int, values: pa.Array) -> pa.ListArray:
    """Values as lists, one for each of ``n`` rows; ``rows`` says whose each is, in order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), values)


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_FOUND = "n_words long, n_hit long, spans array<struct<start: long, end: long>>, items array<string>"


def _search(texts: DataFrame, known: Items, last: bool) -> DataFrame:
    """Add what these items have in common with ``doc_id, text, spans, items``, which holds the findings so far."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in blocks(batch["text"]):
                words, n = split_words(data, offsets, between=MARKS), len(offsets) - 1
                hit, found = known.search(words)
                owner = words.owners()
                names = _lists(found[:, 0], n, known.names.take(pa.array(found[:, 1])))
                before, items = batch["spans"][first : first + n], batch["items"][first : first + n]
                place = np.r_[0, np.cumsum((data & 0xC0) != 0x80)] if hit.any() or len(before.flatten()) else np.zeros(0, int)
                if len(before.flatten()):
                    base = np.repeat(place[offsets[:-1]], before.value_lengths().to_numpy())
                    for start, end in zip(*(np.searchsorted(place[words.starts], base + before.flatten().field(k).to_numpy()) for k in (0, 1))):
                        hit[start:end] = True
                    names = pa.array([sorted({*a, *b}) for a, b in zip(items.to_pylist(), names.to_pylist())], names.type)
                edge = (hit[1:] != hit[:-1]) | (owner[1:] != owner[:-1])
                a, b = np.flatnonzero(hit & np.r_[True, edge][: len(hit)]), np.flatnonzero(hit & np.r_[edge, True][: len(hit)])
                spans = [place[at] - place[offsets[owner[a]]] for at in (words.starts[a], words.ends[b])] if len(a) else np.zeros((2, 0), int)
                kept = {} if last else {"text": batch["text"][first : first + n]}
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][first : first + n],
                        **kept,
                        "n_words": pa.array(np.diff(words.rows), pa.int64()),
                        "n_hit": pa.array(np.bincount(owner[hit], minlength=n), pa.int64()),
                        "spans": _lists(owner[a], n, pa.StructArray.from_arrays([pa.array(s) for s in spans], fields=list(_SPAN))),
                        "items": names,
                    }
                )

    return texts.mapInArrow(search, f"doc_id long, {'' if last else 'text string, '}{_FOUND}")


def find_leaks(docs: DataFrame, items: DataFrame, most: int = 1 << 24) -> DataFrame:
    """``doc_id, n_words, n_hit, spans, items`` for each row of ``docs`` (``doc_id, text``).

    Words are letters, digits and other characters beyond ASCII, A to Z as a to z. A word is hit if it lies in ``WINDOW``
    words in a row that an item of ``items`` (``item_id, text``) has too, or in a whole shorter item. ``spans`` are the
    (start, end) of the stretches of hit words, in code points of the text; ``items`` the ids of the items found, as
    sorted strings. Null and empty texts have no words, items without words or id are found nowhere, and repeated rows
    each get their result. The documents are read once for about every ``most`` characters of items.
    """
    none = [F.array().cast(f"array<{kind}>").alias(name) for name, kind in (("spans", "struct<start: long, end: long>"), ("items", "string"))]
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *none)
    every = in_blocks(items, most)
    block = next(every)
    for following in every:
        texts = checkpoint(_search(texts, Items(block), last=False).select("doc_id", "text", "spans", "items"))
        block = following
    return _search(texts, Items(block), last=True)


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and a digest of the items they come from."""
    found = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
