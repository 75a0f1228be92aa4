"""Stretches of text that say the same words over and over, found in one pass over lags.

A word that repeats what stood ``q`` words before continues a match at lag
``q``; the matches at one lag form a diagonal, and a diagonal that ends after
enough words is a run of period ``q``. Only few diagonals are kept at work. A
word counts together with the words that follow it, as many as the period may
have, and then only its nearest earlier occurrence can continue a run: within a
run of smallest period ``q``, the next ``q`` words never occur at a shorter lag.
Longer periods are followed only where all shorter stretches of words recur, so
ordinary text is left after a glance, and a text of one word costs no more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetile.llm.words import Words, blocks, mix, sequence_hashes, split_words

#: Words of a run: so many at the least, and so many times its period.
SHORTEST, TURNS = 6, 4
#: Words compared at once for the shortest periods; the next periods take TURNS - 1 times as many.
FIRST_REACH = 4


def find_runs(words: Words) -> np.ndarray:
    """``row, start, length, period`` of each run, one to a line, by row, start and period; starts count from the row's first word.

    A run has ``SHORTEST`` words and ``TURNS`` times its smallest period at least, and no neighbouring word continues it.
    """
    n, owner = len(words.hashes), words.owners()
    found, at, reach, least = [np.zeros((0, 4), np.int64)], np.arange(n), FIRST_REACH, 0
    while True:
        at = at[at <= n - reach]
        at = at[owner[at] == owner[at + reach - 1]]
        if len(at) < 2:
            break
        key = mix(sequence_hashes(words, at, at + reach) + owner[at].astype(np.uint64))
        order = np.argsort(key, kind="stable")
        again = np.flatnonzero(key[order[1:]] == key[order[:-1]])
        here, before = at[order[again + 1]], at[order[again]]

        lag = np.zeros(n, np.int64)
        lag[here] = here - before
        lag[(lag <= least) | (lag > reach)] = 0
        edges = np.flatnonzero(np.diff(np.r_[0, lag, 0]))  # where a diagonal begins, ends or gives way to another
        first, last = edges[:-1], edges[1:]
        period = lag[first]
        start, length = first - period, last - first + reach - 1 + period
        run = (period > 0) & (length >= np.maximum(SHORTEST, TURNS * period))
        start, row = start[run], owner[start[run]]
        found.append(np.column_stack([row, start - words.rows[row], length[run], period[run]]))

        recurs = np.zeros(n + (TURNS - 1) * reach, bool)
        recurs[here] = recurs[before] = True
        at = np.flatnonzero(np.logical_and.reduce([recurs[k * reach : k * reach + n] for k in range(TURNS - 1)]))
        least, reach = reach, (TURNS - 1) * reach
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _joined(words: Words, kept: np.ndarray) -> pa.StringArray:
    """The kept words of each row, joined by one space."""
    size = (words.ends - words.starts + 1)[kept]
    ends = np.cumsum(size)
    data = words.data[np.minimum(np.arange(size.sum()) + np.repeat(words.starts[kept] - ends + size, size), max(0, len(words.data) - 1))]
    data[ends - 1] = 32
    last = np.r_[0, ends][np.r_[0, np.cumsum(kept)][words.rows]]  # each row's end, behind its last space
    some = np.diff(last) > 0
    data = np.delete(data, last[1:][some] - 1)
    offsets = last - np.r_[0, np.cumsum(some)]
    return pa.StringArray.from_buffers(len(some), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for each row of ``docs`` (``doc_id, text``).

    ``runs`` lists ``start, length, period`` in words, by start and period; runs may overlap. ``collapsed`` is the
    text with one turn left of each run: its words, but for those that stand in a run behind the run's first
    period, joined by one space. Null and empty texts have no words, no runs and an empty result; repeated rows
    each get theirs.
    """
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in blocks(batch["text"]):
                words = split_words(data, offsets, lower=False)
                rows = len(offsets) - 1
                row, start, length, period = find_runs(words).T
                change = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(change, words.rows[row] + start + period, 1)
                np.add.at(change, words.rows[row] + start + length, -1)
                runs = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], fields=list(kind))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][first : first + rows],
                        "n_words": pa.array(np.diff(words.rows), pa.int64()),
                        "runs": pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), runs),
                        "collapsed": _joined(words, np.cumsum(change[:-1]) == 0),
                    }
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(collapse, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
