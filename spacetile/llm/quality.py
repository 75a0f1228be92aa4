"""Document quality by Bradley-Terry ranking of labelled pairs.

A document's score is a weighted sum of measurements of its text. The weights
make the logistic loss of the score differences between preferred and rejected
documents small, and a quantile of the training scores parts the two kinds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetile.llm.documents import labelled_sample, remainder
from spacetile.llm.words import blocks, shingles, split_words
from spacetile.sources.storage import read_table

#: Labelled documents that the ranking is fitted on, at the most.
TRAINING_DOCUMENTS = 20_000
#: Preference pairs drawn for each labelled document of the rarer kind.
PAIRS_EACH = 20

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?", b"#*$%&|<>~^=+_@\\/{}[]", b"!", b"\n", b" \t"]
_CLASS_OF = np.full(256, len(_CLASSES), np.int64)
for _i, _bytes in enumerate(_CLASSES):
    _CLASS_OF[list(_bytes)] = _i


def _repeated(owner: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """How many of each row's hashes equal another one of the row that comes before them in sorted order."""
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    return np.bincount(owner[1:][(owner[1:] == owner[:-1]) & (hashes[1:] == hashes[:-1])], minlength=rows)


def measure(texts: pa.Array) -> np.ndarray:
    """A row of measurements for each text, from its whole length; null and empty texts alike."""
    found = []
    for _, data, offsets in blocks(texts):
        n = len(offsets) - 1
        size = np.diff(offsets)
        owner = np.repeat(np.arange(n), size)
        k = len(_CLASSES) + 1
        shares = np.bincount(owner * k + _CLASS_OF[data], minlength=n * k).reshape(n, k) / np.maximum(size, 1)[:, None]
        words = split_words(data, offsets)
        count, of_word = np.diff(words.rows), words.owners()
        some = np.maximum(count, 1)
        of_run, runs = shingles(words, 3)
        mean_length = np.bincount(of_word, words.ends - words.starts, n) / some
        repeats, run_repeats = _repeated(of_word, words.hashes, n) / some, _repeated(of_run, runs, n) / some
        same = (words.hashes[1:] == words.hashes[:-1]) & (of_word[1:] == of_word[:-1])
        twice = np.bincount(of_word[1:][same], minlength=n) / some
        length = np.log1p(count)
        found.append(np.column_stack([np.sqrt(shares[:, :-1]), mean_length, np.log1p(mean_length), repeats, np.sqrt(run_repeats), np.sqrt(twice), length, length**2, repeats * length, count == 0]))
    return np.concatenate(found) if found else np.zeros((0, len(_CLASSES) + 9))


class Ranking(NamedTuple):
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def score(self, measured: np.ndarray) -> np.ndarray:
        """Between 0 and 1; 0.5 at the threshold."""
        raw = np.clip((measured - self.mean) / self.spread, -8, 8) @ self.weights
        return 1 / (1 + np.exp(-np.clip(raw - self.threshold, -500, 500)))


def fit_ranking(measured: np.ndarray, labels: np.ndarray, seed: int = 5) -> Ranking:
    """Weights from preferences of label 1 over label 0, by Newton steps on the logistic loss of differences.

    The threshold is the quantile of the training scores that puts the fewest documents on the wrong
    side. Without both labels there is no preference, and every score is 0.5.
    """
    if len(np.unique(labels)) < 2:
        width = measured.shape[1]
        return Ranking(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    mean, spread = measured.mean(0), measured.std(0) + 1e-6
    x = np.clip((measured - mean) / spread, -8, 8)
    good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    draw = np.random.default_rng(seed)
    n = PAIRS_EACH * min(len(good), len(bad))
    pairs = x[np.resize(draw.permutation(good), n)] - x[np.resize(draw.permutation(np.resize(bad, n)), n)]
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(np.clip(pairs @ w, -500, 500)))  # chance that the order is wrong
        slope = pairs.T @ p / n - 1e-3 * w
        bend = (pairs * (p * (1 - p))[:, None]).T @ pairs / n + 1e-3 * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w += step * min(1, 2 / np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    order = np.argsort(x @ w, kind="stable")
    scores, sorted_labels = (x @ w)[order], labels[order]
    wrong = np.concatenate([[0], np.cumsum(sorted_labels == 1)]) + np.concatenate([np.cumsum((sorted_labels == 0)[::-1])[::-1], [0]])
    cut = int(np.mean(np.flatnonzero(wrong == wrong.min())))
    around = scores[max(cut - 1, 0) : cut + 1]
    return Ranking(mean, spread, w, float(around.mean()))


def score_quality(docs: DataFrame, labels: DataFrame, train: Column, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``doc_id, score`` for each row of ``docs`` (``doc_id, text``).

    ``labels`` (``doc_id, quality``) gives 1 for good and 0 for bad documents; ``train`` chooses by
    ``doc_id`` which labels may be learned from, and at most ``most`` of them are. Only the text is
    scored. Null and empty texts share one score; repeated rows each get theirs.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"label": batch["label"], "x": pa.array(list(measure(batch["text"])), pa.list_(pa.float64()))})

    sample = labelled_sample(docs, labels.select("doc_id", "quality"), "quality", train, most)
    rows = sample.select("label", "text").mapInArrow(measured, "label int, x array<double>").toArrow()
    x = np.array(rows["x"].to_pylist(), float) if len(rows) else measure(pa.array([""]))
    ranking = fit_ranking(x, rows["label"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(ranking.score(measure(batch["text"])), pa.float64())})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out third."""
    held_out = remainder(3) == 1
    scored = score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
