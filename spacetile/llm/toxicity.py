"""Toxicity by a bidirectional gated recurrent network over windows of words.

Each word enters the network twice: as a word, and as the characters that it is
made of, so that unseen forms of a known insult still count. Both inputs say how
much more often toxic documents hold that word, or that run of four bytes, than
others do. The network reads a window in both directions, pools the states by
attention and gives the window a score. A text is as toxic as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetile.llm.documents import labelled_sample, remainder
from spacetile.llm.words import Words, blocks, split_words
from spacetile.sources.storage import read_table

#: Labelled documents that the network is fitted on, at the most.
TRAINING_DOCUMENTS = 20_000
#: Words in a window, and words from one window's start to the next.
WINDOW, STRIDE = 32, 16
HIDDEN = 8
#: Words and runs of bytes are told apart by so many bits of their hash.
BITS = 18
#: Documents' worth of average evidence that each word starts with.
PRIOR = 5.0

Weights = dict[str, np.ndarray]


def buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word, and of the four bytes from each byte on (-1 where they leave the word)."""
    data = np.concatenate([words.data, np.zeros(3, np.uint8)]).astype(np.uint32)
    data += np.where((data >= 65) & (data <= 90), np.uint32(32), np.uint32(0))
    n = len(words.data)
    four = data[:n] | data[1 : n + 1] << np.uint32(8) | data[2 : n + 2] << np.uint32(16) | data[3 : n + 3] << np.uint32(24)
    grams = ((four * np.uint32(2654435769)) >> np.uint32(32 - BITS)).astype(np.int32)
    inside = np.zeros(n + 1, np.int8)
    long = words.ends - words.starts >= 4
    inside[words.starts[long]] += 1
    inside[words.ends[long] - 3] -= 1
    grams[np.cumsum(inside[:n]) == 0] = -1
    return (words.hashes >> np.uint64(64 - BITS)).astype(np.int32), grams


def evidence(toxic: np.ndarray, clean: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Log of how much likelier a bucket makes a toxic document; 0 for buckets never seen."""
    share = documents / documents.sum()
    odds = (np.maximum(toxic, 0) + PRIOR * share[1]) / (np.maximum(clean, 0) + PRIOR * share[0])
    return (np.log(odds) - np.log(share[1] / share[0])).astype(np.float32) / 3


def inputs(words: Words, of_word: np.ndarray, of_gram: np.ndarray) -> np.ndarray:
    """Two numbers for each word: its own evidence, and the strongest of its runs of four bytes."""
    if not len(words.starts):
        return np.zeros((0, 2), np.float32)
    word, gram = buckets(words)
    runs = np.where(gram >= 0, of_gram[gram], np.float32(-1))
    return np.column_stack([of_word[word], np.maximum.reduceat(runs, words.starts)])


def windows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first word, words) of overlapping windows that cover every row; the last one ends with the row."""
    counts = np.diff(rows)
    each = np.where(counts > WINDOW, -(-(counts - WINDOW) // STRIDE) + 1, np.minimum(counts, 1))
    row = np.repeat(np.arange(len(counts)), each)
    step = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
    size = np.minimum(counts[row], WINDOW)
    return row, rows[:-1][row] + np.minimum(step * STRIDE, counts[row] - size), size


def gather(x: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of windows as (step, window, input), and which steps hold a word."""
    at = np.arange(WINDOW)[:, None]
    there = at < size
    return np.where(there[..., None], x[np.minimum(first + at, max(len(x) - 1, 0))], np.float32(0)), there


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def new_weights(seed: int = 3) -> Weights:
    draw, h = np.random.default_rng(seed), HIDDEN
    made = {f"{name}{way}": draw.normal(0, 0.4, shape) for way in "fb" for name, shape in (("x", (2, 3 * h)), ("h", (h, 3 * h)), ("c", (3 * h,)))}
    made |= {"attend": draw.normal(0, 0.4, 2 * h), "out": draw.normal(0, 0.4, 2 * h), "bias": np.zeros(1)}
    return {k: v.astype(np.float32) for k, v in made.items()}


def _read(w: Weights, way: str, x: np.ndarray, there: np.ndarray, keep: list | None) -> np.ndarray:
    """States of one direction at each step. A step without a word leaves the state as it was."""
    h, n = HIDDEN, x.shape[1]
    state, states = np.zeros((n, h), np.float32), np.empty((WINDOW, n, h), np.float32)
    given = x @ w["x" + way] + w["c" + way]
    full = there.all(1)
    for t in range(WINDOW) if way == "f" else range(WINDOW - 1, -1, -1):
        passed = state @ w["h" + way]
        gates = _sigmoid(given[t, :, : 2 * h] + passed[:, : 2 * h])
        hold, reset = gates[:, :h], gates[:, h:]
        new = np.tanh(given[t, :, 2 * h :] + reset * passed[:, 2 * h :])
        if not full[t]:
            hold = np.where(there[t, :, None], hold, np.float32(1))
        if keep is not None:
            keep.append((t, state, hold, reset, new, passed[:, 2 * h :]))
        state = new + hold * (state - new)
        states[t] = state
    return states


def forward(w: Weights, x: np.ndarray, there: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """The score (a logit) of each window; ``keep`` gets what the gradient needs."""
    steps = {way: [] if keep is not None else None for way in "fb"}
    states = np.concatenate([_read(w, way, x, there, steps[way]) for way in "fb"], 2)
    weight = np.where(there, states @ w["attend"], np.float32(-30))
    weight = np.exp(weight - weight.max(0))
    weight /= weight.sum(0)
    pooled = np.einsum("tn,tnh->nh", weight, states)
    if keep is not None:
        keep |= {"steps": steps, "states": states, "weight": weight, "pooled": pooled}
    return pooled @ w["out"] + w["bias"]


def gradient(w: Weights, x: np.ndarray, there: np.ndarray, labels: np.ndarray) -> Weights:
    """Gradient of the mean logistic loss, by back-propagation through time."""
    kept: dict = {}
    error = (_sigmoid(forward(w, x, there, kept)) - labels) / len(labels)
    states, weight, pooled, h = kept["states"], kept["weight"], kept["pooled"], HIDDEN
    g = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
    to_pooled = error[:, None] * w["out"]
    to_weight = np.einsum("nh,tnh->tn", to_pooled, states)
    to_score = weight * (to_weight - (weight * to_weight).sum(0))
    g["attend"] = np.einsum("tn,tnh->h", to_score, states)
    to_states = weight[..., None] * to_pooled + to_score[..., None] * w["attend"]
    for way, part in (("f", slice(0, h)), ("b", slice(h, 2 * h))):
        for name in "xhc":
            g[name + way] = np.zeros_like(w[name + way])
        later = np.zeros_like(states[0, :, :h])
        for t, state, hold, reset, new, passed in reversed(kept["steps"][way]):
            total = to_states[t, :, part] + later
            to_new = total * (1 - hold) * (1 - new**2)
            to_hold = np.where(there[t, :, None], total * (state - new) * hold * (1 - hold), 0)
            to_reset = to_new * passed * reset * (1 - reset)
            to_given = np.concatenate([to_hold, to_reset, to_new], 1)
            to_passed = np.concatenate([to_hold, to_reset, to_new * reset], 1)
            later = total * hold + to_passed @ w["h" + way].T
            g["x" + way] += x[t].T @ to_given
            g["c" + way] += to_given.sum(0)
            g["h" + way] += state.T @ to_passed
    return g


def fit(x: np.ndarray, there: np.ndarray, labels: np.ndarray, steps: int = 600, batch: int = 256, seed: int = 3) -> Weights:
    """Weights after ``steps`` Adam steps on batches with as many toxic as clean windows."""
    w, draw = new_weights(seed), np.random.default_rng(seed)
    kinds = [np.flatnonzero(labels == k) for k in (0, 1)]
    if not all(map(len, kinds)):
        return w | {"out": w["out"] * 0}  # nothing to tell apart: every score is a half
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for i in range(1, steps + 1):
        own = np.concatenate([draw.choice(k, batch // 2) for k in kinds])
        g = gradient(w, x[:, own], there[:, own], labels[own].astype(np.float32))
        for k, v in g.items():
            mean[k] += 0.1 * (v - mean[k])
            square[k] += 0.01 * (v * v - square[k])
            rate = 0.02 * (1 - i / (steps + 1))
            w[k] = (w[k] - rate * (mean[k] / (1 - 0.9**i)) / (np.sqrt(square[k] / (1 - 0.99**i)) + 1e-7)).astype(np.float32)
    return w


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(input, bucket, label, documents) of a task's labelled documents; input -1 counts the documents themselves."""
    found = np.zeros((2, 2, 1 << BITS), np.int32)
    documents = [0, 0]
    for batch in batches:
        labels = batch["label"].to_numpy()
        for first, data, offsets in blocks(batch["text"]):
            words = split_words(data, offsets)
            word, gram = buckets(words)
            owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            for k, row, bucket in ((0, words.owners(), word), (1, owner[gram >= 0], gram[gram >= 0])):
                each = np.unique(row.astype(np.int64) << BITS | bucket)
                np.add.at(found, (k, labels[first + (each >> BITS)], each & ((1 << BITS) - 1)), 1)
        documents = [documents[k] + int((labels == k).sum()) for k in (0, 1)]
    k, label, bucket = np.nonzero(found)
    columns = [np.r_[k, -1, -1], np.r_[bucket, 0, 0], np.r_[label, 0, 1], np.r_[found[k, label, bucket], documents]]
    yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["input", "bucket", "label", "n"])


def score_toxicity(docs: DataFrame, labels: DataFrame, train: Column, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``doc_id, score`` (0 to 1) for each row of ``docs`` (``doc_id, text``).

    ``labels`` (``doc_id, toxic``) gives 1 for toxic and 0 for other documents; ``train`` chooses by
    ``doc_id`` which labels may be learned from, and at most ``most`` of them are. Only the text is
    scored, all of it. A text without words scores 0; repeated rows each get their score.
    """
    sample = labelled_sample(docs, labels.select("doc_id", "toxic"), "toxic", train, most).select("label", "text")
    counts = sample.mapInArrow(_counted, "input long, bucket long, label long, n long").groupBy("input", "bucket", "label").agg(F.sum("n").alias("n"))
    table = {k: v.to_numpy() for k, v in zip(("input", "bucket", "label", "n"), counts.toArrow().columns)}
    found, documents = np.zeros((2, 2, 1 << BITS), np.int64), np.ones(2)
    own = table["input"] >= 0
    found[table["input"][own], table["label"][own], table["bucket"][own]] = table["n"][own]
    documents[table["label"][~own]] += table["n"][~own]

    def strongest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The window of each document with most evidence, which leaves the document's own count out, and for a clean one a second."""
        tables = [[evidence(found[k, 1] - label, found[k, 0] - (1 - label), documents) for k in (0, 1)] for label in (0, 1)]
        for batch in batches:
            label, got, x = batch["label"].to_numpy(), [], []
            for start, data, offsets in blocks(batch["text"]):
                words = split_words(data, offsets)
                both = [inputs(words, *t) for t in tables]
                row, first, size = windows(words.rows)
                for k in (0, 1):
                    own = np.flatnonzero(label[start + row] == k)
                    sums = np.concatenate([[0], np.cumsum(np.maximum(both[k], 0).sum(1), dtype=float)])
                    order = own[np.lexsort((sums[first[own] + size[own]] - sums[first[own]], row[own]))]
                    last = np.r_[row[order][1:] != row[order][:-1], True] if len(order) else np.zeros(0, bool)
                    picked = order[last]
                    got += [(k, int(size[i])) for i in picked]
                    x += list(gather(both[k], first[picked], size[picked])[0].transpose(1, 0, 2).reshape(len(picked), 2 * WINDOW))
            yield pa.record_batch({"label": pa.array([g[0] for g in got], pa.int32()), "size": pa.array([g[1] for g in got], pa.int32()), "x": pa.array(x, pa.list_(pa.float32()))})

    rows = sample.mapInArrow(strongest, "label int, size int, x array<float>").toArrow()
    target = rows["label"].to_numpy()
    x = np.array(rows["x"].to_pylist(), np.float32).reshape(-1, WINDOW, 2).transpose(1, 0, 2)
    there = np.arange(WINDOW)[:, None] < rows["size"].to_numpy()
    weights = fit(x, there, target)
    cut = 0.0
    if len(np.unique(target)) == 2:  # the score that parts the training documents best is a half
        got = forward(weights, x, there)
        order = np.argsort(got, kind="stable")
        wrong = np.r_[0, np.cumsum(target[order] == 1)] + np.r_[np.cumsum((target[order] == 0)[::-1])[::-1], 0]
        at = int(np.mean(np.flatnonzero(wrong == wrong.min())))
        cut = float(got[order][max(at - 1, 0) : at + 1].mean())
    tables = [evidence(found[k, 1], found[k, 0], documents) for k in (0, 1)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = np.full(len(batch), -np.inf)
            for start, data, offsets in blocks(batch["text"]):
                words = split_words(data, offsets)
                x = inputs(words, *tables)
                row, first, size = windows(words.rows)
                for at in range(0, len(row), 4096):
                    part = slice(at, at + 4096)
                    np.maximum.at(best, start + row[part], forward(weights, *gather(x, first[part], size[part])))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(1 / (1 + np.exp(-np.clip(best - cut, -700, 700))) * (best > -np.inf), pa.float64())})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    held_out = remainder(5) == 0
    scored = score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
