"""A hidden Markov language model: latent states, each with its own word frequencies.

The states follow one another as texts move between languages, subjects and
formats. Frequent words have a probability of their own in every state; all
others share one, which is divided among them by their counts in the corpus, so
every count matters and none is kept in memory. Training is Baum-Welch: tasks
add up how often each state is expected to emit each word and to follow each
state, Spark sums the counts over all tasks, and the sums make the next model.
A text's probability comes from the scaled forward recursion over all its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetile.llm.documents import remainder
from spacetile.llm.words import blocks, mix, split_words
from spacetile.sources.storage import new_work_dir, read_table

STATES = 8
#: Words with a probability of their own, at the most.
OWN_WORDS = 65_536
#: Training ends with the pass that raises the log-likelihood by no more than this for each word.
SETTLED = 1e-3
#: Counts that each state gets on top, spread like all words, so that no state rules a word out.
SHARED_COUNTS = 500
#: Words after which training takes up a long text anew. Scoring never does.
SECTION = 512
#: Sections that training handles at once.
SECTIONS = 2_048
#: The token that ends every text, as a word's hash.
END = np.uint64(1)
#: Words that scoring handles at once; the recursion takes a step for each word of the longest text among them.
GROUP = 1 << 20
_SLOT_BITS = 20


class Lexicon:
    """Numbers the frequent words: 0 ends a text, 1 stands for all words without a number."""

    def __init__(self, hashes: np.ndarray):
        """``hashes`` by falling frequency. A word finds its number in one of two slots; the rare word whose slots are taken goes without."""
        self.hashes = np.concatenate([np.array([END, 0], np.uint64), hashes[hashes != END]])
        self.slots = np.ones((2, 1 << _SLOT_BITS), np.int32)
        left = np.arange(2, len(self.hashes), dtype=np.int32)
        for k in (0, 1):
            slot, first = np.unique(self._slot(self.hashes[left], k), return_index=True)
            self.slots[k][slot] = left[first]
            left = np.delete(left, first)
        self.numbered = np.delete(np.arange(len(self.hashes)), left)

    def __reduce__(self) -> tuple:
        """Tasks get the hashes alone and fill the slots anew."""
        return Lexicon, (self.hashes[2:],)

    @staticmethod
    def _slot(hashes: np.ndarray, k: int) -> np.ndarray:
        return (hashes >> np.uint64(64 - _SLOT_BITS * (k + 1)) & np.uint64((1 << _SLOT_BITS) - 1)).astype(np.int64)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        found = self.slots[0][self._slot(hashes, 0)]
        missed = np.flatnonzero(self.hashes[found] != hashes)
        again = self.slots[1][self._slot(hashes[missed], 1)]
        found[missed] = np.where(self.hashes[again] == hashes[missed], again, 1)
        return found


class Model(NamedTuple):
    first: np.ndarray  # of each state
    follow: np.ndarray  # from state, to state
    emit: np.ndarray  # word number, state
    fit: np.ndarray = np.zeros(())  # with expected counts: log-likelihood of the texts under the model that gave them


def new_model(counts: np.ndarray, seed: int = 1) -> Model:
    """States that last, with word frequencies shaken so that training can part them."""
    noise = np.random.default_rng(seed).gamma(2.0, size=(len(counts), STATES))
    emit = (counts[:, None] + 0.5) * noise
    return Model(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.02 / STATES) + 0.98 * np.eye(STATES), emit / emit.sum(0))


def _side_by_side(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of all rows' words ordered by place in the row, longest row first: (positions, steps' bounds, order of rows)."""
    size = np.diff(rows)
    order = np.argsort(-size, kind="stable")
    active = np.searchsorted(-size[order], -np.arange(size.max(initial=0)), "left")
    bounds = np.concatenate([[0], np.cumsum(active)])
    step = np.repeat(np.arange(len(active)), active)
    return rows[:-1][order][np.arange(bounds[-1]) - bounds[step]] + step, bounds, order


def log_likelihood(model: Model, numbers: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Natural log of the probability of each row's numbers, by the scaled forward recursion."""
    at, bounds, order = _side_by_side(rows)
    emit, follow = model.emit.astype(np.float32), model.follow.astype(np.float32)
    numbers, scale = numbers[at], np.empty(len(at), np.float32)
    state = None
    for a, b in zip(bounds, bounds[1:]):
        state = (model.first.astype(np.float32) if state is None else state[: b - a] @ follow) * emit[numbers[a:b]]
        total = scale[a:b] = state.sum(1)
        state /= total[:, None]
    found = np.zeros(len(rows) - 1)
    found[order] = np.bincount(np.arange(len(at)) - np.repeat(bounds[:-1], np.diff(bounds)), np.log(scale, dtype=np.float64), len(order))
    return found


def expected_counts(model: Model, numbers: np.ndarray, rows: np.ndarray) -> Model:
    """How often each state is expected to begin a row, to follow each state and to emit each word."""
    at, bounds, _ = _side_by_side(rows)
    follow, numbers = model.follow.astype(np.float32), numbers[at]
    emitted = model.emit.astype(np.float32)[numbers]
    ahead, scale = np.empty_like(emitted), np.empty((len(at), 1), np.float32)
    state = model.first.astype(np.float32)
    for a, b in zip(bounds, bounds[1:]):
        state = (state if a == 0 else state[: b - a] @ follow) * emitted[a:b]
        scale[a:b] = state.sum(1, keepdims=True)
        state /= scale[a:b]
        ahead[a:b] = state
    emitted /= scale
    moved, back = np.zeros((STATES, STATES)), np.ones((0, STATES), np.float32)
    for a, b in zip(bounds[-2::-1], bounds[:0:-1]):
        if b < len(at):
            after = emitted[b : b + len(back)] * back
            moved += ahead[a : a + len(back)].T @ after
            back = after @ follow.T
        back = np.concatenate([back, np.ones((b - a - len(back), STATES), np.float32)])
        ahead[a:b] *= back
    emit = np.column_stack([np.bincount(numbers, ahead[:, k], len(model.emit)) for k in range(STATES)])
    return Model(ahead[: bounds[1] if len(bounds) > 1 else 0].sum(0, dtype=float), moved * model.follow, emit, np.log(scale).sum(dtype=float))


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes, rows) of the words of a part of the batch, with the end of each text."""
    start, held, sizes = 0, [], []
    for first, data, offsets in blocks(batch["text"]):
        words = split_words(data, offsets)
        n = len(offsets) - 1
        hashes = np.full(len(words.hashes) + n, END)
        hashes[np.arange(len(words.hashes)) + words.owners()] = words.hashes
        held.append(hashes)
        sizes.append(np.diff(words.rows) + 1)
        if sum(map(len, held)) >= GROUP or first + n == len(batch):
            yield start, np.concatenate(held), np.r_[0, np.cumsum(np.concatenate(sizes))]
            start, held, sizes = first + n, [], []


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: the hash of each word of all texts and how often it occurs, ends of texts included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, _ in _texts(batch):
                word, n = np.unique(hashes, return_counts=True)
                yield pa.record_batch({"word": pa.array(word.view(np.int64)), "n": pa.array(n, pa.int64())})

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _sections(rows: np.ndarray) -> np.ndarray:
    """Bounds of rows that are no longer than SECTION."""
    parts = -(-np.diff(rows) // SECTION)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.concatenate([np.repeat(rows[:-1], parts) + part * SECTION, rows[-1:]])


_COLUMNS = [f"s{k}" for k in range(STATES)]
_COUNTS = "key int, " + ", ".join(f"{c} float" for c in _COLUMNS)


def _as_rows(counts: Model) -> pa.RecordBatch:
    """Counts as rows: words under their number, then the states' followers and beginnings and the fit under negative keys."""
    seen = np.flatnonzero(counts.emit.any(1))
    key = np.concatenate([seen, -1 - np.arange(STATES + 2)])
    values = np.concatenate([counts.emit[seen], counts.follow, counts.first[None], np.full((1, STATES), counts.fit)]).astype(np.float32)
    return pa.record_batch([pa.array(key, pa.int32()), *map(pa.array, values.T.copy())], ["key", *_COLUMNS])


def _from_rows(rows: pa.Table, words: int) -> Model:
    values = np.zeros((words + STATES + 2, STATES))
    values[rows["key"].to_numpy()] = np.column_stack([rows[c].to_numpy() for c in _COLUMNS])  # negative keys count from the end
    return Model(values[-1 - STATES], values[-1 : -1 - STATES : -1], values[:words], values[-2 - STATES, 0])


def _next_model(counts: Model) -> Model:
    """The model that makes these counts likeliest, with some shared counts."""
    overall = counts.emit.sum(1, keepdims=True) + 1
    emit = counts.emit + SHARED_COUNTS * overall / overall.sum()
    first, follow = counts.first + 1, counts.follow + 0.1
    return Model(first / first.sum(), follow / follow.sum(1, keepdims=True), (emit / emit.sum(0)).astype(np.float32))


def number_words(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``numbers`` of the words of each section of all texts, written once for all passes."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, rows in _texts(batch):
                yield pa.record_batch({"numbers": pa.ListArray.from_arrays(pa.array(_sections(rows), pa.int32()), pa.array(lexicon.number(hashes), pa.int32()))})

    path = new_work_dir(docs.sparkSession, "word-numbers")
    docs.select("text").mapInArrow(number, "numbers array<int>").write.parquet(path)
    return docs.sparkSession.read.schema("numbers array<int>").parquet(path)


def count_states(sections: DataFrame, model: Model) -> Model:
    """Expected counts over all sections. A row for each word with a number comes back to the driver."""

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros(np.shape(x)) for x in model]
        for batch in batches:
            for first in range(0, len(batch), SECTIONS):
                part = batch["numbers"][first : first + SECTIONS]
                rows = np.r_[0, np.cumsum(part.value_lengths().to_numpy())]
                total = [sums + new for sums, new in zip(total, expected_counts(model, part.flatten().to_numpy(), rows))]
        yield _as_rows(Model(*total))

    counted = sections.mapInArrow(expect, _COUNTS)
    return _from_rows(counted.groupBy("key").agg(*(F.sum(c).alias(c) for c in _COLUMNS)).toArrow(), len(model.emit))


def train_model(sections: DataFrame, model: Model, tokens: int) -> Model:
    """Baum-Welch passes over all sections, of so many words and ends, until the likelihood settles."""
    last = -np.inf
    while True:
        counts = count_states(sections, model)
        model = _next_model(counts)
        if not counts.fit - last > SETTLED * tokens:
            return model
        last = counts.fit


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Log10 probabilities of each row of ``docs`` (``doc_id, text``), learned from the rows where ``train`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those with a count in training),
    ``train_tokens``, ``base_score`` (words independent, with one added to each count) and ``score`` (the
    Markov model). A null or empty text is its end alone; repeated rows each get their scores. Without
    training rows every word is unknown.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    training = rows.where(train)
    path = new_work_dir(spark, "word-counts")
    count_words(training).write.parquet(path)
    counts = spark.read.schema("word long, n long").parquet(path)
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.orderBy(F.desc("n"), "word").limit(OWN_WORDS).toArrow()
    frequent_words, n = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    lexicon = Lexicon(frequent_words)
    count_of = dict(zip(frequent_words.tolist(), n.tolist()))
    own = np.array([count_of.get(int(h), 0) for h in lexicon.hashes])
    numbered = np.zeros(len(own), bool)
    numbered[lexicon.numbered] = True
    own[~numbered] = 0
    own[1] = totals[0] - own.sum()
    others, kinds = int(own[1]), int(totals[1] - (own[2:] > 0).sum() - (own[0] > 0))

    model = train_model(number_words(training, lexicon), new_model(own), totals[0])
    return _scored(rows, counts, lexicon, model, own, totals[0], totals[1], others, kinds)


def _scored(rows: DataFrame, counts: DataFrame, lexicon: Lexicon, model: Model, own: np.ndarray, tokens: int, distinct: int, others: int, kinds: int) -> DataFrame:
    """Scores from the frequent words in place, and from the counts of all others by a join on the word."""
    log_base = np.log10((own + 1) / (tokens + distinct + 1))

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_id = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, hashes, bounds in _texts(batch):
                size, number = np.diff(bounds), lexicon.number(hashes)
                of = np.repeat(np.arange(len(size)), size)
                common = (number != 1) & (own[number] > 0)
                score = log_likelihood(model, number, bounds) / np.log(10)
                base = np.bincount(of[common], log_base[number[common]], len(size))
                ids = row_id + np.arange(len(size))
                row_id += len(size)
                # One row for each text, under a word that no text has, then one for each text and word to look up.
                yield _rows(ids, mix(ids.astype(np.uint64)), np.zeros(len(size), int), batch["doc_id"][first : first + len(size)], size, np.bincount(of[common], minlength=len(size)), base, score)
                row, word = of[~common], hashes[~common]
                order = np.lexsort((word, row))
                row, word = row[order], word[order]
                start = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (word[1:] != word[:-1])][: len(row)])
                yield _rows(ids[row[start]], word[start], np.diff(np.r_[start, len(row)]), None, *(None,) * 4)

    kind = "row long, word long, n int, doc_id long, n_tokens long, n_known long, base double, score double"
    found = rows.mapInArrow(forward, kind).join(counts.withColumnRenamed("n", "count"), "word", "left")
    count = F.coalesce("count", F.lit(0))
    plus = lambda name, of: F.sum(F.coalesce(F.col(name), F.lit(0)) + F.col("n") * of).alias(name)
    return (
        found.groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_tokens").alias("n_tokens"),
            plus("n_known", (count > 0).cast("int")),
            plus("base", F.log10((count + 1) / (tokens + distinct + 1))),
            plus("score", F.log10((count + 1) / (others + kinds + 1))),
        )
        .select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score")
    )


def _rows(row: np.ndarray, word: np.ndarray, n: np.ndarray, doc_id: pa.Array | None, *values: np.ndarray | None) -> pa.RecordBatch:
    kinds = {"n_tokens": pa.int64(), "n_known": pa.int64(), "base": pa.float64(), "score": pa.float64()}
    made: Callable = lambda x, kind: pa.nulls(len(row), kind) if x is None else pa.array(x, kind)
    return pa.record_batch({"row": pa.array(row, pa.int64()), "word": pa.array(word.view(np.int64)), "n": pa.array(n, pa.int32()), "doc_id": pa.nulls(len(row), pa.int64()) if doc_id is None else doc_id} | {k: made(x, kind) for x, (k, kind) in zip(values, kinds.items())})


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from all but the held-out seventh."""
    held_out = remainder(7) == 2
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
