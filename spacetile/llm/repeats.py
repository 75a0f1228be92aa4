"""Removal of repeated lines and passages by hashing.

Lines are normalised (letter case and white space do not count) and hashed, and
equal hashes are grouped over all documents. The first occurrence stays and
later ones go; headings and common phrases are too short to be compared.

Text is also copied without its line breaks. So passages of a fixed number of
words are compared in the same way. They begin at words that the text's own
content chooses, and a passage copied into the middle of another text is cut
into the same ones there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spacetile.llm.words import Words, blocks, sequence_hashes, split_words
from spacetile.sources.storage import checkpoint, read_table

#: Words of a line that is compared, at the least.
LINE_WORDS = 13
#: Words in a row that make a passage. Fewer than the shortest copy to be found, 50 words, because
#: compared passages begin at some words only.
PASSAGE_WORDS = 25
#: Among so many passages that begin at neighbouring words, one at least is compared: a copy of
#: PASSAGE_WORDS + CHOICE - 1 words is surely found.
CHOICE = 9


def passage_starts(words: Words, size: int) -> np.ndarray:
    """First words of the passages of ``size`` words that are compared.

    Of each CHOICE neighbouring ones in a text that with the least hash, the last if several have it, so that
    line ends do not matter. Besides, those that begin or end with a line, so that copied lines go entirely.
    """
    n, owner = len(words.hashes), words.owners()
    starts = np.arange(max(0, n - size + 1))
    whole = owner[starts] == owner[starts + size - 1]
    chosen = np.zeros(len(starts), bool)
    if len(starts) >= CHOICE:
        digest = sequence_hashes(words, starts, starts + size)
        last = len(starts) - CHOICE + 1
        least, at = digest[:last].copy(), starts[:last].copy()
        for k in range(1, CHOICE):
            lower = digest[k : k + last] <= least
            least[lower], at[lower] = digest[k : k + last][lower], starts[k : k + last][lower]
        chosen[at[owner[:last] == owner[size + CHOICE - 2 :]]] = True
    lines = np.cumsum(words.data == 10)[words.starts]
    edge = np.r_[True, (lines[1:] != lines[:-1]) | (owner[1:] != owner[:-1]), True]
    return np.flatnonzero(whole & (chosen | edge[starts] | edge[starts + size]))


def whole_lines(words: Words, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and word counts of the lines with at least so many words."""
    lines, owner = np.cumsum(words.data == 10)[words.starts], words.owners()
    starts = np.flatnonzero(np.r_[True, (lines[1:] != lines[:-1]) | (owner[1:] != owner[:-1])][: len(owner)])
    size = np.diff(np.r_[starts, len(owner)])
    return starts[size >= least], size[size >= least]


def _units(rows: DataFrame, size: int, least: int) -> DataFrame:
    """``digest, doc_id, at, n`` of every compared line and passage: its first word's place in the document and its words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, data, offsets in blocks(batch["text"]):
                words = split_words(data, offsets)
                passages, (lines, length) = passage_starts(words, size), whole_lines(words, least)
                starts, n = np.r_[passages, lines], np.r_[np.full(len(passages), size), length]
                row = words.owners()[starts]
                digest = sequence_hashes(words, starts, starts + n)
                yield pa.record_batch(
                    {"digest": pa.array(digest.view(np.int64)), "doc_id": pa.array(ids[first + row]), "at": pa.array(starts - words.rows[row], pa.int32()), "n": pa.array(n, pa.int32())}
                )

    return rows.mapInArrow(hashed, "digest long, doc_id long, at int, n int")


def remove_repeats(docs: DataFrame, passage_words: int = PASSAGE_WORDS, removed: str = "removed", line_words: int = LINE_WORDS) -> DataFrame:
    """``docs`` (``doc_id, text`` and any other columns) without the lines and passages that an earlier document has.

    Documents rank by ``doc_id``, and places of one document by their order. Every word that goes belongs to a line of
    at least ``line_words`` words that stands as a line at an earlier place, or to ``passage_words`` words in a row that
    stand together at one, which they do not overlap. The column named by ``removed`` is added, or replaced: (start,
    end) of each removed stretch in the original text, in code points. Rows without an id or without text stay as they
    are; rows with equal ids count as one document.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    units = _units(rows.where("doc_id IS NOT NULL"), passage_words, line_words)  # hashed twice, which costs less than keeping them
    first = units.groupBy("digest").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("times")).where("times > 1")
    first = checkpoint(first.select("digest", "first"))  # joined by itself, so that Spark can spread a very common digest over tasks
    later = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("at") >= F.col("first.at") + F.col("n"))
    repeated = units.join(first, "digest").where(later).groupBy("doc_id").agg(F.collect_set(F.struct("at", "n")).alias("places"))

    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    others = [c for c in docs.columns if c not in ("text", removed)]
    whole = docs.select(F.struct(*others).alias("doc"), F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    marked = whole.join(repeated.withColumnRenamed("doc_id", "id"), "id", "left").select("doc", "text", "places")
    schema = T.StructType([marked.schema["doc"], T.StructField("text", T.StringType()), T.StructField("removed", span)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            texts, removed = batch["text"].to_pylist(), [[] for _ in range(len(batch))]
            for i in np.flatnonzero(batch["places"].is_valid().to_numpy(zero_copy_only=False)):
                places = batch["places"][int(i)].values
                texts[i], removed[i] = _without(texts[i], *(places.field(k).to_numpy() for k in ("at", "n")))
            yield pa.record_batch({"doc": batch["doc"], "text": pa.array(texts, pa.string()), "removed": pa.array(removed, kind)})

    done = marked.mapInArrow(cut, schema)
    return done.select(*(F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != removed), F.col("removed").alias(removed))


def _without(text: str, at: np.ndarray, n: np.ndarray) -> tuple[str, list[dict[str, int]]]:
    """The text without the ``n`` words that begin ``at`` each of these words, and where those were."""
    data = np.frombuffer(text.encode(), np.uint8)
    words = split_words(data, np.array([0, len(data)]))
    own = at + n <= len(words.hashes)  # others are of another text with this id
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, at[own], 1)
    np.add.at(change, (at + n)[own], -1)
    gone = np.cumsum(change) > 0
    edges = np.flatnonzero(np.diff(np.r_[False, gone].view(np.int8)))
    place = np.cumsum((data & 0xC0) != 0x80)  # code points up to each byte
    spans = [{"start": int(place[words.starts[a]]) - 1, "end": int(place[words.ends[b - 1] - 1])} for a, b in zip(edges[::2], edges[1::2])]
    kept = [text[a:b] for a, b in zip([0, *(s["end"] for s in spans)], [*(s["start"] for s in spans), len(text)])]
    return "".join(kept), spans


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its repeated lines and passages: their number, their place and what is left."""
    done = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return done.select("doc_id", F.size("removed").alias("n_removed"), "removed", "text")
