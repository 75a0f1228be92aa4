"""Packing documents into fixed-length token sequences by the sum-of-squares rule.

A document's tokens fill whole sequences first. What is left goes to an open
sequence chosen online: of all fill levels that have room, the one after which
the squared numbers of open sequences per level add up to least. Every task
packs the documents it reads, with no shuffle; levels and open sequences are
all that it keeps. When too many sequences are open, or the input ends, the
documents in the open ones are laid end to end and cut into full sequences.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetile.llm.pieces import PATTERN, split_pieces
from spacetile.sources.storage import read_table

#: Sequences that a task may hold open before it lays them end to end.
MOST_OPEN = 1024
PIECES_KEPT = 400_000

Piece = tuple[int, int, bytes, int]  # document, start, ids, tokens of the document


def byte_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """Ranks of a byte-level BPE tokenizer file whose ids follow the order of its merges.

    Such files write each byte as a printable character: bytes that print stand for themselves, the
    others take the characters from code point 256 on, in order.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}
    described = json.loads(tokenizer_json)
    added = {x["content"] for x in described["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in added}


class SquaresPacker:
    """Places token runs into sequences of ``length``; finished sequences are lists of pieces."""

    def __init__(self, length: int, most_open: int = MOST_OPEN):
        self.length, self.most_open = length, most_open
        self.counts = np.zeros(length + 1, np.int64)  # open sequences at each level
        self.open: list[list[list[Piece]]] = [[] for _ in range(length + 1)]
        self.full: list[list[Piece]] = []

    def add(self, doc: int, ids: bytes) -> None:
        total = len(ids) // 4
        whole = total - total % self.length
        for at in range(0, whole, self.length):
            self.full.append([(doc, at, ids[4 * at : 4 * (at + self.length)], total)])
        if whole < total:
            self.place((doc, whole, ids[4 * whole :], total))

    def place(self, piece: Piece) -> None:
        size, n = len(piece[2]) // 4, self.counts
        # The change of the sum when a sequence moves from level h to h + size; full and new ones are not counted.
        change = 2 * n[size:] + 1 - 2 * n[: self.length + 1 - size] + 1
        change[-1] = 1 - 2 * n[self.length - size]
        change[0] = 2 * n[size] + 1 if size < self.length else 0
        change[1:][n[1 : self.length + 1 - size] == 0] = np.iinfo(np.int64).max
        level = len(change) - 1 - int(np.argmin(change[::-1]))  # the fullest of equals
        sequence = self.open[level].pop() if level else []
        n[level] -= level > 0
        sequence.append(piece)
        if level + size == self.length:
            self.full.append(sequence)
        else:
            self.open[level + size].append(sequence)
            n[level + size] += 1
            if n.sum() > self.most_open:
                self.relay()

    def relay(self) -> None:
        """Lay the open sequences end to end and cut full ones; the rest stays as one open sequence."""
        sequence, level = [], 0
        for piece in [p for at_level in self.open for s in at_level for p in s]:
            doc, start, ids, total = piece
            while ids:
                take = min(self.length - level, len(ids) // 4)
                sequence.append((doc, start, ids[: 4 * take], total))
                start, ids, level = start + take, ids[4 * take :], level + take
                if level == self.length:
                    self.full.append(sequence)
                    sequence, level = [], 0
        self.open = [[] for _ in range(self.length + 1)]
        self.counts[:] = 0
        if level:
            self.open[level].append(sequence)
            self.counts[level] = 1

    def finish(self) -> None:
        """Close everything. The last sequence is cut at powers of two, lengths that need no padding."""
        self.relay()
        rest = [p for at_level in self.open for s in at_level for p in s]
        left = sum(len(p[2]) // 4 for p in rest)
        while left:
            room, sequence = 1 << (left.bit_length() - 1), []
            left -= room
            while room:
                doc, start, ids, total = rest.pop(0)
                take = min(room, len(ids) // 4)
                sequence.append((doc, start, ids[: 4 * take], total))
                if ids[4 * take :]:
                    rest.insert(0, (doc, start + take, ids[4 * take :], total))
                room -= take
            self.full.append(sequence)
        self.open = [[] for _ in range(self.length + 1)]
        self.counts[:] = 0


def pack_documents(docs: DataFrame, tokenizer_json: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of ``docs`` (``doc_id, text``) in sequences of at most ``length`` tokens.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``: ``ids`` as little-endian
    unsigned 32-bit numbers, ``start`` in the document, ``offset`` in the sequence. Each document is
    followed by ``end_id``; a null or empty text is that id alone. Repeated rows are packed each for
    itself. Sequence ids are unique, not consecutive.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=byte_ranks(tokenizer_json), special_tokens={})
        known: dict[str, bytes] = {}
        packer, end = SquaresPacker(length), np.array([end_id], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 40

        def done() -> pa.RecordBatch:
            nonlocal next_id
            rows = []
            for sequence in packer.full:
                offset = 0
                for doc, start, ids, total in sequence:
                    rows.append((doc, start, len(ids) // 4, ids, total, next_id, offset))
                    offset += len(ids) // 4
                next_id += 1
            packer.full.clear()
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows) if rows else [()] * 7, kinds)], names)

        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                for doc, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    pieces = split_pieces(text or "")
                    if len(known) > PIECES_KEPT:
                        known.clear()
                    for piece in set(pieces).difference(known):
                        known[piece] = np.array(encoder.encode_ordinary(piece), "<u4").tobytes()
                    packer.add(doc, b"".join(map(known.__getitem__, pieces)) + end)
                yield done()
        packer.finish()
        yield done()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The English byte-level BPE tokenizer of a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, each piece with a checksum of its ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), read_tokenizer(tokenizer_dir))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
