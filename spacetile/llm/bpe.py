"""Byte-level BPE encoding by a table over prefixes, and decoding.

Merging by rank gives every string exactly one token sequence, and a sequence
is the right one exactly when each two neighbours in it are what their joined
bytes are merged into. So the encoding of a prefix always ends in one certain
token, and that token follows from the entries of shorter prefixes. The table
of these last tokens grows by appending, never changes for bytes already read,
and after an edit needs new entries only until it agrees with the old one
again. Time is linear in the bytes, also for very long runs without a space.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetile.llm.pieces import split_pieces
from spacetile.sources.storage import read_table

#: Entries that a task keeps of encoded pieces and of tested pairs; a full store is emptied.
PIECES_KEPT = 400_000
PAIRS_KEPT = 2_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks in a .tiktoken file: on each line a token in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class PrefixEncoder:
    """Encodes bytes with the ranks of a byte-level BPE vocabulary that has all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.ends: dict[bytes, int] = {}  # every ending of a token, and the token that is this ending itself or -1
        for token, rank in ranks.items():
            if len(token) == 1 or self.merged(token) == [rank]:
                for k in range(1, len(token)):
                    self.ends.setdefault(token[k:], -1)
                self.ends[token] = rank
        self.pairs: dict[int, bool] = {}

    def merged(self, data: bytes) -> list[int]:
        """The definition: join the neighbours of lowest rank, leftmost first, as long as any join. For short strings."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, 1 << 60) for a, b in zip(parts, parts[1:])]
            least = min(ranks)
            if least == 1 << 60:
                break
            i = ranks.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[x] for x in parts]

    def neighbours(self, left: int, right: int) -> bool:
        """Whether the joined bytes of two tokens are merged into these two."""
        key = left << 32 | right
        known = self.pairs.get(key)
        if known is None:
            if len(self.pairs) >= PAIRS_KEPT:
                self.pairs.clear()
            known = self.pairs[key] = self.merged(self.tokens[left] + self.tokens[right]) == [left, right]
        return known

    def extend(self, data: bytes, table: list[int]) -> list[int]:
        """Append to ``table`` the last token of each further prefix of ``data``; entry i belongs to i + 1 bytes."""
        ends, pairs = self.ends, self.pairs
        for end in range(len(table) + 1, len(data) + 1):
            for start in range(end - 1, -1, -1):
                token = ends.get(data[start:end])
                if token is None:
                    raise ValueError(f"no token ends the first {end} bytes")
                if token >= 0:
                    if start == 0:
                        break
                    left = table[start - 1]
                    fits = pairs.get(left << 32 | token)
                    if fits or fits is None and self.neighbours(left, token):
                        break
            table.append(token)
        return table

    def edited(self, data: bytes, table: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``data[start:end]`` by ``new``: the changed bytes and their table, computed near the edit only."""
        changed, shift = data[:start] + new + data[end:], len(new) - (end - start)
        made, alike = table[:start], 0
        for at in range(start, len(changed)):
            self.extend(changed[: at + 1], made)
            alike = alike + 1 if at >= start + len(new) and made[at] == table[at - shift] else 0
            if alike == self.longest:  # further entries rest on these alone
                return changed, made + table[at + 1 - shift :]
        return changed, made

    def read_back(self, table: list[int]) -> list[int]:
        """The token sequence of the whole bytes that a table covers."""
        found, end = [], len(table)
        while end:
            found.append(table[end - 1])
            end -= len(self.tokens[found[-1]])
        return found[::-1]

    def encode_all(self, pieces: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Each piece with its ids. In sorted order, a piece goes on from the prefix that it shares with the last."""
        before, table = b"", []
        for data in sorted(pieces):
            if data in self.ranks:  # a piece that is a token stays whole, even if no merges lead to it
                yield data, [self.ranks[data]]
                continue
            shared = 0
            for a, b in zip(before, data):
                if a != b:
                    break
                shared += 1
            before, table = data, self.extend(data, table[:shared])
            yield data, self.read_back(table)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, ids, decoded`` for each row of ``docs`` (``doc_id, text``).

    ``ids`` holds the token ids of the whole text as little-endian unsigned 32-bit numbers, ``decoded``
    the bytes that these ids stand for. A null text counts as empty and has no ids; repeated rows each
    get their result.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = PrefixEncoder(ranks), {}
        token = [encoder.tokens.get(i, b"") for i in range(max(encoder.tokens) + 1)]
        for batch in batches:
            for first in range(0, len(batch), 500):
                texts = [split_pieces(text or "") for text in batch["text"][first : first + 500].to_pylist()]
                if len(known) > PIECES_KEPT:
                    known.clear()
                new = set().union(*texts).difference(known)
                known.update((data.decode(), np.array(ids, "<u4").tobytes()) for data, ids in encoder.encode_all(map(str.encode, new)))
                ids = [b"".join(map(known.__getitem__, pieces)) for pieces in texts]
                decoded = [b"".join(map(token.__getitem__, np.frombuffer(x, "<u4").tolist())) for x in ids]
                yield pa.record_batch({"doc_id": batch["doc_id"][first : first + 500], "ids": pa.array(ids, pa.binary()), "decoded": pa.array(decoded, pa.binary())})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id long, ids binary, decoded binary")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_texts(read_table(spark, data_dir, "documents"), read_ranks(path)).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
