"""Reading documents, bounded samples of labelled ones for fitting classifiers, and texts to compare all documents with."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(divisor: int, doc_id: str = "doc_id") -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a fixed split of documents into folds; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % divisor, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, train: Column, most: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``most`` labelled training documents.

    The sample is drawn by a hash of the id, so it is the same in every run. Only ids and labels are
    broadcast, ``most`` at the most; the texts stay where they are. A document labelled twice takes
    the smaller label; null labels are ignored.
    """
    chosen = (
        labels.where(train & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def in_blocks(items: DataFrame, most: int = 1 << 22) -> Iterator[list[tuple[str, str]]]:
    """(id, text) of a set of texts that every document is compared with, in blocks of about ``most`` characters.

    A block is small enough for each task to hold it, so a larger set takes more passes and no more memory.
    Rows without an id or a text are left out; without any, there is one empty block.
    """
    block, size, given = [], 0, False
    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("item_id IS NOT NULL AND text IS NOT NULL")
    for item_id, text in rows.toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if size >= most:
            yield block
            block, size, given = [], 0, True
    if block or not given:
        yield block
