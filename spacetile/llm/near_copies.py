"""Near copies by the Jaccard similarity of word runs, through a matrix of shingles and groups.

Two texts are near copies when their sets of shingles (runs of words) overlap
enough. Every text is looked up by the part of its set that a near copy cannot
miss altogether: its rarest shingles. Similar texts form groups, each of limited
size, and a matrix tells which shingles occur in a group at all. A text shares
with a group's union at least what it shares with any member; where even that is
too little, the group stays closed. In the groups that qualify, whole sets are
compared. Texts that are already connected need no further search, so components
are exact and a large cluster of copies costs little more than its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetile.llm.components import connected, labels_of
from spacetile.llm.words import blocks, mix, shingles, split_words
from spacetile.sources.storage import checkpoint, read_table

#: Shingles that two near copies have in common among their rarest ones, at the least. Holds from a similarity of 0.7 on.
SHARED = 3
#: Members of a group; larger groups of similar texts are split, and each part is searched.
GROUP_MEMBERS = 512
#: Frequent shingles that are counted as such. The count only orders them; others are taken to be rare.
FREQUENT = 1 << 18


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, row and hash of each distinct shingle in order, set sizes) of a part of the texts."""
    for first, data, offsets in blocks(texts):
        row, shingle = shingles(split_words(data, offsets), size)
        order = np.lexsort((shingle, row))
        row, shingle = row[order], shingle[order]
        new = np.r_[True, (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])][: len(row)]
        yield first, row[new], shingle[new], np.bincount(row[new], minlength=len(offsets) - 1)


def _set_keys(row: np.ndarray, shingle: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A hash of each whole set, the same for texts with equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingle), dtype=np.uint64)])
    ends = np.cumsum(n)
    return mix(sums[ends] - sums[ends - n] + n.astype(np.uint64)).view(np.int64)


def _frequent_shingles(rows: DataFrame, size: int) -> np.ndarray:
    """Shingles that many texts hold, the most frequent last. At most FREQUENT come to the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle for _, _, shingle, _ in _sets(batch["text"], size)]
            shingle, n = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64), np.zeros(0, int))
            often = n >= 4
            yield pa.record_batch({"shingle": pa.array(shingle[often].view(np.int64)), "n": pa.array(n[often], pa.int64())})

    counts = rows.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    most = counts.orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow()
    return most["shingle"].to_numpy()[::-1].view(np.uint64)


def _rarest(rows: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """``shingle, key, n``: of each set the rarest shingles, of which near copies share SHARED; key and size of the set."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.argsort(frequent, kind="stable")
        known = np.r_[frequent[place], np.uint64(2**64 - 1)]
        rank_of = np.r_[place + 1, 0]
        for batch in batches:
            for _, row, shingle, n in _sets(batch["text"], size):
                at = np.searchsorted(known[:-1], shingle)
                rank = np.where(known[at] == shingle, rank_of[at], 0)
                order = np.lexsort((shingle, rank, row))  # rare ones first, in the order of their hashes
                ends = np.cumsum(n)
                take = np.where(n >= SHARED, np.minimum(n, n + (-percent * n // 100) + SHARED), 0)
                chosen = order[np.arange(len(row)) - (ends - n)[row] < take[row]]
                keys = _set_keys(row, shingle, n)
                yield pa.record_batch({"shingle": pa.array(shingle[chosen].view(np.int64)), "key": pa.array(keys[row[chosen]]), "n": pa.array(n[row[chosen]], pa.int64())})

    return rows.select("text").mapInArrow(find, "shingle long, key long, n long")


def _open_groups(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` from the rows ``group, searching, id, text``, sorted by the first two.

    A group's members come first, are compared with each other and kept; the texts that search the group then
    pass by in batches. A text is linked with the first member of each component of the group that it meets.
    """

    def sets_of(texts: pa.Array) -> list[np.ndarray]:
        found = []
        for _, _, shingle, n in _sets(texts, size):
            found += np.split(shingle, np.cumsum(n)[:-1])
        return found

    def linked(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        """Which sets on the left overlap enough with which others on the right."""
        sizes = [np.array(list(map(len, side))) for side in (left, right)]
        every, number = np.unique(np.concatenate(right), return_inverse=True)
        owner = np.repeat(np.arange(len(right)), sizes[1])
        shingle = np.concatenate(left)
        at = np.minimum(np.searchsorted(every, shingle), len(every) - 1)
        own = every[at] == shingle
        if left is right:
            own &= np.bincount(number)[at] > 1  # what one set has alone links it with no other
        row, at = np.repeat(np.arange(len(left)), sizes[0])[own], at[own]
        both = np.zeros((len(left), len(right)), np.float32)
        used, column = np.unique(at, return_inverse=True)
        new = np.full(len(every), -1)
        new[used] = np.arange(len(used))
        number = new[number]
        for start in range(0, len(used), 4096):
            tables = []
            for r, c, n in ((row, column, len(left)), (owner, number, len(right))):
                here = (c >= start) & (c < start + 4096)
                tables.append(np.zeros((n, min(4096, len(used) - start)), np.float32))
                tables[-1][r[here], c[here] - start] = 1
            both += tables[0] @ tables[1].T
        return 100 * both >= percent * (sizes[0][:, None] + sizes[1] - both)

    def links(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ends = [np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*found)] or [np.zeros(0, np.int64)] * 2
        return pa.record_batch({"a": pa.array(ends[0]), "b": pa.array(ends[1])})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, members, label = None, np.zeros(0, np.int64), [], None
        for batch in batches:
            found = []
            groups, searching, own = (batch[c].to_numpy(zero_copy_only=False) for c in ("group", "searching", "id"))
            cuts = np.flatnonzero(np.r_[True, (groups[1:] != groups[:-1]) | (searching[1:] != searching[:-1])])
            for start, end in zip(cuts, np.r_[cuts[1:], len(batch)]):
                if members and label is None and (searching[start] or groups[start] != group):
                    label = labels_of(linked(members, members))
                    found.append((ids, ids[label]))
                if groups[start] != group:
                    group, ids, members, label = groups[start], np.zeros(0, np.int64), [], None
                if not searching[start]:
                    ids, members = np.r_[ids, own[start:end]], members + sets_of(batch["text"][start:end])
                    continue
                for at in range(start, end, GROUP_MEMBERS):
                    part = slice(at, min(at + GROUP_MEMBERS, end))
                    text, member = np.nonzero(linked(sets_of(batch["text"][part]), members))
                    each = np.unique(text * len(ids) + label[member])
                    found.append((own[part][each // len(ids)], ids[each % len(ids)]))
            yield links(found)
        if members and label is None:
            yield links([(ids, ids[labels_of(linked(members, members))])])

    return rows.mapInArrow(search, "a long, b long").where("a != b")


def _searches(shared: DataFrame, joined: DataFrame, group: DataFrame, percent: int) -> DataFrame:
    """``key, component, group``: groups that a text has to search, given the components ``joined`` (``key, component``) found so far.

    The matrix holds the shingles of each group. Shingles that lie in one component alone can't lead to a new
    link and are left out, so a large cluster of copies that is already joined causes no work. Of two groups, one searches the other.
    """
    known = shared.join(group, "key").join(joined, "key")
    between = known.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    known = checkpoint(known.join(between.select("shingle"), "shingle"))
    matrix = known.groupBy("shingle", F.col("group").alias("other"), F.col("hub").alias("other_hub")).agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    compared = (F.col("other") == F.col("hub")) | (F.col("other_hub") == F.col("group"))
    fits = (100 * F.col("n") >= percent * F.col("least")) & (100 * F.col("most") >= percent * F.col("n"))
    apart = (F.col("low") != F.col("component")) | (F.col("high") != F.col("component"))
    met = known.join(matrix, "shingle").where((F.col("other") < F.col("group")) & ~compared & fits & apart)
    return met.groupBy("key", "component", F.col("other").alias("group")).count().where(F.col("count") >= SHARED).drop("count")


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id, text``).

    ``n_shingles`` counts the distinct runs of ``size`` words, lower case; a shorter text is one run. Texts
    link when they share at least ``percent`` (70 or more) of the shingles that either has. The component
    is the smallest id that can be reached by links. Null texts and texts without words link with nothing;
    repeated rows each get the result of their text.
    """
    if percent < 70:
        raise ValueError("percent must be 70 or more")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, sizes = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for first, row, shingle, n in _sets(batch["text"], size):
                key[first : first + len(n)], sizes[first : first + len(n)] = _set_keys(row, shingle, n), n
            yield pa.record_batch({"doc_id": batch["doc_id"], "key": pa.array(key), "n_shingles": pa.array(sizes)})

    known = checkpoint(rows.mapInArrow(keys, "doc_id long, key long, n_shingles long"))
    first = known.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("id"))  # one text stands for all with its set

    # Nearly all shingles occur once. They are counted first, so that only the others are moved around;
    # finding them again costs less than keeping them all.
    rarest = _rarest(rows, size, percent, _frequent_shingles(rows, size))
    twice = rarest.groupBy("shingle").count().where("count > 1").select("shingle")
    repeated = checkpoint(rarest.join(twice, "shingle").distinct())
    often = repeated.groupBy("shingle").agg(F.count("*").alias("often")).where("often > 1")
    shared = repeated.join(often, "shingle")

    # A text's group is its most frequent shared shingle, which most of its near copies have too. Large groups
    # have several parts. The first of them is the hub, with which each of the others is compared.
    top = shared.groupBy("key").agg(F.max(F.struct("often", "shingle")).alias("top"), F.count("*").alias("count")).where(F.col("count") >= SHARED)
    part = F.pmod(F.xxhash64("key"), F.ceil(F.col("top.often") / GROUP_MEMBERS))
    group = checkpoint(top.select("key", F.xxhash64("top.shingle", part).alias("group"), F.xxhash64("top.shingle", F.lit(0).cast("long")).alias("hub")))

    def links(wanted: DataFrame) -> DataFrame:
        """Links among the texts ``key, group, searching``."""
        wanted = checkpoint(wanted.join(first, "key").select("id", "group", "searching"))
        texts = rows.join(wanted.select(F.col("id").alias("doc_id")).distinct(), "doc_id").groupBy("doc_id").agg(F.max("text").alias("text"))
        found = wanted.join(texts.withColumnRenamed("doc_id", "id"), "id").repartition("group").sortWithinPartitions("group", "searching")
        return _open_groups(found.select("group", "searching", "id", "text"), size, percent)

    hubs = group.where("group != hub").select("group", "hub").distinct().join(group.select("key", F.col("group").alias("hub")), "hub")
    inside = group.select("key", "group").union(hubs.select("key", "group"))
    several = inside.groupBy("group").count().where("count > 1").select("group")
    components = checkpoint(connected(links(inside.join(several, "group").select("key", "group", F.lit(False).alias("searching")))))

    # Texts of different groups. At first one text of each component searches, which joins most of what belongs
    # together; then all texts that may still have other links. Where many search one group, each share of them
    # gets its members anew.
    for one_each in (True, False):
        joined = first.join(components, "id", "left").select("key", F.coalesce("component_id", "id").alias("component"))
        searches = _searches(shared, joined, group, percent)
        if one_each:
            searches = searches.groupBy("component", "group").agg(F.min("key").alias("key"))
        searches = checkpoint(searches.select("key", "group"))
        shares = searches.groupBy("group").agg(F.ceil(F.count("*") / (4 * GROUP_MEMBERS)).alias("shares"))
        copies = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share")
        members = group.join(shares, "group").select("key", "group", copies, F.lit(False).alias("searching"))
        searching = searches.join(shares, "group").select("key", "group", F.pmod(F.xxhash64("key"), "shares").alias("share"), F.lit(True))
        across = links(members.union(searching).select("key", F.xxhash64("group", "share").alias("group"), "searching"))
        components = checkpoint(connected(across.union(components)))

    every = known.join(first.join(components, "id", "left").select("key", F.coalesce("component_id", "id").alias("found")), "key", "left")
    alone = F.col("n_shingles") == 0
    return every.select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("found")).alias("component_id"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents: at least 85 percent of runs of four words in common."""
    return near_copies(read_table(spark, data_dir, "documents"), 4, 85)
