"""Near copies among embedding vectors by cross-polytope hashing.

A vector is turned at random by signs and fast Hadamard transforms and hashed to
the nearest corner of the cross-polytope, that is to its largest coordinate and
its sign. Near vectors mostly share a corner. Several turns make one bucket key
and several keys a vector's tables; each vector also visits the buckets that it
only just missed. Vectors that meet in a bucket are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetile.llm.components import connected, labels_of
from spacetile.llm.words import mix
from spacetile.sources.storage import checkpoint, read_table

#: Tables, turns that make one key, and buckets visited in each table.
TABLES, TURNS, PROBES = 8, 2, 3
#: Vectors compared at once; a bucket with more is split, and each pair of parts is compared.
PART = 1024


def _turn(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform over the last axis, whose length is a power of two."""
    for sign in signs:
        x = x * sign
        step = 1
        while step < x.shape[1]:
            x = x.reshape(len(x), -1, 2, step)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2).reshape(len(x), -1)
            step *= 2
    return x


def bucket_keys(vectors: np.ndarray, seed: int = 17) -> np.ndarray:
    """TABLES x PROBES keys of each vector; the first of a table is its own bucket, the others the nearest missed."""
    n, width = vectors.shape
    wide = 1 << max(0, width - 1).bit_length()
    draw, keys = np.random.default_rng(seed), []
    padded = np.concatenate([vectors, np.zeros((n, wide - width))], 1)
    for table in range(TABLES):
        corners, losses = [], []
        for _ in range(TURNS):
            turned = _turn(padded, draw.choice([-1.0, 1.0], (3, wide)))
            top = np.argsort(-np.abs(turned), 1, kind="stable")[:, : min(PROBES, wide)]
            height = np.take_along_axis(turned, top, 1)
            corners.append((2 * top + (height < 0)).astype(np.uint64))
            losses.append((np.abs(height[:, :1]) - np.abs(height)) / np.abs(height[:, :1]))
        # Each probe takes the next best corner in one turn and the best in all others.
        loss, which = np.concatenate([x[:, 1:] for x in losses], 1), np.zeros((n, PROBES), np.int64)
        which[:, 1:] = 1 + np.argsort(loss, 1, kind="stable")[:, : PROBES - 1] if loss.shape[1] >= PROBES - 1 else 0
        for probe in range(PROBES):
            key = np.full(n, table + 1, np.uint64)
            for k, corner in enumerate(corners):
                at = which[:, probe] - 1 - k * (corner.shape[1] - 1)
                own = (which[:, probe] > 0) & (at >= 0) & (at < corner.shape[1] - 1)
                key = mix(key * np.uint64(1_000_003) + corner[np.arange(n), np.where(own, at + 1, 0)])
            keys.append(key)
    return np.column_stack(keys).view(np.int64)


def _compare(rows: DataFrame, least: float) -> DataFrame:
    """``id, links, near`` from rows sorted by bucket and pair of parts: linked vectors first met here, and one near vector to join."""

    def pairs(ids: np.ndarray, n: np.ndarray, x: np.ndarray, keys: np.ndarray, part: np.ndarray, bucket: int) -> Iterator[tuple]:
        linked = x @ x.T >= least
        np.fill_diagonal(linked, False)
        if part.min() != part.max():
            linked &= part[:, None] != part
        if not linked.any():
            return
        label = labels_of(linked)
        a, b = np.nonzero(linked)
        column = np.argmax(keys == bucket, 1)[a] // PROBES  # the table of this bucket
        first = np.ones(len(a), bool)
        for table in range(TABLES):
            left, right = (keys[i, table * PROBES : (table + 1) * PROBES] for i in (a, b))
            for k in range(PROBES):
                met = (left[:, k : k + 1] == right).any(1)
                first &= ~(met & ((table < column) | (table == column) & (left[:, k] < bucket)))
        yield ids, np.bincount(a[first], n[b[first]], len(ids)).astype(np.int64), ids[label]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            group = held["group"].to_numpy()
            last = int(np.argmax(group == group[-1])) if len(group) else 0  # the last group may go on
            yield from groups(held.slice(0, last))
            held = held.slice(last)
        if held is not None:
            yield from groups(held)

    def groups(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not len(table):
            return
        group, bucket, part, ids, n = (table[c].to_numpy() for c in ("group", "bucket", "part", "id", "n"))
        x = np.frombuffer(b"".join(table["x"].to_pylist()), np.float64).reshape(len(table), -1)
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.int64).reshape(len(table), -1)
        cuts = np.r_[np.flatnonzero(np.r_[True, group[1:] != group[:-1]]), len(group)]
        found = [r for s, e in zip(cuts, cuts[1:]) if e - s > 1 for r in pairs(ids[s:e], n[s:e], x[s:e], keys[s:e], part[s:e], bucket[s])]
        if found:
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], ["id", "links", "near"])

    return rows.mapInArrow(compare, "id long, links long, near long")


def near_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id, embedding``).

    Rows link when a bucket brings them together and their cosine is ``least`` or more. ``n_links`` counts
    the other rows linked directly, ``component_id`` is the smallest id reachable by links, and one row of
    each component is kept. Null, empty and zero vectors and those with a null, NaN or infinite component
    link with nothing. A shorter vector counts as if zeros followed. A repeated row is one more vector.
    """
    value = F.col("embedding").cast("array<double>")
    usable = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(value, lambda v: v != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(usable, value).alias("x")).withColumn("key", F.xxhash64("x"))
    same = rows.where(F.col("x").isNotNull()).groupBy("key", "x").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
    width = same.agg(F.max(F.size("x"))).first()[0] or 1

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.zeros((len(batch), width))
            size = np.array(batch["x"].value_lengths())
            x[np.arange(width) < size[:, None]] = batch["x"].flatten().to_numpy()
            x /= np.abs(x).max(1, keepdims=True)
            x /= np.sqrt((x * x).sum(1, keepdims=True))
            keys = bucket_keys(x)
            yield pa.record_batch({"key": batch["key"], "id": batch["id"], "n": batch["n"], "x": pa.array([v.tobytes() for v in x], pa.binary()), "keys": pa.array([k.tobytes() for k in keys], pa.binary()), "buckets": pa.array(list(keys), pa.list_(pa.int64()))})

    known = checkpoint(same.mapInArrow(hashed, "key long, id long, n long, x binary, keys binary, buckets array<long>"))
    buckets = known.select("id", F.explode(F.array_distinct("buckets")).alias("bucket"))
    parts = buckets.groupBy("bucket").count().where("count > 1").select("bucket", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    placed = buckets.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    paired = placed.select("id", "bucket", "part", other.alias("other")).withColumn("group", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")))
    met = paired.join(known.drop("buckets", "key"), "id").repartition("group").sortWithinPartitions("group")
    found = checkpoint(_compare(met.select("group", "bucket", "part", "id", "n", "x", "keys"), least))

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    classes = known.select("key", "id", "n").join(links, "id", "left").join(components, "id", "left")
    classes = classes.select("key", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("found"))
    every = rows.select("vec_id", F.when(F.col("x").isNotNull(), F.col("key")).alias("key")).join(classes, "key", "left")
    done = every.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("found", "vec_id").alias("component_id"))
    return done.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all embeddings: a cosine of 0.95 or more."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
