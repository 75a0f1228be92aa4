"""Secrets in text: known forms, and strings that look random.

Known forms are found by pattern. Besides, every long run of encoded characters
that mixes letters and digits is tested for randomness in the encoding that its
characters fit: even use of the alphabet, runs above and below the middle, runs
of capitals, small letters and digits, marks, and correlation of neighbours. A random string passes, an identifier or a path made
of words does not. With many strings tested, some random ones fail by chance;
the Benjamini-Hochberg step bounds their share, for each class of length on its
own, because short strings give weak evidence.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetile.llm.words import blocks
from spacetile.sources.storage import checkpoint, read_table

#: Known kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex")
#: Shortest run that is tested for randomness.
SHORTEST = 20
#: Share of random strings among those dismissed, at the most.
FALSE_DISCOVERIES = 0.05
#: P-value at which a string is dismissed whatever the others are like, so that rare names among many secrets don't pass as such.
#: It lies well below FALSE_DISCOVERIES: in between, the share of names among the strings decides.
UNLIKELY = 0.01
#: P-values are counted in steps of a tenth of a power of ten, down to this power.
LEAST_POWER = 30

_assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_access = re.compile(r"AKIA[A-Z0-9]+")
_hex = re.compile(r"[0-9a-f]{16,}")
_run = re.compile(rf"[A-Za-z0-9+/_-]{{{SHORTEST},}}={{0,2}}")
#: Alphabets of hexadecimal, base 32, 36, 62 and 64, the smaller first.
_alphabets = [
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
]
#: Kind of each ASCII character: digit, capital, small letter or mark.
_kinds = np.array([0 if c.isdigit() else 1 if c.isupper() else 2 if c.islower() else 3 for c in map(chr, range(128))])
_HEX_BYTE = np.zeros(256, bool)
_HEX_BYTE[list(b"0123456789abcdef")] = True
_RUN_BYTE = np.zeros(256, bool)
_RUN_BYTE[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_-")] = True


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of secrets of known form, in code points, in order."""
    found = [(m.start(), m.end(), "assign") for m in _assign.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), m.end(), "access") for m in _access.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), m.end(), "hex") for m in _hex.finditer(text)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def randomness(run: str) -> float | None:
    """P-value of the hypothesis that ``run`` is random in the smallest encoding that it fits.

    Five times the least of the tests' p-values (Bonferroni). None without both a letter and a digit.
    """
    run = run.rstrip("=")
    if not re.search("[0-9]", run) or not re.search("[A-Za-z]", run):
        return None
    alphabet = next((a for a in _alphabets if not set(run) - set(a)), None)
    if alphabet is None:
        return 0.0  # a mixture of alphabets is no single encoded value
    n, size = len(run), len(alphabet)
    x = np.array([alphabet.index(c) for c in run], float)
    groups = min(size, 16, n // 4)
    share = np.bincount((np.arange(size) * groups // size), minlength=groups) / size
    seen = np.bincount((x.astype(int) * groups // size), minlength=groups)
    chi, free = float(((seen - n * share) ** 2 / (n * share)).sum()), groups - 1
    z = ((chi / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))  # Wilson-Hilferty
    uneven = math.erfc(z / math.sqrt(2)) / 2
    high = x >= size / 2
    up, down = int(high.sum()), int(n - high.sum())
    if not up or not down:
        return 0.0
    runs, expected = 1 + int((high[1:] != high[:-1]).sum()), 1 + 2 * up * down / n
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    grouped = math.erfc(abs(runs - expected) / spread / math.sqrt(2))
    from_mean = x - x.mean()
    serial = float((from_mean[1:] * from_mean[:-1]).sum() / max((from_mean**2).sum(), 1e-9))
    correlated = math.erfc(abs(serial + 1 / n) * math.sqrt(n) / math.sqrt(2))
    # Words keep to capitals, small letters or digits for longer than chance does.
    kind, share = _kinds[[ord(c) for c in run]], np.bincount(_kinds[[ord(c) for c in alphabet]]) / size
    same, thrice = float((share**2).sum()), float((share**3).sum())
    kept = int((kind[1:] == kind[:-1]).sum())
    varies = (n - 1) * same * (1 - same) + 2 * (n - 2) * (thrice - same**2)
    lasting = math.erfc((kept - 0.5 - (n - 1) * same) / math.sqrt(2 * varies)) / 2
    # Marks between words are more than chance has of them.
    expected, marks = n * share[3:].sum(), int((kind == 3).sum())
    parted = 1 - sum(math.exp(k * math.log(expected) - expected - math.lgamma(k + 1)) for k in range(marks))
    return min(1.0, 5 * min(uneven, grouped, correlated, lasting, max(parted, 0.0)))


def _step(p: float) -> int:
    """A p-value's step, rounded towards 1."""
    return min(10 * LEAST_POWER, int(-10 * math.log10(p))) if p > 0 else 10 * LEAST_POWER


def _long_runs(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray, least: int) -> np.ndarray:
    """Rows whose bytes hold a run of ``kind`` of at least that length."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], kind[data].view(np.int8), [0]])))
    starts, ends = edges[::2], edges[1::2]
    return np.unique(np.searchsorted(offsets, starts[ends - starts >= least], "right") - 1)


def find_candidates(docs: DataFrame) -> DataFrame:
    """Known spans and tested runs of each row of ``docs`` (``doc_id, text``).

    Adds ``known`` and ``tested`` to the id. A tested run that meets a known span is left out.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
        run = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("size", pa.int32()), ("step", pa.int32())])
        for batch in batches:
            known: list[list] = [[] for _ in range(len(batch))]
            tested: list[list] = [[] for _ in range(len(batch))]
            for first, data, offsets in blocks(batch["text"]):
                data, offsets = np.insert(data, offsets[1:], 10), offsets + np.arange(len(offsets))  # a line end parts the texts
                whole = data.tobytes()
                rows = set(_long_runs(data, offsets, _HEX_BYTE, 16)) | set(_long_runs(data, offsets, _RUN_BYTE, SHORTEST))
                for word in (rb"(?i)passw|secret|token|api_?key", rb"AKIA"):
                    rows.update(np.searchsorted(offsets, [m.start() for m in re.finditer(word, whole)], "right") - 1)
                for row in rows:
                    text = whole[offsets[row] : offsets[row + 1] - 1].decode()
                    known[first + row] = spans = known_spans(text)
                    for m in _run.finditer(text):
                        if not any(a < m.end() and m.start() < b for a, b, _ in spans) and (p := randomness(m[0])) is not None:
                            tested[first + row].append((m.start(), m.end(), min(7, int(math.log2(len(m[0]) / SHORTEST) * 2)), _step(p)))
            rows_of = lambda lists, kind: pa.array([[dict(zip(kind.names, x)) for x in one] for one in lists], pa.list_(kind))
            yield pa.record_batch({"doc_id": batch["doc_id"], "known": rows_of(known, span), "tested": rows_of(tested, run)})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(find, "doc_id long, known array<struct<start:long,end:long,kind:string>>, tested array<struct<start:long,end:long,size:int,step:int>>")


def dismissal_steps(candidates: DataFrame, share: float = FALSE_DISCOVERIES) -> dict[int, int]:
    """For each class of length, the step from which on runs are dismissed as not random: that of UNLIKELY, or an earlier one.

    Benjamini-Hochberg over the counts of all documents' p-values: at most 8 classes of 301 steps are
    collected, whatever the input.
    """
    counts = candidates.select(F.explode("tested").alias("t")).groupBy("t.size", "t.step").count().collect()
    found = {}
    for size in {row["size"] for row in counts}:
        own = sorted(((row["step"], row["count"]) for row in counts if row["size"] == size), reverse=True)
        total, seen = sum(n for _, n in own), 0
        found[size] = _step(UNLIKELY)
        for step, n in own:  # from the least p-value up
            seen += n
            if 10 ** (-step / 10) <= share * seen / total:
                found[size] = min(step, _step(UNLIKELY))
    return found


def random_spans(candidates: DataFrame, share: float = FALSE_DISCOVERIES) -> Column:
    """The spans of ``tested`` that are not dismissed, as (start, end, kind) like the known ones."""
    least = dismissal_steps(candidates, share)

    def stays(t: Column) -> Column:
        dismissed = F.lit(False)
        for size, step in least.items():
            dismissed = dismissed | ((t["size"] == size) & (t["step"] >= step))
        return ~dismissed

    return F.filter("tested", stays)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, known, spans`` for each row of ``docs`` (``doc_id, text``).

    Both are arrays of (start, end, kind) in code points, end exclusive, ordered by start and kind;
    ``spans`` adds to the known ones those of kind ``random``. Null and empty texts have none;
    repeated rows each get theirs.
    """
    candidates = checkpoint(find_candidates(docs))
    random = F.transform(random_spans(candidates), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.lit("random").alias("kind")))
    return candidates.select("doc_id", "known", in_order(F.concat("known", random)).alias("spans"))


def in_order(spans: Column) -> Column:
    """Spans by start, then by kind as listed in KINDS, then random ones."""
    rank = F.array(*map(F.lit, [*KINDS, "random"]))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span (ordered, in code points) replaced by ``[secret]``; overlapping spans count as one."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def cut(done: Column, span: Column) -> Column:
        before = F.when(span["start"] >= done["at"], F.concat(F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int")), F.lit("[secret]"))).otherwise("")
        return F.struct(F.concat(done["text"], before).alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    rest = lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, rest)).otherwise(text)


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of those of known form, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(F.col("known")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
