"""Taxi trip records: the typed trip table and raw monthly CSV lines.

Two inputs feed the hot-spot analysis:

* the typed trip table, where a meter feed may deliver a trip more than once
  (exact copies, or re-sent copies with a later ``ingest_ts``);
* raw CSV lines of monthly trip files, with header lines (also mid-file),
  short, blank and junk lines, quoted fields and several date layouts.

Both are handled with built-in expressions only, so parsing runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spacetile.functions.geometry import is_finite

TRIP_COLUMNS = (
    "trip_id", "vendor_id", "pickup_ts", "dropoff_ts", "passenger_count", "trip_distance",
    "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat", "pickup_zone_id", "rate_code",
    "store_and_fwd_flag", "payment_type", "fare_amount", "tip_amount", "total_amount", "ingest_ts",
)


def _one_copy_per_trip(trips: DataFrame, pick, *keys: str) -> DataFrame:
    others = [c for c in TRIP_COLUMNS if c not in ("trip_id", "ingest_ts")]
    chosen = trips.groupBy("trip_id", *keys).agg(
        pick(F.struct(*others), F.col("ingest_ts")).alias("_copy"),
        (F.min if pick is F.min_by else F.max)("ingest_ts").alias("ingest_ts"),
    )
    return chosen.select("trip_id", *[F.col(f"_copy.{c}").alias(c) for c in others], "ingest_ts", *keys)


def first_arrivals(trips: DataFrame) -> DataFrame:
    """One row per trip with all its columns and the earliest ``ingest_ts`` of its copies.

    ``min_by`` is a declarative aggregate, so each task reduces its copies
    before the shuffle on ``trip_id``.
    """
    return _one_copy_per_trip(trips.select(*TRIP_COLUMNS), F.min_by)


def latest_arrivals(trips: DataFrame, *keys: str) -> DataFrame:
    """One row per trip, and value of ``keys``, with the latest ``ingest_ts`` of its copies (upsert semantics)."""
    return _one_copy_per_trip(trips.select(*TRIP_COLUMNS, *keys), F.max_by, *keys)


# --- raw CSV lines -----------------------------------------------------------

# A field and the comma after it, read from the left; commas between two double quotes belong to the field.
FIELD_AND_COMMA = r'\G((?:[^",]++|"[^"]*+(?:"|\z))*+),'
FIELD_END = "\x00"
# A plain decimal number, as meters write it: no hexadecimal digits, type letters or words.
DECIMAL = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"
# A year-first date, dashes or slashes used consistently, optionally a time.
YEAR_FIRST_DATE = r"^(\d{4})([-/])(\d{2})\2(\d{2})(?: (\d{2}):(\d{2}):(\d{2}))?\z"
HEADER_FIRST_FIELD = "VendorID"
MIN_FIELDS = 7

REASONS = ("blank", "short", "bad_time", "bad_coord")


def _clean_field(arr: Column, i: int) -> Column:
    # Surrounding white space, then one pair of enclosing double quotes.
    raw = F.get(arr, i)
    return F.regexp_replace(raw, r'(?s)^\s*(?:"(.*)"|(.*?))\s*\z', "$1$2")


def _year_first_timestamp(text: Column) -> Column:
    parts = F.split(text, r"[-/ :]", -1)

    def part(i: int) -> Column:
        return F.get(parts, i).try_cast("int")

    has_time = F.size(parts) == 6
    hour = F.when(has_time, part(3)).otherwise(F.lit(0))
    minute = F.when(has_time, part(4)).otherwise(F.lit(0))
    second = F.when(has_time, part(5)).otherwise(F.lit(0))
    ts = F.try_make_timestamp_ntz(part(0), part(1), part(2), hour, minute, second)
    # make_timestamp rolls second 60 into the next minute; a clock never shows it.
    return F.when(text.rlike(YEAR_FIRST_DATE) & (second < 60), ts)


def _stage(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """Evaluate ``exprs`` once per row.

    The one-row ``inline`` is a generator, which Catalyst neither collapses
    into later projections nor pushes later filters through, so the regex work
    of each parsing step runs once instead of being copied into every
    predicate that reads its result.
    """
    packed = F.struct(*[e.alias(k) for k, e in exprs.items()])
    return df.select(*keep, F.inline(F.array(packed)))


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Classify every raw line and type the valid ones.

    Returns ``file_name, line_no, line, status, pickup_ts, lon, lat`` where
    ``status`` is ``header``, ``valid`` or the first reason the line fails:
    ``blank`` (empty or white space), ``short`` (under seven fields),
    ``bad_time`` (field 1 not a year-first date, with an optional
    ``HH:mm:ss``) or ``bad_coord`` (field 5 or 6 not a finite number).
    One trailing carriage return is ignored, commas inside double quotes do
    not split, and each field loses surrounding white space and one pair of
    enclosing double quotes.
    """
    keep = ["file_name", "line_no", "line"]
    body = F.regexp_replace(F.col("line"), r"\r\z", "")
    split = _stage(lines, keep, _body=body)
    # Lines without a quote, nearly all of them, take the plain split.
    fields = F.when(F.instr("_body", '"') == 0, F.split("_body", ",")).otherwise(
        F.split(F.regexp_replace("_body", FIELD_AND_COMMA, "$1" + FIELD_END), FIELD_END)
    )
    split = _stage(split, keep, _blank=F.col("_body").rlike(r"^\s*\z"), _f=fields)
    f = F.col("_f")
    cleaned = _stage(
        split, [*keep, "_blank"],
        _n=F.size(f), _f0=_clean_field(f, 0), _f1=_clean_field(f, 1),
        _f5=_clean_field(f, 5), _f6=_clean_field(f, 6),
    )
    typed = _stage(
        cleaned, [*keep, "_blank", "_n", "_f0"],
        pickup_ts=_year_first_timestamp(F.col("_f1")),
        lon=F.when(F.col("_f5").rlike(DECIMAL), F.col("_f5").try_cast("double")),
        lat=F.when(F.col("_f6").rlike(DECIMAL), F.col("_f6").try_cast("double")),
    )
    status = (
        F.when(F.col("_f0") == HEADER_FIRST_FIELD, "header")
        .when(F.col("_blank"), "blank")
        .when(F.col("_n") < MIN_FIELDS, "short")
        .when(F.col("pickup_ts").isNull(), "bad_time")
        .when(~(is_finite("lon") & is_finite("lat")), "bad_coord")
        .otherwise("valid")
    )
    return typed.select(*keep, status.alias("status"), "pickup_ts", "lon", "lat")


def valid_trip_records(parsed: DataFrame) -> DataFrame:
    """Typed pickups of valid lines: ``file_name, line_no, pickup_ts, lon, lat``."""
    return parsed.where(F.col("status") == "valid").select("file_name", "line_no", "pickup_ts", "lon", "lat")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: ``file_name, line_no, reason, line`` for non-header invalid lines."""
    return parsed.where(F.col("status").isin(*REASONS)).select(
        "file_name", "line_no", F.col("status").alias("reason"), "line"
    )


def first_bad_lines(parsed: DataFrame) -> DataFrame:
    """``file_name, bad_line_no, reason, n_before``: where a strict load of each file would stop.

    ``n_before`` counts the valid lines above the first invalid one, or all valid lines of a sound file.
    """
    bad = F.when(F.col("status").isin(*REASONS), F.struct("line_no", "status"))
    stops = parsed.groupBy("file_name").agg(F.min(bad).alias("stop"))
    valid = parsed.where(F.col("status") == "valid").select("file_name", "line_no")
    above = valid.join(stops, "file_name").where(F.col("stop").isNull() | (F.col("line_no") < F.col("stop.line_no")))
    counts = above.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_before"))
    return stops.join(counts, "file_name", "left").select(
        "file_name", F.col("stop.line_no").alias("bad_line_no"), F.col("stop.status").alias("reason"),
        F.coalesce("n_before", F.lit(0)).cast("long").alias("n_before"),
    )


def read_trips(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Valid pickup records of raw trip lines without headers.

    Invalid lines are dropped; with ``strict`` the first one raises an error that names its file and line.
    """
    parsed = parse_trip_lines(lines)
    if strict:
        bad = parsed.where(F.col("status").isin(*REASONS)).orderBy("file_name", "line_no").select("file_name", "line_no", "status").first()
        if bad:
            raise ValueError(f"{bad[0]}, line {bad[1]}: {bad[2]}")
    return valid_trip_records(parsed)
