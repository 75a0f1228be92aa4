"""Quality rules from the divergence of a text from its language.

Ordinary texts of a language use letters, capitals, digits and marks in much the
same shares, and its commonest words too. Each document's two histograms are
compared with the mean ones of its language by Jensen-Shannon distance. Short
texts stray further by chance, so their limits are wider. Counts of repeated
words, repeated lines and symbols are given besides, and two plain limits on
them reject a document outright. Everything is built of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetile.sources.storage import checkpoint, read_table

#: The commonest words of each language that has word histograms; texts in others are compared by characters alone.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit des".split(),
    "en": "the of and to in a is that for it".split(),
    "es": "de la que el en y a los se del".split(),
    "fr": "de la le et les des en un une que".split(),
}
OTHER = "other"
#: Kinds of characters beside all others: capitals, digits, marks of prose, symbols, white space.
CHARACTER_CLASSES = ("capitals", "digits", "marks", "n_symbols", "spaces")
#: Fewest words, and the largest share of words in repeated runs of three, in percent.
FEWEST_WORDS, MOST_REPEATED = 50, 50
#: Largest distances: for long texts, and what is added for a text of one word, falling with the root of its words.
CHARACTER_LIMIT, CHARACTER_SLACK = 0.13, 1.1
WORD_LIMIT, WORD_SLACK = 0.18, 0.9

SPACE = r"[\x20\x09-\x0D]"


def _without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def _repeat_words(words: Column, windows: Column) -> Column:
    """Words that lie in a run of three found twice or more; ``windows`` has a hash for each run, in order."""
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    hashes = lambda s: s["h"]

    def again(s: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(2)), lambda k: s["i"] + k)

    pairs = F.zip_with(ordered, F.concat(F.slice(ordered, 2, F.size(ordered)), F.array(F.lit(None).cast("struct<h:bigint,i:int>"))), lambda a, b: F.when(hashes(a) == hashes(b), F.array(a["i"], b["i"])))
    places = F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))
    covered = F.array_distinct(F.flatten(F.transform(places, lambda p: F.array(p, p + 1, p + 2))))
    return F.when(F.size(windows) == F.size(F.array_distinct(windows)), 0).otherwise(F.size(covered)).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """Counts of each row of ``docs`` (``doc_id, text, lang``), from its whole text; a null text has none.

    Gives ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``, the sizes of the other character
    classes, ``common`` (how often each common word of the language occurs) and ``language``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    known = F.when(F.lower("lang").isin(*COMMON_WORDS), F.lower("lang")).otherwise(OTHER)
    words = docs.select("doc_id", known.alias("language"), text.alias("text")).withColumn("words", F.array_remove(F.split("text", SPACE + "+"), ""))
    windows = F.slice(F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))), 1, F.greatest(F.size("words") - 2, F.lit(0)))
    every = sorted(set(sum(COMMON_WORDS.values(), [])))
    lists = F.create_map(*(x for name, own in [*COMMON_WORDS.items(), (OTHER, [])] for x in (F.lit(name), F.array(*map(F.lit, own)).cast("array<string>"))))
    split = words.select(
        "*",
        windows.alias("windows"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.filter(F.transform("words", F.lower), lambda w: w.isin(*every)).alias("found"),
        F.element_at(lists, F.col("language")).alias("list"),
    )
    return split.select(
        "doc_id",
        "language",
        F.size("words").cast("long").alias("n_words"),
        _without(F.col("text"), SPACE + "+").alias("word_chars"),
        _without(F.col("text"), r"[^#*$%&|<>]+").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("words"), F.col("windows")).alias("n_repeat_words"),
        _without(F.col("text"), r"\P{Lu}+").alias("capitals"),
        _without(F.col("text"), "[^0-9]+").alias("digits"),
        _without(F.col("text"), r"[^.,;:!?'\"()-]+").alias("marks"),
        (F.length("text") - F.length(F.regexp_replace("text", SPACE + "+", ""))).cast("long").alias("spaces"),
        F.transform("list", lambda w: F.size(F.filter("found", lambda x: x == w))).alias("common"),
    )


def _histograms() -> dict[str, Column]:
    """Shares of the character classes and of the common words, the rest last."""
    share = lambda total: lambda n: n / F.greatest(total, F.lit(1))
    characters = F.transform(F.array(*CHARACTER_CLASSES), share(F.col("word_chars") + F.col("spaces")))
    common = F.transform("common", share(F.col("n_words")))
    rest = lambda h: F.concat(h, F.array(F.greatest(1 - F.aggregate(h, F.lit(0.0), lambda a, x: a + x), F.lit(0.0))))
    return {"character_shares": rest(characters), "word_shares": rest(common)}


def distance(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of two histograms of one length, between 0 and 1."""
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    parts = F.zip_with(shares, reference, lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def apply_rules(docs: DataFrame) -> DataFrame:
    """Counts and verdict of each row of ``docs`` (``doc_id, text, lang``).

    ``base_failed`` marks texts with too few words or too many repeated ones; ``kept`` those that pass
    and lie near their language in both histograms. The references are the mean histograms of all
    documents of a language that pass; a language without such documents rejects nothing more. Null and
    empty texts fail; repeated rows each get their verdict.
    """
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measured = checkpoint(measure(docs).withColumn("base_failed", failed).withColumns(_histograms()))
    passed = measured.where(~F.col("base_failed")).groupBy("language")
    sizes = {"character_shares": len(CHARACTER_CLASSES) + 1, "word_shares": 11}
    means = passed.agg(*(F.array(*(F.avg(F.get(name, F.lit(i))) for i in range(n))).alias(name) for name, n in sizes.items())).collect()

    def from_language(name: str) -> Column:
        """The distance from the mean of the document's language; 0 where there is none. Means exist for the listed languages only."""
        if not means:
            return F.lit(0.0)
        reference = F.create_map(*(x for row in means for x in (F.lit(row["language"]), F.array(*(F.lit(v) for v in row[name] if v is not None)))))
        return F.coalesce(distance(F.col(name), F.element_at(reference, F.col("language"))), F.lit(0.0))

    root = F.sqrt(F.greatest("n_words", F.lit(1)))
    near = (F.col("character_distance") <= CHARACTER_LIMIT + CHARACTER_SLACK / root) & (F.col("word_distance") <= WORD_LIMIT + WORD_SLACK / root)
    found = measured.select("*", from_language("character_shares").alias("character_distance"), from_language("word_shares").alias("word_distance"))
    return found.withColumn("kept", ~F.col("base_failed") & near)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance"]
    return apply_rules(read_table(spark, data_dir, "documents")).select("doc_id", *columns)
