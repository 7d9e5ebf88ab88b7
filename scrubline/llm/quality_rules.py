"""Rules on text statistics whose cutoffs are proven to spare good texts.

Each rule rejects texts in which some share is too high: symbols, repeated
lines or repeated words.  How high is learnt from labelled texts, for every
language apart.  A cutoff may be used only if an exact binomial test shows,
with ``confidence`` for all rules and languages together, that it rejects
no more than an allowed share of good texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.sources.tables import read_table
from scrubline.sources.workspace import stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: A text with fewer words fails outright, and so does one with a larger percentage of repeated words.
LEAST_WORDS = 50
MOST_REPEATED = 50
#: Share of good texts of a language that the rules may reject, and the confidence of that promise.
FALSE_REJECTION = 0.03
CONFIDENCE = 0.95
#: Cutoffs that are tried for every rule, from strict to lax.
CUTOFFS = tuple(round(0.02 * i, 2) for i in range(1, 51))


def _next(values: Column, by: int) -> Column:
    return F.slice(values, by + 1, F.greatest(F.size(values), F.lit(1)))


def with_text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns with the word statistics of ``text``.

    Words end at ASCII white space.  ``n_words``; ``word_chars``, characters in
    words; ``n_symbols``; ``n_dup_lines``, lines with a word that equal an
    earlier line; ``n_repeat_words``, words in runs of three words that the
    text has twice or more.  A null text has none of all.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        *keep,
        F.filter(F.split(text, SPACE), lambda w: w != "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
    )
    pairs = F.zip_with("_words", _next(F.col("_words"), 1), lambda a, b: F.xxhash64(a, b))
    runs = F.zip_with(pairs, _next(F.col("_words"), 2), lambda a, b: F.xxhash64(a, b))
    counted = split.select(
        *keep, "n_symbols",
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.slice(runs, 1, F.greatest(F.size("_words") - 2, F.lit(0))).alias("_runs"),
    )
    # Equal runs lie side by side once sorted by hash; most texts have none and skip the sort.
    placed = counted.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_runs")) < F.size("_runs"),
        F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    ))
    twice = F.flatten(F.zip_with("_sorted", _next(F.col("_sorted"), 1), lambda a, b: F.when(
        a["h"] == b["h"], F.array(a["i"], b["i"])
    ).otherwise(F.array().cast("array<int>"))))
    covered = F.size(F.array_distinct(F.flatten(F.transform(twice, lambda i: F.array(i, i + 1, i + 2)))))
    repeated = F.when(F.col("_sorted").isNull(), 0).otherwise(covered).cast("bigint")
    return placed.withColumn("n_repeat_words", repeated).drop("_runs", "_sorted")


def rule_values() -> dict[str, Column]:
    """What each rule looks at, from 0 to 1: the higher, the worse."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols": F.least(F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)), F.lit(1.0)),
        "repeated_words": F.col("n_repeat_words") / words,
        "repeated_lines": F.least(F.col("n_dup_lines") * 10 / words, F.lit(1.0)),
    }


def _chance_of_at_most(k: Column, n: Column, share: float) -> Column:
    """Chance that of ``n`` texts at most ``k`` are rejected, if each is with chance ``share``."""
    odds = math.log(share / (1 - share))
    first = F.struct((n * math.log1p(-share)).alias("term"), F.exp(n * math.log1p(-share)).alias("sum"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i) + odds
        return F.struct(term.alias("term"), (acc["sum"] + F.exp(term)).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("bigint"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, first, add, lambda acc: acc["sum"])


def certified_cutoffs(
    measured: DataFrame, false_rejection: float = FALSE_REJECTION, confidence: float = CONFIDENCE
) -> DataFrame:
    """Per language, the cutoff of each rule, or null where none is proven.

    ``measured`` has ``lang``, ``quality`` (1 good, 0 bad) and the text
    statistics of labelled texts.  Each rule gets an equal part of the allowed
    false rejection.  Cutoffs of one rule and language are tested from lax to
    strict and the first failure ends the row, which needs no correction; over
    rules and languages the error is divided (Bonferroni).  Of the proven
    cutoffs, the one that errs least on the labelled texts is taken.
    """
    rules = rule_values()
    stratum = F.coalesce("lang", F.lit("")).alias("stratum")
    tried = measured.where(F.col("quality").isin(0, 1)).select(
        stratum, "quality", F.explode(F.array(*[
            F.struct(F.lit(name).alias("rule"), F.floor(value * 50 + 1e-9).cast("int").alias("level"))
            for name, value in rules.items()
        ])).alias("at"),
    )
    # A histogram of at most 51 levels per language, rule and label stands for all texts.
    levels = tried.groupBy("stratum", "at.rule", "at.level").agg(
        F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")
    )
    steps = F.explode(F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(c).alias("cutoff")) for i, c in enumerate(CUTOFFS)]))
    tests = levels.select("*", steps.alias("s")).groupBy("stratum", "rule", "s.cutoff").agg(
        F.sum("good").alias("n"),
        F.sum(F.when(F.col("level") >= F.col("s.step"), F.col("good")).otherwise(0)).alias("lost"),
        F.sum(F.when(F.col("level") < F.col("s.step"), F.col("bad")).otherwise(0)).alias("missed"),
    )
    allowed = false_rejection / len(rules)
    totals = tests.agg((F.count_distinct("stratum") * len(rules)).alias("families"))
    # More losses than expected can't pass, so their long sums are never made.
    proven = tests.join(F.broadcast(totals)).where(F.col("lost") <= F.col("n") * allowed).where(
        _chance_of_at_most(F.col("lost"), F.col("n"), allowed) <= (1 - confidence) / F.col("families")
    )
    best = proven.groupBy("stratum", "rule").agg(
        F.min(F.struct((F.col("lost") + F.col("missed")).alias("errors"), (-F.col("cutoff")).alias("lax"))).alias("best")
    )
    return best.groupBy("stratum").agg(*[
        F.max(F.when(F.col("rule") == name, -F.col("best.lax"))).alias(f"{name}_from") for name in rules
    ])


def _rejected() -> Column:
    """Whether a rule with a proven cutoff rejects the text."""
    found = F.lit(False)
    for name, value in rule_values().items():
        level = F.floor(value * 50 + 1e-9) / 50
        found = found | F.coalesce(level >= F.col(f"{name}_from") - 1e-9, F.lit(False))
    return found


def apply_rules(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``rejected``; a language without proven cutoffs rejects nothing."""
    named = measured.withColumn("stratum", F.coalesce("lang", F.lit("")))
    judged = named.join(cutoffs, "stratum", "left").withColumn("rejected", _rejected())
    return judged.drop("stratum", *[f"{name}_from" for name in rule_values()])


def _labelled(measured: DataFrame, spark: SparkSession, base: str) -> DataFrame:
    return measured.join(read_table(spark, base, "labels").select("doc_id", "quality"), "doc_id")


def _short() -> Column:
    return F.col("n_words") < LEAST_WORDS


def _repetitive() -> Column:
    return 100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")


def document_rules(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of every document and whether the base limits and the proven rules keep it."""
    docs = read_table(spark, base, "documents").select("doc_id", "lang", "text")
    measured = stored(with_text_statistics(docs, ["doc_id", "lang"]), "quality_rules")
    # Stored, so that Spark knows how small the cutoffs are when it plans the join.
    cutoffs = stored(certified_cutoffs(_labelled(measured, spark, base)), "quality_rules")
    judged = apply_rules(measured, cutoffs)
    failed = _short() | _repetitive()
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~F.col("rejected")).alias("kept"),
    )


def drop_rejected_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that neither a proven rule nor the limit on repetition rejects; same columns.

    Short documents are not judged by their length or repetition, as most of
    them are good.
    """
    measured = stored(with_text_statistics(docs, ["doc_id", "lang"]), "quality_rules")
    cutoffs = stored(certified_cutoffs(_labelled(measured, spark, base)), "quality_rules")
    whole = with_text_statistics(docs.select(F.struct("*").alias("row"), "lang", "text"), ["row", "lang"])
    # One value, as Spark would move a condition on the statistics alone below the join and compute them again.
    dropped = F.greatest("rejected", ~_short() & _repetitive())
    return apply_rules(whole, cutoffs).where(~dropped).select("row.*")
