"""Find license notices in texts by voting on diagonals.

Every pair of neighbouring words of a text is joined by hash with the places
of the same pair in known notices.  A notice that stands in the text gives
matches whose offset (place in the text minus place in the notice) is the
same: a diagonal.  Matches are counted per diagonal, and diagonals that lie
next to each other, as words added or left out make them, are taken together.
Where they hold enough of a notice, the passage itself is compared with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.llm.license_texts import NOTICES, PHRASES, TEXTS
from scrubline.sources.tables import read_table
from scrubline.sources.workspace import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What stands between words: all ASCII but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Share of a notice's word pairs that a passage must hold, in order.
COVERAGE = 0.8


def text_words(text: Column) -> Column:
    """Lower-case (A-Z) words of a text; null has none."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN), lambda w: w != "")


def word_pairs(words: Column) -> Column:
    """Hash of each word with the next one, in order."""
    following = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    return F.zip_with(words, following, lambda a, b: F.xxhash64(a, b))


def _whole_pairs(words: Column) -> Column:
    """``word_pairs`` without the last word, which has no next one."""
    return F.slice(word_pairs(words), 1, F.greatest(F.size(words) - 1, F.lit(0)))


def _templates(spark: SparkSession) -> DataFrame:
    """The word pairs of every phrase, notice and license text."""
    rows = [(i, label, i < len(PHRASES), text) for i, (label, text) in enumerate(PHRASES + NOTICES + TEXTS)]
    known = spark.createDataFrame(rows, "template int, label string, phrase boolean, words string")
    return known.select("template", "label", "phrase", _whole_pairs(F.split("words", " ")).alias("pairs")).withColumn(
        "n_pairs", F.size("pairs")
    )


def _passages(diagonals: DataFrame, text: list[str]) -> DataFrame:
    """Diagonals with the votes of those shortly after them, and the passage that these span.

    Every word added or left out moves the rest of a notice by one diagonal, so
    a passage that holds enough of it lies on diagonals as close as the share
    that may be missing.  The passage runs from the place of the notice's first
    pair found to that of its last one.
    """
    thousandths = (1000 * F.col("start") / F.col("n_pairs")).cast("bigint")  # of the notice's length
    near = Window.partitionBy(*text, "template").orderBy(thousandths).rangeBetween(0, round(1000 * (1 - COVERAGE)) + 1)
    first = F.min(F.struct("low", (-F.col("start")).alias("back"))).over(near)
    last = F.max(F.struct("high", (-F.col("start")).alias("back"))).over(near)
    return diagonals.withColumns({"near_votes": F.sum("votes").over(near), "first": first, "last": last}).withColumns({
        "begin": F.col("first.low") - F.col("first.back"), "end": F.col("last.high") - F.col("last.back"),
    })


def _likeness(passage: Column, notice: Column) -> Column:
    """1 minus the edits between two lists of word pairs, per pair of the notice.

    Each pair is written as one character, its place in the notice, so that
    ``levenshtein`` counts pairs.  A notice has fewer than 256 pairs.
    """
    def written(pairs: Column) -> Column:
        return F.array_join(F.transform(pairs, lambda p: F.char(F.array_position(notice, p))), "")

    return 1 - F.levenshtein(written(passage), written(notice)) / F.size(notice)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License phrases, notices and license texts of every text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (their smallest and largest start, from 0, or null),
    ``base_labels`` (of phrases), ``labels`` (with those of notices) and
    ``score``, the largest share of a phrase that stands in one place or
    likeness of a notice that was found.  A null or empty text has no words,
    empty labels and a score of 0.  Rows equal in ``doc_id`` and text are one
    document and give one row.
    """
    templates = _templates(docs.sparkSession)
    places = templates.select("template", "label", "phrase", "n_pairs", F.posexplode("pairs").alias("place", "pair"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("content"), "text")
    words = texts.select("doc_id", "content", text_words(F.col("text")).alias("words"))
    pairs = words.select(
        "doc_id", "content", F.size("words").cast("bigint").alias("n_words"),
        F.posexplode_outer(word_pairs(F.col("words"))).alias("at", "pair"),
    )
    # The templates above are all there is to broadcast.  The first pair is kept so that every text has a row.
    met = pairs.join(F.broadcast(places), "pair", "left").where(
        F.col("template").isNotNull() | F.coalesce(F.col("at") == 0, F.lit(True))
    )
    key = ["doc_id", "content", "n_words"]
    # A repeated row votes for the same places again.
    diagonals = met.groupBy(*key, "template", "label", "phrase", "n_pairs", (F.col("at") - F.col("place")).alias("start")) \
        .agg(F.count_distinct("place").alias("votes"), F.min("place").alias("low"), F.max("place").alias("high"))
    phrase = F.col("phrase") & (F.col("votes") == F.col("n_pairs"))
    notice = ~F.col("phrase") & (F.col("near_votes") >= COVERAGE * F.col("n_pairs"))
    found = stored(_passages(diagonals, key).groupBy(*key).agg(
        F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).cast("bigint").alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).cast("bigint").alias("last_word"),
        F.array_sort(F.collect_set(F.when(phrase, F.col("label")))).alias("named"),
        F.coalesce(F.max(F.when(F.col("phrase"), F.col("votes") / F.col("n_pairs"))), F.lit(0.0)).alias("share"),
        F.collect_set(F.when(notice, F.struct("template", "begin", "end"))).alias("passages"),
    ), "licenses")

    same = ["doc_id", "content"]
    # Stored by themselves, so that Spark knows how few they are and moves no texts for them.
    likely = stored(found.where(F.size("passages") > 0).select(F.col("doc_id").alias("id"), F.col("content").alias("hash"), "passages"), "licenses")
    compared = texts.join(likely, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("content") == F.col("hash"))) \
        .select(*same, "passages", text_words(F.col("text")).alias("words")) \
        .select(*same, F.explode(F.transform("passages", lambda p: F.struct(
            p["template"].alias("template"),
            # From the first word of the first pair to the second word of the last one.
            F.slice("words", p["begin"] + 1, F.greatest(p["end"] - p["begin"] + 2, F.lit(0))).alias("words"),
        ))).alias("passage")) \
        .select(*same, "passage.template", _whole_pairs(F.col("passage.words")).alias("passage")) \
        .join(F.broadcast(templates.select("template", "label", "pairs")), "template") \
        .select(F.col("doc_id").alias("id"), F.col("content").alias("hash"), "label", _likeness(F.col("passage"), F.col("pairs")).alias("likeness")) \
        .where(F.col("likeness") >= COVERAGE) \
        .groupBy("id", "hash").agg(F.collect_set("label").alias("more"), F.max("likeness").alias("likeness"))
    return found.join(compared, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("content") == F.col("hash")), "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("named", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("named", F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
        F.greatest("share", "likeness").alias("score"),
    )


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Scan every stored document for license phrases and notices."""
    return scan_licenses(read_table(spark, base, "documents"))
