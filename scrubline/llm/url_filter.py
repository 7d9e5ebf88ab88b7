"""Allow or block web pages by their address.

A short list of rules decides first.  Other addresses are judged by
association rules: FP-growth finds combinations of address parts that go with
unwanted pages among labelled ones, rules with enough support and confidence
stay, and an index from address part to rule finds those that fit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class ListRule:
    """A verdict for a host with its subdomains and the start of a path, as in ``example.org/en/``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


#: The list applied to stored pages.
PAGE_RULES = (
    ListRule("allow", "org", "/"),
    ListRule("block", "example.org", "/es/"),
    ListRule("block", "example.org", "/en/1"),
    ListRule("allow", "com", "/fr/"),
    ListRule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[ListRule, ...]) -> Column:
    """Verdict and name of the longest rule that fits, as a struct, or null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.name).alias("rule"))).otherwise(found)
    return found


def url_parts(url: Column) -> Column:
    """Distinct parts of an address: host, top-level domain, path segments, file ending, argument names.

    Numbers in the path are left out, as they name single pages.
    """
    host, path = url_host(url), url_path(url)
    segments = F.filter(F.split(path, "/"), lambda s: (s != "") & ~s.rlike("[0-9]"))
    arguments = F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)="), F.lit(1))
    return F.array_sort(F.array_distinct(F.filter(F.concat(
        F.array(
            F.concat(F.lit("host:"), host),
            F.concat(F.lit("domain:"), F.substring_index(host, ".", -1)),
            F.concat(F.lit("ending:"), F.regexp_extract(path, r"\.([A-Za-z]+)$", 1)),
        ),
        F.transform(segments, lambda s: F.concat(F.lit("path:"), s)),
        F.transform(F.coalesce(arguments, F.array().cast("array<string>")), lambda s: F.concat(F.lit("argument:"), s)),
    ), lambda p: ~p.endswith(":"))))


def mine_block_rules(
    labelled: DataFrame, confidence: float = 0.7, least_pages: int = 25
) -> DataFrame:
    """Combinations of address parts that go with unwanted pages.

    ``labelled`` has ``parts`` and ``unwanted`` (boolean).  A rule's parts must
    occur in ``least_pages`` unwanted pages, so that few labels teach nothing by
    chance, however many pages are labelled, and a share ``confidence`` of the
    pages with those parts must be unwanted.
    A rule is dropped if a part of it is a rule already.  Returns ``parts``,
    ``confidence`` and ``support``.
    """
    items = labelled.select(F.concat("parts", F.when(F.col("unwanted"), F.array(F.lit("unwanted")))
                                     .otherwise(F.array(F.lit("wanted")))).alias("items"))
    support = min(1.0, least_pages / max(1, items.count()))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items)
    rules = model.associationRules.where(F.col("consequent")[0] == "unwanted").select(
        F.array_sort("antecedent").alias("parts"), "confidence", "support"
    )
    wide = rules.select(F.col("parts").alias("whole"), F.explode("parts").alias("part"))
    narrow = rules.select(F.col("parts").alias("few"), F.col("parts")[0].alias("part"))
    implied = wide.join(narrow, "part").where(
        (F.size("few") < F.size("whole")) & (F.size(F.array_except("few", "whole")) == 0)
    )
    return rules.join(implied.select(F.col("whole").alias("parts")).distinct(), "parts", "left_anti")


def blocked_parts(seen: DataFrame, rules: DataFrame) -> DataFrame:
    """Of the distinct ``parts`` in ``seen``, those that a mined rule fits.

    Each rule is indexed under its longest part, which is seldom a common one,
    and an address meets only the rules that are indexed under its own parts.
    """
    key = F.array_max(F.transform("parts", lambda p: F.struct(F.length(p).alias("n"), p.alias("part"))))["part"]
    index = rules.select(key.alias("part"), F.col("parts").alias("needed"))
    met = seen.select("parts", F.explode("parts").alias("part")).join(index, "part")
    return met.where(F.size(F.array_except("needed", "parts")) == 0).select("parts").distinct()


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[ListRule, ...] = PAGE_RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) in place of other columns.

    ``pages`` has ``page_id`` and ``url``; ``labelled`` has ``url`` and
    ``unwanted``.  A url that is null or lacks ``://`` has an empty host and
    path, fits no list rule and is allowed unless a mined rule fits it.
    Repeated rows are judged alike, and every input row gives one row.
    """
    known = labelled.where("unwanted is not null").select(url_parts(F.col("url")).alias("parts"), "unwanted")
    judged = pages.select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
        url_parts(F.coalesce("url", F.lit(""))).alias("parts"),
    ).withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    seen = judged.where("fit is null").select("parts").distinct()
    blocked = blocked_parts(seen, mine_block_rules(known)).withColumn("mined", F.lit("block"))
    return judged.join(blocked, "parts", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "mined", F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Judge every stored page; pages of labelled documents, named by the number in their path, teach the rules."""
    pages = read_table(spark, base, "pages").select("page_id", "url")
    labels = read_table(spark, base, "labels").select(
        "doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted")
    )
    shown = pages.withColumn("doc_id", F.regexp_extract(url_path(F.col("url")), r"/([0-9]{1,18})\b", 1).try_cast("bigint"))
    return judge_urls(pages, shown.join(labels, "doc_id").select("url", "unwanted"))
