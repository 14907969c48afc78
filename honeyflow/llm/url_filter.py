"""Allow or block web pages by URL rules and by the reputation of their hosts.

Pages that a rule decides are labelled outcomes. Hosts, registered domains and
suffixes with few outcomes borrow from the level above: each level's rate is a
beta-binomial posterior whose prior sits at its parent's rate, with a strength
estimated from how much the level's members really differ (empirical Bayes).
A host is blocked only if even the upper bound of its posterior is poor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from honeyflow.llm.text import lower_ascii
from honeyflow.sources.tables import read_table

# (verdict, host and path prefix); the longest rule that fits a page decides it.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
GOOD_ENOUGH = 0.5  # share of good pages that a host must be able to have
BOUND = 1.64  # standard deviations between a posterior's mean and its bound
STRENGTH = (1.0, 1000.0)  # fewest and most pages that a prior may count for
# Second-level names under which a country's registry sells domains, as in co.uk.
SHARED_SUFFIX = r"((?:^|\.)(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|(?:^|\.)[^.]*)$"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    parts = r"://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null if none fits.

    A rule fits its host and all subdomains if the path starts with the rule's.
    Of equally long rules the one with the longer host wins, then the first.
    """
    ranked = sorted(rules, key=lambda r: (-len(r[1]), -r[1].find("/")))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for what, text in reversed(ranked):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(what)).otherwise(verdict)
    return rule, verdict


def _posterior(level: DataFrame, parent: Column) -> DataFrame:
    """Adds ``mean`` and ``weight`` (pages that it rests on) of each row's share of good pages.

    ``level`` has ``n`` outcomes, ``good`` ones and columns for ``parent``, the
    prior's mean. The prior's strength comes from the spread around the parents'
    means by the method of moments.
    """
    mean = F.least(F.greatest(parent, F.lit(0.001)), F.lit(0.999))
    spread = F.pow(F.col("good") - F.col("n") * mean, 2) / (F.col("n") * mean * (1 - mean))
    row = (level.where("n > 0").agg(F.sum(spread).alias("s"), F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"))).first()
    weak, strong = STRENGTH
    strength = weak
    if row.groups and row.n > row.groups:
        alike = (row.s - row.groups) / (row.n - row.groups)  # correlation of two pages of one member
        strength = min(max(1 / alike - 1, weak), strong) if alike > 0 else strong
    weight = F.col("n") + strength
    return level.withColumns({"mean": (F.col("good") + strength * mean) / weight, "weight": weight})


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Per ``host``: ``mean`` share of good pages and its ``upper`` bound.

    ``outcomes`` has one row per page with ``host`` and ``good`` (1, 0 or null
    for a page without a label). Hosts without labelled pages get their
    domain's rate, domains without any their suffix's, and so on up to the
    overall rate, or one half if no page is labelled.
    """
    suffix = F.ltrim(F.regexp_extract("host", SHARED_SUFFIX, 1), F.lit("."))
    name = F.regexp_extract(F.expr("left(host, greatest(length(host) - length(suffix) - 1, 0))"), r"([^.]*)$", 1)
    hosts = (outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
             .withColumn("suffix", suffix).withColumn("domain", F.concat_ws(".", name, "suffix")))
    total = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    overall = hosts.agg(*total).first()
    rate = overall.good / overall.n if overall.n else 0.5
    suffixes = _posterior(hosts.groupBy("suffix").agg(*total), F.lit(rate)).select("suffix", F.col("mean").alias("prior"))
    domains = _posterior(hosts.groupBy("suffix", "domain").agg(*total).join(suffixes, "suffix"), F.col("prior"))
    ranked = _posterior(hosts.join(domains.select("domain", F.col("mean").alias("prior")), "domain"), F.col("prior"))
    wide = BOUND * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return ranked.select("host", "mean", F.least(F.col("mean") + wide, F.lit(1.0)).alias("upper"))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``reputation`` (a host's upper bound).

    ``verdict`` is the rule's; without a rule, ``block`` for hosts whose bound
    is below ``GOOD_ENOUGH``, else ``allow``. A url without a host is judged
    like a host of its own, named by the empty text. Existing columns with the
    added names are replaced.
    """
    host, path = split_url(F.col("url"))
    split = pages.withColumns({"host": host, "path": path})
    rule, decided = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = split.withColumns({"rule": rule, "verdict": decided})
    reputation = host_reputation(ruled.select("host", (F.col("verdict") == "allow").cast("int").alias("good")))
    known = reputation.select(F.col("host").alias("_host"), F.col("upper").alias("_upper"))
    own = F.when(F.col("_upper") < GOOD_ENOUGH, F.lit("block")).otherwise(F.lit("allow"))
    return (ruled.join(known, F.col("host") == F.col("_host"), "left")
            .withColumns({"verdict": F.coalesce("verdict", own), "reputation": F.col("_upper")}).drop("_host", "_upper"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the url of every page."""
    return judge_urls(read_table(spark, root, "pages").select("page_id", "url"))
