"""Block or allow pages by url: listed hosts and paths first, then host reputation.

A host's reputation is the posterior of its rate of bad pages. Its prior comes
from the registered domain, whose own prior comes from the public suffix, so that
hosts with few judged pages lean on their surroundings (empirical Bayes). Pages are judged
by what they hold: one that consists of links for the most part is bad.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.tables import written
from hearth.session import configure


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, below a path."""

    verdict: str
    place: str


RULES = (Rule("block", "net/"), Rule("allow", "example.net/en/"),
         Rule("block", "example.com/de/"), Rule("allow", "org/fr/"))
#: Suffixes of two labels, below which domains are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.in", "co.nz")
#: A host is blocked when its bad rate exceeds this even at the cautious end of its posterior.
BAD_RATE = 0.5
#: How many standard deviations below the posterior mean that end lies.
CAUTION = 1.645


#: A page with more links than one for so many words is bad.
WORDS_PER_LINK = 4


def is_link_page(html: str) -> Column:
    """1 for a page that is mostly links, 0 for another one, null without html."""
    words = F.regexp_count(F.regexp_replace(html, "<[^<>]*>", " "), F.lit(r"\S+"))
    return (F.regexp_count(html, F.lit(r"(?i)<a\s")) * WORDS_PER_LINK > words).cast("long")


def split_url(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null url or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.translate(F.regexp_extract(url, pattern, 1), upper, lower)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def match_rule(host: str, path: str, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of place and verdict; else null."""
    found = []
    for rule in sorted(rules, key=lambda r: -len(r.place)):
        name, slash, below = rule.place.partition("/")
        fits = ((F.col(host) == name) | F.col(host).endswith("." + name)) & F.col(path).startswith(
            slash + below)
        found.append(F.when(fits, F.struct(F.lit(rule.place).alias("place"),
                                           F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*found, F.lit(None))


def _strength(groups: DataFrame) -> float:
    """How many pages a prior is worth: from the spread of rates (bad, seen) around ``prior``."""
    rate = F.col("bad") / F.col("seen")
    noise = F.col("prior") * (1 - F.col("prior"))
    spread, even, chance = groups.filter("seen > 0").agg(
        F.sum(F.col("seen") * F.pow(rate - F.col("prior"), 2)) / F.sum("seen"),
        F.sum(F.col("seen") * noise) / F.sum("seen"), F.sum(noise) / F.sum("seen")).first()
    if spread is None or spread <= chance:
        return 100.0
    return min(100.0, max(1.0, (even - spread) / (spread - chance)))


def host_reputation(pages: DataFrame) -> DataFrame:
    """Posterior bad rate of each host from ``host`` and ``bad`` (1, 0 or null: not judged).

    Returns host, judged pages, bad_rate (posterior mean) and its cautious bound.
    """
    hosts = pages.groupBy("host").agg(F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"),
                                      F.count("bad").alias("seen"))
    name = F.regexp_replace("host", r"^.*@|:\d*$", "")
    long_suffix = F.coalesce(*[F.when(name.endswith("." + s), F.lit(s)) for s in LONG_SUFFIXES])
    hosts = (hosts.withColumn("suffix", F.coalesce(long_suffix, F.substring_index(name, ".", -1)))
             .withColumn("domain", F.when(long_suffix.isNull(), F.substring_index(name, ".", -2))
                         .otherwise(F.substring_index(name, ".", -3))))
    levels = written(hosts, "host_outcomes")
    prior = levels.agg(F.try_divide(F.sum("bad"), F.sum("seen"))).first()[0] or 0.0
    mean = (F.col("bad") + F.col("worth") * F.col("prior")) / (F.col("seen") + F.col("worth"))
    parents = None
    for level, above in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = [k for k in (level, above) if k]
        groups = levels.groupBy(*keys).agg(F.sum("bad").alias("bad"), F.sum("seen").alias("seen"))
        if parents is None:
            groups = groups.withColumn("prior", F.lit(prior))
        else:
            # A group's own pages must not count again through the prior, so they are taken out of it.
            groups = groups.join(parents, above).select(*keys, "bad", "seen", (
                (F.col("all_bad") - F.col("bad") + F.col("all_worth") * F.col("all_prior"))
                / (F.col("all_seen") - F.col("seen") + F.col("all_worth"))).alias("prior"))
        groups = written(groups, f"{level}_outcomes")
        groups = groups.withColumn("worth", F.lit(_strength(groups)))
        parents = groups.select(level, *[F.col(c).alias(f"all_{c}") for c in ("bad", "seen", "prior", "worth")])
    weight = F.col("seen") + F.col("worth")
    return groups.select("host", "seen", mean.alias("bad_rate"), (
        mean - CAUTION * F.sqrt(mean * (1 - mean) / (weight + 1))).alias("bound"))


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES, bad: Column | None = None) -> DataFrame:
    """Verdict on every page: page_id, host, path, rule and verdict.

    Without a fitting rule, the host's reputation decides. It rests on the outcomes ``bad`` of all
    pages (1, 0 or null: not judged), of which rules know nothing; without outcomes, pages that no
    rule blocks are allowed. Null and malformed urls
    have an empty host and path and share one reputation. Repeated rows are judged
    each; other columns are ignored.
    """
    host, path = split_url("url")
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("fits", match_rule("host", "path", rules)))
    outcome = F.lit(None) if bad is None else bad
    hosts = host_reputation(pages.select(host.alias("host"), outcome.cast("long").alias("bad")))
    return judged.join(hosts, "host", "left").select(
        "page_id", "host", "path", F.col("fits.place").alias("rule"),
        F.coalesce("fits.verdict", F.when(F.col("bound") > BAD_RATE, "block").otherwise("allow"))
        .alias("verdict"), "bad_rate")


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of every crawled page."""
    configure(spark)
    return judge_pages(spark.read.parquet(f"{folder}/pages.parquet"), bad=is_link_page("html"))
