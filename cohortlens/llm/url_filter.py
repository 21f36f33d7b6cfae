"""URL verdicts from host rules and from trust along links between hosts.

A rule decides for the urls that it fits. For all others the host decides: trust
flows from the hosts of allowed pages along their links, and distrust from the
hosts of blocked pages against the links, to those that point at them. Both are
personalised PageRanks over the same host graph, computed together.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.storage import stored

#: Rules of the page table: a host with all its subdomains, then how the path begins.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

#: Share of a host's rank that moves on along links. It moves until no new host is
#: reached and no rank changes by more than ``SETTLED`` of itself in ``STORED_EVERY`` steps.
DAMPING = 0.85
SETTLED = 1e-3
STORED_EVERY = 4
#: A host is blocked if its distrust exceeds its trust by this factor.
THRESHOLD = 1.0

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LINK = r"(?i)<a\s[^>]*?href\s*=\s*[\"']?([^\"'\s>]+)"


def _lower(text: Column) -> Column:
    return F.translate(text, _CAPITALS, _CAPITALS.lower())


def url_host(url: Column) -> Column:
    """The host after the first ``://`` with A-Z lower-cased; empty without one."""
    return F.coalesce(_lower(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; else null.
    Meant for short rule lists: each rule is an expression."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        rule_host, slash, start = rule.partition("/")
        own = (host == rule_host) | host.endswith("." + rule_host)
        fits.append(F.when(own & path.startswith(slash + start),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule: string, verdict: string>")


def host_links(pages: DataFrame, html: str = "html") -> DataFrame:
    """Links between hosts with their numbers: ``source``, ``target``, ``n``. A link
    without a host of its own points to its page's host."""
    links = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all(html, F.lit(_LINK), 1)).alias("url"))
    url = F.when(F.col("url").startswith("//"), F.concat(F.lit("http:"), "url")).otherwise(F.col("url"))
    target = F.coalesce(F.nullif(url_host(url), F.lit("")), F.col("source"))
    return links.select("source", target.alias("target")).groupBy("source", "target").agg(F.count("*").alias("n"))


def propagate(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Trust and distrust of all hosts that either reaches: ``host``, ``trust``, ``distrust``.

    ``seeds`` has ``host``, ``allowed`` and ``blocked`` (numbers of pages). Each kind
    starts with a total of one, so a much longer list of one kind doesn't outweigh
    the other.
    """
    kinds = {"trust": ("allowed", "source", "target"), "distrust": ("blocked", "target", "source")}
    starts, steps = [], []
    for kind, (count, origin, goal) in kinds.items():
        total = seeds.agg(F.sum(count).alias("total"))
        starts.append(seeds.where(F.col(count) > 0).crossJoin(F.broadcast(total))
                      .select(F.lit(kind).alias("kind"), "host", (F.col(count) / F.col("total")).alias("rank")))
        leaving = links.groupBy(F.col(origin).alias("host")).agg(F.sum("n").alias("all"))
        steps.append(links.withColumnRenamed(origin, "host").join(leaving, "host").select(
            F.lit(kind).alias("kind"), "host", F.col(goal).alias("goal"), (F.col("n") / F.col("all") * DAMPING).alias("share")))
    start, step = (stored(reduce(DataFrame.union, x), name) for x, name in ((starts, "seeds"), (steps, "host-links")))
    again = start.withColumn("rank", F.col("rank") * (1 - DAMPING))
    ranks, moving = start, True
    while moving:
        before = ranks.withColumnRenamed("rank", "before")
        for _ in range(STORED_EVERY):
            moved = ranks.join(step, ["kind", "host"]).select("kind", F.col("goal").alias("host"), (F.col("rank") * F.col("share")).alias("rank"))
            ranks = moved.union(again).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = stored(ranks, "ranks")
        change = F.abs(F.col("rank") - F.col("before")) > SETTLED * F.col("rank")
        moving = not ranks.join(before, ["kind", "host"], "left").where(F.col("before").isNull() | change).isEmpty()
    of = {kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind) for kind in kinds}
    return ranks.groupBy("host").agg(*of.values())


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, page_id: str = "page_id",
               url: str = "url", html: str = "html") -> DataFrame:
    """Verdict of every page: its id, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict`` (allow or block), ``trust`` and ``distrust`` of its host.

    A url without host has an empty host, which is judged like any other. Hosts
    that neither trust nor distrust reaches are allowed. A null page has no links.
    """
    read = pages.select(page_id, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"), F.col(html).alias("html"))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    judged = read.withColumn("found", found).select("*", "found.rule", F.col("found.verdict").alias("ruled")).drop("found")
    seeds = stored(judged.groupBy("host").agg(F.count_if(F.col("ruled") == "allow").alias("allowed"),
                                              F.count_if(F.col("ruled") == "block").alias("blocked")), "judged-hosts")
    hosts = propagate(seeds, stored(host_links(read), "links"))
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    own = F.when(distrust > trust * THRESHOLD, "block").otherwise("allow")
    return judged.drop("html").join(hosts, "host", "left").select(
        page_id, "host", "path", "rule", F.coalesce("ruled", own).alias("verdict"), trust.alias("trust"), distrust.alias("distrust"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the urls of the whole page table."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
