"""URL filter: explicit rules first, then trust and distrust spread over links between hosts.

Hosts with allowed pages pass trust on along their links (personalised PageRank); hosts
with blocked pages pass distrust back to those that link to them. A page without a rule is
judged by its host: blocked when the host's distrust outweighs its trust by more than a
set multiple of what a host of its size would hold on average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofare.sources.tables import read_table
from aerofare.workspace import stored

#: (verdict, rule) in force; a rule names a host with its subdomains, and the start of a path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

DAMPING, STEPS = 0.6, 10
#: Steps between two writes of the scores, which keep plans short.
STEPS_A_WRITE = 5
#: How many times the average weight of its pages a host's distrust may exceed its trust.
MOST_DISTRUST = 2.0

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""


def _after_scheme(url: Column) -> Column:
    at = F.coalesce(F.locate("://", url), F.lit(0))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, letters A to Z folded; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _CAPITALS, _SMALL)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _fits(rule: str) -> Column:
    host, _, path = rule.partition("/")
    own = F.col("host")
    return ((own == host) | own.endswith(f".{host}")) & F.col("path").startswith(f"/{path}")


def with_rules(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``ruled``: the longest rule that fits, and its verdict."""
    rule = verdict = F.lit(None).cast("string")
    for action, name in sorted(rules, key=lambda r: len(r[1])):
        fits = _fits(name)
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, action).otherwise(verdict)
    placed = pages.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    return placed.withColumn("rule", rule).withColumn("ruled", verdict)


def host_links(pages: DataFrame) -> DataFrame:
    """(host, target, share): the share of a host's links that lead to each target.

    A link without a host leads to the page's own; other schemes, like mailto, are no links.
    """
    link = F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("link")
    to = F.when(F.col("link").startswith("//"), host_of(F.concat(F.lit("x:"), "link"))).when(F.col("link").contains("://"), host_of(F.col("link")))
    to = F.coalesce(to, F.when(~F.col("link").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.col("host")))
    links = pages.select("host", link).select("host", to.alias("target")).filter("host <> '' and target <> ''").groupBy("host", "target").count()
    return links.join(links.groupBy("host").agg(F.sum("count").alias("all")), "host").select("host", "target", (F.col("count") / F.col("all")).alias("share"))


def spread(spark: SparkSession, links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank of several kinds at once.

    ``links`` is (kind, source, target, share), ``seeds`` (kind, host, seed) with seeds
    that add up to 1 in each kind; returns (kind, host, score).
    """
    scores = seeds.withColumnRenamed("seed", "score")
    for step in range(1, STEPS + 1):
        passed = scores.join(links.withColumnRenamed("source", "host"), ["kind", "host"]).select("kind", F.col("target").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("score"))
        restart = seeds.select("kind", "host", (F.col("seed") * (1 - DAMPING)).alias("score"))
        scores = passed.union(restart).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if step % STEPS_A_WRITE == 0:
            scores = stored(spark, scores, "host-scores")
    return scores


def judge_pages(spark: SparkSession, pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict, trust and distrust of every page.

    Needs ``page_id``, ``url`` and ``html``. A url that is null or has no ``://`` has an
    empty host and path; such pages, and hosts without links or seeds, are allowed unless
    a rule says otherwise. Repeated rows count as they are; an empty table stays empty.
    """
    placed = with_rules(pages.select("page_id", "url", "html"), rules)
    links = stored(spark, host_links(placed), "host-links")
    ruled = stored(spark, placed.select("page_id", "host", "path", "rule", "ruled"), "ruled-pages")
    hosts = ruled.groupBy("host").agg(F.count("*").alias("pages"), F.count_if(F.col("ruled") == "allow").alias("allowed"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    total = hosts.agg(*[F.greatest(F.coalesce(F.sum(c), F.lit(0)), F.lit(1)).alias(c) for c in ("pages", "allowed", "blocked")]).first()
    seeds = hosts.select(F.inline(F.array(
        F.struct(F.lit("trust").alias("kind"), "host", (F.col("allowed") / total.allowed).alias("seed")),
        F.struct(F.lit("distrust").alias("kind"), "host", (F.col("blocked") / total.blocked).alias("seed")),
    ))).filter("seed > 0 and host <> ''")
    back = links.groupBy("target").agg(F.sum("share").alias("all")).join(links, "target").select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("host").alias("target"), (F.col("share") / F.col("all")).alias("share"))
    both = links.select(F.lit("trust").alias("kind"), F.col("host").alias("source"), "target", "share").union(back)
    scores = spread(spark, stored(spark, both, "trust-links"), stored(spark, seeds, "trust-seeds"))
    scores = scores.groupBy("host").agg(*[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind) for kind in ("trust", "distrust")])
    scores = hosts.select("host", (F.col("pages") / total.pages).alias("weight")).join(scores, "host")
    bad = F.coalesce(F.col("distrust") - F.col("trust") > MOST_DISTRUST * F.col("weight"), F.lit(False))
    return ruled.join(scores, "host", "left").select("page_id", "host", "path", "rule", F.coalesce("ruled", F.when(bad, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdicts on all ``pages`` under the rules in force."""
    return judge_pages(spark, read_table(spark, folder, "pages"))
