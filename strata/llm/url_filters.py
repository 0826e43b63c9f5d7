"""URL filters: hand-written rules, and for pages without one the standing of their host among the hosts that link to it.

Trust starts at hosts with allowed pages and follows their links: a host that trusted hosts link to is trusted. Distrust starts at
hosts with blocked pages and goes against the links: a host that links to blocked hosts is distrusted. Both are personalised
PageRanks over the same graph of hosts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: An absolute link (or one without a scheme) in an href attribute; the group is its host.
_LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""

#: Rounds after which scores are written, so that no plan grows long.
_ROUNDS_PER_CHECKPOINT = 5


class UrlRule(NamedTuple):
    """``verdict`` (allow or block) for urls of ``host`` or a subdomain whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, ASCII letters lowered; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does. Of equally long ones the first wins."""
    fitting = [
        F.when(((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path),
               F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule: string, verdict: string>")


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct pairs (source, target) of different hosts where a page (host, html) of the first links to the second."""
    target = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST), 1)))
    found = pages.where("host <> ''").select(F.col("host").alias("source"), target.alias("target"))
    return found.withColumn("target", F.translate("target", _UPPER, _LOWER)).where("source <> target").distinct()


def propagate(links: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int = 15) -> DataFrame:
    """(host, trust, distrust) of every host that one of them reaches.

    ``links`` are distinct pairs (source, target), ``seeds`` (host, trust, distrust) the weight each host starts with. In each
    round a host passes ``damping`` of its trust in equal parts to the hosts it links to, and of its distrust to those that link
    to it; the rest comes from the seeds. After r rounds at most damping^r of either is missing. A round is one join on the
    passing host, which adaptive execution splits where a host has very many links, and one partial aggregate."""
    ensure_checkpoint_dir(links.sparkSession)
    ways = links.select(F.lit("trust").alias("kind"), F.col("source").alias("giver"), F.col("target").alias("taker")).union(
        links.select(F.lit("distrust"), "target", "source"))
    parts = ways.groupBy("kind", "giver").agg((F.lit(damping) / F.count("*")).alias("part"))
    ways = ways.join(parts, ["kind", "giver"]).checkpoint()
    start = seeds.selectExpr("host", "stack(2, 'trust', trust, 'distrust', distrust) AS (kind, score)").where("score > 0")
    start = start.groupBy("kind", "host").agg(F.sum("score").alias("score")).checkpoint()
    base = start.withColumn("score", F.col("score") * (1 - damping))
    scores = start
    for done in range(1, rounds + 1):
        passed = ways.join(scores.withColumnRenamed("host", "giver"), ["kind", "giver"]).select(
            "kind", F.col("taker").alias("host"), (F.col("score") * F.col("part")).alias("score"))
        scores = passed.unionByName(base).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if done % _ROUNDS_PER_CHECKPOINT == 0 or done == rounds:
            scores = scores.checkpoint()

    def total(kind: str) -> Column:
        # Rounded, because the order in which parts are added varies from run to run.
        return F.round(F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)), 9).alias(kind)

    return scores.groupBy("host").agg(total("trust"), total("distrust"))


def judge_urls(pages: DataFrame, rules: list[UrlRule], most_distrust: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) for every row of ``pages`` (page_id, url, html).

    A rule's verdict stands. Where none fits, ``rule`` is null and the host decides: it is blocked if more than ``most_distrust``
    of its trust and distrust together is distrust, and allowed otherwise, also if neither reaches it. A host's seeds are the
    shares of its pages that rules allow and block.

    A null url, or one without ``://``, has an empty host and path, fits no rule and is allowed. A null or empty html has no
    links. Repeated rows are all returned; they weigh in their host's shares. An empty table gives an empty result. Other columns
    of ``pages`` are not used."""
    found = pages.select("page_id", "html", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    found = found.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))

    def share(verdict: str) -> Column:
        return F.avg(F.when(F.col("fit.verdict") == verdict, 1.0).otherwise(0.0))

    seeds = found.where("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    hosts = propagate(host_links(found), seeds).withColumnRenamed("host", "known_host")
    judged = found.join(hosts, F.col("host") == F.col("known_host"), "left")
    trust, distrust = (F.coalesce(name, F.lit(0.0)) for name in ("trust", "distrust"))
    own = F.when(distrust > most_distrust * (trust + distrust), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", own).alias("verdict"), trust.alias("trust"), distrust.alias("distrust"))
