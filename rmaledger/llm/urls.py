"""Allow and block lists for urls, spread over the link graph of hosts.

Rules judge the urls they fit.  For all others the host decides: trust flows
from hosts that the rules mostly allow along their links, distrust from those
mostly blocked back to the hosts that link to them, both as personalised
PageRank.  A host with more distrust than trust is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.stages import write_stage


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?`, `#` or the end, A-Z as a-z; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, rules): the rules (host, path, verdict) that fit each host, longest first."""
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."))
    return (hosts.select("host", F.explode(suffixes).alias("suffix"))
            .join(rules.select(F.col("host").alias("suffix"), "path", "verdict"), "suffix")
            .groupBy("host").agg(F.sort_array(F.collect_set(F.struct(
                F.length(F.concat("suffix", "path")).alias("size"), F.concat("suffix", "path").alias("rule"), "path", "verdict")), asc=False)
                .alias("rules")))


def link_counts(pages: DataFrame, html_col: str) -> DataFrame:
    """(source, target, n): links between different hosts; `pages` has the column host."""
    links = F.regexp_extract_all(html_col, F.lit(r"(?i)\bhref\s*=\s*[\"']?([a-z]+://[^\"'\s>]+)"), F.lit(1))
    return (pages.select(F.col("host").alias("source"), F.explode(links).alias("link"))
            .select("source", host_of(F.col("link")).alias("target"))
            .where("source != '' and target != '' and source != target").groupBy("source", "target").agg(F.count("*").alias("n")))


def spread_ranks(links: DataFrame, seeds: DataFrame, rounds: int = 10, damping: float = 0.85) -> DataFrame:
    """(host, trust, distrust) from `seeds` (host, kind, weight), kind being trust or distrust.

    Each kind's seed weights add up to 1.  Distrust flows against the links.
    Rank that reaches a host without further links ends there."""
    spark = links.sparkSession
    both = links.select("source", "target", "n", F.lit("trust").alias("kind")).union(
        links.select("target", "source", "n", F.lit("distrust")))
    degree = both.groupBy("source", "kind").agg(F.sum("n").alias("all"))
    flow = write_stage(spark, both.join(degree, ["source", "kind"]).select(
        F.col("source").alias("host"), "target", "kind", (F.col("n") / F.col("all")).alias("part")), "host_links")
    start = write_stage(spark, seeds.select("host", "kind", (F.col("weight") * (1 - damping)).alias("rank")), "host_seeds")
    ranks = start
    for step in range(rounds if flow.limit(1).count() else 0):
        moved = ranks.join(flow, ["host", "kind"]).select(
            F.col("target").alias("host"), "kind", (F.col("rank") * F.col("part") * damping).alias("rank"))
        ranks = moved.union(start).groupBy("host", "kind").agg(F.sum("rank").alias("rank"))
        if step % 5 == 4:
            ranks = write_stage(spark, ranks, "host_ranks")
    return ranks.groupBy("host").agg(*(F.sum(F.when(F.col("kind") == k, F.col("rank")).otherwise(0.0)).alias(k)
                                       for k in ("trust", "distrust")))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", html_col: str = "html",
               seed_share: float = 0.5, threshold: float = 0.5) -> DataFrame:
    """`pages` with host, path, rule, verdict, trust and distrust added, clashing columns replaced.

    `rules` (host, path, verdict) fit their host and its subdomains where the
    url's path starts with theirs; the longest wins, `allow` or `block`.  Hosts
    with at least `seed_share` of their pages allowed (blocked) by rules are
    seeds.  A url without rule is blocked if distrust makes up more than
    `threshold` of its host's ranks.  Null urls and urls without `://` have an
    empty host and path, no rule, and are allowed.
    """
    spark = pages.sparkSession
    added = ("host", "path", "rule", "verdict", "trust", "distrust")
    parts = pages.drop(*(c for c in added if c not in (url_col, html_col))).withColumn(
        "host", host_of(F.col(url_col))).withColumn("path", path_of(F.col(url_col)))
    fitting = write_stage(spark, host_rules(parts.select("host").distinct(), rules), "host_rules")
    ruled = parts.join(fitting, "host", "left").select(*(parts[c] for c in parts.columns), F.try_element_at(
        F.filter(fitting["rules"], lambda r: parts["path"].startswith(r["path"])), F.lit(1)).alias("_rule"))
    shares = ruled.where("host != ''").groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if(F.col("_rule.verdict") == "allow").alias("trust"),
        F.count_if(F.col("_rule.verdict") == "block").alias("distrust"))
    seeds = write_stage(spark, shares.select("host", F.explode(F.array(*(
        F.struct(F.lit(k).alias("kind"), (F.col(k) / F.col("pages")).alias("weight")) for k in ("trust", "distrust")))).alias("s"))
        .select("host", "s.*").where(F.col("weight") >= seed_share), "host_shares")
    sums = seeds.groupBy("kind").agg(F.sum("weight").alias("all"))
    seeds = seeds.join(sums, "kind").select("host", "kind", (F.col("weight") / F.col("all")).alias("weight"))
    ranks = write_stage(spark, spread_ranks(link_counts(parts, html_col), seeds), "host_ranks")
    distrusted = F.col("distrust") > threshold * (F.col("trust") + F.col("distrust"))
    return (ruled.join(ranks, "host", "left").fillna(0.0, ["trust", "distrust"])
            .withColumn("rule", F.col("_rule.rule"))
            .withColumn("verdict", F.coalesce("_rule.verdict", F.when(distrusted, "block").otherwise("allow"))).drop("_rule"))
