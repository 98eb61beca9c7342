"""Judging web addresses by rules and by the reputation of their hosts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Suffixes of two labels under which anyone can register a domain; a parameter of reputation().
SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "com.au", "com.br", "github.io", "gov.uk", "org.uk")
ALLOW, BLOCK = "allow", "block"
# A prior as strong as this many pages stands for groups that don't differ at all.
STRONGEST = 1e6


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a web address; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule (verdict, host, path) that fits an address, written as host and
    path together, and its verdict; null if none fits. For rule lists that a person keeps."""
    rule = verdict = F.lit(None).cast("string")
    for says, own, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(start)
        rule, verdict = F.when(fits, own + start).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def registered(host: Column, suffixes: Sequence[str]) -> tuple[Column, Column]:
    """The registered domain of a host and the suffix that it stands under."""
    one, two, three = (F.substring_index(host, ".", -n) for n in (1, 2, 3))
    wide = two.isin(*suffixes)
    return F.when(wide, three).otherwise(two), F.when(wide, two).otherwise(one)


def prior_strength(groups: DataFrame, mean: Column) -> float:
    """How many pages the prior of these groups (bad, pages) is worth.

    The beta-binomial's moments: groups that differ by more than chance have a
    weak prior, groups that don't have a strong one. ``mean`` is each group's prior mean.
    """
    chance = mean * (1 - mean)
    row = (
        groups.filter(F.col("pages") > 0)
        .agg(
            F.sum(F.pow(F.col("bad") - F.col("pages") * mean, 2) - F.col("pages") * chance).alias("excess"),
            F.sum(F.col("pages") * (F.col("pages") - 1) * chance).alias("pairs"),
        )
        .first()
    )
    if not row["excess"] or not row["pairs"] or row["excess"] <= 0:
        return STRONGEST
    return min(max(row["pairs"] / row["excess"] - 1, 1.0), STRONGEST)


def shrunk(groups: DataFrame, mean: str, strength: float) -> Column:
    """Posterior mean of a group's part of bad pages."""
    return (F.col("bad") + strength * F.col(mean)) / (F.col("pages") + strength)


def reputation(outcomes: DataFrame, suffixes: Sequence[str] = SUFFIXES, certainty: float = 1.645) -> DataFrame:
    """The part of bad pages of every host, as a lower bound of its posterior.

    ``outcomes`` has a row for each page: host, and bad (1, 0, or null if unlabelled).
    Suffixes are shrunk towards the overall part, registered domains towards their suffix,
    hosts towards their domain, each by a beta prior whose strength comes from the data.
    Returns host, bad_rate and bad_at_least, ``certainty`` deviations below it. A host without
    labels gets its domain's rate; without any labels all rates are 0.
    """
    domain, suffix = registered(F.col("host"), suffixes)
    count = [F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"), F.count("bad").alias("pages")]
    total = [F.sum("bad").alias("bad"), F.sum("pages").alias("pages")]
    hosts = outcomes.groupBy("host").agg(*count).withColumns({"domain": domain, "suffix": suffix})
    domains = hosts.groupBy("domain", "suffix").agg(*total)
    tops = domains.groupBy("suffix").agg(*total)
    bad, pages = tops.agg(*total).first()
    overall = F.lit(bad / pages if pages else 0.0)
    tops = tops.withColumn("overall", overall)
    tops = tops.withColumn("suffix_rate", shrunk(tops, "overall", prior_strength(tops, overall)))
    domains = domains.join(tops.select("suffix", "suffix_rate"), "suffix")
    domains = domains.withColumn("domain_rate", shrunk(domains, "suffix_rate", prior_strength(domains, F.col("suffix_rate"))))
    hosts = hosts.join(domains.select("domain", "suffix", "domain_rate"), ["domain", "suffix"])
    strength = prior_strength(hosts, F.col("domain_rate"))
    rate = F.col("bad_rate")
    deviation = F.sqrt(rate * (1 - rate) / (F.col("pages") + strength + 1))
    return hosts.withColumn("bad_rate", shrunk(hosts, "domain_rate", strength)).select(
        "host", "bad_rate", F.greatest(rate - certainty * deviation, F.lit(0.0)).alias("bad_at_least")
    )


def judge(
    pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str, str]], most_bad: float = 0.5
) -> DataFrame:
    """Allow or block every page by its address: page_id, host, path, rule, verdict.

    The longest rule that fits decides. Otherwise a page is blocked if its host's part of
    bad pages surely is above ``most_bad``. ``labels`` (page_id, bad) holds known outcomes of some
    pages, at most one for each. A null address, or one without ``://``, has an empty host,
    which is judged like any other. Repeated rows are judged each.
    """
    host, path = split_url(F.col("url").cast("string"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = labels.select("page_id", F.col("bad").cast("int"))
    scores = reputation(split.join(known, "page_id", "left").select("host", "bad"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("bad_at_least") > most_bad, BLOCK).otherwise(ALLOW)
    return split.join(scores, "host").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_host).alias("verdict"), "bad_rate", "bad_at_least"
    )
