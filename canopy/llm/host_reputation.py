"""URL filter by host reputation, estimated with empirical Bayes from labelled pages.

The share of good pages of a host is shrunk towards that of its registered domain,
the domain's towards that of its suffix, and the suffix's towards the overall share.
How strongly is estimated at each level from how much the groups differ (beta-binomial,
by moments). A host is blocked when even the upper bound of its posterior share is low,
so hosts with few or no labelled pages follow their domain.

A registered domain is a public suffix and one more label. Suffixes of several labels
are those given; elsewhere the last label is the suffix. An IP address is a domain of
its own, and all addresses share one suffix.

Explicit rules come first: ``host/path`` fits the host and its subdomains where the
url's path starts with the rule's, and the longest fitting rule decides. A null url, or
one without ``://``, has an empty host and path.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER_DEVIATIONS = 1.645
LEAST_SHARE = 0.5
# Common public suffixes of two labels, by their last one.
_SECOND_LABELS = {
    "ar": "com edu gob net org",
    "au": "com edu gov id net org",
    "br": "com edu gov net org",
    "cn": "ac com edu gov net org",
    "hk": "com edu gov net org",
    "id": "ac co go or",
    "il": "ac co gov net org",
    "in": "ac co gov net org",
    "jp": "ac co go ne or",
    "kr": "ac co go ne or",
    "mx": "com edu gob net org",
    "my": "com edu gov net org",
    "nz": "ac co govt net org",
    "sg": "com edu gov net org",
    "th": "ac co go in or",
    "tr": "com edu gov net org",
    "tw": "com edu gov net org",
    "ua": "com edu gov net org",
    "uk": "ac co gov ltd me net nhs org plc sch",
    "za": "ac co gov net org",
}
PUBLIC_SUFFIXES = frozenset(f"{label}.{last}" for last, labels in _SECOND_LABELS.items() for label in labels.split())
_ADDRESSES = "[]"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _CAPITALS.lower())


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of ``rules`` that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        found = F.when(fits, rule).otherwise(found)
    return found


def suffix_and_domain(host: Column, suffixes: Collection[str] = PUBLIC_SUFFIXES) -> tuple[Column, Column]:
    """The longest of ``suffixes`` that ends ``host``, or its last label, and the registered domain under it."""
    name = F.regexp_replace(host, r"\.?(:\d*)?$", "")
    suffix, domain = F.substring_index(name, ".", -1), F.substring_index(name, ".", -2)
    by_labels: dict[int, list[str]] = {}
    for known in suffixes:
        by_labels.setdefault(known.count(".") + 1, []).append(known)
    for labels, known in sorted(by_labels.items()):
        end = F.substring_index(name, ".", -labels)
        suffix, domain = F.when(end.isin(known), end).otherwise(suffix), F.when(end.isin(known), F.substring_index(name, ".", -labels - 1)).otherwise(domain)
    address = name.rlike(r"^(\d+(\.\d+){3}|\[.*\])$")
    return F.when(address, _ADDRESSES).otherwise(suffix), F.when(address, name).otherwise(domain)


def _shrunk(groups: DataFrame, key: str, parent: Column, doubt: Column) -> DataFrame:
    """Adds the posterior share ``{key}_share``, shrunk towards ``parent``, and its variance ``{key}_doubt``.

    The less a group has pages of its own, the more of its parent's variance it takes over.
    """
    n, good = F.col("n"), F.col("good")
    # Spread between groups beyond what binomial chance explains gives the prior's weight.
    moments = groups.where(n > 0).select(parent.alias("m"), n.cast("double").alias("n"), (good / n).alias("p")).agg(
        F.sum(F.col("n") * F.pow(F.col("p") - F.col("m"), 2)).alias("spread"),
        F.sum(F.col("m") * (1 - F.col("m"))).alias("chance"),
        F.sum(F.col("n") * F.col("m") * (1 - F.col("m"))).alias("scale"),
    ).first()
    excess = (moments["spread"] or 0.0) - (moments["chance"] or 0.0)
    room = (moments["scale"] or 0.0) - (moments["chance"] or 0.0)
    correlation = min(max(excess / room, 0.001), 0.5) if room > 0 else 0.1
    weight = 1 / correlation - 1
    share = F.col(f"{key}_share")
    variance = share * (1 - share) / (n + weight + 1) + F.pow(weight / (n + weight), 2) * doubt
    return groups.withColumn(f"{key}_share", (parent * weight + good) / (n + weight)).withColumn(f"{key}_doubt", variance)


def host_reputation(pages: DataFrame, suffixes: Collection[str] = PUBLIC_SUFFIXES) -> DataFrame:
    """host, share (posterior mean of good pages) and upper (its bound) from pages (host, good: true, false or null)."""
    counts = [F.count("good").alias("n"), F.coalesce(F.sum(F.col("good").cast("bigint")), F.lit(0)).alias("good")]
    sums = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    hosts = pages.groupBy("host").agg(*counts)
    suffix, domain = suffix_and_domain(F.col("host"), suffixes)
    hosts = hosts.withColumns({"suffix": suffix, "domain": domain})
    domains = hosts.groupBy("suffix", "domain").agg(*sums)
    endings = domains.groupBy("suffix").agg(*sums)
    total = endings.agg(*sums).first()
    pages_known = float(total["n"] or 0)
    overall = (float(total["good"] or 0) + 1) / (pages_known + 2)
    endings = _shrunk(endings, "suffix", F.lit(overall), F.lit(overall * (1 - overall) / (pages_known + 3)))
    domains = domains.join(endings.select("suffix", "suffix_share", "suffix_doubt"), "suffix")
    domains = _shrunk(domains, "domain", F.col("suffix_share"), F.col("suffix_doubt"))
    hosts = hosts.join(domains.select("domain", "domain_share", "domain_doubt"), "domain")
    found = _shrunk(hosts, "host", F.col("domain_share"), F.col("domain_doubt"))
    share = F.col("host_share")
    upper = share + UPPER_DEVIATIONS * F.sqrt("host_doubt")
    return found.select("host", share.alias("share"), F.least(upper, F.lit(1.0)).alias("upper"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Mapping[str, str], suffixes: Collection[str] = PUBLIC_SUFFIXES) -> DataFrame:
    """page_id, host, path, rule, verdict and the host's share of good pages for every page.

    ``outcomes`` (outcome_id, good) labels pages whose url path holds that number.
    """
    url = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    number = F.expr(r"try_cast(nullif(regexp_extract(path, '/(\\d+)', 1), '') AS bigint)")
    labelled = url.select("host", number.alias("outcome_id")).join(outcomes.groupBy("outcome_id").agg(F.min("good").alias("good")), "outcome_id", "left")
    judged = url.join(host_reputation(labelled, suffixes), "host", "left")
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    action = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        action = F.when(F.col("rule") == rule, verdict).otherwise(action)
    by_host = F.when(F.col("upper") < LEAST_SHARE, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(action, by_host).alias("verdict"), "share", "upper")
