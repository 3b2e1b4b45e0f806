"""Allowing or blocking pages by their address: fixed rules first, then the host's reputation."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Registries that hand out names one level below the last label.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "org.uk")
#: Bounds of a fitted prior's weight, in pages.
LIGHTEST_PRIOR, HEAVIEST_PRIOR = 1.0, 1000.0
#: Standard deviations between a host's mean and the bound that must pass ``BLOCK_FROM``.
BOUND_DEVIATIONS = 1.645
BLOCK_FROM = 0.5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null address or one without ``://``."""
    address = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, address, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _last_labels(host: Column, n: Column | int) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -F.lit(n) if isinstance(n, int) else -n)


def registered_domain(host: Column) -> tuple[Column, Column]:
    """The domain a registry sold, and the suffix it belongs to."""
    suffix = F.when(_last_labels(host, 2).isin(*TWO_LABEL_SUFFIXES), _last_labels(host, 2)).otherwise(_last_labels(host, 1))
    return _last_labels(host, F.size(F.split(suffix, r"\.")) + 1), suffix


def apply_rules(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Add ``rule`` (its host and path) and ``rule_verdict`` of the longest rule that fits; null if none does.

    ``pages`` has ``host`` and ``path``; a rule is a verdict, a host and a path.  It fits its host and all
    subdomains where the page's path starts with the rule's.
    """
    best = F.lit(None).cast("struct<rule:string,rule_verdict:string>")
    for verdict, host, path in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[1] + r[2], r[0])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        best = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("rule_verdict"))).otherwise(best)
    return pages.withColumn("_best", best).select(*pages.columns, "_best.*")


def _prior_weight(groups: DataFrame) -> tuple[float, float]:
    """Mean rate of bad pages and the beta prior's weight, fitted to groups (``n``, ``bad``) by moments."""
    total, bad, squares, count = groups.agg(F.sum("n"), F.sum("bad"), F.sum(F.col("n") * F.col("n")), F.count("*")).first()
    if not total:
        return 0.5, LIGHTEST_PRIOR
    mean = (bad + 0.5) / (total + 1)
    spread = groups.agg(F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - mean, 2))).first()[0] / (mean * (1 - mean))
    room = total - squares / total - (count - 1)
    likeness = (spread - (count - 1)) / room if room > 0 else 0
    return mean, min(HEAVIEST_PRIOR, max(LIGHTEST_PRIOR, 1 / likeness - 1 if likeness > 0 else HEAVIEST_PRIOR))


def host_reputation(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """For each of ``hosts`` the posterior ``mean`` and ``lower`` bound of its share of bad pages.

    ``outcomes`` counts judged pages per host (``host``, ``n``, ``bad``).  A host is shrunk towards its
    registered domain, that towards its suffix and that towards all pages, each by a beta prior whose
    weight is fitted to the spread at its level.  A host without outcomes has its domain's reputation.
    """
    domain, suffix = registered_domain(F.col("host"))
    seen = outcomes.withColumns({"domain": domain, "suffix": suffix})
    out = hosts.select("host").distinct().withColumns({"domain": domain, "suffix": suffix})
    mean = None
    for level in ("suffix", "domain", "host"):
        groups = seen.groupBy(level).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        overall, weight = _prior_weight(groups)
        mean = F.lit(overall) if mean is None else F.col("mean")
        n, bad = (F.coalesce(F.col(c), F.lit(0)) for c in ("n", "bad"))
        out = out.join(groups, level, "left").withColumns({"a": mean * weight + bad, "b": (1 - mean) * weight + n - bad})
        out = out.withColumn("mean", F.col("a") / (F.col("a") + F.col("b"))).drop("n", "bad")
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("a") + F.col("b") + 1))
    return out.select("host", "mean", (F.col("mean") - BOUND_DEVIATIONS * deviation).alias("lower"))


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]], url_col: str = "url") -> DataFrame:
    """All columns of ``pages`` but the address, with ``host``, ``path``, ``rule`` and ``verdict``.

    Pages that a rule decides are the labelled outcomes from which reputations are learned.  Any other
    page is blocked if even the lower bound of its host's share of bad pages reaches a half.
    """
    host, path = url_parts(F.col(url_col))
    ruled = apply_rules(pages.withColumns({"host": host, "path": path}).drop(url_col), rules)
    bad = F.sum((F.col("rule_verdict") == "block").cast("long")).alias("bad")
    outcomes = ruled.where("rule IS NOT NULL").groupBy("host").agg(F.count("*").alias("n"), bad)
    known = host_reputation(ruled, outcomes)
    by_reputation = F.when(F.col("lower") >= BLOCK_FROM, "block").otherwise("allow")
    return ruled.join(known, "host", "left").withColumn("verdict", F.coalesce("rule_verdict", by_reputation)).drop("rule_verdict", "mean", "lower")
