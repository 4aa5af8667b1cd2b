"""URL filters: fixed rules first, then the reputation of the host."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import stored

LEVELS = ["suffix", "domain", "host"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to the path, in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (a host and a path prefix, as ``example.com/de/``) that fits, else null.

    A rule fits its host and all of that host's subdomains.
    """
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _levels(hosts: DataFrame, long_suffixes: Sequence[str]) -> DataFrame:
    """Each host's public suffix (one label, or one of ``long_suffixes``) and registered domain."""
    labels = F.when(F.substring_index("host", ".", -2).isin(list(long_suffixes)), 2).otherwise(1)
    parts = F.split("host", r"\.")
    last = lambda n: F.array_join(F.slice(parts, -F.least(n, F.size(parts)), F.least(n, F.size(parts))), ".")
    return hosts.withColumns({"suffix": last(labels), "domain": last(labels + 1)})


def prior_strength(groups: DataFrame) -> float:
    """How many observations a parent's rate is worth to its groups, by the method of moments.

    ``groups`` has ``bad`` of ``seen`` outcomes each and the parent's rate as ``prior``.  The
    more the groups' rates differ beyond chance, the less the parent's rate tells.
    """
    rate = F.col("bad") / F.col("seen")
    variance = F.col("prior") * (1 - F.col("prior"))
    spread, number, seen = (
        groups.where((F.col("seen") > 0) & (variance > 0))
        .agg(F.sum(F.col("seen") * (rate - F.col("prior")) ** 2 / variance), F.count(F.lit(1)), F.sum("seen"))
        .first()
    )
    if not number or seen == number:
        return 1.0
    alike = min(max((spread - number) / (seen - number), 1e-4), 0.5)
    return 1 / alike - 1


def host_reputation(outcomes: DataFrame, long_suffixes: Sequence[str] = (), deviations: float = 1.645) -> DataFrame:
    """A cautious estimate of each host's rate of bad pages, as (``host``, ``bad_rate``, ``at_least``).

    ``outcomes`` has one row per page: its ``host`` and ``bad``, true, false or null if unknown.
    The suffix's rate is drawn to the overall one, the registered domain's to the suffix's and
    the host's to the domain's, each through a beta prior whose strength is estimated from all
    groups of that level.  ``at_least`` is the posterior's mean less ``deviations`` standard
    deviations.  A host without known outcomes gets its domain's rate, with the prior's spread.
    """
    counted = outcomes.groupBy("host").agg(F.count_if("bad").alias("bad"), F.count("bad").alias("seen"))
    hosts = stored(_levels(counted, long_suffixes), "hosts")
    bad, seen = hosts.agg(F.sum("bad"), F.sum("seen")).first()
    known = hosts.select("host", "domain", "suffix").withColumn("rate", F.lit(((bad or 0) + 0.5) / ((seen or 0) + 1)))
    for level in LEVELS:
        sums = hosts.groupBy(level).agg(F.sum("bad").alias("bad"), F.sum("seen").alias("seen"))
        parents = known.groupBy(level).agg(F.first("rate").alias("prior"))
        groups = stored(sums.join(parents, F.equal_null(sums[level], parents[level])).drop(parents[level]), level)
        strength = prior_strength(groups)
        rate = (F.col("bad") + strength * F.col("prior")) / (F.col("seen") + strength)
        rated = groups.select(level, rate.alias("rate"), (F.col("seen") + strength).alias("weight"))
        known = hosts.select(*LEVELS).join(rated, level)
    error = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    return stored(known.select("host", F.col("rate").alias("bad_rate"), (F.col("rate") - deviations * error).alias("at_least")), "reputation")


def judge_urls(
    pages: DataFrame,
    block: Sequence[str],
    allow: Sequence[str],
    max_bad: float = 0.5,
    url_col: str = "url",
    bad_col: str = "bad",
    long_suffixes: Sequence[str] = (),
) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decided, ``bad_rate`` and the ``verdict``.

    Where no rule fits, a page is blocked if its host's rate of bad pages is above ``max_bad``
    with confidence, by the outcomes in ``bad_col``.  ``long_suffixes`` are the public suffixes of
    two labels, such as co.uk, below which each name is a site of its own.  Pages without a url share the empty host.
    Columns that have these names already are replaced; repeated rows are judged alike.
    """
    made = ["host", "path", "rule", "bad_rate", "verdict"]
    kept = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c.lower() not in made])
    split = pages.select(kept.alias("page"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"), F.col(bad_col).alias("bad"))
    reputation = host_reputation(split.select("host", "bad"), long_suffixes)
    rule = matching_rule(F.col("host"), F.col("path"), [*block, *allow])
    ruled = split.withColumn("rule", rule).join(reputation, "host")
    verdict = (
        F.when(F.col("rule").isin(list(block)), "block").when(F.col("rule").isNotNull(), "allow").when(F.col("at_least") > max_bad, "block").otherwise("allow")
    )
    return ruled.select("page.*", "host", "path", "rule", "bad_rate", verdict.alias("verdict"))
