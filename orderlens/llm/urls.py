"""Judging pages by url: explicit rules first, then the reputation of the host.

A reputation is the share of good pages, learned from pages with a known
outcome. Hosts with few such pages lean on their registered domain, domains on
their suffix and suffixes on all pages: each level is a beta-binomial whose prior
mean is the parent's posterior mean and whose prior strength is estimated from
how much the groups of that level differ. A host is allowed if the lower bound of
its posterior is high enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storing import small_side, stored

#: (verdict, host, start of the path). A rule holds for its host and all subdomains; the longest fitting one decides.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

#: Suffixes of two labels under which anyone can register a domain; all others have one label.
PUBLIC_SUFFIXES = (
    *(f"{kind}.{country}" for country in ("uk", "au", "nz", "za", "jp", "kr", "in", "br", "cn", "tw", "hk", "sg", "my", "id", "th", "tr", "mx", "ar", "il")
      for kind in ("co", "com", "org", "net", "edu", "gov", "ac", "ne", "or", "go")),
    "github.io", "gitlab.io", "blogspot.com", "wordpress.com", "netlify.app", "vercel.app", "pages.dev", "herokuapp.com",
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path; both are empty without ``://`` or for null."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules=URL_RULES) -> Column:
    """The longest rule that fits, as ``size``, ``rule`` and ``verdict``; null if none does."""
    fitting = [
        F.when(((host == h) | F.endswith(host, F.lit(f".{h}"))) & F.startswith(path, F.lit(p)),
               F.struct(F.lit(len(h + p)).alias("size"), F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, h, p in rules]
    return F.array_max(F.array(*fitting)) if rules else F.lit(None).cast("struct<size: int, rule: string, verdict: string>")


def _shrunk(groups: DataFrame, key: str, parents: DataFrame, parent_key: str) -> DataFrame:
    """Posterior ``mean`` and ``weight`` per group with counts ``good`` and ``n``, drawn towards the parent's mean."""
    both = groups.join(small_side(parents.select(F.col(parent_key), F.col("mean").alias("prior"))), parent_key)
    rate = F.col("good") / F.col("n")
    s = both.where("n > 0").agg(
        F.sum("n").alias("n"), F.sum("good").alias("good"), F.count("*").alias("groups"),
        F.sum(F.col("n") * F.col("n")).alias("squares"), F.sum(F.col("n") * (rate - F.col("prior")) ** 2).alias("spread")).first()
    strength = 10.0
    if s["groups"] > 1:
        mean = min(max(s["good"] / s["n"], 1e-3), 1 - 1e-3)
        room = s["n"] - s["squares"] / s["n"] - (s["groups"] - 1)
        alike = (s["spread"] / (mean * (1 - mean)) - (s["groups"] - 1)) / room if room > 0 else 0.1
        strength = 1 / min(max(alike, 1e-3), 0.5) - 1
    weight = F.col("n") + strength
    return stored(both.select(key, "good", "n", ((F.col("good") + strength * F.col("prior")) / weight).alias("mean"),
                              weight.alias("weight")), f"{key}-reputation")


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """Posterior share of good pages per ``host`` from rows of ``host`` and ``good`` (1, 0 or null for unknown).

    Returns ``host``, ``good``, ``n``, ``mean`` and ``weight`` (of the posterior
    beta distribution). A host with unknown outcomes only gets its parents' mean.
    """
    labels = F.split("host", r"\.")

    def last_labels(n: Column) -> Column:
        return F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")

    size = F.when(last_labels(F.lit(2)).isin(*PUBLIC_SUFFIXES), 2).otherwise(1)
    hosts = stored(
        outcomes.groupBy("host").agg(F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.count("good").alias("n"))
        .withColumns({"suffix": last_labels(size), "domain": last_labels(size + 1),
                      "root": F.lit("")}), "host-outcomes")

    def level(*keys: str) -> DataFrame:
        return hosts.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))

    # Two pages, one of them good, stand for what is known before any outcome.
    root = level("root").withColumn("mean", (F.col("good") + 1) / (F.col("n") + 2))
    suffixes = _shrunk(level("suffix", "root"), "suffix", stored(root, "root-reputation"), "root")
    domains = _shrunk(level("domain", "suffix"), "domain", suffixes, "suffix")
    return _shrunk(hosts.select("host", "domain", "good", "n"), "host", domains, "domain")


def judge_urls(pages: DataFrame, rules=URL_RULES, least_good: float = 0.5, deviations: float = 1.645) -> DataFrame:
    """``pages`` (``url`` and ``good``: 1, 0 or null) with ``host``, ``path``, ``rule``, ``verdict`` and ``good_share``.

    Without a rule, a page is allowed if the posterior of its host lies above
    ``least_good`` by ``deviations`` standard deviations or more. Null and malformed
    urls share the empty host. Existing columns of the added names are replaced.
    """
    host, path = split_url(F.col("url"))
    pages = pages.drop("host", "path", "rule", "verdict", "good_share").withColumns({"host": host, "path": path})
    known = host_reputations(pages.select("host", "good"))
    bound = F.col("mean") - deviations * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    judged = known.select(F.col("host").alias("_host"), F.col("mean").alias("good_share"),
                          F.when(bound >= least_good, "allow").otherwise("block").alias("_verdict"))
    fit = fitting_rule(F.col("host"), F.col("path"), rules)
    return (pages.join(small_side(judged, known.count()), F.col("host") == F.col("_host")).withColumn("_fit", fit)
            .withColumns({"rule": F.col("_fit.rule"), "verdict": F.coalesce("_fit.verdict", "_verdict")})
            .drop("_host", "_verdict", "_fit"))
