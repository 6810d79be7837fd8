"""Allows or blocks page addresses by rules and by the reputation of their hosts.

A host with few labelled pages says little by itself, so its rate of bad pages is shrunk
towards that of its registered domain, which is shrunk towards its suffix's, and that towards
the overall rate. How strongly is learned at each level from how much the groups differ
(beta-binomial moments). A host is blocked only when even the lower bound of its bad rate is
above the limit. Everything is DataFrame functions and aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svmframe.llm.common import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Suffixes of two labels under which domains are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "co.za")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it is null or has no ``://``."""
    parts = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), UPPER, LOWER), F.regexp_extract(text, parts, 2)


def registered_domain(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host."""
    long = F.substring_index(host, ".", -2).isin(*LONG_SUFFIXES)
    return (
        F.when(long, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2)),
        F.when(long, F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1)),
    )


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null if none does.

    A rule is a host, a path from its first ``/``, and a verdict. It fits the host and all its
    subdomains where the path starts with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def _prior_pages(n: Column, x: Column) -> Column:
    """How many pages the parent's rate is worth in each group: few if the groups differ much."""
    rate = F.greatest(F.lit(1e-3), F.least(F.lit(0.999), F.sum(x) / F.sum(n)))
    spread = F.sum(x * x / n) - F.sum(n) * rate * rate - (F.count(n) - 1) * rate * (1 - rate)
    room = (F.sum(n) - F.sum(n * n) / F.sum(n)) * rate * (1 - rate)
    shared = F.greatest(F.lit(1e-4), F.least(F.lit(0.5), F.when(room > 0, spread / room).otherwise(1e-4)))
    return 1 / shared - 1


def host_bad_rates(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """Shrunk rate of bad pages per host, from ``host, bad`` (0 or 1, null counts for nothing).

    Returns one row per labelled host: ``host, labelled, bad_rate, bad_low`` where ``bad_low`` is
    the posterior mean less ``z`` posterior deviations.
    """
    domain, suffix = registered_domain(F.col("host"))
    counts = stored(
        outcomes.where("bad is not null").groupBy("host").agg(F.count("*").alias("n_host"), F.sum("bad").cast("double").alias("x_host"))
        .withColumn("domain", domain).withColumn("suffix", suffix),
        "host-counts",
    )
    domains = counts.groupBy("domain", "suffix").agg(F.sum("n_host").alias("n_domain"), F.sum("x_host").alias("x_domain"))
    suffixes = counts.groupBy("suffix").agg(F.sum("n_host").alias("n_suffix"), F.sum("x_host").alias("x_suffix"))
    overall = F.greatest(F.lit(1e-3), F.least(F.lit(0.999), F.sum("x_host") / F.sum("n_host")))
    rates = counts.withColumn("rate", counts.agg(overall).scalar())
    for groups, level in ((suffixes, "suffix"), (domains, "domain"), (counts, "host")):
        n, x = f"n_{level}", f"x_{level}"
        if level != "host":
            rates = rates.join(groups.select(level, n, x), level)
        s = groups.agg(_prior_pages(F.col(n), F.col(x))).scalar()
        rates = rates.withColumn("s", s).withColumns({"a": F.col(x) + F.col("s") * F.col("rate"), "b": F.col(n) - F.col(x) + F.col("s") * (1 - F.col("rate"))})
        rates = rates.withColumn("rate", F.col("a") / (F.col("a") + F.col("b")))
    a, b = F.col("a"), F.col("b")
    mean, deviation = a / (a + b), F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1)))
    return rates.select("host", F.col("n_host").alias("labelled"), mean.alias("bad_rate"), F.greatest(F.lit(0.0), mean - z * deviation).alias("bad_low"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = (), limit: float = 0.5, url_col: str = "url") -> DataFrame:
    """Allows or blocks each row of ``pages`` by its address.

    The longest matching rule decides; without one, a host is blocked when the lower bound of
    its bad rate (see :func:`host_bad_rates`) is above ``limit``. Hosts without labelled pages,
    and rows without an address, are allowed. Repeated rows stay.

    Returns the columns of ``pages`` plus ``host, path, rule, verdict, bad_low``; input columns of
    these names are left out.
    """
    new = ("host", "path", "rule", "verdict", "bad_low")
    host, path = host_and_path(F.col(url_col))
    kept = [f"`{c}`" for c in pages.columns if c.lower() not in new]
    # Input columns travel as one, so their names can't clash with others.
    rows = pages.select(F.struct(*kept).alias("row"), host.alias("host"), path.alias("path"))
    rule, says = matching_rule(F.col("host"), F.col("path"), rules)
    bounds = host_bad_rates(outcomes).select(F.col("host").alias("known"), "bad_low")
    joined = rows.join(bounds, F.col("host") == F.col("known"), "left")
    own = F.when(F.col("bad_low") > limit, F.lit("block")).otherwise(F.lit("allow"))
    return joined.select("row.*", "host", "path", rule.alias("rule"), F.coalesce(says, own).alias("verdict"), "bad_low")
