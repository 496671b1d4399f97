"""URL filter: allow and block rules, and the reputation of hosts for the rest.

A host's share of bad pages is estimated by empirical Bayes. Few labelled pages
say little, so the estimate is shrunk towards that of the registered domain,
which is shrunk towards its suffix, and that towards all pages. Everything runs
as DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sources.tables import stored


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Second-level labels that, before a country's two letters, belong to the suffix.
SHARED_LABELS = "ac|co|com|edu|gov|net|org"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or NULL. ``example.com/en/`` fits that host and those below it."""

    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)

    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in sorted(rules, key=lambda r: (-len(r), r))], F.lit(None).cast("string"))


def _shrunk(counts: DataFrame, level: str, parent: DataFrame, above: str) -> DataFrame:
    """Beta posterior of every ``level``, with its parent's mean as the prior's."""
    joined = stored(counts, level).join(parent.select(above, F.col("mean").alias("prior")), above)
    # The prior weighs as much as the spread between siblings allows (method of moments).
    spread = joined.agg(
        F.sum(F.expr("n * pow(bad / nullif(n, 0) - prior, 2)")).alias("seen"), F.sum(F.expr("prior * (1 - prior)")).alias("chance"), F.sum(F.expr("n * prior * (1 - prior)")).alias("full")
    ).select(F.expr("coalesce(least(greatest(full / nullif(greatest(seen - chance, 0), 0), 2), 1000), 1000)").alias("strength"))
    a, b = F.expr("strength * prior + bad"), F.expr("strength * (1 - prior) + n - bad")
    return joined.join(F.broadcast(spread)).select(level, above, (a / (a + b)).alias("mean"), F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1))).alias("deviation"))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior mean and deviation of the share of bad pages by host, from ``outcomes`` (host, bad 0/1 or NULL).

    Hosts without labelled pages get what their domain suggests.
    """
    suffix = F.regexp_extract("host", rf"((?:^|\.)(?:(?:{SHARED_LABELS})\.[a-z]{{2}}|[^.]*))$", 1)
    domain = F.regexp_extract("host", rf"([^.]*(?:^|\.)(?:(?:{SHARED_LABELS})\.[a-z]{{2}}|[^.]*))$", 1)
    hosts = stored(outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")).withColumn("domain", domain).withColumn("suffix", suffix).withColumn("all", F.lit(1)), "hosts")
    sums = lambda *by: hosts.groupBy(*by).agg(F.sum("n").cast("double").alias("n"), F.sum("bad").cast("double").alias("bad"))
    overall = sums("all").select("all", F.expr("(bad + 1) / (n + 2)").alias("mean"))
    suffixes = _shrunk(sums("suffix", "all"), "suffix", overall, "all")
    domains = _shrunk(sums("domain", "suffix"), "domain", suffixes, "suffix")
    return _shrunk(sums("host", "domain"), "host", domains, "domain").select("host", "mean", "deviation")


def filter_urls(pages: DataFrame, rules: dict[str, str], most: float = 0.5, certainty: float = 1.645) -> DataFrame:
    """Judge every page by its url.

    ``pages`` has page_id, url and bad (1 or 0 where the page is labelled, else
    NULL); ``rules`` maps ``host/path`` to allow or block. Returns per row:
    page_id, host, path, rule and verdict. Without a fitting rule, a page is
    blocked if its host's share of bad pages exceeds ``most`` even at the lower
    end of the posterior, ``certainty`` deviations below the mean.

    A NULL url, or one without ``://``, has an empty host and path; such pages
    share one reputation. Repeated rows each get their verdict, and count twice
    if labelled. Without labels only rules block.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), F.col("bad").cast("int").alias("bad"))
    poor = stored(host_reputation(parsed).where(F.col("mean") - certainty * F.col("deviation") > most).select("host", F.lit("block").alias("judged")), "poor-hosts")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = reduce(lambda rest, r: F.when(F.col("rule") == r[0], F.lit(r[1])).otherwise(rest), rules.items(), F.coalesce("judged", F.lit("allow")))
    return parsed.join(poor, "host", "left").withColumn("rule", rule).select("page_id", "host", "path", "rule", ruled.alias("verdict"))
