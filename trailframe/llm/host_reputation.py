"""Allow or block web pages by their host's reputation.

A host's share of good pages is shrunk towards that of the other hosts of its
registered domain, the domain's towards the other domains of its suffix, and the
suffix's towards all others.  How strongly is learnt from the data: each level's
beta-binomial prior is as tight as its members are alike, and as the level above
is certain.  A host is blocked when even the upper bound of its share is too low.  Rules for hosts and paths come before that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailframe.llm.common import WORD
from trailframe.runtime import stage as store

#: Domain, path and verdict.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
#: Suffixes of several labels under which anyone can register a name; pass a full list for a real crawl.
SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "github.io", "blogspot.com", "wordpress.com")
#: Bounds of how alike a member's pages are: a prior counts for 999 pages at most, and for one at least.
LEAST_ALIKE, MOST_ALIKE = 1e-3, 0.5
#: Where no group has two members to compare.
UNKNOWN_ALIKE = 0.1


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule (``rule`` and ``verdict``) for the host or a domain above it whose path begins the page's; else null."""
    longest_first = sorted(rules, key=lambda r: len(r[0] + r[1]), reverse=True)
    fits = [
        F.when(
            ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(start)),
            F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for domain, start, verdict in longest_first
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def reads_well(html: Column, most_marks: float = 0.2) -> Column:
    """True unless more than ``most_marks`` of a page's visible words carry symbols; null without words."""
    shown = F.regexp_replace(html, r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    words = F.regexp_count(shown, F.lit(WORD))
    marked = F.regexp_count(shown, F.lit(r"[*$%#|]+|(&amp;)+|!!+"))
    return F.when(words > 0, marked <= most_marks * words)


def _alike(members: DataFrame, group: str) -> float:
    """How alike the pages of one member are within its group: 0 for members that differ by chance alone.

    The intraclass correlation from the variance between members and within
    them.  A group with one member says nothing about it.  Without any
    other group, ``UNKNOWN_ALIKE``.
    """
    n, good = F.col("n"), F.col("good")
    sums = (
        members.filter(n > 0)
        .groupBy(group)
        .agg(F.sum(n).alias("n"), F.sum(good).alias("good"), F.sum(good * good / n).alias("squares"), F.sum(n * n).alias("sizes"), F.count("*").alias("k"))
        .agg(
            F.sum(F.col("squares") - good * good / n).alias("between"),
            F.sum(good - F.col("squares")).alias("within"),
            F.sum(F.col("k") - 1).alias("members"),
            F.sum(n - F.col("k")).alias("pages"),
            F.sum(n - F.col("sizes") / n).alias("room"),
        )
        .first()
    )
    if not sums["members"] or sums["pages"] <= 0:
        return UNKNOWN_ALIKE
    between, within = sums["between"] / sums["members"], sums["within"] / sums["pages"]
    spread = between + (sums["room"] / sums["members"] - 1) * within
    return min(max((between - within) / spread, LEAST_ALIKE), MOST_ALIKE) if spread > 0 else UNKNOWN_ALIKE


def _weighed(members: DataFrame, alike: float) -> DataFrame:
    """Add ``weight`` and ``weight_good``: how many independent pages a member's pages are worth to its group."""
    share = 1 / (1 + F.greatest(F.col("n") - 1, F.lit(0)) * alike)
    return members.withColumn("weight", F.col("n") * share).withColumn("weight_good", F.col("good") * share)


def _posterior(mean: Column, doubt: Column, alike: float, n: Column, good: Column) -> tuple[Column, Column]:
    """Mean and variance of a share after ``good`` of ``n`` pages.

    The beta prior has the mean of the level above.  Its variance is the
    members' own spread plus ``doubt``, the variance of that mean.
    """
    spread = mean * (1 - mean)
    strength = 1 / F.least(F.greatest(alike + doubt / spread, F.lit(LEAST_ALIKE)), F.lit(MOST_ALIKE)) - 1
    after = (mean * strength + good) / (strength + n)
    return after, after * (1 - after) / (strength + n + 1)


def _others(total: str, own: str) -> Column:
    return F.greatest(F.col(total) - F.col(own), F.lit(0.0))


def registered_domain(host: Column, suffixes=SUFFIXES) -> tuple[Column, Column]:
    """A host's registered domain and the suffix above it.

    The suffix is the longest of ``suffixes`` that ends the host, else its last
    label; the domain has one label more.  User names and ports don't count.
    Addresses of digits, single labels and suffixes themselves are their own
    domain, with an empty suffix.
    """
    parts = F.split(F.regexp_replace(host, r"^.*@|:[0-9]*$", ""), r"\.")
    last = lambda k: F.array_join(F.slice(parts, -k, k), ".")
    labels = F.lit(1)
    for k in sorted({s.count(".") + 1 for s in suffixes}):
        labels = F.when(last(k).isin([s for s in suffixes if s.count(".") + 1 == k]), k).otherwise(labels)
    whole = (F.size(parts) <= labels) | F.array_join(parts, ".").rlike(r"^[0-9.]+$")
    return F.when(whole, host).otherwise(last(labels + 1)), F.when(whole, "").otherwise(last(labels))


def host_reputation(outcomes: DataFrame, z: float = 1.64, suffixes=SUFFIXES) -> DataFrame:
    """Posterior share of good pages for every host.

    ``outcomes`` has ``host`` and ``good`` (boolean; null: not labelled).
    Returns ``host``, ``n`` labelled pages, ``good`` ones, ``quality`` (the
    posterior mean) and its bounds ``low`` and ``high``, ``z`` deviations away.
    A host's own pages are no part of its prior: that comes from the other
    hosts of its domain, the other domains of its suffix, and all other
    suffixes.  A host without labelled pages gets its domain's share.
    """
    domain, suffix = registered_domain(F.col("host"), suffixes)
    hosts = store(
        outcomes.groupBy("host")
        .agg(F.count("good").alias("n"), F.count(F.when(F.col("good"), 1)).alias("good"))
        .select("*", domain.alias("domain"), suffix.alias("suffix")),
        "hosts",
    )
    sums = [F.sum("weight").alias("n"), F.sum("weight_good").alias("good")]
    alike_hosts = _alike(hosts, "domain")
    hosts = _weighed(hosts, alike_hosts)
    domains = store(hosts.groupBy("domain", "suffix").agg(*sums), "reputation-domains")
    alike_domains = _alike(domains, "suffix")
    domains = _weighed(domains, alike_domains)
    tops = store(domains.groupBy("suffix").agg(*sums), "reputation-suffixes").withColumn("every", F.lit(1))
    alike_suffixes = _alike(tops, "every")
    tops = _weighed(tops, alike_suffixes)
    total = tops.agg(F.sum("weight").alias("n"), F.sum("weight_good").alias("good")).first()
    tops = tops.withColumn("all_n", F.lit(total["n"] or 0.0)).withColumn("all_good", F.lit(total["good"] or 0.0))

    # Half a good and half a bad page more, so that a share is never exactly 0 or 1.
    n, good = _others("all_n", "weight"), _others("all_good", "weight_good")
    share = (good + 0.5) / (n + 1)
    tops = tops.select("suffix", share.alias("mean"), (share * (1 - share) / (n + 2)).alias("doubt"), F.col("n").alias("all_n"), F.col("good").alias("all_good"))

    def below(members: DataFrame, upper: DataFrame, key: str, alike: float) -> DataFrame:
        """The prior of every member of ``members``: the share of its group without the member's own pages."""
        mean, doubt = _posterior(F.col("mean"), F.col("doubt"), alike, _others("all_n", "weight"), _others("all_good", "weight_good"))
        return members.join(upper, key).withColumn("_prior", F.struct(mean.alias("mean"), doubt.alias("doubt")))

    domains = store(
        below(domains, tops, "suffix", alike_suffixes).select("domain", "_prior.*", F.col("n").alias("all_n"), F.col("good").alias("all_good")),
        "reputation-priors",
    )
    hosts = below(hosts, domains, "domain", alike_domains)
    quality, doubt = _posterior(F.col("_prior.mean"), F.col("_prior.doubt"), alike_hosts, F.col("n"), F.col("good"))
    margin = z * F.sqrt(doubt)
    return hosts.select(
        "host", "n", "good", quality.alias("quality"), F.greatest(F.lit(0.0), quality - margin).alias("low"), F.least(F.lit(1.0), quality + margin).alias("high")
    )


def judge_pages(pages: DataFrame, rules=RULES, least_quality: float = 0.5) -> DataFrame:
    """A verdict for every page: its longest rule's, else ``block`` if its host's share of good pages is surely under ``least_quality``.

    ``pages`` has ``page_id``, ``url`` and ``good`` (boolean, may be null).
    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``quality``
    and ``high``.  A null url, or one without ``://``, has an empty host and
    path; such pages share the reputation of the empty host.
    """
    seen = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "good")
    seen = store(seen, "page-outcomes")
    # A stored table: Spark can split the join of a host with very many pages.
    reputation = store(host_reputation(seen).select("host", "quality", "high"), "reputation")
    return seen.join(reputation, "host", "left").withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id",
        "host",
        "path",
        F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.when(F.col("high") < least_quality, "block").otherwise("allow")).alias("verdict"),
        "quality",
        "high",
    )


def pages_by_host_reputation(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, rule and verdict; a page counts as good if its visible text reads well."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    return judge_pages(pages.select("page_id", "url", reads_well(F.col("html")).alias("good")))
