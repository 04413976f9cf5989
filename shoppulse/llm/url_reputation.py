"""URL filter: fixed rules first, then the reputation of the host.

A host's reputation is the share of bad pages among its labelled ones, shrunk
towards its registered domain, which is shrunk towards its suffix, which is
shrunk towards the whole table. Each step is a beta-binomial model: the level
above gives the prior's mean, and the spread among its members, by the method of
moments, gives the prior's weight. A page is blocked only when the lower bound
of its host's posterior passes the limit, so a host with few labels is left alone.

Everything is aggregates over urls and joins on host names. A page without a
url, or whose url names no scheme, has an empty host and path; hosts without
labels take the posterior of the level above.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm.text_arrays import stored

# (verdict, host, path): the rule holds for the host and all below it, if the path starts so.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
# Second-level suffixes under which domains are registered, as in example.co.uk.
SECOND_LEVEL = ["co", "com", "org", "net", "gov", "edu", "ac"]
# Suffixes of two labels or more under which anyone can have a host of their own.
SHARED_SUFFIXES = [
    "appspot.com", "azurewebsites.net", "blogspot.com", "cloudfront.net", "firebaseapp.com", "fly.dev", "github.io",
    "gitlab.io", "herokuapp.com", "netlify.app", "onrender.com", "pages.dev", "readthedocs.io", "s3.amazonaws.com",
    "tumblr.com", "vercel.app", "web.app", "weebly.com", "wixsite.com", "wordpress.com", "workers.dev",
]
MAX_BAD_SHARE = 0.5
# Standard deviations between the posterior's mean and its lower bound (one-sided 97.5 %).
BOUND = 1.96


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host with A-Z lower-cased, path) of a url; both empty without a scheme."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def first_rule(rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits columns host and path, else nulls."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for does, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        name = F.col("host")
        fits = ((name == host) | name.endswith(f".{host}")) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, F.lit(host + path)).otherwise(rule), F.when(fits, F.lit(does)).otherwise(verdict)
    return rule, verdict


def levels(host: Column, suffixes: list[str] = SHARED_SUFFIXES) -> tuple[Column, Column]:
    """(registered domain, suffix) of a host name, whose port and user name don't matter.

    The suffix is the last label, or the longest of ``suffixes`` that the name ends with, or
    two labels such as co.uk. A public suffix list can be given as ``suffixes``.
    """
    labels = F.split(F.regexp_replace(host, r"^.*@|:[0-9]*$", ""), r"\.")
    n = F.size(labels)
    tail = lambda size: F.array_join(F.slice(labels, F.greatest(n - size + 1, F.lit(1)), size), ".")
    second = (n > 2) & (F.length(F.element_at(labels, -1)) == 2) & F.try_element_at(labels, F.lit(-2)).isin(SECOND_LEVEL)
    depth = F.when(second, 2).otherwise(1)
    for size in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        known = [suffix for suffix in suffixes if suffix.count(".") + 1 == size]
        depth = F.when((n >= size) & tail(size).isin(known), size).otherwise(depth)
    return tail(depth + 1), tail(depth)


def shrunk(level: DataFrame, above: DataFrame, name: str, parent: str) -> DataFrame:
    """``level`` (name, parent, n, bad) with the posterior mean and weight of each member.

    ``above`` holds parent, its mean and its size. The prior's weight is what makes the
    expected spread of the members' shares equal to the spread seen.
    """
    rows = level.join(above.select(parent, F.col("mean").alias("prior"), F.col("size").alias("known")), parent)
    gap = F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("prior"), 2)
    spread = rows.where("n > 0").groupBy(parent).agg(
        F.sum(gap).alias("seen"), F.count("*").alias("k"), F.sum("n").alias("total"), F.first("prior").alias("p")
    )
    noise = F.col("p") * (1 - F.col("p"))
    between = (F.col("seen") - F.col("k") * noise) / F.greatest(F.col("total") - F.col("k"), F.lit(1))
    weight = F.least(F.greatest(noise / F.greatest(between, F.lit(1e-9)) - 1, F.lit(1.0)), F.lit(1000.0))
    # A prior counts for no more pages than the level above rests on.
    prior_weight = F.least(F.coalesce(F.col("weight"), F.lit(1000.0)), F.col("known"))
    return rows.join(spread.select(parent, weight.alias("weight")), parent, "left").select(
        name, parent,
        ((F.col("bad") + F.col("prior") * prior_weight) / (F.col("n") + prior_weight)).alias("mean"),
        (F.col("n") + prior_weight).alias("size"),
    )


def host_reputation(hosts: DataFrame, suffixes: list[str] = SHARED_SUFFIXES) -> DataFrame:
    """(host, bad_share, lower_bound) from one row per host: host, n labelled pages, bad among them."""
    domain, suffix = levels(F.col("host"), suffixes)
    hosts = hosts.select("host", domain.alias("domain"), suffix.alias("suffix"), "n", "bad")
    totals = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("domain", "suffix").agg(*totals)
    suffixes = domains.groupBy("suffix").agg(*totals).withColumn("root", F.lit(0))
    # One bad and one good page more keep the overall share off 0 and 1.
    root = suffixes.groupBy("root").agg(((F.sum("bad") + 1) / (F.sum("n") + 2)).alias("mean"), (F.sum("n") + 2).alias("size"))
    by_suffix = shrunk(suffixes, root, "suffix", "root")
    by_domain = shrunk(domains, by_suffix, "domain", "suffix")
    by_host = shrunk(hosts, by_domain, "host", "domain")
    error = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("size") + 1))
    return by_host.select("host", F.col("mean").alias("bad_share"), F.greatest(F.col("mean") - BOUND * error, F.lit(0.0)).alias("lower_bound"))


def document_of(url: Column) -> Column:
    """The document id that ends a url's path, as in /en/12, /en/12/ and /en/12.html; else null."""
    return F.regexp_extract(url_parts(url)[1], r"/([0-9]+)(?:\.[a-z]+)?/?$", 1).try_cast("long")


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, key: str = "page_id", rules: list[tuple[str, str, str]] = RULES,
    label_key: str | None = None, suffixes: list[str] = SHARED_SUFFIXES,
) -> DataFrame:
    """``key``, host, path, rule, verdict, bad_share and lower_bound of every page.

    ``outcomes`` holds bad (0 or 1) of the labelled pages by ``label_key``, a column
    of ``pages`` that several may share or lack (default: ``key``). Hosts under different
    names below one of ``suffixes`` belong to different owners.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select(key, host.alias("host"), path.alias("path"))
    label_key = label_key or key
    labelled = outcomes.where(F.col("bad").isNotNull()).groupBy(label_key).agg(F.max("bad").alias("bad"))
    found = pages.select(label_key, host.alias("host")).join(labelled, label_key).select("host", "bad")
    # Counts per host are small; pages of one busy host are summed before they move.
    hosts = found.unionByName(parts.select("host"), allowMissingColumns=True).groupBy("host").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")
    )
    hosts = stored(hosts, "host-outcomes")  # each level above is summed from it
    rule, verdict = first_rule(rules)
    own = F.when(F.col("lower_bound") > MAX_BAD_SHARE, F.lit("block")).otherwise(F.lit("allow"))
    return parts.join(host_reputation(hosts, suffixes), "host", "left").select(
        key, "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"), "bad_share", "lower_bound"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page; a page is bad if the document made from it has low quality."""
    outcomes = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", (1 - F.col("quality")).alias("bad"))
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", document_of(F.col("url")).alias("doc_id"))
    return judge_urls(pages, outcomes, label_key="doc_id")
