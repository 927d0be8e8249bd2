"""URL filtering by host and path rules, matched as hashed expressions.

Every URL is expanded into the expressions that a rule could be written as: its host and each parent domain,
with each leading part of its path. Expressions meet the rules in an equi-join on the first 32 bits of their
SHA-256 digest; the full digest then confirms the match and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGEST_PREFIX = 8  # hex digits of a digest that the join compares


def _lower_ascii(column):
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url):
    """From after the first '://' to the next '/', '?', '#' or the end, A-Z lower-cased; else empty."""
    return _lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url):
    """From after the host to the next '?', '#' or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to every row of `pages`.

    `rules(host, path, verdict)`: a rule fits its host and all subdomains where the URL's path starts with the
    rule's. The longest rule wins; of two as long, the one with the longer host, then a block. `rule` is the
    winner's host and path, or null where none fits, and `verdict` then is `default`. Null URLs and those
    without '://' have an empty host and path. Repeated rows, URLs and rules change nothing, and older columns
    of the added names are replaced. An empty rule table leaves every URL to `default`.
    """
    rules = rules.select("host", "path", "verdict").where("host <> '' AND path IS NOT NULL").distinct()
    # Only expressions as long as some rule are built, however many parts a URL has: paths by their characters, hosts by
    # their labels. These are a handful of numbers, no more than the longest rule has characters.
    lengths, depths = (sorted(r[0] for r in rules.select(size).distinct().collect()) for size in (F.char_length("path"), F.size(F.split("host", r"\."))))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    pages = pages.select(*kept, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))

    def sizes(found: list[int]):
        return F.array(*map(F.lit, found)).cast("array<int>")

    paths = F.transform(F.filter(sizes(lengths), lambda n: n <= F.char_length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    hosts = F.transform(F.filter(sizes(depths), lambda n: n <= F.size(F.split("host", r"\."))), lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    sites = (pages.select("host", "path").where("host <> ''").distinct()
             .select("host", "path", F.explode(hosts).alias("site"), paths.alias("starts"))
             .select("host", "path", "site", F.explode(F.array_distinct("starts")).alias("start"))
             .select("host", "path", F.sha2(F.concat("site", F.lit("\n"), "start"), 256).alias("digest"))
             .withColumn("short", F.substring("digest", 1, DIGEST_PREFIX)))
    hashed = (rules.withColumn("rule_digest", F.sha2(F.concat("host", F.lit("\n"), "path"), 256))
              .select(F.substring("rule_digest", 1, DIGEST_PREFIX).alias("short"), "rule_digest",
                      F.struct(F.char_length(F.concat("host", "path")).alias("length"), F.char_length("host").alias("host_length"),
                               (F.col("verdict") == "block").alias("block"), F.concat("host", "path").alias("rule"), "verdict").alias("rank")))
    decided = sites.join(hashed, "short").where("digest = rule_digest").groupBy("host", "path").agg(F.max("rank").alias("won"))
    return pages.join(decided, ["host", "path"], "left").select(
        *kept, "host", "path", F.col("won.rule").alias("rule"), F.coalesce("won.verdict", F.lit(default)).alias("verdict"))
