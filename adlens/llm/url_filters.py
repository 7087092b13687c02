"""URL rules looked up by their rarest literal token.

A rule is a regular expression with the literal tokens that any matching URL must contain. It is
filed under the one that the URLs contain least often. The distinct URLs fetch their candidate
rules by their own tokens, and only those candidates run their expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = "[a-z0-9]+"
RULE_SCHEMA = "rule string, verdict string, pattern string, tokens array<string>, priority long"

# Host and path prefixes with their verdicts; a rule holds for its host and all subdomains.
SITES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# Words of advertising, tracking and spam hosts or paths, for URLs that no site rule covers.
UNWANTED = ["ads", "adserver", "affiliate", "bets", "casino", "clickbait", "doubleclick", "lottery", "payday", "pills",
            "popup", "porn", "spam", "track", "tracker", "tracking", "viagra"]


def site_rules(spark: SparkSession, sites: dict[str, str]) -> DataFrame:
    """Rules for sites such as ``example.net/en/``; the longest one that fits wins."""
    rows = []
    for site, verdict in sites.items():
        host, _, path = site.partition("/")
        literal = (host + "/" + path).replace("\\", "\\\\").replace(".", "\\.").replace("+", "\\+").replace("?", "\\?")
        pattern = "^([^/]*\\.)?" + literal
        rows.append((site, verdict, pattern, [t for t in host.split(".") if t], len(site) + 1000))
    return spark.createDataFrame(rows, RULE_SCHEMA)


def word_rules(spark: SparkSession, words: list[str]) -> DataFrame:
    """Rules that block a URL holding one of the words as a whole token, in capitals or not."""
    rows = [(w, "block", f"(?i)(^|[^a-z0-9]){w}([^a-z0-9]|$)", [w], 1) for w in words]
    return spark.createDataFrame(rows, RULE_SCHEMA)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), "#", 1))
    rest = F.coalesce(F.substring_index(rest, "?", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lowered, F.regexp_extract(rest, r"(?s)^[^/]*(/.*)$", 1)


def filter_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", keep: list[str] | None = None) -> DataFrame:
    """Judge the URL of every row by the matching rule of the highest priority.

    ``rules`` has the columns rule, verdict, pattern (matched against host and path), tokens (literal tokens that a match
    contains, at least one) and priority. Returns the columns ``keep`` (default: all) with host, path, rule and verdict; columns of
    those names are replaced. Without a matching rule, rule is null and the verdict is allow. A null or malformed URL has an
    empty host and path. Repeated URLs are judged once.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select(F.col(url_col).alias("url")).distinct().select("url", host.alias("host"), path.alias("path"))
    target = F.concat("host", "path")
    words = urls.select("url", target.alias("target"), F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower(target), F.lit(f"({TOKEN})"), 1))).alias("token"))

    asked = rules.select("rule", F.explode("tokens").alias("token"))
    seen = words.join(asked.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.count("*").alias("n"))
    filed = (asked.join(seen, "token", "left").groupBy("rule")
             .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token"))["token"].alias("token")))
    index = rules.drop("tokens").join(filed, "rule")

    best = (words.join(index, "token").where("target rlike pattern").groupBy("url")
            .agg(F.max(F.struct("priority", "rule", "verdict")).alias("best")))
    judged = (urls.join(best, "url", "left")
              .select(F.col("url").alias("judged_url"), "host", "path", F.col("best.rule").alias("rule"),
                      F.coalesce("best.verdict", F.lit("allow")).alias("verdict")))
    kept = pages.select(*[F.col(f"`{c}`") for c in (keep or pages.columns) if c not in ("host", "path", "rule", "verdict")],
                        F.col(url_col).alias("asked_url"))
    return kept.join(judged, F.col("asked_url").eqNullSafe(F.col("judged_url")), "left").drop("asked_url", "judged_url")
