"""URL filtering by host and path rules, with block decisions carried over redirects and canonical links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulgeo.llm.staging import small_side, stage
from haulgeo.operators.components import connected_components

#: (verdict, host, path prefix): a rule fits its host and all subdomains.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH = r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _address(url: Column) -> Column:
    """The key of a page in the link graph: host, path and query, without scheme and fragment."""
    return F.concat(url_host(url), F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^#]*)", 1))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """``struct<verdict, rule>`` of the longest rule that fits, or null."""
    longest_first = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    fits = [
        F.when(
            ((host == of) | F.endswith(host, F.lit("." + of))) & F.startswith(path, F.lit(prefix)),
            F.struct(F.lit(verdict).alias("verdict"), F.lit(of + prefix).alias("rule")),
        )
        for verdict, of, prefix in longest_first
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<verdict:string,rule:string>"))


def page_links(pages: DataFrame) -> DataFrame:
    """``url, target`` for each page (``url``, ``html``) that names a canonical address or sends its reader on."""
    canonical = F.regexp_extract(F.regexp_extract("html", _CANONICAL, 0), r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(F.regexp_extract("html", _REFRESH, 0), r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    url = F.col("url")
    site = F.concat(F.lit("http://"), url_host(url))
    target = (
        F.when(F.col("link").contains("://"), F.col("link"))
        .when(F.startswith("link", F.lit("//")), F.concat(F.lit("http:"), "link"))
        .when(F.startswith("link", F.lit("/")), F.concat(site, "link"))
        .otherwise(F.concat(site, F.regexp_extract(F.concat(F.lit("/"), url_path(url)), "^/(/.*/|.*/)?", 1), "link"))
    )
    return (
        pages.select("url", F.explode(F.array(canonical, refresh)).alias("link"))
        .filter((F.col("link") != "") & F.col("url").contains("://"))
        .select("url", target.alias("target"))
    )


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id``, ``url``).

    The longest fitting rule decides. A page without a rule is judged with its aliases, the
    addresses joined to it by ``links`` (``url``, ``target``) in either direction: it is
    blocked if a rule blocks an alias and none allows one, as an explicit allow goes first.
    Otherwise it is allowed. Null urls and urls without ``://`` have no host, rule or alias.
    """
    edges = stage(links.select(_address(F.col("url")).alias("u"), _address(F.col("target")).alias("v")).filter("u != '' and v != ''"), "url-links")
    aliases = connected_components(edges)
    address = F.concat(F.lit("://"), "vertex")
    own = fitting_rule(url_host(address), url_path(address), rules)["verdict"]
    groups = aliases.groupBy("component").agg(F.bool_or(own == "block").alias("blocked"), F.bool_or(own == "allow").alias("allowed"))
    blocked = aliases.join(groups.filter("blocked and not coalesce(allowed, false)"), "component").select("vertex")
    found = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), _address(F.col("url")).alias("address")).withColumn("found", found)
    verdict = F.coalesce(F.col("found.verdict"), F.when(F.col("vertex").isNotNull(), "block").otherwise("allow"))
    return judged.join(small_side(stage(blocked, "url-blocked")), F.col("address") == F.col("vertex"), "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict")
    )


def filter_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    return judge_urls(pages, page_links(pages))
