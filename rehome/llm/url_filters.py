"""Allow and block web pages by rules that also reach their aliases.

A rule names a host and the beginning of a path. Pages behind redirects and
canonical links are one page under several addresses: the addresses form
connected components, and a block that hits one of them holds for all, except
for pages that a rule of their own allows.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rehome.llm.components import connected_components
from rehome.llm.staging import set_aside, stage


def _after_scheme(url: Column) -> Column:
    return F.when(F.contains(url, F.lit("://")), F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, ASCII letters in lower case."""
    host = F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path of a URL, without query and fragment; empty if it has none or is no URL."""
    return F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), r"^[^/?#]*([^?#]*)", 1)


def apply_rules(pages: DataFrame, rules: DataFrame, host: str = "host", path: str = "path") -> DataFrame:
    """``pages`` plus ``rule`` and ``rule_verdict`` of the longest rule that fits, else NULL.

    ``rules`` has ``host, path, verdict``. A rule fits its host and all
    subdomains if the page's path starts with the rule's; of equally long ones,
    one that allows wins. Rules are looked up once for every distinct host.
    """
    labels = F.split("_host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = pages.select(F.col(host).alias("_host")).where("_host <> ''").distinct()
    ranked = F.struct((-F.length(F.concat("r.host", "r.path"))).alias("rank"), F.col("r.verdict").alias("verdict"),
                      F.col("r.path").alias("path"), F.concat("r.host", "r.path").alias("rule"))
    known = (hosts.withColumn("_above", F.explode(above)).join(rules.alias("r"), F.col("_above") == F.col("r.host"))
             .groupBy("_host").agg(F.array_sort(F.collect_set(ranked)).alias("_rules")))
    joined = pages.join(known, F.col(host) == F.col("_host"), "left")
    first = F.get(F.filter("_rules", lambda r: F.startswith(F.col(path), r["path"])), F.lit(0))
    return joined.withColumns({"rule": first["rule"], "rule_verdict": first["verdict"]}).drop("_host", "_rules")


def page_address(url: Column) -> Column:
    """Host, path and query: what tells pages apart, whatever the scheme or fragment. An empty path is ``/``."""
    path = F.when((url_path(url) == "") & (url_host(url) != ""), "/").otherwise(url_path(url))
    return F.concat(url_host(url), path, F.regexp_extract(_after_scheme(url), r"\?[^#]*", 0))


def _resolve(target: Column, url: Column) -> Column:
    """The absolute form of a link found on page ``url``."""
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(F.startswith(target, F.lit("//")), F.concat(F.lit("http:"), target))
            .when(F.startswith(target, F.lit("/")), F.concat(F.lit("http://"), url_host(url), target))
            .when(F.startswith(target, F.lit("?")), F.concat(F.lit("http://"), url_host(url), url_path(url), target))
            .when(target != "", F.concat(F.lit("http://"), url_host(url),
                                         F.regexp_replace(F.concat(url_path(url), F.lit("/")), r"[^/]*/$", ""), target)))


def alias_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(a, b)``: addresses of the same page, from its canonical link and immediate redirect.

    Addresses that merely look alike are not linked: one script may serve a whole site, each page by its query.
    """
    url, html = F.col(url_col), F.col(html_col)
    canonical = F.regexp_extract(html, r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    refresh = F.regexp_extract(html, r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0)
    targets = F.array(
        F.regexp_extract(canonical, r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1),
        F.regexp_extract(refresh, r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1))
    linked = pages.select(url.alias("url"), F.explode(F.filter(targets, lambda t: t != "")).alias("target"))
    target = F.replace("target", F.lit("&amp;"), F.lit("&"))
    return linked.select(page_address(F.col("url")).alias("a"), page_address(_resolve(target, F.col("url"))).alias("b")
                         ).where("a <> '' and b <> ''")


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` plus ``host, path, rule, verdict``.

    The verdict is that of the page's longest rule. A page without one is
    blocked if a rule blocks any address that ``links`` (``a, b``) connect with
    it, and allowed otherwise. A URL that is NULL or has no ``://`` has an empty
    host and path, fits no rule and has no aliases. Repeated pages are judged
    alike; existing columns of the added names are replaced.
    """
    pages, restore = set_aside(pages.drop(*[c for c in ("host", "path", "rule", "verdict") if c != url_col]), url_col)
    members = stage(connected_components(links), "page_aliases")
    address = F.concat(F.lit("x://"), F.col("node"))
    blocked = (apply_rules(members.withColumns({"host": url_host(address), "path": url_path(address)}), rules)
               .where("rule_verdict = 'block'").select("component").distinct())
    aliases = members.join(blocked, "component").select(F.col("node").alias("_alias"))
    url = F.col(url_col)
    judged = apply_rules(pages.withColumns({"host": url_host(url), "path": url_path(url)}), rules)
    verdict = F.coalesce("rule_verdict", F.when(F.col("_alias").isNotNull(), "block"), F.lit("allow"))
    return restore(judged.join(aliases, page_address(url) == F.col("_alias"), "left")
                   .withColumn("verdict", verdict).drop("rule_verdict", "_alias"))
