"""Allowing and blocking pages by rules on their urls and on those of their aliases.

A rule names a host and the start of a path; it holds for the host's subdomains too, and the
longest rule that fits a url decides. Pages without a rule take over blocks from their
aliases: urls that redirect to each other, name each other as canonical, or differ only in
scheme, port, query tracking, fragment or the like. Aliases are the connected components over
those links. A page that a rule allows stays allowed, whatever its aliases are.

All of it is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.components import components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A page's own statements of its address: a canonical link or an immediate redirect.
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


class Rule(NamedTuple):
    """``verdict`` (allow or block) for ``host``, its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def deciding_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of rule (host and path) and verdict; else null."""
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def plain_address(url: Column) -> Column:
    """One form for urls that lead to the same page; null without a host.

    Leaves out the scheme, default ports, a leading ``www.`` or ``m.``, the fragment, query
    parameters for tracking, and a slash or ``.html`` at the end.
    """
    host = F.regexp_replace(F.regexp_replace(host_of(url), r":(80|443)\z", ""), r"\A(www|m)\.", "")
    path = F.regexp_replace(path_of(url), r"(\.html?|/)\z", "")
    query = F.regexp_extract(F.regexp_extract(url, r"(?s)\A[^#]*", 0), r"(?s)\?(.*)\z", 1)
    query = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(r"\A(utm_[^=]*|ref|fbclid|gclid)(=|\z)"))), "&")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def resolved(target: Column, url: Column) -> Column:
    """Where a link ``target`` on the page ``url`` leads, as a whole url; null if to no page of the web."""
    target = F.regexp_replace(F.trim(target), "&(amp|#38|#x26);", "&")
    site = F.regexp_extract(url, r"(?s)\A(.*?://[^/?#]*)", 1)
    page = F.regexp_extract(url, r"(?s)\A[^?#]*", 0)
    folder = F.regexp_extract(path_of(url), r"(?s)\A(.*/)?", 0)
    path = F.when(target.startswith("/"), target).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), target))
    # Dots name the same folder and the one above it, but not in a query.
    steps = F.split(F.regexp_extract(path, r"(?s)\A[^?#]*", 0), "/")
    walked = F.aggregate(
        F.slice(steps, 2, F.greatest(F.size(steps) - 1, F.lit(0))),
        F.expr("CAST(array() AS ARRAY<STRING>)"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(step == ".", done).otherwise(F.array_append(done, step)),
    )
    below = F.concat(site, F.lit("/"), F.array_join(walked, "/"), F.regexp_extract(path, r"(?s)[?#].*\z", 0))
    return (
        F.when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), F.when(target.contains("://"), target))
        .when((target == "") | target.startswith("#"), url)
        .when(target.startswith("?"), F.concat(page, target))
        .otherwise(below)
    )


def redirect_links(pages: DataFrame) -> DataFrame:
    """Links (url, target) that pages (url, html) state about their own address.

    Targets are resolved as a browser does: against the page's site, folder or path. A page's
    ``base`` element isn't looked at.
    """
    url = F.col("url")
    found = pages.where("html IS NOT NULL AND contains(url, '://')").select(url, F.explode(F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1))).alias("target"))
    return found.where("target <> ''").select("url", resolved(F.col("target"), url).alias("target")).where("target IS NOT NULL").distinct()


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The verdict on every page.

    ``pages`` has page_id and url, ``links`` url and target (redirects and canonical links,
    also of urls that are no pages; either may be empty). Returns a row for each page: page_id,
    url, host, path, rule (host and path of the deciding rule, or null), verdict (allow or
    block) and blocked_aliases, the number of distinct addresses by which a page without a rule is blocked.

    A rule decides where one fits. Otherwise a page is blocked if a rule blocks one of its
    aliases, and allowed if not. Null urls and urls without ``://`` have an empty host and
    path, no rule and no aliases, and are allowed.
    """
    url = F.col("url")
    judged = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"))
    judged = judged.withColumn("found", deciding_rule(F.col("host"), F.col("path"), rules)).withColumn("address", F.xxhash64(plain_address(url)))
    target = F.col("target")
    ends = links.select(F.xxhash64(plain_address(url)).alias("a"), F.xxhash64(plain_address(target)).alias("b"), "target", plain_address(url).alias("x"), plain_address(target).alias("y"))
    ends = ends.where("x IS NOT NULL AND y IS NOT NULL")
    joined = components(ends.select("a", "b"))
    blocked = judged.where("found.verdict = 'block'").select("address").unionByName(
        ends.where(deciding_rule(host_of(target), path_of(target), rules)["verdict"] == "block").select(F.col("b").alias("address"))
    )
    blocked = blocked.distinct().join(joined.withColumnRenamed("node", "address"), "address", "left")
    blocked = blocked.groupBy(F.coalesce("component", "address").alias("group")).agg(F.count("*").alias("aliases"))
    # Only pages without a rule ask their aliases.
    open_pages = judged.where("found IS NULL AND host <> ''").select("address").distinct()
    open_pages = open_pages.join(joined.withColumnRenamed("node", "address"), "address", "left").select("address", F.coalesce("component", "address").alias("group"))
    taken = open_pages.join(blocked, "group").select("address", "aliases")
    result = judged.join(taken, "address", "left")
    return result.select(
        "page_id",
        "url",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.expr("coalesce(found.verdict, IF(aliases > 0 AND host <> '', 'block', 'allow'))").alias("verdict"),
        F.expr("IF(found IS NULL AND host <> '', coalesce(aliases, 0L), 0L)").alias("blocked_aliases"),
    )
