"""Block and allow decisions for web pages, shared by all addresses of a page.

Rules name a host and the start of a path.  A page that no rule names is
blocked if one of its aliases is: addresses that redirect to each other or
name each other as canonical, over any number of steps.
"""

from __future__ import annotations

import html as markup
import re
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.textblocks import write_table
from tessera.session import ship_code_of

ALLOW, BLOCK = "allow", "block"

# Comments and scripts are skipped; of other tags only links and meta data matter.
_TAGS = re.compile(r"<!--.*?-->|<script\b.*?</script\s*>|<(link|meta)\b([^>]*)>", re.I | re.S)
_ATTRIBUTES = re.compile(r"""([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_REFRESH = re.compile(r"\s*[\d.]+\s*[;,]\s*url\s*=\s*['\"]?([^'\"]*)", re.I)


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, ``?`` or ``#``, in lower case; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _address(url: Column) -> Column:
    """One name for the addresses that differ in scheme, case of the host or fragment only."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    path = url_path(url)
    return F.concat(url_host(url), F.when(path == "", "/").otherwise(path), query)


def declared_aliases(url: str, page: str) -> Iterator[str]:
    """Where a page says that it lives or has moved to."""
    for name, inside in _TAGS.findall(page):
        found = {key.lower(): markup.unescape(a or b or c) for key, a, b, c in _ATTRIBUTES.findall(inside)}
        target = None
        if name.lower() == "link" and "canonical" in found.get("rel", "").lower().split():
            target = found.get("href")
        elif name.lower() == "meta" and found.get("http-equiv", "").strip().lower() == "refresh":
            refresh = _REFRESH.match(found.get("content", ""))
            target = refresh and refresh[1]
        if target and target.strip():
            try:
                yield urljoin(url, target.strip())
            except ValueError:  # not an address
                continue


def _find_aliases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [(url, other) for url, page in zip(batch["url"], batch["html"]) for other in declared_aliases(url, page)]
        yield pd.DataFrame(found, columns=["url", "other"])


def page_links(pages: DataFrame) -> DataFrame:
    """Canonical links and redirects inside pages (url, html): url, other."""
    ship_code_of(pages.sparkSession, page_links)
    hinted = pages.where("url is not null and html rlike '(?i)canonical|http-equiv'").select("url", "html")
    return hinted.mapInPandas(_find_aliases, "url string, other string")


def _matching_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule for each different (host, path) that has one; of equal ones, allow."""
    labels = F.split("host", r"\.")
    # A rule's host has few labels, so only so many endings of a host can match.
    deepest = rules.agg(F.max(F.size(labels))).first()[0] or 1
    endings = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest))),
                          lambda n: F.array_join(F.slice(labels, -n, n), "."))
    named = rules.select(F.col("host").alias("under"), F.col("path").alias("start"), "verdict")
    return (places.select("host", "path").distinct().withColumn("under", F.explode(endings))
            .join(named, "under").where(F.col("path").startswith(F.col("start")))
            .select("host", "path", F.concat("under", "start").alias("rule"), "verdict")
            .groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("length"), (F.col("verdict") == ALLOW).alias("allows"),
                                                        "rule", "verdict")).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """The verdict on every page: page_id, host, path, rule, verdict.

    ``pages``: page_id, url, html; ``rules``: host, path, verdict (``allow``
    or ``block``); ``redirects`` (url, other), if given, adds links that a
    crawler saw.  Other columns are ignored.  A rule fits its host and all
    subdomains if the path starts with its path; the longest decides, and
    of equal ones the one that allows.  A page without a rule is blocked if
    a rule blocks any of its aliases, and allowed otherwise; a rule that
    allows a page holds whatever its aliases are.  Null urls and those
    without ``://`` have no host, path or alias, and are allowed.  Repeated
    rows stay.
    """
    url = F.col("url")
    judged = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), _address(url).alias("address"))
    links = page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "other"))
    links = write_table(links.where("url like '%://%' and other like '%://%'").distinct(), "page-links")

    groups = connected_components(links.select(_address(url).alias("a"), _address(F.col("other")).alias("b")))
    places = links.select(F.explode(F.array("url", "other")).alias("url")).select(
        _address(url).alias("node"), url_host(url).alias("host"), url_path(url).alias("path")).distinct()
    members = groups.union(groups.select("component", "component").distinct())
    blocked = (places.join(_matching_rules(places, rules).where(F.col("verdict") == BLOCK), ["host", "path"], "left_semi")
               .join(members, "node").select("component").distinct())
    aliases = members.join(blocked, "component", "left_semi").select(F.col("node").alias("address")).distinct()

    ruled = judged.join(_matching_rules(judged, rules), ["host", "path"], "left")
    return (ruled.join(aliases.withColumn("by_alias", F.lit(BLOCK)), "address", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", "by_alias", F.lit(ALLOW)).alias("verdict")))
