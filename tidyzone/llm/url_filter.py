"""URL allow and block rules that hold for every address of a page.

A page is reached through many addresses: redirects, canonical links and plain variants such
as a ``www`` host, a trailing slash or tracking parameters.  Addresses that mean the same page
form a connected component, and a decision about one of them holds for all; an explicit
allow rule wins over a block.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyzone.llm.components import components


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains and a path's beginning."""

    verdict: str
    host: str
    path: str


#: A page's own statement of its preferred address, or of where it sends the visitor.
CANONICAL = r"""(?i)<link\b[^>]*\brel=["']?canonical\b[^>]*>"""
REDIRECT = r"""(?i)<meta\b[^>]*\bhttp-equiv=["']?refresh\b[^>]*>"""
HREF = r"""(?i)\bhref=["']?([^"'\s>]+)"""
REFRESH_TO = r"""(?i)\burl=["']?([^"'\s>]+)"""

#: Parameters that tell where a visitor came from, not what the page shows.
TRACKING = "(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"


def host_of(url: Column) -> Column:
    """Host between ``://`` and the path, ASCII upper case lowered; empty without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, letters, letters.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def query_of(url: Column) -> Column:
    """The query with its question mark, without the fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1), F.lit(""))


def page_key(url: Column) -> Column:
    """One name for plain variants of an address; NULL without a host.

    Scheme, ``www`` and ``m`` hosts, fragment, a trailing slash, a page's ``.html`` ending,
    tracking parameters and the order of the others don't count.
    """
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    path = F.regexp_replace(F.regexp_replace(path_of(url), r"/+$", ""), r"\.html?$", "")
    parts = F.split(F.substring(query_of(url), 2, 1 << 30), "&")
    kept = F.array_sort(F.filter(parts, lambda p: (p != "") & ~p.rlike(TRACKING)))
    query = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")
    return F.when(host != "", F.concat(host, path, query))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, else NULL."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict))
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in ordered
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def resolved(page: Column, target: Column) -> Column:
    """Addresses as a browser completes them on a page, without dot segments."""
    site = F.concat(F.lit("http://"), host_of(page))
    folder = F.concat(F.lit("/"), F.regexp_replace(path_of(page), r"^/|[^/]*$", ""))
    full = (
        F.when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(site, path_of(page), target))
        .when(target.startswith("#"), F.concat(site, path_of(page), query_of(page)))
        .otherwise(F.concat(site, folder, target))
    )
    parts = F.aggregate(
        F.split(path_of(full), "/"),
        F.array().cast("array<string>"),
        lambda done, part: F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(part == ".", done)
        .otherwise(F.concat(done, F.array(part))),
    )
    plain = F.concat(F.lit("http://"), host_of(full), F.array_join(parts, "/"), query_of(full))
    return F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target).otherwise(plain)


def stated_links(pages: DataFrame, url: str, html: str) -> DataFrame:
    """``page, target``: page keys joined by a canonical link or a redirect in the page.

    Relative addresses are completed with the page's scheme, host or folder.
    """
    canonical = F.regexp_extract(F.regexp_extract(html, CANONICAL, 0), HREF, 1)
    redirect = F.regexp_extract(F.regexp_extract(html, REDIRECT, 0), REFRESH_TO, 1)
    stated = pages.where(F.col(html).rlike(r"(?i)canonical|http-equiv=.?refresh")).select(
        F.col(url).alias("url"), F.explode(F.array(canonical, redirect)).alias("to")
    )
    return stated.where(F.col("to") != "").select(
        page_key(F.col("url")).alias("page"), page_key(resolved(F.col("url"), F.col("to"))).alias("target")
    )


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], url: str = "url", html: str = "html", default: str = "allow"
) -> DataFrame:
    """``pages`` without their text, with ``host``, ``path``, ``rule`` and ``verdict``.

    A URL that a rule fits gets the longest one's verdict.  Any other gets its component's:
    allow if an allow rule fits one of its addresses, else block if a block rule does, else
    ``default``.  URLs that are NULL or have no host get ``default`` and no rule.  Existing
    columns of the four names are replaced.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    judged = pages.drop(html).withColumns({"host": host, "path": path, "_page": page_key(F.col(url))})
    judged = judged.withColumn("_match", matching_rule(F.col("host"), F.col("path"), rules))
    links = components(stated_links(pages, url, html), "page", "target")
    aliases = links.select(F.col("node").alias("_page"), F.col("component").alias("_group"))
    # Pages with a stated link share their component's name; all others are their own.
    grouped = judged.join(aliases, "_page", "left").withColumn("_group", F.coalesce("_group", "_page"))
    known = grouped.where(F.col("_match").isNotNull() & F.col("_group").isNotNull())
    # "allow" sorts before "block", so the smallest verdict lets an explicit allow win.
    decided = known.groupBy("_group").agg(F.min("_match.verdict").alias("_shared"))
    found = grouped.join(decided, "_group", "left")
    return found.withColumns(
        {
            "rule": F.col("_match.rule"),
            "verdict": F.coalesce("_match.verdict", "_shared", F.lit(default)),
        }
    ).drop("_match", "_shared", "_group", "_page")
