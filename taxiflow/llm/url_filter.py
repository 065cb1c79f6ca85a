"""Allow and block decisions for URLs, shared between redirect-equivalent addresses.

Rules name a host and a path prefix and fit the host's subdomains too; the
longest fitting rule decides.  URLs that no rule fits follow their aliases:
addresses joined by redirects and canonical links form connected components,
and a block of one member reaches the others unless some member is allowed
by a rule of its own.  Everything is joins and aggregates over distinct
addresses, so a host with a large share of all pages costs no more than its
distinct addresses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxiflow.llm.components import connected_components
from taxiflow.llm.staging import staged

#: Query parameters that only say where a visit came from; sites redirect to the address without them.
TRACKING = r"(?i)(^|&)(utm_[a-z]+|gclid|fbclid|ref)=[^&]*"
#: Subdomains that serve the same pages to other devices.
MIRRORS = r"^(?:www|m|mobile|amp)\.(?=[^.]+\.[^.]+)"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""

BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
#: Character references that URLs in HTML attributes hold; `&amp;` comes last, so nothing is decoded twice.
ENTITIES = {"&quot;": '"', "&#39;": "'", "&#x27;": "'", "&#x2F;": "/", "&#47;": "/", "&#61;": "=", "&#38;": "&", "&#x26;": "&", "&amp;": "&"}


def resolved(target: str, host: str, path: str, query: str) -> str:
    """SQL for the URL that a link leads to from the page at host, path and query; null for mailto: and the like."""
    return f"""CASE WHEN {target} RLIKE '^[A-Za-z][A-Za-z0-9+.-]*://' THEN {target}
                    WHEN {target} RLIKE '^[A-Za-z][A-Za-z0-9+.-]*:' THEN NULL
                    WHEN startswith({target}, '//') THEN concat('http:', {target})
                    WHEN startswith({target}, '/') THEN concat('http://', {host}, {target})
                    WHEN startswith({target}, '?') THEN concat('http://', {host}, {path}, {target})
                    WHEN {target} = '' OR startswith({target}, '#') THEN concat('http://', {host}, {path}, '?', {query})
                    ELSE concat('http://', {host}, '/', regexp_extract({path}, '(?s)^/(.*/)?', 1), {target})
               END"""


#: SQL for `path` with its `.` and `..` segments carried out.
WITHOUT_DOTS = """CASE WHEN instr(path, '/.') = 0 THEN path
                       ELSE concat('/', array_join(aggregate(
                           split(substr(regexp_replace(path, '(/[.][.]?)$', '$1/'), 2), '/'), cast(array() AS array<string>),
                           (kept, s) -> CASE WHEN s = '..' THEN slice(kept, 1, greatest(size(kept) - 1, 0))
                                             WHEN s = '.' THEN kept
                                             ELSE array_append(kept, s) END), '/'))
                  END"""


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """(host, path, query): empty strings for a null url or one without `://`.

    The host runs from the first `://` to `/`, `?`, `#` or the end, A-Z
    lower-cased; the path from there to `?`, `#` or the end.
    """
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    query = F.regexp_extract(rest, r"^[^?#]*\?([^#]*)", 1)
    return host, path, query


def _address(host: str, path: str, query: str) -> str:
    """SQL for the string that names an address: scheme and fragment play no part."""
    return f"concat({host}, {path}, CASE WHEN {query} = '' THEN '' ELSE concat('?', {query}) END)"


def with_address(pages: DataFrame, url: str = "url") -> DataFrame:
    """`pages` with host, path and address (empty for a url without a host)."""
    host, path, query = url_parts(F.col(url))
    return (
        pages.withColumns({"host": host, "path": path, "query": query})
        .withColumn("address", F.expr(_address("host", "path", "query")))
        .drop("query")
    )


def alias_edges(pages: DataFrame) -> DataFrame:
    """(a, b) addresses that lead to one another, from pages (url, html).

    Sources are canonical links and refresh redirects in a page, and the
    redirects that sites use by convention, from pages and from link targets:
    away from mirror subdomains, usual ports, tracking parameters and a
    trailing slash.  Relative links resolve against the page's base or address.
    """
    def link(word: str, pattern: str) -> Column:
        text = F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for entity, sign in ENTITIES.items():
            text = F.replace(text, F.lit(entity), F.lit(sign))
        return F.when(F.instr(F.lower("html"), word) > 0, text)

    own = [c.alias(name) for c, name in zip(url_parts(F.col("url")), ("host", "path", "query"), strict=True)]
    linked = pages.select(
        *own, link("<base", BASE).alias("base"),
        F.array_compact(F.array(link("canonical", CANONICAL), link("http-equiv", REFRESH))).alias("targets"),
    ).where("host <> ''")
    # Links are relative to the page's base, if it names one; the page itself is always among the addresses.
    based = linked.withColumn("base", F.expr(f"coalesce({resolved('base', 'host', 'path', 'query')}, {resolved(chr(39) * 2, 'host', 'path', 'query')})"))
    from_base = [c.alias(name) for c, name in zip(url_parts(F.col("base")), ("base_host", "base_path", "base_query"), strict=True)]
    page = F.expr(_address("host", "path", "query")).alias("a")
    urls = based.select(page, "targets", *from_base, F.expr(resolved("''", "host", "path", "query")).alias("page")).select(
        "a", F.explode(F.expr(f"array_append(transform(targets, t -> {resolved('t', 'base_host', 'base_path', 'base_query')}), page)")).alias("url")
    )
    host, path, query = url_parts(F.col("url"))
    return (
        urls
        .select("a", host.alias("host"), path.alias("path"), query.alias("query"))
        .where("host <> ''")
        .withColumn("path", F.expr(WITHOUT_DOTS))
        .select(
            "a",
            F.expr(_address("host", "path", "query")).alias("b"),
            F.regexp_replace(F.regexp_replace("host", MIRRORS, ""), ":(80|443)$", "").alias("host"),
            F.regexp_replace("path", "/+$", "").alias("path"),
            F.regexp_replace(F.regexp_replace("query", TRACKING, ""), "^&", "").alias("query"),
        )
        .select("a", "b", F.expr(_address("host", "path", "query")).alias("c"))
        .selectExpr("inline(array(struct(a, b), struct(b AS a, c AS b)))")
        .where("a <> b")
        .distinct()
    )


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """(address, rule, verdict) for the addresses (address, host, path) that some rule fits.

    `rules` has host, path and verdict.  The rule with the longest host and
    path wins; between equal ones allow does.
    """
    listed = rules.selectExpr("host AS suffix", "path AS prefix", "verdict")
    suffixes = addresses.where("host <> ''").select(
        "address", "path",
        F.expr("""explode(transform(sequence(1, size(split(host, '[.]'))),
                  i -> substring_index(host, '.', -i)))""").alias("suffix"),
    )
    return (
        suffixes.join(listed, "suffix")
        .where("startswith(path, prefix)")
        .groupBy("address")
        .agg(F.expr("""max(struct(length(suffix) + length(prefix) AS size, verdict = 'allow' AS allowed,
                                  concat(suffix, prefix) AS rule, verdict))""").alias("best"))
        .select("address", "best.rule", "best.verdict")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, edges: DataFrame) -> DataFrame:
    """`pages` (url, ...) with host, path, rule and verdict (`allow` or `block`).

    `edges` has (a, b) address pairs as from `alias_edges`; its ends are
    judged even where no page has that address.  A page whose url is null or
    has no host fits no rule, has no alias and is allowed.
    """
    parted = with_address(pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"), "url"))
    components = staged(connected_components(edges), "aliases")
    members = components.select(F.col("node").alias("address"), "component").unionByName(
        components.selectExpr("component AS address", "component").distinct()
    )
    known = parted.select("address").unionByName(members.select("address")).distinct()
    host, path, _ = url_parts(F.concat(F.lit("http://"), F.col("address")))
    ruled = staged(match_rules(known.select("address", host.alias("host"), path.alias("path")), rules), "ruled")
    groups = (
        members.join(ruled, "address")
        .groupBy("component")
        .agg(F.expr("bool_or(verdict = 'block') AND NOT bool_or(verdict = 'allow')").alias("blocked"))
        .where("blocked")
    )
    reached = members.join(groups, "component").select("address", "blocked")
    decided = ruled.join(reached, "address", "full").selectExpr("address", "rule", "coalesce(verdict, 'block') AS verdict")
    return parted.join(decided, "address", "left").select(
        "page.*", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")
    )


def rule_table(pages: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rules (verdict, host, path) as a table for `judge_urls`."""
    return pages.sparkSession.createDataFrame(list(rules), "verdict string, host string, path string")
