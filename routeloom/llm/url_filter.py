"""Allow or block pages by URL, including URL aliases from redirects and canonical links."""

import re
from collections.abc import Iterator
from contextlib import suppress
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.llm.support.batches import decode_utf8, map_batches, slices
from routeloom.llm.support.components import connected_components
from routeloom.llm.support.frames import (
    broadcast_if_small,
    stored,
    text_bytes,
    temp_column_name,
)

RULE_SCHEMA = "host string, path string, verdict string"

# Captures the host, path and query of a URL.
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_META_REFRESH_RE = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?+['"]?([^'"]+)""", re.IGNORECASE
)

_TAG_TAIL_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>?"""
# HTML to skip: text, comments, raw text elements, and all tags other than base, link and meta.
_NON_LINK_PATTERNS = (
    r"[^<]++",
    r"<!--.*?(?:-->|\Z)",
    r"<(?![a-z])",
    *(
        rf"<{name}[\s>].*?(?:</{name}|\Z)"
        for name in ("script", "style", "textarea", "title")
    ),
    rf"<(?!(?:base|link|meta)[\s/]){_TAG_TAIL_PATTERN}",
)
# Skipping that content in one regex match is much faster than tokenizing it with the HTML parser.
_NEXT_LINK_TAG_RE = re.compile(
    rf"(?ais)(?:{'|'.join(_NON_LINK_PATTERNS)})*+(<{_TAG_TAIL_PATTERN})?"
)


def apply_url_rules(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `alias_group` to a DataFrame with a `url` column.

    `rules` follows `RULE_SCHEMA`, with the verdicts `allow` and `block`. A rule matches its host and
    all subdomains by path prefix. The longest match takes precedence, and ties resolve to `allow`.
    `links` has two columns of URLs for the same page, from `extract_page_links` or a crawler's
    redirect log. These URLs need not appear in `pages`, and may form chains and cycles. Scheme and
    fragment are ignored when comparing URLs. `alias_group` is the smallest normalized URL in a
    connected component.

    A direct rule match always takes precedence. Without one, a page is blocked if at least one alias
    is blocked by a rule and none is allowed by a rule; otherwise it is allowed. A URL that is null or
    lacks `://` has an empty host and path, and no rule or alias. Every row gets a verdict, including
    duplicates.
    """
    links = stored(links.toDF("url", "target"))
    urls = pages.select("url").union(links.select(F.explode(F.array("url", "target"))))
    rule_matches = stored(
        _match_longest_rules(
            urls.select(_extract_host("url"), _path("url")).distinct(), rules
        )
    )
    groups = connected_components(
        links.select(
            _normalize_url("url").alias("one"), _normalize_url("target").alias("other")
        )
    )

    direct_col = temp_column_name()
    group_col = temp_column_name()
    direct_matches = rule_matches.select(F.struct("*").alias(direct_col))
    group_verdicts = stored(
        _resolve_group_verdicts(groups, links, rule_matches).select(
            F.struct("*").alias(group_col)
        )
    )
    joined = pages.join(
        direct_matches,
        (_extract_host("url") == F.col(direct_col).host)
        & (_path("url") == F.col(direct_col).path),
        "left",
    ).join(group_verdicts, _normalize_url("url") == F.col(group_col).node, "left")
    output_columns = {
        "host": _extract_host("url"),
        "path": _path("url"),
        "rule": F.col(direct_col).rule,
        "verdict": F.coalesce(
            F.col(direct_col).verdict, F.col(group_col).verdict, F.lit("allow")
        ),
        "alias_group": F.col(group_col).component,
    }
    return joined.withColumns(output_columns).drop(direct_col, group_col)


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return `url` and `target` for each canonical link and meta refresh redirect in the `html` column.

    Relative targets are resolved against the page's first `base` tag, falling back to its URL.
    Comments, scripts, malformed targets and null pages are skipped.
    """
    candidates = pages.filter(
        F.col("url").contains("://") & F.col("html").rlike("(?i)canonical|refresh")
    )
    encoded_pages = candidates.select(
        text_bytes("url").alias("url"), text_bytes("html").alias("html")
    )
    return map_batches(encoded_pages, _parse_links, "url string, target string")


def _extract_host(url_col: str) -> Column:
    return _ascii_lower(
        F.coalesce(F.regexp_extract(url_col, _URL_PATTERN, 1), F.lit(""))
    ).alias("host")


def _path(url_col: str) -> Column:
    return F.coalesce(F.regexp_extract(url_col, _URL_PATTERN, 2), F.lit("")).alias(
        "path"
    )


def _normalize_url(url_col: str) -> Column:
    path = F.when(_path(url_col) == "", "/").otherwise(_path(url_col))
    return F.when(
        _extract_host(url_col) != "",
        F.concat(
            _extract_host(url_col), path, F.regexp_extract(url_col, _URL_PATTERN, 3)
        ),
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _match_longest_rules(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `verdict` for each `host` and `path` with a match.

    Each pair is looked up once per distinct prefix length in its domains' rules, rather than once per rule.
    """
    rules = stored(
        rules.filter(F.col("verdict").isin("allow", "block") & (F.col("host") != ""))
        .select(
            _ascii_lower(F.col("host")).alias("domain"),
            F.coalesce("path", F.lit("")).alias("prefix"),
            "verdict",
        )
        .distinct()
    )
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_depth + 1)))
    )
    prefix_lengths = rules.select(
        "domain", F.length("prefix").alias("length")
    ).distinct()
    matches = (
        host_paths.withColumn("domain", F.explode(domains))
        .join(
            broadcast_if_small(prefix_lengths, F.octet_length("domain") + 32), "domain"
        )
        .withColumn("prefix", F.left("path", "length"))
        .join(
            broadcast_if_small(
                rules, F.octet_length(F.concat("domain", "prefix")) + 48
            ),
            ["domain", "prefix"],
        )
        .withColumn("rule", F.concat("domain", "prefix"))
    )
    best_match = F.min(F.struct(-F.length("rule"), "verdict", "rule")).alias("winner")
    return (
        matches.groupBy("host", "path")
        .agg(best_match)
        .select("host", "path", "winner.rule", "winner.verdict")
    )


def _resolve_group_verdicts(
    groups: DataFrame, links: DataFrame, rule_matches: DataFrame
) -> DataFrame:
    """Return each linked URL with its alias group and the group's `verdict`, null if no member matches a rule."""
    linked_urls = links.select(F.explode(F.array("url", "target")).alias("url"))
    host_paths = linked_urls.select(
        _normalize_url("url").alias("node"), _extract_host("url"), _path("url")
    ).distinct()
    any_allowed = F.bool_or(F.col("verdict") == "allow")
    verdicts = (
        host_paths.join(rule_matches, ["host", "path"])
        .join(groups, "node")
        .groupBy("component")
        .agg(F.when(any_allowed, "allow").otherwise("block").alias("verdict"))
    )
    return groups.join(stored(verdicts), "component", "left")


def _parse_links(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in slices(batches, "html"):
        pages = zip(decode_utf8(batch["url"]), decode_utf8(batch["html"]))
        yield [
            (url, target)
            for url, html in pages
            for target in _extract_link_targets(url, html)
        ]


def _extract_link_targets(url: str, html: str) -> Iterator[str]:
    parser = _LinkParser()
    parser.feed("".join(_NEXT_LINK_TAG_RE.findall(html)))
    with suppress(ValueError):
        url = urljoin(url, parser.base)
    for target in dict.fromkeys(parser.targets):
        with suppress(ValueError):
            yield urljoin(url, target)


class _LinkParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.base, self.targets = "", []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: (value or "").strip() for name, value in reversed(attrs)}
        if tag == "base":
            self.base = self.base or attributes.get("href", "")
        elif (
            tag == "link"
            and "canonical" in attributes.get("rel", "").lower().split()
            and attributes.get("href")
        ):
            self.targets.append(attributes["href"])
        elif tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            if redirect := _META_REFRESH_RE.match(attributes.get("content", "")):
                self.targets.append(redirect[1].strip())
