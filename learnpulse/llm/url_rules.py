"""Allow and block rules for urls, carried over redirects and canonical links.

A rule names a host, with all its subdomains, and the start of a path.  The
longest rule that fits a url decides.  Urls that no rule fits take the verdict
of their equivalents: pages joined by redirects or declared canonical links
are one page under several names.
"""

from __future__ import annotations

import html
import json
from collections.abc import Callable, Sequence
from html.entities import html5

from pyspark.sql import Column, DataFrame, functions as F

from learnpulse.llm.components import connected_components
from learnpulse.llm.staging import Workspace

#: (verdict, host, start of the path)
Rule = tuple[str, str, str]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Character references by name, and the numbers that stand for another character than their own.
_REFERENCES = json.dumps(html5 | {f"#{n}": html.unescape(f"&#{n};") for n in (0, *range(0x80, 0xA0))})
#: A reference, or what lies between two.  In attributes a name without ``;`` before ``=`` is plain text.
_PIECE = r"(?s)&#[0-9]++;?|&#[xX][0-9a-fA-F]++;?|&[A-Za-z][A-Za-z0-9]*+(?:;|(?!=))|&?[^&]*"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` planned and computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` segments carried out."""
    parts = F.split(path, "/")
    up = lambda kept: F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))
    kept = F.aggregate(
        parts,
        F.array().cast("array<string>"),
        lambda kept, part: F.when(part == "..", up(kept)).when(part == ".", kept).otherwise(F.concat(kept, F.array(part))),
    )
    end = F.when(F.element_at(parts, -1).isin(".", ".."), "/").otherwise("")
    return F.when(path.contains("/."), F.concat(F.array_join(kept, "/"), end)).otherwise(path)


def address_of(url: Column) -> Column:
    """A url without scheme, fragment and dot segments, its host in lower case; null if it has no host."""
    query = F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^?#]*(\?[^#]*)", 1), F.lit(""))
    path = F.when(path_of(url) == "", "/").otherwise(without_dots(path_of(url)))
    return F.when(host_of(url) != "", F.concat(host_of(url), path, query))


def decode_references(value: Column) -> Column:
    """An attribute's value with its character references replaced, as browsers do."""
    named = F.from_json(F.lit(_REFERENCES), "map<string,string>")

    def numbered(code: Column) -> Column:
        own = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
        return F.when((code > 0x10FFFF) | code.between(0xD800, 0xDFFF), "\ufffd").otherwise(own)

    def character(piece: Column) -> Column:
        # Eight digits or more, without leading zeros, are beyond all characters.
        digits = F.regexp_extract(piece, r"^&#[xX]?0*([0-9a-fA-F]*)", 1)
        short = F.when(F.length(digits) > 7, "9999999").when(digits == "", "0").otherwise(digits)
        code = F.when(piece.rlike("^&#[xX]"), F.conv(short, 16, 10)).otherwise(F.conv(short, 10, 10)).cast("long")
        name = F.when(piece.startswith("&#"), F.concat(F.lit("#"), code.cast("string"))).otherwise(F.substring(piece, 2, 40))
        other = F.when(piece.rlike("^&#[xX]?[0-9a-fA-F]"), _once(code, numbered)).otherwise(piece)
        return F.when(piece.startswith("&"), F.coalesce(F.try_element_at(named, name), other)).otherwise(piece)

    pieces = F.regexp_extract_all(value, F.lit(_PIECE), F.lit(0))
    return F.when(value.contains("&"), F.array_join(F.transform(pieces, character), "")).otherwise(value)


def resolve(target: Column, base: Column) -> Column:
    """The url that ``target`` names on a page at ``base``: absolute, or relative in any form."""
    scheme = F.regexp_extract(base, r"(?s)\A(.*?:)//", 1)
    site = F.regexp_extract(base, r"(?s)\A(.*?://[^/?#]*)", 1)
    page = F.concat(site, F.when(path_of(base) == "", "/").otherwise(path_of(base)))
    query = F.regexp_extract(base, r"(?s)\A[^?#]*(\?[^#]*)", 1)
    return (
        F.when(target.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(scheme, target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(page, target))
        .when((target == "") | target.startswith("#"), F.concat(page, query))
        .otherwise(F.concat(F.regexp_extract(page, r"(?s)\A(.*/)", 1), target))
    )


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as struct(size, rule, verdict); null if none does."""
    fitting = [
        F.when(
            ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start),
            F.struct(F.lit(len(rule_host + start)).alias("size"), F.lit(rule_host + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, rule_host, start in rules
    ]
    return F.array_max(F.array(*fitting))


def declared_links(pages: DataFrame) -> DataFrame:
    """(a, b): the addresses of pages and of what they redirect to or name as canonical.

    Reads ``<link rel=canonical>`` and ``<meta http-equiv=refresh>``.  Relative
    targets start from the page's ``<base>``, if it has one, or else its url.
    """
    wanted = r"(?is)(<(?:link\b[^>]*\bcanonical\b|meta\b[^>]*\brefresh\b|base\b[^>]*\bhref\b)[^>]*>)"
    tags = F.regexp_extract_all("html", F.lit(wanted), 1)
    is_base = lambda tag: tag.rlike(r"(?i)\A<base\b")
    target = r"(?is)\b(?:href\s*=|url\s*=)\s*[\"']?\s*([^\"'\s>]+)"
    target_of = lambda tag: _once(F.regexp_extract(tag, target, 1), decode_references)
    tagged = pages.where("url is not null and html is not null").select("url", tags.alias("tags"))
    tagged = tagged.select("url", F.get(F.filter("tags", is_base), F.lit(0)).alias("base"), F.explode("tags").alias("tag"))
    tagged = tagged.where(~is_base(F.col("tag")) & F.col("tag").rlike(target))
    own = F.col("url")
    base = F.when(F.col("base").isNull(), own).otherwise(_once(target_of(F.col("base")), lambda x: resolve(x, own)))
    full = _once(base, lambda start: _once(target_of(F.col("tag")), lambda x: resolve(x, start)))
    links = tagged.select(address_of(own).alias("a"), _once(full, address_of).alias("b"))
    return links.where("a is not null and b is not null")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], links: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``links`` (a, b: as ``address_of`` gives them) defaults to what the pages declare.  A url's own
    rule comes first.  Otherwise an explicit allow among its equivalents wins
    over a block, and a url with neither is allowed.  A null url, or one
    without ``://``, has an empty host and path and is allowed.
    """
    workspace = Workspace(pages.sparkSession, "url-rules")
    links = declared_links(pages) if links is None else links
    same = workspace.save(connected_components(links, workspace), "equivalents")
    named = F.concat(F.lit("http://"), F.col("node"))
    verdicts = same.withColumn("_fit", longest_rule(host_of(named), path_of(named), rules)["verdict"])
    # "allow" sorts before "block", so the least verdict gives allow precedence.
    decided = verdicts.where("_fit is not null").groupBy("component").agg(F.min("_fit").alias("_shared"))
    decided = workspace.save(same.join(decided, "component").select("node", "_shared"), "shared-verdicts")

    judged = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("_own", longest_rule(F.col("host"), F.col("path"), rules))
    judged = judged.join(decided, address_of(F.col("url")) == F.col("node"), "left")
    verdict = F.coalesce(F.col("_own.verdict"), F.col("_shared"), F.lit("allow"))
    return judged.select("page_id", "host", "path", F.col("_own.rule").alias("rule"), verdict.alias("verdict"))
