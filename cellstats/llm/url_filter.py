"""URL block and allow decisions that hold for every alias of a page.

Rules decide by host and path.  Pages that no rule fits take the decision of their aliases: the
addresses they are connected with through redirects and canonical links.  An explicit allow
rule anywhere among the aliases wins over any block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstats.llm.components import connected_components
from cellstats.session import Stages

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _address(url: Column) -> Column:
    """Host, path and query: the same page whatever the scheme and fragment.  An empty path is the same as /."""
    rest = F.regexp_extract(_after_scheme(url), "^[^/?#]*([^#]*)", 1)
    return F.when(_after_scheme(url) == "", "").otherwise(F.concat(host_of(url), F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))))


def _decoded(attribute: Column) -> Column:
    """An HTML attribute's value: character references of marks that URLs and attributes hold are replaced."""
    for mark, name in (("'", "apos"), ('"', "quot"), ("<", "lt"), (">", "gt"), ("/", "sol"), (":", "colon"), ("?", "quest"), ("=", "equals"),
                       ("#", "num"), ("%", "percnt"), ("&", "amp")):
        attribute = F.regexp_replace(attribute, f"(?i)&(?:{name}|#0*{ord(mark)}|#x0*{ord(mark):x});", mark)
    return attribute


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Of the (verdict, "host/path") rules the longest that fits, as a struct (rule, verdict); else null.

    A rule fits its host and all subdomains, if the path starts with the rule's.  Of two rules of
    one length, allow wins.  The list is part of the query plan, so keep it to some hundred rules.
    """
    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)

    ordered = sorted(rules, key=lambda r: (-len(r[1]), r[0]))
    return F.coalesce(*(F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))) for verdict, rule in ordered))


def _resolved(to: Column, page: Column) -> Column:
    """The URL that the link target ``to`` stands for on ``page``; empty if it names a scheme but no host."""
    path, own = path_of(page), F.regexp_extract(to, "^[^?#]*", 0)
    full = (F.when(own == "", path).when(own.startswith("/"), own)
            .otherwise(F.concat(F.regexp_extract(F.concat(F.lit("/"), F.substring(path, 2, F.length(path))), "^.*/", 0), own)))
    steps = F.aggregate(F.split(F.regexp_replace(full, r"(/\.\.?)$", "$1/"), "/"), F.array().cast("array<string>"), lambda done, step: (
        F.when(step == ".", done).when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.concat(done, F.array(step)))))
    return (F.when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), to).when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), "")
            .when(to.startswith("//"), F.concat(F.lit("http:"), to)).when(to.startswith("#"), page)
            .otherwise(F.concat(F.lit("http://"), host_of(page), F.array_join(steps, "/"), F.regexp_extract(to, "[?#].*", 0))))


def declared_links(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """(a, b): each page's address and the one it names as canonical or sends its readers to."""
    html = F.col(html_col).cast("string")
    canonical = F.regexp_extract(html, r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(html, r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    links = pages.select(F.col(url_col).cast("string").alias("url"), F.explode(F.array(canonical, refresh)).alias("to")).where("to != ''")
    links = links.withColumn("to", _decoded(F.col("to")))
    return links.select(_address(F.col("url")).alias("a"), _address(_resolved(F.col("to"), F.col("url"))).alias("b")).where("a != '' and b != ''")


def judged_pages(pages: DataFrame, id_col: str, url_col: str, html_col: str, rules: Sequence[tuple[str, str]],
                 redirects: DataFrame | None = None) -> DataFrame:
    """Per row: ``id_col``, host, path, rule (null if none fits) and verdict, allow or block.

    ``redirects`` adds (from, to) URL pairs to the links that the pages declare.  URLs that are
    null or have no :// get an empty host and path, and are allowed.
    """
    links = declared_links(pages, url_col, html_col)
    if redirects is not None:
        start, end = redirects.columns
        links = links.unionByName(redirects.select(_address(F.col(start)).alias("a"), _address(F.col(end)).alias("b")).where("a != '' and b != ''"))
    url = F.col(url_col).cast("string")
    with Stages(pages.sparkSession, "url_filter") as stages:
        aliases = connected_components(links, stages)
        node = F.concat(F.lit("http://"), F.col("node"))
        ruled = aliases.withColumn("verdict", matching_rule(host_of(node), path_of(node), rules)["verdict"])
        groups = ruled.groupBy("component").agg(F.min("verdict").alias("group_verdict"))  # allow sorts before block
        inherited = stages.save(aliases.join(groups.where("group_verdict is not null"), "component").select(F.col("node").alias("address"), "group_verdict"),
                                "inherited", keep=True)
    rows = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"), _address(url).alias("address"),
                        matching_rule(host_of(url), path_of(url), rules).alias("own"))
    return rows.join(inherited, "address", "left").select(
        id_col, "host", "path", F.col("own.rule").alias("rule"), F.coalesce("own.verdict", "group_verdict", F.lit("allow")).alias("verdict"))
