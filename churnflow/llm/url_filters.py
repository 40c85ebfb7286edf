"""Allow and block rules for page addresses, carried over to the addresses' aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.llm.common import ascii_lower, materialise
from churnflow.llm.components import connected_components

# (verdict, host, start of the path)
RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (lower case) and path of an address; both empty for null or without ``://``."""
    after = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return (ascii_lower(F.regexp_extract(after, r"^([^/?#]*)", 1)),
            F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``struct(verdict, rule)`` of the longest rule that fits, else null.  A rule fits its
    host and all subdomains, where the path starts with the rule's."""
    column = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, h, p in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == h) | host.endswith("." + h)) & path.startswith(p)
        column = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(h + p).alias("rule"))).otherwise(column)
    return column


def _settled(url: Column) -> Column:
    """The address that a site answers with for variants of it: https, no fragment, no
    tracking fields, no slash or ``.html`` at the end."""
    plain = F.regexp_replace(F.regexp_replace(url, r"#.*$", ""), r"([?&])(utm_\w+|ref|fbclid|gclid)=[^&]*", "$1")
    plain = F.regexp_replace(F.regexp_replace(plain, "[?&]+$", ""), r"^http://", "https://")
    return F.regexp_replace(plain, r"(/|/index\.html?|\.html?)$", "")


def alias_links(pages: DataFrame) -> DataFrame:
    """``url, target``: where a page redirects to or names as its canonical address, and the
    settled form of both.  Relative targets are taken from the page's host."""
    html = F.coalesce(F.col("html"), F.lit(""))
    canonical = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
    refresh = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
    site = F.regexp_extract("url", r"^([^/?#]*://[^/?#]*)", 1)
    named = (pages.where("url is not null").select("url", F.explode(F.array(*[
                F.when(F.contains(F.lower(html), F.lit(word)), F.regexp_extract(html, pattern, 1))
                for word, pattern in (("canonical", canonical), ("http-equiv", refresh))])).alias("target"), site.alias("site"))
             .where("target <> ''")
             .select("url", F.when(F.col("target").startswith("/"), F.concat("site", "target"))
                     .otherwise(F.col("target")).alias("target")))
    addresses = pages.select("url").union(named.select("target")).where("url is not null")
    return named.union(addresses.select("url", _settled(F.col("url")).alias("target")))


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    A page that a rule fits gets the longest rule's verdict.  Any other page shares the
    decision on its aliases, the addresses of pages and links that are connected with its own
    by redirects, canonical links and settled forms: allow if a rule allows one of them, else block if a rule blocks
    one, else allow.  Pages with a null url have no aliases and are allowed.  Repeated rows
    are judged alike; columns other than page_id, url and html are ignored.
    """
    rules = RULES if rules is None else rules
    links = materialise(alias_links(pages.select("url", "html")).distinct(), "alias-links")
    # Every address that a page has or names is a ``url`` here.  Settled forms only connect them:
    # without its last slash an address may escape a rule that fits it.
    nodes = links.select("url").distinct()
    ruled = (nodes.select(F.xxhash64("url").alias("node"), matching_rule(*host_and_path(F.col("url")), rules)["verdict"].alias("v"))
             .where("v is not null"))
    groups = connected_components(links.select(F.xxhash64("url"), F.xxhash64("target")), "aliases")
    # Written first, so that Spark can split the join on a group with very many aliases.
    decided = materialise(groups.join(ruled, "node").groupBy("component")
                          .agg(F.min("v").alias("shared")).where("shared = 'block'"), "blocked-aliases")
    blocked = groups.join(decided, "component").select("node", "shared")
    host, path = host_and_path(F.col("url"))
    judged = (pages.select("page_id", F.xxhash64("url").alias("node"), host.alias("host"), path.alias("path"))
              .withColumn("own", matching_rule(F.col("host"), F.col("path"), rules)))
    return judged.join(blocked, "node", "left").select(
        "page_id", "host", "path", "own.rule", F.coalesce("own.verdict", "shared", F.lit("allow")).alias("verdict"))
