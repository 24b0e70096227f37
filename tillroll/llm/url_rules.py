"""Allow and block rules for page addresses, carried over to aliases of a page."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.session import new_run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Query parameters that name where a visit came from, not what is shown.
TRACKING = r"(?<=[?&])(?:utm_[a-z]+|fbclid|gclid)=[^&]*&?"


class Rule(NamedTuple):
    """A decision for a host with all its subdomains and for paths with a prefix."""
    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def _fits(rule: Rule, host: Column, path: Column) -> Column:
    return ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)


def _first(rules: list[Rule], host: Column, path: Column, shown) -> Column:
    """The longest fitting rule as ``shown``; of equally long ones allow comes first."""
    ranked = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict, r))
    fits = [F.when(_fits(rule, host, path), F.lit(shown(rule))) for rule in ranked]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def address(url: Column) -> Column:
    """One spelling for the addresses that show the same page.

    Scheme, fragment, tracking parameters, a leading ``www.`` or ``m.`` and a closing
    slash are left out. Null if there is no host.
    """
    host = F.regexp_replace(host_of(url), r"^(?:www|m)\.(?=[^.]+\.)", "")
    query = F.regexp_replace(F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1), TRACKING, "")
    query = F.regexp_replace(query, r"[?&]$", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), "/$", ""), query))


def _written_out(link: Column) -> Column:
    """An attribute's link with its ``&`` no longer escaped; null if empty."""
    return F.nullif(F.regexp_replace(link, r"(?i)&(?:amp|#0*38|#x0*26);", "&"), F.lit(""))


def declared_target(html: Column) -> Column:
    """The link that a page names as canonical, or else redirects to; null if none."""
    canonical = F.regexp_extract(html, r"""(?i)(<link\b[^>]*\brel=["']?canonical\b[^>]*>)""", 1)
    refresh = F.regexp_extract(html, r"""(?i)(<meta\b[^>]*\bhttp-equiv=["']?refresh\b[^>]*>)""", 1)
    return F.coalesce(
        _written_out(F.regexp_extract(canonical, r"""(?i)\bhref=["']?([^"'\s>]+)""", 1)),
        _written_out(F.regexp_extract(refresh, r"""(?i)\burl=["']?([^"'\s>]+)""", 1)),
    )


def declared_base(html: Column) -> Column:
    """The address that a page's relative links start from, if it names one."""
    base = F.regexp_extract(html, r"""(?i)<base\b[^>]*\bhref=["']?([^"'\s>]+)""", 1)
    return _written_out(base)


def _without_dots(path: Column) -> Column:
    """A path without its ``.`` and ``..`` steps."""
    def step(done: Column, part: Column) -> Column:
        return (
            F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
            .when(part == ".", done)
            .otherwise(F.concat(done, F.array(part)))
        )

    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    return F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/")


def resolved(link: Column, base: Column) -> Column:
    """A link on a page with the address ``base`` as a full address.

    Null for links that lead to no page, such as ``mailto:``, and for relative ones
    without a base.
    """
    site = F.when(host_of(base) != "", F.concat(F.lit("http://"), host_of(base)))
    folder = F.regexp_extract(F.concat(F.lit("/"), F.ltrim(path_of(base), F.lit("/"))), r"^.*/", 0)
    path, rest = F.regexp_extract(link, r"^[^?#]*", 0), F.regexp_extract(link, r"[?#].*", 0)
    return (
        F.when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(site, link))
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(link.rlike("^[^:/?#]+://"), link))
        .when(link.startswith("#"), base)
        .when(link.startswith("?"), F.concat(site, path_of(base), link))
        .otherwise(F.concat(site, _without_dots(F.concat(folder, path)), rest))
    )


def judge_urls(
    pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url",
    html_col: str = "html", redirects: DataFrame | None = None,
) -> DataFrame:
    """Judge every page: the id, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest rule that fits a page decides. Other pages follow their aliases, which
    are joined by canonical links, by redirects that pages declare, and by
    ``redirects`` (two columns of addresses, from and to): one allow rule among them
    allows all, otherwise one block rule blocks all. Pages without any are allowed.
    The rules speak for both ends of a link, whether or not these are among the pages.

    A null address, or one without ``://``, has an empty host and path, fits no rule and
    has no alias. Repeated rows are judged alike. Other columns are ignored. ``rules`` is
    a short list that becomes part of the plan. Addresses are reduced to one row each,
    with the decision of their rules, before they meet the links.
    """
    folder = new_run_dir(pages.sparkSession, "url-rules")
    host, path = F.col("host"), F.col("path")

    def decision(url: Column) -> Column:
        return _first(rules, host_of(url), path_of(url), lambda r: r.verdict)

    (
        pages.select(
            F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"),
            declared_target(F.col(f"`{html_col}`")).alias("link"),
            declared_base(F.col(f"`{html_col}`")).alias("base"),
        )
        .withColumn("host", host_of(F.col("url")))
        .withColumn("path", path_of(F.col("url")))
        .withColumn("base", F.coalesce(resolved(F.col("base"), F.col("url")), "url"))
        .withColumn("link", resolved(F.col("link"), F.col("base")))
        .select(
            "id", "host", "path",
            _first(rules, host, path, lambda r: r.host + r.path).alias("rule"),
            _first(rules, host, path, lambda r: r.verdict).alias("own"),
            address(F.col("url")).alias("address"), address(F.col("link")).alias("target"),
            decision(F.col("link")).alias("target_own"),
        )
        .write.parquet(folder)
    )
    judged = pages.sparkSession.read.parquet(folder)
    links = judged.where("target is not null and address is not null").select("address", "target")
    rulings = judged.select("address", "own").union(
        judged.where("target is not null").select("target", "target_own"))
    if redirects is not None:
        ends = [F.col(f"`{c}`") for c in redirects.columns[:2]]
        links = links.union(redirects.select(*[address(end) for end in ends]))
        for end in ends:
            rulings = rulings.union(redirects.select(address(end), decision(end)))
    groups = connected_components(links)
    # "allow" sorts before "block", so the smallest decision has precedence.
    own = rulings.groupBy("address").agg(F.min("own").alias("own"))
    placed = own.join(groups.withColumnRenamed("node", "address"), "address", "left")
    group = F.coalesce("component", "address")
    decided = placed.where("own is not null").groupBy(group.alias("component")).agg(F.min("own").alias("shared"))
    shared = (
        placed.select("address", group.alias("component")).join(decided, "component").select("address", "shared")
    )
    return judged.join(shared, "address", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule",
        F.coalesce("own", "shared", F.lit("allow")).alias("verdict"),
    )


def parse_rules(lines: str) -> list[Rule]:
    """Rules from lines such as ``block example.org/shop/``."""
    rules = []
    for line in filter(str.strip, lines.splitlines()):
        verdict, place = line.split()
        host, _, path = place.partition("/")
        rules.append(Rule(verdict, host, "/" + path))
    return rules
