"""URL filtering by a path-template tree per host.

Hand-written rules decide what they cover. A tree decides the rest. It learns from
labels on the urls: what a page shows by its text and the words in its host's name, or
else the verdict of the rule that covers it. Paths become templates: segments that carry
digits, or are very long, turn into wildcards. Level by level, branches of one parent
whose labelled urls are blocked equally often, as far as their numbers can tell, are
merged into a wildcard branch. A url is blocked if the smoothed share of blocked urls
under its template reaches a limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.storage import saved
from corpuskit.llm.texts import UPPER
from corpuskit.sources.tables import read_table


class UrlRule(NamedTuple):
    """Covers a host and its subdomains where the url's path starts with ``path``."""

    host: str
    path: str
    verdict: str

    def covers(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


RULES = (
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
)
#: Words in a host's name, between dots and hyphens, that speak for advertising, gambling, pills or adult pages.
SPAM_WORDS = (
    "ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "pills", "poker", "porn", "sex", "spam", "viagra", "warez", "xxx",
)
#: Runs of symbols to each word of a page's text from which it counts as junk.
JUNK_FROM = 0.1
#: Path segments that a template keeps apart at least; see ``tree_depth``.
DEPTH = 4
LONGEST_SEGMENT = 40
#: Made-up labelled urls of each template, and the share of them that is blocked.
PRIOR_URLS, PRIOR_BLOCKED = 4.0, 0.2
BLOCK_FROM = 0.5
#: Standard deviations by which a branch may differ from its siblings and still be merged.
ALIKE = 2.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://`` or for null."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER.decode(), UPPER.lower().decode()), path


def rule_for(host: Column, path: Column, rules: Sequence[UrlRule], answer: str) -> Column:
    """A text about the longest rule that covers a url: its verdict, or host and path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        text = rule.verdict if answer == "verdict" else rule.host + rule.path
        found = F.when(rule.covers(host, path), text).otherwise(found)
    return found


def page_label(host: Column, html: Column) -> Column:
    """What a page shows about itself: block, allow, or null where it has no text to tell by.

    Block if its host's name has one of SPAM_WORDS, or if its text, without markup,
    scripts and styles, is full of symbol runs.
    """
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?(</\1\s*>|\z)", " ")
    text = F.replace(F.regexp_replace(text, "<[^>]*>", " "), F.lit("&amp;"), F.lit("&"))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    junk = F.regexp_count(text, F.lit("[#*$%&|]{3,}")) >= JUNK_FROM * words
    spam_name = host.rlike(rf"(^|[.-])({'|'.join(SPAM_WORDS)})([.-]|$)")
    return F.when(spam_name | ((words > 0) & junk), "block").when(words > 0, "allow")


def tree_depth(rules: Sequence[UrlRule]) -> int:
    """Path segments that templates keep apart; deeper ones are one wildcard.

    One more than the deepest rule has, so what a rule covers and what lies beside it
    don't share a template.
    """
    return max([DEPTH, *(len([s for s in r.path.split("/") if s]) + 1 for r in rules)])


def path_template(path: Column, depth: int = DEPTH) -> Column:
    """The segments of a path, with ``*`` for variable ones and for all beyond ``depth``."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    general = F.transform(segments, lambda s: F.when(s.rlike("[0-9]") | (F.length(s) > LONGEST_SEGMENT), "*").otherwise(s))
    return F.when(F.size(general) > depth, F.concat(F.slice(general, 1, depth), F.array(F.lit("*")))).otherwise(general)


def merge_level(templates: DataFrame, level: int) -> DataFrame:
    """``templates`` (host, path, merged, labelled, blocked) with like branches at ``level`` merged.

    A branch with labelled urls is merged if its blocked share fits that of all its
    siblings together. Where all of at least two labelled branches fit, the
    unlabelled ones join them.
    """
    keyed = templates.withColumn("parent", F.slice("merged", 1, level - 1)).withColumn("branch", F.get("merged", F.lit(level - 1)))
    branches = (
        keyed.where(F.col("branch").isNotNull())
        .groupBy("host", "parent", "branch")
        .agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("bad"))
    )
    siblings = branches.groupBy("host", "parent").agg(
        F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"), F.sum((F.col("n") > 0).cast("int")).alias("known")
    )
    share = F.col("all_bad") / F.greatest("all_n", F.lit(1))
    room = ALIKE * F.sqrt(F.col("n") * share * (1 - share)) + 0.5
    compared = branches.join(siblings, ["host", "parent"]).withColumn("fits", F.abs(F.col("bad") - F.col("n") * share) <= room)
    agreed = compared.groupBy("host", "parent").agg(F.min(F.col("fits")).alias("agreed"))
    alike = compared.join(agreed, ["host", "parent"]).where(
        (F.col("known") >= 2) & F.col("fits") & ((F.col("n") > 0) | F.col("agreed"))
    )
    marked = keyed.join(alike.select("host", "parent", "branch", F.lit(True).alias("alike")), ["host", "parent", "branch"], "left")
    wild = F.concat("parent", F.array(F.lit("*")), F.slice("merged", F.lit(level + 1), F.size("merged")))
    return marked.select("host", "path", F.when(F.col("alike"), wild).otherwise(F.col("merged")).alias("merged"), "labelled", "blocked")


def template_verdicts(urls: DataFrame, depth: int = DEPTH) -> DataFrame:
    """The verdict on every template, from ``urls`` (host, template, label).

    ``label`` is block, allow or null. Returns (host, template, blocked_share).
    Urls are counted by host and template first, so a host with most of the urls
    weighs no more than its number of templates.
    """
    counted = urls.groupBy("host", F.col("template").alias("path")).agg(
        F.count("label").alias("labelled"), F.count(F.when(F.col("label") == "block", 1)).alias("blocked")
    )
    templates = saved(counted.withColumn("merged", F.col("path")), "templates")
    for level in range(1, depth + 1):
        templates = saved(merge_level(templates, level), "templates")
    share = (F.sum("blocked") + PRIOR_URLS * PRIOR_BLOCKED) / (F.sum("labelled") + PRIOR_URLS)
    shares = templates.groupBy("host", "merged").agg(share.alias("blocked_share"))
    return templates.join(shares, ["host", "merged"]).select("host", F.col("path").alias("template"), "blocked_share")


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = RULES) -> DataFrame:
    """Verdicts on ``pages`` (page_id, url and, if there is one, html), one row per input row.

    Returns page_id, host, path, rule (host and path of the longest rule that covers
    the url; else null), verdict (allow or block, the rule's or else the tree's) and
    blocked_share of the url's template. Pages whose html is null or has no text are
    labelled by their host's name or a rule, if at all; without labels urls are allowed.
    """
    host, path = host_and_path(F.col("url"))
    html = F.col("html") if "html" in pages.columns else F.lit(None).cast("string")
    parts = saved(pages.select("page_id", host.alias("host"), path.alias("path"), page_label(host, html).alias("seen")), "urls")
    at, depth = (F.col("host"), F.col("path")), tree_depth(rules)
    urls = parts.withColumns(
        {"template": path_template(F.col("path"), depth), "rule": rule_for(*at, rules, "name"), "decided": rule_for(*at, rules, "verdict")}
    )
    known = saved(template_verdicts(urls.withColumn("label", F.coalesce("seen", "decided")), depth), "template-verdicts")
    own = F.when(F.col("blocked_share") >= BLOCK_FROM, "block").otherwise("allow")
    return urls.join(known, ["host", "template"]).select(
        "page_id", "host", "path", "rule", F.coalesce("decided", own).alias("verdict"), "blocked_share"
    )


def page_verdicts(spark, sf_dir: str) -> DataFrame:
    """Every url of ``pages`` judged by the standing rules and the template tree."""
    return judge_urls(read_table(spark, sf_dir, "pages"))
