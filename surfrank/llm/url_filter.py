"""Allowing and blocking URLs by rules and by templates of their paths.

A rule ``host/path`` fits URLs of the host and its subdomains whose path starts
with the rule's.  Where no rule fits, the URL's path template decides.  Per
host, path segments form a tree: segments that vary (numbers, or more children
of one node than ``MOST_CHILDREN``) become wildcards, and sibling branches are
merged with their parent while their shares of blocked pages do not differ
significantly.  The pages that rules judge are the labels.  A template is
rejected when it has blocked pages and its smoothed share of them is high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surfrank.session import new_run_dir, snapshot

LEVELS = 4  # path segments that templates tell apart
MOST_CHILDREN = 50
PRIOR = 5.0  # weight of the parent's share, in pages
REJECT = 0.8  # least smoothed share of blocked pages
SIGNIFICANT = 1.96

_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, *_LOWER), path


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does."""
    name = verdict = F.lit(None).cast("string")
    for said, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        site, slash, rest = rule.partition("/")
        fits = ((host == site) | F.endswith(host, F.lit(f".{site}"))) & F.startswith(path, F.lit(slash + rest))
        name = F.when(fits, rule).otherwise(name)
        verdict = F.when(fits, said).otherwise(verdict)
    return name, verdict


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], page_id: str = "page_id", url: str = "url"
) -> DataFrame:
    """``page_id, host, path, rule, verdict, template`` for every row of ``pages``.

    ``rules`` are ``(verdict, rule)`` pairs with verdict ``allow`` or ``block``.
    Null URLs and URLs without ``://`` have an empty host and path and are
    allowed, as is every page of a template with no blocked page.  Repeated
    rows are judged alike; other columns are ignored.
    """
    run_dir = new_run_dir(pages.sparkSession, "url-filter")
    host, path = host_and_path(F.col(url))
    rows = pages.select(F.col(page_id), host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    rows = rows.select("*", rule.alias("rule"), verdict.alias("ruled"), _segments(F.col("path")).alias("raw"))

    tree = rows.groupBy("host", "raw").agg(
        F.count("*").alias("pages"),
        F.count("ruled").alias("labelled"),
        F.count_if(F.col("ruled") == "block").alias("blocked"),
    )
    tree = snapshot(_templates(tree), f"{run_dir}/templates")
    verdicts = snapshot(_verdicts(tree), f"{run_dir}/verdicts")
    # Only what differs from the plain case is joined: generalised paths and rejected templates.
    changed = (
        tree.join(verdicts.where("rejected"), ["host", "template"], "left")
        .where("template <> raw or rejected")
        .select("host", "raw", "template", F.coalesce("rejected", F.lit(False)).alias("rejected"))
    )
    judged = rows.join(changed, ["host", "raw"], "left")
    own = F.when(F.col("rejected"), "block").otherwise("allow")
    template = F.concat(F.lit("/"), F.array_join(F.coalesce("template", "raw"), "/"))
    return judged.select(page_id, "host", "path", "rule", F.coalesce("ruled", own).alias("verdict"), template.alias("template"))


def _segments(path: Column) -> Column:
    """The first path segments; those with a digit are wildcards, and all deeper ones are one."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    parts = F.when(F.size(parts) > LEVELS, F.concat(F.slice(parts, 1, LEVELS), F.array(F.lit("**")))).otherwise(parts)
    return F.transform(parts, lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))


def _templates(tree: DataFrame) -> DataFrame:
    """Add ``template``: children of crowded nodes become wildcards, from the root down."""
    tree = tree.withColumn("template", F.col("raw"))
    for level in range(1, LEVELS + 1):
        above = F.slice("template", 1, level - 1)
        crowded = (
            tree.where(F.size("template") >= level)
            .groupBy("host", above.alias("above"))
            .agg(F.approx_count_distinct(F.element_at("template", level)).alias("children"))
            .where(F.col("children") > MOST_CHILDREN)
            .select("host", "above")
            .withColumn("crowded", F.lit(True))
        )
        wild = F.transform("template", lambda s, i: F.when(i == level - 1, F.lit("*")).otherwise(s))
        tree = (
            tree.withColumn("above", above)
            .join(crowded, ["host", "above"], "left")
            .withColumn("template", F.when(F.col("crowded"), wild).otherwise(F.col("template")))
            .drop("above", "crowded")
        )
    return tree


def _verdicts(tree: DataFrame) -> DataFrame:
    """``host, template, rejected`` from the shares of blocked pages, smoothed from the host down.

    A branch whose share does not differ significantly from its parent's takes
    the parent's share: it is merged with the siblings that do the same.  A
    template without a blocked page of its own cannot be compared with its
    siblings; it is left out, which allows it.
    """
    nodes = tree.select(
        "host", "template", "labelled", "blocked", F.explode(F.sequence(F.lit(0), F.size("template"))).alias("level")
    )
    nodes = nodes.groupBy("host", "level", F.slice("template", F.lit(1), F.col("level")).alias("node")).agg(
        F.sum("labelled").alias("n"), F.sum("blocked").alias("b")
    )
    # A leaf's nodes from the root down, at most LEVELS + 2 of them, fold into one share.
    leaves = tree.where("blocked > 0").select("host", "template").distinct()
    steps = leaves.select("*", F.explode(F.sequence(F.lit(0), F.size("template"))).alias("level"))
    steps = steps.withColumn("node", F.slice("template", F.lit(1), F.col("level")))
    chain = (
        steps.join(nodes, ["host", "level", "node"])
        .groupBy("host", "template")
        .agg(F.sort_array(F.collect_list(F.struct("level", "n", "b"))).alias("chain"))
    )

    def fold(share: Column, node: Column) -> Column:
        n, b = node["n"].cast("double"), node["b"].cast("double")
        smoothed = (b + PRIOR * share) / (n + PRIOR)
        spread = F.sqrt(F.greatest(share * (1 - share), F.lit(0.01)) / F.greatest(n, F.lit(1.0)))
        return F.when((n > 0) & (F.abs(b / F.greatest(n, F.lit(1.0)) - share) > SIGNIFICANT * spread), smoothed).otherwise(share)

    share = F.aggregate("chain", F.lit(0.0), fold)
    return chain.select("host", "template", (share >= REJECT).alias("rejected"))
