"""Allow or block web addresses by rules, and by path templates where no rule fits.

For each host, the paths form a tree of segments. Segments that hold digits (ids, dates) are
generalised into the wildcard ``*``. Of the others, labelled branches whose share of blocked
pages doesn't differ from their siblings' by more than chance are merged into ``?``, and those
that differ stay apart, however many there are. Where many branches have no labelled page
(titles, names), these are merged into ``#``. They never join labelled ones, so a blocked section
says nothing about a section beside it. A branch is followed as deep as it holds both blocked and
other pages. What is left are a few templates for each host, such as ``/en/*``. A template is
rejected if too few of its labelled pages are good. The share is smoothed towards the share of the
host's pages that aren't known to be bad, and that towards the share among all pages, so that
little evidence never decides alone.

All steps work on counts by host and path, never on the pages of one host together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.storage import materialize

#: Path segments that every template tells apart. Further ones are told apart where that can change a verdict.
DEPTH = 3
#: If a place has more unlabelled branches than this, they share a template. Without labels, that changes no verdict.
MOST_BRANCHES = 12
#: Merged branches: labelled ones that agree, and unlabelled ones. No path holds these characters.
ALIKE, UNLABELLED = "/?", "/#"
#: Pages that the smoothing counts for, and the share of good pages that a template needs.
SMOOTHING, LEAST_PURITY = 10.0, 0.5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path without query and fragment; empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"^(?s:.*?)://", "")).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, ``host/path``, that covers the address: its host or a subdomain, and its path's start."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def judge_urls(pages: DataFrame, rules: dict[str, str], url_col: str = "url", id_col: str = "page_id") -> DataFrame:
    """``id_col, host, path, rule, verdict, template, purity`` for every row.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. Pages under a rule get its verdict
    and are the labelled examples for all others, which are judged by their template. A null
    url, or one without ``://``, has an empty host and path and is judged like the rest.
    Without any labelled page, all are allowed.
    """
    host, path = host_and_path(F.col(url_col))
    parsed = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    blocked = F.lit([r for r, v in rules.items() if v == "block"]).cast("array<string>")
    parsed = parsed.withColumn("rule", rule).withColumn("bad", F.array_contains(blocked, F.col("rule")).cast("long"))
    counts = materialize(
        parsed.groupBy("host", "path").agg(F.count("*").alias("pages"), F.count("rule").alias("labelled"), F.sum(F.coalesce("bad", F.lit(0))).alias("bad")),
        "path_counts",
    )
    judged = _purity(_templates(counts))
    verdict = (
        F.when(F.array_contains(blocked, F.col("rule")), "block").when(F.col("rule").isNotNull(), "allow")
        .when(F.col("purity") < LEAST_PURITY, "block").otherwise("allow")
    )
    return parsed.drop("bad").join(judged, ["host", "path"]).select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), "template", "purity")


def _templates(counts: DataFrame) -> DataFrame:
    """``counts`` with each path's ``template``."""
    segments = F.transform(F.split(F.regexp_replace("path", "^/|/$", ""), "/"), lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    tree = counts.withColumn("segments", segments).withColumn("template", F.lit(""))
    settled = []
    depth = 0
    while depth < DEPTH or not tree.isEmpty():
        own = F.get("segments", F.lit(depth))
        branches = tree.groupBy("host", "template", own.alias("branch")).agg(*[F.sum(c).alias(c) for c in ("labelled", "bad")])
        named = branches.where("branch <> '*'")
        places = named.groupBy("host", "template").agg(
            F.count_if(F.col("labelled") > 0).alias("kinds"), F.count_if(F.col("labelled") == 0).alias("unlabelled"),
            *[F.sum(c).alias(f"all_{c}") for c in ("labelled", "bad")],
        )
        share = F.try_divide("all_bad", "all_labelled")
        # Standard errors between the branch's blocked share and that of all branches here.
        error = F.sqrt(F.greatest(share * (1 - share), F.lit(0.01)) / F.nullif("labelled", F.lit(0)))
        alike = (F.abs(F.try_divide("bad", "labelled") - share) <= 2 * error) & (F.col("kinds") > 1)
        kept = branches.join(places, ["host", "template"], "left").select(
            "host", "template", "branch",
            F.when(F.col("branch").isNull(), "").when(F.col("branch") == "*", "/*").when(alike, ALIKE)
            .when((F.col("labelled") == 0) & (F.col("unlabelled") > MOST_BRANCHES), UNLABELLED)
            .otherwise(F.concat(F.lit("/"), "branch")).alias("step"),
        )
        tree = (
            tree.withColumn("branch", own).alias("t")
            .join(kept.alias("k"), F.expr("t.host = k.host and t.template = k.template and t.branch <=> k.branch"))
            .select(*[F.col(f"t.{c}") for c in (*counts.columns, "segments")], F.concat("t.template", "k.step").alias("template"))
        )
        depth += 1
        if depth >= DEPTH:
            # Only a template with both blocked and other pages gains from further segments.
            mixed = tree.groupBy("host", "template").agg(
                ((F.sum("bad") > 0) & (F.sum("bad") < F.sum("pages")) & (F.max(F.size("segments")) > depth)).alias("mixed")
            )
            tree = tree.join(mixed, ["host", "template"])
        tree = materialize(tree, "path_tree")  # else each level would repeat all above it in the plan
        if depth >= DEPTH:
            longer = F.when(F.size("segments") > depth, "/**").otherwise("")
            settled.append(tree.where(~F.col("mixed")).withColumn("template", F.concat("template", longer)))
            tree = tree.where("mixed").drop("mixed")
    return reduce(DataFrame.unionByName, settled).select("host", "path", "pages", "labelled", "bad", "template")


def _purity(tree: DataFrame) -> DataFrame:
    """``host, path, template, purity``: the smoothed share of good pages among a template's labelled ones."""

    def good(pages: str, bad: str, prior: str) -> Column:
        return (F.col(pages) - F.col(bad) + SMOOTHING * F.col(prior)) / (F.col(pages) + SMOOTHING)

    own = tree.groupBy("host", "template").agg(*[F.sum(c).alias(c) for c in ("pages", "labelled", "bad")])
    hosts = own.groupBy("host").agg(F.sum("pages").alias("host_pages"), F.sum("bad").alias("host_bad"))
    overall = own.agg((1 - F.try_divide(F.sum("bad"), F.sum("pages"))).alias("overall"))
    hosts = hosts.join(F.broadcast(overall)).select("host", good("host_pages", "host_bad", "overall").alias("on_host"))
    purity = own.join(hosts, "host").select("host", "template", good("labelled", "bad", "on_host").alias("purity"))
    return tree.join(purity, ["host", "template"]).select("host", "path", "template", "purity")
