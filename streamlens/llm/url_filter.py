"""URL filter: rules first, then path templates judged by labelled pages.

Paths of each host form a tree of segments. Numbers in segments are wildcards
from the start. Then, from the host downwards, the branches below a node that
do not differ in their share of good pages by more than chance are merged into
one wildcard branch; a branch that does differ keeps its name. The templates
that remain are judged by the share of good pages among their labelled ones,
smoothed towards the share of all labelled pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.session import LineageCutter

_KEYS = ["host", "parts"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, lower-cased;
    empty for a null url or one without ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the rules (host/path) that fits: the url's host is the
    rule's or a subdomain of it, and its path starts with the rule's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def _parts(path: Column) -> Column:
    """The segments of a path, with # for each number."""
    return F.filter(F.split(F.regexp_replace(path, "[0-9]+", "#"), "/"), lambda s: s != "").alias("parts")


def path_templates(pages: DataFrame, labelled: DataFrame, least_labels: int = 20, apart: float = 3.0,
                   smoothing: float = 10.0, least_purity: float = 0.5) -> DataFrame:
    """Per host and path shape of ``pages`` (host, path): its template, the
    template's purity and whether it is rejected.

    ``labelled`` holds host, path and good (boolean) of labelled pages.
    Branches with fewer than ``least_labels`` labels are merged; others stay
    apart if their share of good pages is ``apart`` standard errors away from
    that of their siblings. A template is rejected below ``least_purity``,
    where ``smoothing`` labels of average quality are added to its own. The
    tree is followed down to the last level at which paths branch.
    """
    cut = LineageCutter(pages.sparkSession, "url-templates")
    none = F.lit(0).cast("long")
    seen = pages.select("host", _parts(F.col("path")), none.alias("labels"), none.alias("good"))
    marked = labelled.where("good IS NOT NULL").select(
        "host", _parts(F.col("path")), F.lit(1).cast("long").alias("labels"), F.col("good").cast("long").alias("good"))
    tree = cut(seen.unionByName(marked).groupBy(*_KEYS).agg(F.sum("labels").alias("labels"), F.sum("good").alias("good")))
    tree = tree.withColumn("g", F.array().cast("array<string>"))
    above, level, finished = ["host", "g"], 0, []
    while True:
        tree = tree.withColumn("name", F.coalesce(F.get("parts", F.lit(level)), F.lit("")))
        branch = tree.groupBy(*above, "name").agg(F.sum("labels").alias("l"), F.sum("good").alias("k"),
                                                  F.count(F.lit(1)).alias("paths"), F.max(F.size("parts")).alias("deepest"))
        node = branch.groupBy(*above).agg(F.count(F.lit(1)).alias("branches"), F.sum("l").alias("all_l"),
                                          F.sum("k").alias("all_k"),
                                          ((F.sum("paths") == 1) | (F.max("deepest") <= level)).alias("last"))
        own = (F.col("k") + 1) / (F.col("l") + 2)
        rest = (F.col("all_k") - F.col("k") + 1) / (F.col("all_l") - F.col("l") + 2)
        both = (F.col("all_k") + 1) / (F.col("all_l") + 2)
        error = F.sqrt(both * (1 - both) * (1 / (F.col("l") + 1) + 1 / (F.col("all_l") - F.col("l") + 1)))
        keep = (F.col("branches") == 1) | (F.col("name") == "") | (
            (F.col("l") >= least_labels) & (F.abs(own - rest) > apart * error))
        named = branch.join(node, above).select(*above, "name", "last", F.when(keep, F.col("name")).otherwise("*").alias("to"))
        # A node with a single path below it keeps the rest of that path.
        below = F.concat("g", F.slice("parts", level + 1, F.greatest(F.size("parts"), F.lit(1))))
        step = cut(tree.join(named, [*above, "name"]).select(
            *_KEYS, "labels", "good", "last", F.when(F.col("last"), below).otherwise(F.array_append("g", F.col("to"))).alias("g")))
        finished.append(step.where("last").drop("last"))
        tree = step.where("NOT last").drop("last")
        if tree.isEmpty():
            break
        level += 1
    tree = reduce(DataFrame.unionByName, finished)
    total = tree.agg(F.sum("labels"), F.sum("good")).first()
    average = (total[1] or 0) / total[0] if total[0] else 1.0
    purity = (F.sum("good") + smoothing * average) / (F.sum("labels") + smoothing)
    judged = tree.groupBy("host", "g").agg(purity.alias("purity"))
    template = F.concat_ws("/", "host", F.filter("g", lambda s: s != ""))
    return cut(tree.join(judged, ["host", "g"]).select(
        *_KEYS, template.alias("template"), "purity", (F.col("purity") < least_purity).alias("rejected")))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str], **how) -> DataFrame:
    """Per page: page_id, host, path, rule, verdict, template and purity.

    ``rules`` maps a rule (host/path) to allow or block; where none fits, the
    page's template decides. ``labelled`` holds url and good (boolean). Pages
    whose url is null or has no :// share the empty host and are judged by its
    template; without any labels everything is allowed. Repeated rows come out
    repeated.
    """
    parted = pages.select("page_id", F.col("url").cast("string").alias("url")).select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = labelled.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "good")
    templates = path_templates(parted, known, **how)
    verdict = F.when(F.col("rejected"), "block").otherwise("allow")
    for name, what in rules.items():
        verdict = F.when(F.col("rule") == name, what).otherwise(verdict)
    return (parted.select("*", _parts(F.col("path"))).join(templates, _KEYS)
                  .withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
                  .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "purity"))
