"""URL filter: stated rules first, then a tree of path templates per host.

Path segments that vary from page to page become wildcards, which leaves a few templates
for each host. Labelled pages tell how many of a template's pages are unwanted. Sibling
templates whose shares don't differ significantly are merged and judged together. A
template is blocked if its smoothed share of unwanted pages is high enough. Everything
runs as built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A segment position varies if its distinct values are at least so many, and so large a share of its pages.
VARIABLE_VALUES, VARIABLE_SHARE = 8, 0.5
#: Templates are alike if their shares lie within so many standard errors of the siblings' common share.
ALIKE_ERRORS = 2.0
#: Labelled pages that the overall share counts as, in smoothing.
PRIOR_PAGES = 5.0
BLOCK_SHARE = 0.8
#: Parts that a host's pages are dealt to, so that a busy host doesn't meet in one task.
HOST_PARTS = 16

Rule = tuple[str, str]  # ("allow" or "block", "host/path")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does.

    A rule fits its host and all subdomains, if the path starts with the rule's path.
    """
    rule = verdict = F.lit(None).cast("string")
    for said, pattern in sorted(rules, key=lambda r: len(r[1])):
        domain, _, start = pattern.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        rule, verdict = F.when(fits, pattern).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rule, verdict


def _template(segments: Column, varying: Column) -> Column:
    """Segments with a digit and segments at varying positions become ``*``."""
    return F.array_join(F.transform(segments, lambda s, i: F.when(
        s.rlike("[0-9]") | F.coalesce(F.array_contains(varying, i), F.lit(False)), "*").otherwise(s)), "/")


def _join_dealt(urls: DataFrame, facts: DataFrame, *keys: str) -> DataFrame:
    """Left join of ``facts``, one row per ``keys``, with each key's pages spread over ``HOST_PARTS`` parts."""
    part = F.pmod(F.xxhash64("page_id", "path"), F.lit(HOST_PARTS)).cast("int")
    copies = facts.withColumn("_fdl_part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    return urls.withColumn("_fdl_part", part).join(copies, [*keys, "_fdl_part"], "left").drop("_fdl_part")


def path_templates(urls: DataFrame) -> DataFrame:
    """``urls`` (with page_id, host and path) plus ``template``."""
    segments = urls.select("host", F.posexplode(F.split("path", "/")).alias("at", "segment"))
    varying = (segments.groupBy("host", "at").agg(F.approx_count_distinct("segment").alias("values"), F.count("*").alias("n"))
               .where((F.col("values") >= VARIABLE_VALUES) & (F.col("values") >= VARIABLE_SHARE * F.col("n")))
               .groupBy("host").agg(F.collect_set("at").alias("varying")))
    return _join_dealt(urls, varying, "host").withColumn(
        "template", _template(F.split("path", "/"), F.col("varying"))).drop("varying")


def template_shares(labelled: DataFrame) -> DataFrame:
    """(host, template, unwanted_share) from rows of host, template and ``unwanted`` (null: not labelled)."""
    counts = (labelled.where("unwanted is not null").groupBy("host", "template")
              .agg(F.count("*").alias("n"), F.sum(F.col("unwanted").cast("int")).alias("bad"))
              .withColumn("parent", F.regexp_replace("template", "[^/]*$", "")))
    siblings = counts.groupBy("host", "parent").agg((F.sum("bad") / F.sum("n")).alias("common"))
    near = counts.join(siblings, ["host", "parent"]).withColumn("alike", F.abs(F.col("bad") / F.col("n") - F.col("common"))
                                                               <= ALIKE_ERRORS * F.sqrt(F.col("common") * (1 - F.col("common")) / F.col("n")))
    merged = near.where("alike").groupBy("host", "parent").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    overall = counts.agg((F.sum("bad") / F.sum("n")).alias("overall"))  # one row
    n = F.when(F.col("alike"), F.col("all_n")).otherwise(F.col("n"))
    bad = F.when(F.col("alike"), F.col("all_bad")).otherwise(F.col("bad"))
    return (near.join(merged, ["host", "parent"], "left").crossJoin(F.broadcast(overall))
            .select("host", "template", ((bad + PRIOR_PAGES * F.col("overall")) / (n + PRIOR_PAGES)).alias("unwanted_share")))


def filter_urls(pages: DataFrame, rules: Sequence[Rule], labels: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, unwanted_share), one row per page.

    ``labels`` (page_id, unwanted) rates pages; pages that a rule decides count as rated by it.
    A template without rated pages has no share, and its pages are allowed. A null url or one
    without ``://`` has an empty host and path.
    """
    url = F.col("url")
    urls = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    rule, said = matching_rule(rules, F.col("host"), F.col("path"))
    urls = path_templates(urls.withColumns({"rule": rule, "said": said}))
    unwanted = F.col("said") == "block"
    if labels is not None:
        rated = labels.groupBy("page_id").agg(F.max("unwanted").alias("rated"))
        labelled = urls.join(rated, "page_id", "left").withColumn("unwanted", F.coalesce(unwanted, "rated"))
    else:
        labelled = urls.withColumn("unwanted", unwanted)
    judged = _join_dealt(urls, template_shares(labelled), "host", "template")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(
        "said", F.when(F.col("unwanted_share") >= BLOCK_SHARE, "block"), F.lit("allow")).alias("verdict"),
        "template", "unwanted_share")
