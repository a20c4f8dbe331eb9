"""URL filtering by path templates that learn from labelled URLs.

Per host, paths form a tree of segments. Frequent segments stay as they are;
the others at the same place become a wildcard, so that page numbers and
titles collapse into one template. Sibling templates whose labels don't differ
more than chance are merged. A template is rejected if the smoothed share of
good pages among its labelled ones is low; it borrows from its host. There,
pages without a label count as good: rules are mostly written against bad
pages, so that their verdicts alone say little about the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventworks.llm.tables import stored

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict; null if none fits.

    A rule is a host and a path in one string, and a verdict. It fits its host
    and all subdomains where the path starts with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, rest = text.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def path_templates(pages: DataFrame, depth: int = 4, least: int = 20, share: float = 0.02, named: Sequence[str] = ()) -> DataFrame:
    """``pages`` (with ``host`` and ``path``) and ``parent`` and ``template``.

    At each place below a template, a segment stays if it has at least
    ``least`` pages and the part ``share`` of them, or if it is in ``named``;
    all others become ``*``. What lies deeper than ``depth`` becomes ``**``.

    Places and segments are counted by 64-bit hashes. The segments that stay
    are written as a table of their own: while it is small, Spark broadcasts
    it, and the pages aren't shuffled.
    """
    out = pages.withColumn("_segs", F.split(F.regexp_replace("path", "^/", ""), "/")).withColumn("template", F.lit("")).withColumn("parent", F.lit(""))
    for k in range(depth):
        out = (out.withColumn("_seg", F.get("_segs", F.lit(k))).withColumn("_place", F.xxhash64("host", "template"))
               .withColumn("_node", F.xxhash64("host", "template", "_seg")))
        here = out.where("_seg is not null")
        total = here.groupBy("_place").agg(F.count(F.lit(1)).alias("_all")).where(F.col("_all") >= least)
        often = here.groupBy("_place", "_node").count().where(F.col("count") >= least)
        stays = often.join(total, "_place").where(F.col("count") >= share * F.col("_all")).select("_node", F.lit(True).alias("_stays"))
        name = F.concat("template", F.lit("/"), F.when(F.col("_stays") | F.col("_seg").isin(*named), F.col("_seg")).otherwise("*"))
        deeper = F.col("_seg").isNotNull()
        out = (out.join(stored(stays, "url-segments"), "_node", "left")
               .withColumn("parent", F.when(deeper, F.col("template")).otherwise(F.col("parent")))
               .withColumn("template", F.when(deeper, name).otherwise(F.col("template"))).drop("_stays", "_seg", "_place", "_node"))
    return out.withColumn("template", F.when(F.size("_segs") > depth, F.concat("template", F.lit("/**"))).otherwise(F.col("template"))).drop("_segs")


def template_purity(pages: DataFrame, smoothing: float = 5.0, z: float = 1.96) -> DataFrame:
    """Per ``host`` and ``template``: ``purity``, the smoothed share of good
    pages, from ``good`` (true, false, or null without a label).

    A template whose share differs from that of all its siblings together by
    less than ``z`` standard errors is merged with the others of which this
    holds. One without labels stays alone and has the share of its host, all of
    whose pages count as good unless labelled otherwise. ``smoothing`` is the
    number of pages that the host's share counts as, and that of good pages
    added to each host.
    """
    leaf = pages.groupBy("host", "parent", "template").agg(
        F.count("good").alias("n"), F.count_if("good").alias("g"), F.count(F.lit(1)).alias("pages"))
    over = lambda *by: leaf.groupBy(*by).agg(F.sum("n").alias("n_"), F.sum("g").alias("g_"))
    bad = F.sum(F.col("n") - F.col("g"))
    hosts = leaf.groupBy("host").agg((1 - bad / (F.sum("pages") + smoothing)).alias("p1"))
    siblings = over("host", "parent")
    p, q = F.try_divide("g", "n"), F.try_divide("g_", "n_")
    alike = F.coalesce(F.abs(p - q) <= z * F.sqrt(F.try_divide(q * (1 - q), F.col("n"))), F.lit(False))
    marked = leaf.join(siblings, ["host", "parent"]).withColumn("branch", F.when(alike, F.lit("~")).otherwise(F.col("template"))).drop("n_", "g_")
    merged = marked.groupBy("host", "parent", "branch").agg(F.sum("n").alias("n_"), F.sum("g").alias("g_"))
    return (marked.join(merged, ["host", "parent", "branch"]).join(hosts, "host")
            .select("host", "parent", "template", ((F.col("g_") + smoothing * F.col("p1")) / (F.col("n_") + smoothing)).alias("purity")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], threshold: float = 0.5) -> DataFrame:
    """Allow or block each page by the longest fitting rule, else by template.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored. The pages
    that rules decide are the labelled ones. Returns ``page_id``, ``host``,
    ``path``, ``rule``, ``verdict``, ``template`` and ``purity``. A null or
    malformed url has an empty host and path and is judged like any other.
    """
    rows = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rule, says = longest_rule(F.col("host"), F.col("path"), rules)
    rows = rows.withColumn("rule", rule).withColumn("good", says == "allow")
    # a rule's verdict says nothing about the sections beside the one it names
    named = sorted({part for text, _ in rules for part in text.split("/")[1:] if part})
    rows = stored(path_templates(rows, named=named), "url-templates")
    by_template = F.when(F.col("purity") >= threshold, "allow").otherwise("block")
    verdict = F.when(F.col("good"), "allow").when(~F.col("good"), "block").otherwise(by_template)
    return (rows.join(stored(template_purity(rows), "url-purity"), ["host", "parent", "template"])
            .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "purity"))
