"""Page filtering by host and path, from rules and from what the rules say about similar pages.

Paths become templates: segments that vary (numbers, keys, rare words) turn
into wildcards.  The templates of a host form a tree.  Pages that a rule
judges are labelled examples; a branch whose share of blocked examples doesn't
differ clearly from that of its parent is merged into it.  Templates are
rejected if the smoothed share of blocked examples in their branch is high, and
pages without a rule follow their template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.text import read_table
from tallyframe.session import shared_dir

#: Verdict, host and path; a rule also holds for all subdomains and longer paths.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct of ``rule`` and ``verdict`` for the longest rule that fits, or null.  Meant for a short list of rules."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def template(path: Column) -> Column:
    """The segments of a path; those with digits or of great length are wildcards that keep their file ending."""
    ending = lambda s: F.regexp_extract(s, r"[^.](\.[A-Za-z]{1,5})$", 1)
    return F.transform(F.filter(F.split(path, "/"), lambda s: s != ""), lambda s: F.when(
        s.rlike("[0-9]") | (F.length(s) > 40), F.concat(F.lit("*"), ending(s))).otherwise(s))


def generalise(templates: DataFrame, least_urls: int, depth: int) -> DataFrame:
    """``templates`` with their ``node`` in the tree of their host: words under which few pages lie become wildcards.

    From the root down, so that what lies below such words comes together under
    their wildcard, and is common or rare there.
    """
    rows = templates.withColumn("node", F.array().cast("array<string>"))
    for level in range(depth):
        rows = rows.withColumn("segment", F.get("template", F.lit(level)))
        common = rows.where("segment IS NOT NULL").groupBy("host", "node", "segment").agg(F.sum("n").alias("under")).where(
            F.col("under") >= least_urls)
        step = F.when(F.col("under").isNull(), "*").otherwise(F.col("segment"))
        rows = rows.join(common, ["host", "node", "segment"], "left").withColumn(
            "node", F.when(F.col("segment").isNull(), F.col("node")).otherwise(F.concat("node", F.array(step)))).drop("segment", "under")
    return rows


def judge_templates(templates: DataFrame, least_urls: int = 5, prior: float = 0.2, strength: float = 5.0,
                    reject: float = 0.7, depth: int = 6) -> DataFrame:
    """Rejected templates, from ``host``, ``template``, and counts ``n``, ``bad`` and ``good`` of their pages.

    ``prior`` is the share of bad pages assumed before any example is seen, and
    ``strength`` the number of examples that it is worth.  Paths are told apart by
    their first ``depth`` segments.
    """
    placed = generalise(templates, least_urls, depth).checkpoint()
    # Every beginning of a template is a node of its host's tree.
    nodes = placed.select("host", "n", "bad", "good", F.explode(F.transform(
        F.sequence(F.lit(0), F.size("node")), lambda k: F.slice("node", F.lit(1), k))).alias("node"))
    branches = nodes.groupBy("host", "node").agg(*[F.sum(c).alias(c) for c in ("n", "bad", "good")])
    parents = branches.select("host", F.col("node").alias("above"), F.col("bad").alias("all_bad"), F.col("good").alias("all_good"))
    share = F.try_divide(F.col("bad"), F.col("bad") + F.col("good"))
    pooled = F.try_divide(F.col("all_bad"), F.col("all_bad") + F.col("all_good"))
    error = F.sqrt(F.try_divide(pooled * (1 - pooled), F.col("bad") + F.col("good")))
    alike = F.coalesce((F.abs(share - pooled) <= 2 * error), F.lit(False))  # a branch without examples joins no other
    smooth = lambda bad, good: (bad + prior * strength) / (bad + good + strength)
    judged = branches.withColumn("above", F.expr("slice(node, 1, greatest(size(node) - 1, 0))")).join(
        parents, ["host", "above"]).select("host", "node", F.when(
            alike, smooth(F.col("all_bad"), F.col("all_good"))).otherwise(smooth(F.col("bad"), F.col("good"))).alias("purity"))
    return placed.join(judged.where(F.col("purity") >= reject), ["host", "node"], "left_semi").select("host", "template")


def filter_urls(pages: DataFrame, url: str = "url", rules=RULES) -> DataFrame:
    """``pages`` (all columns as ``page``) with host, path, rule and verdict.

    A null url, or one without ``://``, has an empty host and path, fits no rule
    and is allowed.  Repeated urls count as often as they occur.
    """
    shared_dir(pages.sparkSession)
    parts = pages.select(F.struct(*[pages[c] for c in pages.columns]).alias("page"), host_of(pages[url]).alias("host"),
                         path_of(pages[url]).alias("path"))
    parts = parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("template", template(F.col("path")))
    counts = parts.groupBy("host", "template").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("rule.verdict") == "block").alias("bad"),
        F.count_if(F.col("rule.verdict") == "allow").alias("good"))
    rejected = judge_templates(counts.where("host != ''")).withColumn("rejected", F.lit("block"))
    return parts.join(rejected, ["host", "template"], "left").select(
        "page", "host", "path", F.col("rule.rule").alias("rule"),
        F.coalesce("rule.verdict", "rejected", F.lit("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page with its verdict."""
    judged = filter_urls(read_table(spark, root, "pages").select("page_id", "url"))
    return judged.select("page.page_id", "host", "path", "rule", "verdict")
