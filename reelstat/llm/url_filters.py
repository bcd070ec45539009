"""Allow and block lists for URLs, as a sort-merge range join.

A host written backwards, label by label (``com.example.www.``), turns "this host and all its
subdomains" into one interval of the sort order. Intervals of rules nest but never cross, so a
sweep over the sorted keys needs only the stack of rules that are open at each boundary. URLs are
dealt over many sweeps by a hash of the row, not by host, so one hot host is spread evenly; the
boundaries of the rules, which are far fewer than the URLs, are repeated in every sweep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.common import read, shuffle_partitions

#: action, host and path of the rules that ``judge_pages`` applies
PAGE_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"),
              ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def url_host(url: Column) -> Column:
    """Host in ASCII lower case: after the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``: a host's subdomains follow it in sort order."""
    return F.concat(F.array_join(F.reverse(F.split(host, "[.]")), "."), F.lit("."))


def rule_boundaries(rules: DataFrame) -> DataFrame:
    """The sweep's boundaries: a key, and the stack of rules open from that key on.

    ``rules`` has the columns action, host and path. A host's interval runs from its key to the
    same key with ``/``, the character after ``.``, in the last place.
    """
    labels = F.split("host", "[.]")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rule = F.concat("host", "path")
    entries = rules.where("host is not null and path is not null and action is not null").select(
        F.col("host").alias("on_host"),
        F.struct(F.length(rule).alias("length"), "action", "path", rule.alias("rule"), "host").alias("entry"))
    hosts = rules.where("host is not null").select("host").distinct()
    stacks = (hosts.select("host", F.explode(suffixes).alias("on_host")).join(entries, "on_host")
              .groupBy("host").agg(F.collect_set("entry").alias("open")))
    outer = F.filter("open", lambda r: r["host"] != F.col("host"))
    end = F.concat(F.expr("left(key, length(key) - 1)"), F.lit("/"))
    return (stacks.withColumn("key", host_key(F.col("host")))
            .select(F.explode(F.array(F.struct("key", "open"),
                                      F.struct(end.alias("key"), outer.alias("open")))).alias("bound"))
            .select("bound.*"))


def filter_urls(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
                default: str = "allow") -> DataFrame:
    """Return id, host, path, rule and verdict for every row of ``urls``.

    A rule fits its host and all subdomains when the URL's path starts with the rule's path. The
    rule with the longest text wins; if an allow and a block rule have the same text, block wins.
    A null URL, or one without ``://``, has an empty host and path. URLs that no rule fits have a
    null rule and the ``default`` verdict. Repeated rows are judged each; other columns are ignored;
    an empty table of rules leaves every URL to the default.
    """
    url = F.col(url_col)
    sweeps = 4 * shuffle_partitions(urls)
    pages = urls.select(F.col(id_col), url_host(url).alias("host"), url_path(url).alias("path"),
                        F.pmod(F.xxhash64(id_col, url_col), F.lit(sweeps)).alias("sweep"))
    pages = pages.select("sweep", host_key(F.col("host")).alias("key"), F.lit(1).alias("is_url"),
                         F.struct(id_col, "host", "path").alias("page"))
    bounds = rule_boundaries(rules).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sweeps - 1).cast("long"))).alias("sweep"),
        "key", F.lit(0).alias("is_url"), "open")
    order = Window.partitionBy("sweep").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    swept = (pages.unionByName(bounds, allowMissingColumns=True)
             .withColumn("open", F.last("open", ignorenulls=True).over(order)).where("is_url = 1"))
    best = F.array_max(F.filter("open", lambda r: F.col("page.path").startswith(r["path"])))
    return swept.select("page.*", best.alias("best")).select(
        id_col, "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.action", F.lit(default)).alias("verdict"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of ``PAGE_RULES`` on the URL of every page."""
    rules = spark.createDataFrame(PAGE_RULES, "action string, host string, path string")
    return filter_urls(read(spark, data_dir, "pages", "page_id", "url"), rules)
