"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule names a host and a path.  It fits that host and all its subdomains, for
every path that starts with the rule's.  Each URL is expanded into the
expressions that a rule could have, these are joined with the rules on a short
hash prefix, and the full digest confirms a match.  The longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netfold.llm.tables import ascii_lower, table

#: Hex digits of the digest that the join uses.
PREFIX = 8

RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def host_of(url: Column) -> Column:
    """The lower-cased part after the first ``://`` up to ``/``, ``?`` or ``#``; empty without one."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
          default: str = "allow") -> DataFrame:
    """The verdict on every URL.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``.  Of the rules that
    fit, the one with the longest host and path together wins, then the longer
    host, then ``block``.  Returns one row per row of ``pages``: ``id_col``,
    ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.  A null URL,
    or one without ``://``, has an empty host and path.
    """
    rules = rules.select("verdict", ascii_lower(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path")).distinct()
    # Rules have few different lengths, so a URL needs only the expressions of those lengths.
    shape = rules.agg(F.collect_set(F.size(F.split("rule_host", r"\."))).alias("labels"),
                      F.collect_set(F.length("rule_path")).alias("lengths")).first()
    rules = rules.withColumn("digest", F.sha2(F.concat("rule_host", F.lit("\n"), "rule_path"), 256)).select(
        F.substring("digest", 1, PREFIX).alias("short"), "digest",
        F.struct((F.length("rule_host") + F.length("rule_path")).alias("long"), F.length("rule_host").alias("host_long"),
                 F.col("verdict"), F.concat("rule_host", "rule_path").alias("rule")).alias("fit"))
    urls = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    labels = F.size(F.split("host", r"\."))
    hosts = F.filter(F.array(*[F.when(labels >= n, F.substring_index("host", ".", -n)) for n in sorted(shape.labels)]),
                     lambda x: x.isNotNull())
    paths = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(shape.lengths)]),
                     lambda x: x.isNotNull())
    fits = (urls.select("host", "path").distinct()
            .withColumn("host_part", F.explode(hosts)).withColumn("path_part", F.explode(paths))
            .withColumn("full", F.sha2(F.concat("host_part", F.lit("\n"), "path_part"), 256))
            .withColumn("short", F.substring("full", 1, PREFIX))
            .join(rules, "short").where("full = digest")
            .groupBy("host", "path").agg(F.max("fit").alias("fit")))
    return urls.join(fits, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page by :data:`RULES`."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge(table(spark, folder, "pages"), rules)
