"""What the combined result lacks: silent feeds and logs with a misspelt header."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netfold.functions import csv, ipv4
from netfold.functions import names as nm
from netfold.sources import share as sh
from netfold.sources.logs import ShareLogs

#: A header field that means ``Source IP`` but is spelt in another case or with blanks around it.
_ALMOST_SOURCE_IP = r"(?i)\A[ \t]*source ip[ \t]*\z"


def pairs_missed_by_header(logs: ShareLogs) -> DataFrame:
    """Pairs that only logs with a misspelt ``Source IP`` header hold.

    Together with the combined pairs they are what the job would find if these headers were mended.
    """
    scan = logs.scan
    position = F.array_position(F.transform("header", lambda x: x.rlike(_ALMOST_SOURCE_IP)), True).cast("int")
    heads = (scan.headers.where(F.col("source_ip_position").isNull()).select("file_id", "header_line", position.alias("position"))
             .where("position > 0").join(logs.files.select("file_id", "environment"), "file_id"))
    rows = scan.once(scan.records.join(heads, "file_id").where("line_no > header_line").select(
        "file_id", "line_no", "environment", csv.field_at(csv.split_record("record"), F.col("position")).alias("source_ip")))
    found = rows.where(ipv4.is_valid_address("source_ip")).groupBy("source_ip", "environment").agg(
        F.countDistinct("file_id").alias("files"), F.count("*").alias("records"))
    return found.join(logs.pairs, ["source_ip", "environment"], "left_anti")


def feed_gaps(share: sh.Share) -> DataFrame:
    """Runs of days on which a collector delivered nothing valid for an environment.

    A file counts for the day it was modified, however late it arrived and even if it was
    removed later.  Gaps start after a feed's first delivery and end with the last day on
    which any feed delivered.
    """
    files = share.entries.where((F.col("kind") == "file") & F.col("path").startswith(sh.INBOUND_ROOT) & nm.name_accepted("name")).select(
        F.col("entry_id").alias("file_id"), nm.environment("name").alias("environment"),
        sh.collector("path").alias("collector"), F.to_date("modified_at").alias("day"))
    days = ShareLogs(share, files=files, carry=("collector", "day")).valid_rows.select("collector", "environment", "day").distinct()
    end = F.lit(days.agg(F.max("day")).first()[0]).cast("date")
    following = F.lead("day").over(Window.partitionBy("collector", "environment").orderBy("day"))  # one row per day
    gaps = days.withColumn("next", following).select(
        "collector", "environment", F.date_add("day", 1).alias("first_day"),
        F.coalesce(F.date_sub("next", 1), end).alias("last_day"), F.col("next").isNull().alias("ongoing"))
    return gaps.where("first_day <= last_day").select(
        "collector", "environment", "first_day", "last_day",
        (F.datediff("last_day", "first_day") + 1).cast("bigint").alias("days"), "ongoing")
