"""Distinct addresses over any period, from small daily sketches instead of logs.

Distinct counts of single days can't be added up, as most addresses come back.  Each batch of
logs leaves one sketch per day and environment, a few kilobytes whatever its traffic.
Sketches merge: files of one day may come in several batches, and a week is the union of its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netfold.sinks.publish import commit_folder
from netfold.sources.logs import ShareLogs

#: A sketch has 2**14 one-byte registers, for a standard error below 1 %.
PRECISION = 14


def add_sketches(logs: ShareLogs, folder: str, batch: str) -> bool:
    """Store the sketches of a batch of logs, which must carry ``modified_at``, under ``folder``.

    A batch that is already there stays as it is, so a job may run again.  Returns whether it was new.
    """
    day = F.to_date("modified_at").alias("day")
    found = logs.valid_rows.groupBy(day, "environment").agg(F.hll_sketch_agg("source_ip", PRECISION).alias("addresses"))
    return commit_folder(found, f"{folder}/batch={batch}")


def trailing_addresses(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Estimated distinct valid addresses of each environment in the ``days`` days up to each day with logs.

    An environment without an address in a period has no row for it.
    """
    sketches = spark.read.schema("day DATE, environment STRING, addresses BINARY, batch STRING").parquet(folder)
    daily = sketches.groupBy("day", "environment").agg(F.hll_union_agg("addresses").alias("addresses"))
    last = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("last_day")
    periods = daily.select(last, "environment", "addresses").join(sketches.select(F.col("day").alias("last_day")), "last_day", "left_semi")
    return periods.groupBy("environment", "last_day").agg(F.hll_sketch_estimate(F.hll_union_agg("addresses")).alias("addresses"))
