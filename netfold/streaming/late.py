"""Daily results that take in files arriving days after they were written.

A file belongs to the day on which it was modified, and a day's result is
published when the next day ends.  Files that arrive later still add their
pairs to that day.  The result holds each day's pairs once, with the file that
brought them first, so a late file changes no other day.  It is stored by day: new
pairs are compared with those of their own days, and no other day is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netfold.sinks.publish import commit_folder, folder_exists, make_folder
from netfold.sources import share as sh
from netfold.streaming.arrivals import _arrived_logs, _read_sink, _write_batch, arrivals, run_stream
from netfold.streaming.state import appended

#: Tasks that write the pairs of one day, at most.
DAY_WRITERS = 16

#: A row without an address stands for a late file, whatever it added.
DAY_SCHEMA = "file_id BIGINT, source_ip STRING, environment STRING, day DATE, arrived_at TIMESTAMP_NTZ"
_COLUMNS = ["file_id", "source_ip", "environment", "day", "arrived_at"]
_PAIR = ["day", "source_ip", "environment"]


def _first() -> Column:
    return F.min(F.struct("arrived_at", "file_id")).alias("first")


def is_late() -> Column:
    """The file arrived when its day was already published."""
    return F.col("arrived_at") >= F.date_add("day", 2).cast("timestamp_ntz")


def day_pairs_batch(share: sh.Share, sink: str):
    """foreachBatch handler appending the arrived files' pairs of each day, and the late files themselves."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        logs = _arrived_logs(share, batch, carry=("day", "arrived_at"))
        found = logs.addresses_by("day", "environment", first=_first())
        late = logs.files.where(is_late()).withColumn("source_ip", F.lit(None).cast("string"))
        _write_batch(found.select("*", "first.*").select(*_COLUMNS).unionByName(late.select(*_COLUMNS)), sink, batch_id)

    return handle


def new_pairs_batch(days: str):
    """foreachBatch handler adding the appended pairs that their days don't hold yet, and the late files."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, f"{days}/batch_id={batch_id}"
        if folder_exists(spark, path):
            return  # the batch is replayed
        rows = batch.where("source_ip is not null").groupBy(*_PAIR).agg(_first()).select("*", "first.*").select(*_COLUMNS)
        if folder_exists(spark, days):
            touched = [row[0] for row in batch.select("day").distinct().collect()]
            known = _read_sink(spark, days, DAY_SCHEMA).where(F.col("day").isin(touched) & F.col("source_ip").isNotNull())
            rows = rows.join(known, _PAIR, "left_anti")
        rows = rows.unionByName(batch.where("source_ip is null").select(*_COLUMNS))
        commit_folder(rows.repartition("day", F.pmod(F.xxhash64("source_ip"), F.lit(DAY_WRITERS))), path, ["day"])

    return handle


def day_result(spark: SparkSession, folder: str, day: dt.date) -> DataFrame:
    """The distinct pairs of one day, those of late files included."""
    rows = _read_sink(spark, f"{folder}/days", DAY_SCHEMA).where((F.col("day") == F.lit(day)) & F.col("source_ip").isNotNull())
    return rows.select("source_ip", "environment")


def stream_late_files(spark: SparkSession, share: sh.Share, feed_dir: str, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Take in the files that arrived since the last call; return each late file with the pairs it added.

    The feed must deliver files in the order of ``arrived_at`` and ``entry_id``.  Results and progress are kept in ``folder``.
    """
    found, days = f"{folder}/found", f"{folder}/days"
    make_folder(spark, found)
    run_stream(arrivals(spark, feed_dir, files_per_trigger), day_pairs_batch(share, found), f"{folder}/progress/read")
    # All that was appended since the last call comes as one batch, so a day is looked up once per call.
    run_stream(appended(spark, found, DAY_SCHEMA), new_pairs_batch(days), f"{folder}/progress/days")
    late = _read_sink(spark, days, DAY_SCHEMA).where(is_late()).select(*_COLUMNS)
    added = late.where(F.col("source_ip").isNotNull())
    return added.unionByName(late.where(F.col("source_ip").isNull()).join(added.select("file_id"), "file_id", "left_anti"))
