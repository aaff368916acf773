"""The combined result kept up to date while files arrive and leave.

A stream carries one event per arrival and removal of an input log.  Each
micro-batch reads only the logs that arrive.  Their pairs are kept beside the
state, so a log that leaves is not read again.  The state gets, per pair, by how
much the number of files that hold it changed.  A pair belongs to the result as
long as these changes sum to more than 0.  Nothing is rewritten, and a restarted
stream goes on from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netfold.functions import names as nm
from netfold.operators.ordering import with_address_positions
from netfold.session import stored
from netfold.sinks import publish
from netfold.sinks.publish import RESULT_HEADER
from netfold.sources import share as sh
from netfold.sources.logs import ShareLogs
from netfold.streaming.arrivals import _read_sink, _write_batch, run_stream

EVENT_SCHEMA = "file_id BIGINT, environment STRING, arrived_at TIMESTAMP_NTZ, at TIMESTAMP_NTZ, change INT"
#: Changes of pairs; the row without a pair counts usable files.
HOLDER_SCHEMA = "source_ip STRING, environment STRING, holders BIGINT"
#: Pairs of each file that arrived; the row without a pair marks a usable file.
HELD_SCHEMA = "file_id BIGINT, source_ip STRING, environment STRING"


def file_events(entries: DataFrame) -> DataFrame:
    """An event per arrival (1) and removal (-1) of every input log ever listed."""
    logs = entries.where((F.col("kind") == "file") & F.col("path").startswith(sh.INBOUND_ROOT) & nm.name_accepted("name"))
    event = lambda at, change: F.struct(F.col(at).alias("at"), F.lit(change).alias("change"))
    return (logs.select(F.col("entry_id").alias("file_id"), nm.environment("name").alias("environment"), "arrived_at",
                        F.explode(F.array(event("arrived_at", 1), event("removed_at", -1))).alias("event"))
            .select("file_id", "environment", "arrived_at", "event.*").where("at is not null"))


def _totals(spark: SparkSession, state: str) -> DataFrame:
    return _read_sink(spark, state, HOLDER_SCHEMA).groupBy("source_ip", "environment").agg(F.sum("holders").alias("holders"))


def held_pairs(spark: SparkSession, state: str) -> DataFrame:
    """The maintained result: pairs that some present file holds, in published order."""
    pairs = _totals(spark, state).where("holders > 0 and source_ip is not null").select("source_ip", "environment")
    return with_address_positions(pairs).select("source_ip", "environment", "ip_key", "position")


def changes_batch(share: sh.Share, state: str, output_dir: str | None = None):
    """foreachBatch handler that records what a batch of events changes and republishes the result if it differs."""

    read = f"{state.rstrip('/')}-files"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A file that arrives and leaves within the batch changes nothing.
        files = stored(batch.groupBy("file_id", "environment", "arrived_at").agg(F.sum("change").alias("change")).where("change <> 0"))
        arrived = files.where("change > 0")
        logs = ShareLogs(sh.arrived_with(share, arrived), files=arrived)
        none = F.lit(None).cast("string")
        held = logs.valid_rows.select("file_id", "source_ip", "environment").distinct()
        _write_batch(held.unionByName(logs.scan.usable.select("file_id", none.alias("source_ip"), none.alias("environment"))), read, batch_id)
        # What a leaving file held is known since it arrived.
        held = _read_sink(spark, read, HELD_SCHEMA).join(files.select("file_id", "change"), "file_id")
        changes = held.groupBy("source_ip", "environment").agg(F.sum("change").alias("holders"))
        _write_batch(changes.where("holders <> 0"), state, batch_id)
        if output_dir and _differs(spark, state, batch_id):
            present = _totals(spark, state).where("source_ip is null and holders > 0").agg((F.count("*") > 0).alias("has_input"))
            publish.publish_lines(publish.csv_lines(held_pairs(spark, state), ["source_ip", "environment"], RESULT_HEADER,
                                                    has_input=present), output_dir)

    return handle


def _differs(spark: SparkSession, state: str, batch_id: int) -> bool:
    """Whether a batch added the first or removed the last holder of anything."""
    own = F.coalesce(F.sum(F.when(F.col("batch_id") == batch_id, F.col("holders"))), F.lit(0))
    sums = _read_sink(spark, state, HOLDER_SCHEMA).groupBy("source_ip", "environment").agg(F.sum("holders").alias("now"), own.alias("own"))
    return not sums.where("(now > 0) <> (now - own > 0)").isEmpty()


def maintain(spark: SparkSession, share: sh.Share, feed_dir: str, state: str, checkpoint: str,
             output_dir: str | None = None, files_per_trigger: int = 1) -> DataFrame:
    """Take in the events that landed in ``feed_dir`` since the last call and return the result now.

    ``share`` may come from :func:`netfold.sources.share.lines_by_arrival`: a batch then reads only the days on which its files arrived.
    With ``output_dir``, its ``Combined.csv`` is replaced after each batch that changes the result.
    """
    if output_dir:
        publish.require_folders(spark, output_dir)
    events = spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(feed_dir)
    run_stream(events, changes_batch(share, state, output_dir), checkpoint)
    return held_pairs(spark, state)
