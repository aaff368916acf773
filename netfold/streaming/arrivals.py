"""Structured Streaming over arriving files.

The stream carries share listing rows (``share_entries`` columns) as files
arrive, in arrival order.  Each micro-batch reads the arrived files with ordinary
DataFrame operations, and appends what it found to a Parquet table.  Further queries take
that table as their stream and keep the pairs and counts seen so far in Spark's
state store (:mod:`netfold.streaming.state`), so no trigger reads earlier results.

Exactly once: every micro-batch moves its whole output into its own
``batch_id=<n>`` folder of the table in one step; if the batch is replayed after
a failure and the folder is there, it stays.  Each query's checkpoint records which
batches completed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netfold.functions import names as nm
from netfold.operators import files as fo
from netfold.sinks.publish import commit_folder, folder_exists, make_folder
from netfold.sources import share as sh
from netfold.sources.logs import ShareLogs
from netfold.streaming import state

ENTRY_SCHEMA = ("entry_id BIGINT, path STRING, name STRING, kind STRING, size_bytes BIGINT, "
                "modified_at TIMESTAMP_NTZ, arrived_at TIMESTAMP_NTZ, removed_at TIMESTAMP_NTZ, "
                "ends_with_newline BOOLEAN")


def arrivals(spark: SparkSession, feed_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Streaming DataFrame of listing rows from Parquet files landing in ``feed_dir`` (oldest first)."""
    return (spark.readStream.schema(ENTRY_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", "false").parquet(feed_dir))


def _read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The sink table with its ``batch_id`` column (empty before the first batch)."""
    schema += ", batch_id INT"
    return spark.read.schema(schema).parquet(path) if folder_exists(spark, path) else spark.createDataFrame([], schema)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    commit_folder(df, f"{path.rstrip('/')}/batch_id={batch_id}")


def _arrived_logs(share: sh.Share, batch: DataFrame, carry: tuple[str, ...] = ("arrived_at",)) -> ShareLogs:
    files = (batch.where((F.col("kind") == "file") & F.col("path").startswith(sh.INBOUND_ROOT)
                         & nm.name_accepted("name"))
             .select(F.col("entry_id").alias("file_id"), nm.environment("name").alias("environment"), "arrived_at",
                     F.to_date("modified_at").alias("day")))
    return ShareLogs(sh.arrived_with(share, batch), files=files, carry=carry)


PAIR_SCHEMA = "source_ip STRING, environment STRING, first_arrived_at TIMESTAMP_NTZ"
AUDIT_SCHEMA = "file_id BIGINT, arrived_at TIMESTAMP_NTZ, status STRING, environment STRING"


COUNT_SCHEMA = "environment STRING, addresses BIGINT, last_arrived_at TIMESTAMP_NTZ"


def found_pairs_batch(share: sh.Share, sink: str):
    """foreachBatch handler appending the pairs in the arrived files with their first arrival time."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = _arrived_logs(share, batch).valid_rows.groupBy("source_ip", "environment")
        _write_batch(found.agg(F.min("arrived_at").alias("first_arrived_at")), sink, batch_id)

    return handle


def file_status_batch(share: sh.Share, sink: str):
    """foreachBatch handler appending each arrived file's audit status."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = (batch.where((F.col("kind") == "file") & F.col("path").startswith(sh.INBOUND_ROOT))
                 .withColumnRenamed("entry_id", "file_id"))
        logs = ShareLogs(sh.arrived_with(share, batch), files=files.where(nm.name_accepted("name")).select(
            "file_id", nm.environment("name").alias("environment"), "path", "name", "arrived_at"))
        logs.all_files = files
        audit = fo.file_audit(logs).join(files.select("file_id", "arrived_at"), "file_id")
        _write_batch(audit.select("file_id", "arrived_at", "status", "environment"), sink, batch_id)

    return handle


def run_stream(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, recording progress in ``checkpoint``."""
    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    q.awaitTermination()


def follow_pairs(spark: SparkSession, share: sh.Share, feed_dir: str, folder: str, files_per_trigger: int = 1,
                 every: str | None = None) -> list:
    """Keep ``folder`` up to date with the arriving files: their distinct pairs and the counts of each environment.

    Three queries run, each on what the one before appended: they read files, keep new pairs and
    count.  With ``every`` they go on side by side until stopped; otherwise they take in what is there and
    end.  Call again with the same folder to go on.  Returns the queries.
    """
    found, pairs, counts = (f"{folder}/{name}" for name in ("found", "pairs", "counts"))
    for path in (found, pairs):
        make_folder(spark, path)
    fresh = state.first_seen(state.appended(spark, found, PAIR_SCHEMA), ["source_ip", "environment"],
                             F.min("first_arrived_at").alias("first_arrived_at"))
    steps = {
        "read": (arrivals(spark, feed_dir, files_per_trigger), found_pairs_batch(share, found)),
        "pairs": (fresh, state.append_to(pairs)),
        "counts": (environment_counts(state.appended(spark, pairs, PAIR_SCHEMA)), state.append_to(counts)),
    }
    running = []
    for name, (stream, handler) in steps.items():
        running.append(state.start(stream, handler, f"{folder}/progress/{name}", every))
        if not every:
            running[-1].awaitTermination()
    return running


def distinct_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The pairs that :func:`follow_pairs` has appended so far."""
    return _read_sink(spark, f"{folder}/pairs", PAIR_SCHEMA).select("source_ip", "environment", "first_arrived_at")


def running_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts after the last trigger of :func:`follow_pairs`, also while it runs.

    Each trigger appends the environments it changed.  Counts and times only grow, so the greatest are the latest.
    """
    return _read_sink(spark, f"{folder}/counts", COUNT_SCHEMA).groupBy("environment").agg(
        F.max("addresses").alias("addresses"), F.max("last_arrived_at").alias("last_arrived_at"))


def stream_file_audit(spark: SparkSession, share: sh.Share, feed_dir: str, sink: str, checkpoint: str,
                      files_per_trigger: int = 1) -> DataFrame:
    """Run the arrival stream, appending each file's status once; return the statuses so far."""
    run_stream(arrivals(spark, feed_dir, files_per_trigger), file_status_batch(share, sink), checkpoint)
    return _read_sink(spark, sink, AUDIT_SCHEMA).select("file_id", "arrived_at", "status", "environment")


def environment_counts(pairs: DataFrame) -> DataFrame:
    """Running distinct-address count per environment from the appended pairs.

    Pairs are appended once each, at their first arrival, so an environment's
    count is its number of appended pairs and ``last_arrived_at`` the latest
    first arrival among them; counts never decrease as batches are added.
    """
    return pairs.groupBy("environment").agg(F.count("*").alias("addresses"),
                                            F.max("first_arrived_at").alias("last_arrived_at"))
