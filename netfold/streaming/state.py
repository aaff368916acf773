"""Streaming queries that remember what they have seen in Spark's state store.

The state lives in RocksDB on the executors, and its changes go to the query's
checkpoint after every trigger.  A trigger therefore costs as much as the rows it brings,
however much has been seen before, and a restart goes on from the checkpoint.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netfold.sinks.publish import commit_folder

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _state_store(spark: SparkSession):
    """Settings for queries started inside; a query keeps those it was started with."""
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    try:
        for key, value in STATE_STORE.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start(stream: DataFrame, handler, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Start a query that hands each batch's new and changed rows to ``handler``.

    It triggers ``every`` so often (such as ``"1 minute"``) until stopped, or else ends
    when it has taken in everything available now.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").foreachBatch(handler).option("checkpointLocation", checkpoint)
    with _state_store(stream.sparkSession):
        return writer.trigger(**trigger).start()


def append_to(sink: str):
    """foreachBatch handler appending each batch to the Parquet table ``sink`` once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not commit_folder(batch, f"{sink}/batch_id={batch_id}"):
            # The batch is replayed.  Its rows are there, but the state still has to take them in.
            batch.write.format("noop").mode("overwrite").save()

    return handle


def appended(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """The rows appended to ``sink`` as a stream.  Files count however old they are."""
    return (spark.readStream.schema(f"{schema}, batch_id INT").option("maxFileAge", "3650d")
            .parquet(sink).drop("batch_id"))


def first_seen(rows: DataFrame, key: list[str], *first: Column) -> DataFrame:
    """Each key of a stream once, in the trigger that first brings it, with aggregates of its rows there.

    All rows of a trigger carry its time, and the state keeps the least and greatest time of each
    key.  Only a new key has none but the present one, also if the clock has been set back.
    """
    now = F.current_timestamp()
    seen = rows.withColumn("_at", now).groupBy(*key).agg(*first, F.min("_at").alias("_from"), F.max("_at").alias("_to"))
    return seen.where((F.col("_from") == now) & (F.col("_to") == now)).drop("_from", "_to")
