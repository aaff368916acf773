"""Staged combining: partial results per runner or batch, then one merge.

Mode ``reduce`` splits the usable input files among a fixed number of runners
and stores each runner's distinct pairs; mode ``collect`` merges the stored
partials of an output folder into its published result.  In Spark the split is
a column (``pmod(file_id, runners)``), and every runner's partial comes out of
one job that partitions its output by runner.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netfold.operators import files as fo
from netfold.operators.ordering import with_address_positions
from netfold.session import stored
from netfold.sinks import publish
from netfold.sinks.publish import RESULT_HEADER
from netfold.sources import share as sh
from netfold.sources.logs import ShareLogs

RUNNERS = 18
#: Tasks that write one partial, at most.
PARTIAL_WRITERS = 16
PAIR_SCHEMA = "source_ip STRING, environment STRING"


def reduce_partials(logs: ShareLogs, runners: int = RUNNERS) -> DataFrame:
    """Distinct pairs per runner; each accepted input file belongs to runner ``file_id mod runners``."""
    runner = F.pmod(F.col("file_id"), F.lit(runners)).cast("int")
    return logs.valid_rows.select(runner.alias("runner_id"), "source_ip", "environment").distinct()


def collect_partials(share: sh.Share, runners: int = RUNNERS) -> DataFrame:
    """Per output folder: the distinct pairs of its partials, in published order."""
    parts = fo.partial_files(share, runners).select("file_id", "output_dir")
    pairs = fo.result_rows(share, parts).select("output_dir", "source_ip", "environment").distinct()
    return with_address_positions(pairs, ["output_dir"]).select(
        "output_dir", "source_ip", "environment", "ip_key", "position")


def store_partials(partials: DataFrame, folder: str, batches: int) -> list[str]:
    """Store one partial per batch id 0..batches-1 under ``folder`` and return their paths.

    Every batch gets a folder, empty ones included (an empty partial is a real
    result, a missing one is an error when merging).  Written by one job.
    """
    spark = partials.sparkSession
    markers = spark.range(batches).select(F.col("id").cast("int").alias("batch"),
                                          F.lit(None).cast("string").alias("source_ip"),
                                          F.lit(None).cast("string").alias("environment"))
    rows = partials.select(F.col("batch").cast("int"), "source_ip", "environment").unionByName(markers)
    # A salt lets several tasks write each batch.
    salt = F.pmod(F.xxhash64("source_ip"), F.lit(PARTIAL_WRITERS))
    rows.repartition("batch", salt).write.mode("error").partitionBy("batch").parquet(folder)
    return [f"{folder}/batch={b}" for b in range(batches)]


def read_partials(spark, paths: list[str]) -> DataFrame:
    """Read stored partials; a missing partial raises instead of being skipped."""
    frames = [spark.read.schema(PAIR_SCHEMA).parquet(p).withColumn("batch", F.lit(i)) for i, p in enumerate(paths)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col("source_ip").isNotNull())


def merge_partials(logs: ShareLogs, work_dir: str, batches: int = RUNNERS) -> DataFrame:
    """Build per-batch partials (batch = file_id mod ``batches``), store them, then merge.

    The merge counts in how many partials each pair occurs.  The stored
    partials stay in place under ``work_dir``.
    """
    batch = F.pmod(F.col("file_id"), F.lit(batches)).cast("int")
    partials = logs.valid_rows.select(batch.alias("batch"), "source_ip", "environment").distinct()
    folder = f"{work_dir.rstrip('/')}/partials-{uuid.uuid4().hex}"
    paths = store_partials(partials, folder, batches)
    merged = read_partials(logs.share.spark, paths)
    return merged.groupBy("source_ip", "environment").agg(F.countDistinct("batch").alias("batches"))


def publish_partials(logs: ShareLogs, output_dir: str, input_dir: str | None = None, runners: int = RUNNERS) -> list[int]:
    """Mode reduce: write each runner's pairs to ``.Combined_<runner>.csv`` in ``output_dir``.

    Folders are checked first.  A runner without a usable file writes nothing and an old
    partial of its becomes empty.  Returns the runners that wrote one.
    """
    publish.require_folders(logs.share.spark, output_dir, input_dir)
    pairs = stored(with_address_positions(reduce_partials(logs, runners), ["runner_id"]))
    usable = stored(logs.scan.usable.select(F.pmod("file_id", F.lit(runners)).alias("runner_id")).distinct())
    return [n for n in range(runners) if publish.publish_lines(publish.csv_lines(
        pairs.where(F.col("runner_id") == n), ["source_ip", "environment"], RESULT_HEADER,
        has_input=usable.where(F.col("runner_id") == n).agg((F.count("*") > 0).alias("has_input"))),
        output_dir, f".Combined_{n}.csv")]


def publish_collected(share: sh.Share, folders: dict[str, str], runners: int = RUNNERS) -> list[str]:
    """Mode collect: publish the merged partials of each output folder.

    ``folders`` maps a listed output folder to the one to publish into.  Partials stay where they are.
    """
    return publish.publish_each(collect_partials(share, runners), "output_dir", folders,
                                fo.partial_files(share, runners))
