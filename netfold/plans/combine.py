"""The combine job and its variants: one sorted set of (address, environment) pairs.

``combine_logs`` reads every present, usable input log, keeps valid addresses,
removes duplicate pairs and publishes them in numeric address order.  The plan
is one lazy DataFrame: scan, filter, two-phase distinct (partial aggregation
before the shuffle), then a range-partitioned sort, whose parts are written in
parallel and joined to one file.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netfold.functions import ipv4
from netfold.functions import names as nm
from netfold.operators import files as fo
from netfold.operators.ordering import with_address_positions
from netfold.sinks import publish
from netfold.sinks.publish import RESULT_HEADER
from netfold.session import stored
from netfold.sources import share as sh
from netfold.sources.folder import SPLIT_BYTES, folder_share
from netfold.sources.logs import ShareLogs

RESULT_NAME = "Combined.csv"


def combined(logs: ShareLogs) -> DataFrame:
    """The combined result: source_ip, environment, ip_key, position."""
    return with_address_positions(logs.pairs).select("source_ip", "environment", "ip_key", "position")


def combined_strict(logs: ShareLogs) -> DataFrame:
    """The combined result over canonical addresses only."""
    pairs = logs.pairs.where(ipv4.is_canonical_address("source_ip"))
    return with_address_positions(pairs).select("source_ip", "environment", "ip_key", "position")


def has_usable_file(logs: ShareLogs) -> DataFrame:
    """One row, one boolean: whether any input file is usable."""
    return logs.scan.usable.agg((F.count("*") > 0).alias("has_input"))


def result_lines(logs: ShareLogs, result: DataFrame | None = None) -> DataFrame:
    """Lines of the published Combined.csv for ``logs`` (line_no, text)."""
    rows = combined(logs) if result is None else result
    return publish.csv_lines(rows, ["source_ip", "environment"], RESULT_HEADER, "position", has_usable_file(logs))


def counted_lines(logs: ShareLogs) -> DataFrame:
    """Lines of the published result with a record count per pair."""
    from netfold.operators.rows import aggregate_pairs

    counted = with_address_positions(aggregate_pairs(logs))
    return publish.csv_lines(counted, ["source_ip", "environment", "records"], RESULT_HEADER + ",Count",
                             "position", has_usable_file(logs))


def strict_lines(logs: ShareLogs) -> DataFrame:
    """Lines of the published result with canonical addresses only."""
    return result_lines(logs, combined_strict(logs))


def run_combine(logs: ShareLogs, output_dir: str, input_dir: str | None = None,
                lines: Callable[[ShareLogs], DataFrame] = result_lines) -> bool:
    """Check folders, then publish the combined result into ``output_dir``.

    ``lines`` builds the file: :func:`result_lines`, :func:`strict_lines` or :func:`counted_lines`.
    To refresh a result, pass the logs as of the new time.

    Fails with :class:`publish.OutputFolderMissing` before
    :class:`publish.InputFolderMissing`.  With no usable file an old result is
    emptied; with usable files but no valid address a header-only file is written.
    """
    spark = logs.share.spark
    publish.require_folders(spark, output_dir, input_dir)
    return publish.publish_lines(lines(logs), output_dir, RESULT_NAME)


def combine_folder(spark: SparkSession, input_dir: str, output_dir: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The whole job on a real folder: read every log below ``input_dir`` and publish ``Combined.csv`` in ``output_dir``.

    Both may be the same folder.  Files that can't be read are passed over.  Returns the published
    rows, as :func:`combined`.  Folders are checked as in :func:`run_combine`.
    """
    publish.require_folders(spark, output_dir, input_dir)
    logs = ShareLogs(folder_share(spark, input_dir, split_bytes), root="")
    result = stored(combined(logs))
    publish.publish_lines(result_lines(logs, result), output_dir, RESULT_NAME)
    return result


def per_collector_combined(logs: ShareLogs) -> DataFrame:
    """The combined result computed separately for each collector folder."""
    rows = logs.valid_rows.select("file_id", "source_ip", "environment").join(
        logs.files.select("file_id", sh.collector("path").alias("collector")), "file_id")
    pairs = rows.select("collector", "source_ip", "environment").distinct()
    return with_address_positions(pairs, ["collector"]).select("collector", "source_ip", "environment", "position")


def publish_per_collector(logs: ShareLogs, folders: dict[str, str]) -> list[str]:
    """Publish each collector's own result; ``folders`` maps collectors to output folders."""
    usable = logs.scan.usable.join(logs.files, "file_id").select(sh.collector("path").alias("collector"))
    return publish.publish_each(per_collector_combined(logs), "collector", folders, usable)


def published_files(share: sh.Share) -> DataFrame:
    """Each collector's present published result ``/share/outbound/<collector>/Combined.csv``."""
    files = sh.files_under(share.entries, sh.OUTBOUND_ROOT).where(F.col("name") == RESULT_NAME)
    files = files.where(sh.parent_folder("path") == F.concat(F.lit(sh.OUTBOUND_ROOT.rstrip("/")), F.lit("/"),
                                                            sh.collector("path", sh.OUTBOUND_ROOT)))
    return files.select("file_id", sh.collector("path", sh.OUTBOUND_ROOT).alias("collector"))


def compare_with_published(logs: ShareLogs) -> DataFrame:
    """Pairs a collector's fresh result gains or loses against its published one."""
    files = published_files(logs.share)
    old = fo.result_rows(logs.share, files).select("collector", "source_ip", "environment").distinct()
    fresh = per_collector_combined(logs).select("collector", "source_ip", "environment")
    fresh = fresh.join(files.select("collector"), "collector", "left_semi")  # a result may hold no pair
    keys = ["collector", "source_ip", "environment"]
    both = old.withColumn("_o", F.lit(True)).join(fresh.withColumn("_n", F.lit(True)), keys, "full")
    side = F.when(F.col("_n").isNull(), "only_old").when(F.col("_o").isNull(), "only_new")
    return both.select(*keys, side.alias("side")).where(F.col("side").isNotNull())


def refresh_changes(share: sh.Share, t0: dt.datetime, t1: dt.datetime) -> DataFrame:
    """Pairs found in exactly one of the snapshots at t0 and t1: 'added' or 'removed'."""
    old = ShareLogs(share, at=t0).pairs.withColumn("_o", F.lit(True))
    new = ShareLogs(share, at=t1).pairs.withColumn("_n", F.lit(True))
    both = old.join(new, ["source_ip", "environment"], "full")
    change = F.when(F.col("_o").isNull(), "added").when(F.col("_n").isNull(), "removed")
    return both.select("source_ip", "environment", change.alias("change")).where(F.col("change").isNotNull())


def pairs_lost_by_removal(share: sh.Share) -> DataFrame:
    """Pairs that once arrived but that no present file holds any more."""
    files = (share.entries.where((F.col("kind") == "file") & F.col("path").startswith(sh.INBOUND_ROOT) & nm.name_accepted("name"))
             .select(F.col("entry_id").alias("file_id"), nm.environment("name").alias("environment"), "removed_at"))
    # One reading of all files that ever arrived tells who held a pair and whether anyone still does.
    held = ShareLogs(share, files=files, carry=("removed_at",)).valid_rows
    holders = held.groupBy("source_ip", "environment").agg(
        F.max("removed_at").alias("last_removed_at"), F.countDistinct("file_id").alias("holders"),
        F.count_if(F.col("removed_at").isNull()).alias("present"))
    return holders.where("present = 0").drop("present")
