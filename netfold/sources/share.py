"""The share as tables: its listing, the lines of its files and launch requests.

A share is scanned into three tables: ``share_entries`` (one row per file or
folder that ever existed, with arrival and removal times), ``file_lines`` (one
row per physical line of a file, possibly delivered more than once) and
``run_requests`` (launch requests with raw settings).  This module loads them
and selects the file sets the jobs work on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netfold.functions import names

INBOUND_ROOT = "/share/inbound/"
OUTBOUND_ROOT = "/share/outbound/"

ENTRY_COLUMNS = (
    "entry_id", "path", "name", "kind", "size_bytes",
    "modified_at", "arrived_at", "removed_at", "ends_with_newline",
)
LINE_COLUMNS = ("file_id", "line_no", "text")
REQUEST_COLUMNS = ("run_id", "requested_at", "host", "settings")


@dataclass(frozen=True)
class Share:
    """The three tables of one scanned share.

    ``read`` may give the lines of some files (``file_id``, and ``last_line`` where only the
    beginning is wanted) without reading the others.
    """

    entries: DataFrame
    lines: DataFrame
    requests: DataFrame | None
    read: Callable[[DataFrame], DataFrame] | None = None

    @property
    def spark(self) -> SparkSession:
        return self.entries.sparkSession


def load_share(spark: SparkSession, folder: str) -> Share:
    """Read ``share_entries``, ``file_lines`` and ``run_requests`` from Parquet under ``folder``."""
    base = folder.rstrip("/")
    return Share(
        entries=spark.read.parquet(f"{base}/share_entries.parquet").select(*ENTRY_COLUMNS),
        lines=spark.read.parquet(f"{base}/file_lines.parquet").select(*LINE_COLUMNS),
        requests=spark.read.parquet(f"{base}/run_requests.parquet").select(*REQUEST_COLUMNS),
    )


#: Tasks that write the lines of one day, at most.
DAY_WRITERS = 16


def _arrival_day() -> Column:
    return F.coalesce(F.to_date("arrived_at"), F.lit(dt.date(1970, 1, 1)))


def lines_by_arrival(share: Share, folder: str) -> Share:
    """The share with its lines stored in ``folder`` by the day on which their file arrived.

    Jobs that follow arrivals then read the days they need only; see :func:`arrived_with`.
    """
    days = share.entries.where("kind = 'file'").select(F.col("entry_id").alias("file_id"), _arrival_day().alias("arrived_on"))
    # A salt lets several tasks write each day, and a huge file is spread over them.
    salt = F.pmod(F.xxhash64("file_id", F.shiftright("line_no", 17)), F.lit(DAY_WRITERS))
    lines = share.lines.join(days, "file_id")
    lines.repartition("arrived_on", salt).write.partitionBy("arrived_on").parquet(folder)
    return replace(share, lines=share.spark.read.schema(lines.schema).parquet(folder), read=None)


def arrived_with(share: Share, entries: DataFrame) -> Share:
    """The share, reading no more lines than ``entries`` need where lines are stored by arrival."""
    if "arrived_on" not in share.lines.columns:
        return share
    days = [row[0] for row in entries.select(_arrival_day()).distinct().collect()]
    return replace(share, lines=share.lines.where(F.col("arrived_on").isin(days)))


def present_at(at: dt.datetime | Column | None) -> Column:
    """Entry is present at ``at``; ``None`` means now (not removed)."""
    if at is None:
        return F.col("removed_at").isNull()
    t = at if isinstance(at, Column) else F.lit(at).cast("timestamp_ntz")
    return (F.col("arrived_at") <= t) & (F.col("removed_at").isNull() | (F.col("removed_at") > t))


def files_under(entries: DataFrame, root: str = INBOUND_ROOT, at=None) -> DataFrame:
    """Files present at ``at`` (default: now) at any depth under ``root``.

    Folders starting with ``_`` or ``.`` count like any other folder.
    """
    return entries.where(
        (F.col("kind") == "file") & F.col("path").startswith(root) & present_at(at)
    ).withColumnRenamed("entry_id", "file_id")


def input_files(entries: DataFrame, root: str = INBOUND_ROOT, at=None) -> DataFrame:
    """Present input files whose name is a log name, with their environment."""
    return (
        files_under(entries, root, at)
        .where(names.name_accepted("name"))
        .select("file_id", "path", "name", names.environment("name").alias("environment"),
                "modified_at", "arrived_at", "removed_at")
    )


def collector(path: Column | str, root: str = INBOUND_ROOT) -> Column:
    """The path segment right after ``root``: the collector that delivered a file."""
    p = F.col(path) if isinstance(path, str) else path
    return F.split(p.substr(F.lit(len(root) + 1), F.length(p)), "/", -1).getItem(0)


def parent_folder(path: Column | str) -> Column:
    """Path without its last segment (and without the separating slash)."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"\A(.*)/[^/]*\z", 1)
