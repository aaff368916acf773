"""Publishing results as files: one sorted CSV swapped into place in one step.

The published result lives in an output folder that may also be an input
folder, so nothing but the result file itself is ever replaced: Spark writes
into a fresh ``_``-prefixed staging folder inside the output folder, the parts are
joined to one file, which gets a hidden temporary name and
is then renamed over the old result with ``OVERWRITE`` semantics, which is atomic
on HDFS and local file systems.  The staging folder, made by this run, is
removed afterwards; nothing else is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netfold.functions import csv
from netfold.session import stored


#: First line of every published result of pairs.
RESULT_HEADER = "Source IP,Environment"


class OutputFolderMissing(FileNotFoundError):
    """The output folder does not exist; it is never created."""


class InputFolderMissing(FileNotFoundError):
    """The input folder does not exist."""


def csv_lines(rows: DataFrame, columns: list[str], header: str, order: str = "position",
              has_input: DataFrame | None = None) -> DataFrame:
    """Physical lines of a published CSV: (line_no BIGINT, text STRING).

    Line 1 is ``header``; line k+1 holds the row at ``order`` = k, fields
    joined by commas and quoted only when they hold a comma, quote or line
    break.  ``has_input`` is a one-row, one-column boolean DataFrame: when it
    is false the output is empty (no file at all), when true the header is
    written even if ``rows`` is empty.
    """
    body = rows.select((F.col(order) + 1).cast("bigint").alias("line_no"),
                       F.concat_ws(",", *[csv.csv_field(F.col(c).cast("string")) for c in columns]).alias("text"))
    flag = has_input.select(F.col(has_input.columns[0]).alias("_ok"))
    head = flag.where(F.col("_ok")).select(F.lit(1).cast("bigint").alias("line_no"), F.lit(header).alias("text"))
    return head.unionByName(body.join(F.broadcast(flag.where(F.col("_ok"))), how="left_semi"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf), jvm


def folder_exists(spark: SparkSession, path: str) -> bool:
    p, fs, _ = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def require_folders(spark: SparkSession, output_dir: str, input_dir: str | None = None) -> None:
    """Fail first when the output folder is missing, then when the input folder is."""
    if not folder_exists(spark, output_dir):
        raise OutputFolderMissing(output_dir)
    if input_dir is not None and not folder_exists(spark, input_dir):
        raise InputFolderMissing(input_dir)


def _joined(spark: SparkSession, fs, parts: list):
    """One file with the bytes of all ``parts`` (never empty), in their order.

    File systems that can join files do so without moving data; elsewhere the parts are
    copied into a new file, a few bytes at a time.
    """
    jvm, gateway, conf = spark.sparkContext._jvm, spark.sparkContext._gateway, spark.sparkContext._jsc.hadoopConfiguration()
    if len(parts) == 1:
        return parts[0]
    first, *rest = parts
    try:
        others = gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(rest))
        for i, part in enumerate(rest):
            others[i] = part
        fs.concat(first, others)
        return first
    except UnsupportedOperationException:
        pass
    whole = jvm.org.apache.hadoop.fs.Path(first.getParent(), "joined")
    out = fs.create(whole)
    try:
        for part in parts:
            piece = fs.open(part)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(piece, out, conf, False)
            finally:
                piece.close()
    finally:
        out.close()
    return whole


def publish_lines(lines: DataFrame, output_dir: str, name: str = "Combined.csv") -> bool:
    """Write ``lines`` (line_no, text) as ``output_dir/name``, replacing the old file in one step.

    Range partitions are sorted and written in parallel, then joined to one file.  With no lines
    an old file becomes an empty one, so no outdated result stays, and a missing one stays missing.
    Returns whether a result was published.  Only ``name`` and the staging items made here are
    touched; every other file in the folder stays as it is.
    """
    spark = lines.sparkSession
    require_folders(spark, output_dir)
    out, fs, jvm = _fs(spark, f"{output_dir.rstrip('/')}/{name}")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    token = uuid.uuid4().hex
    staging, _, _ = _fs(spark, f"{output_dir.rstrip('/')}/_publish-{token}")
    ordered = lines.repartitionByRange("line_no").sortWithinPartitions("line_no")
    ordered.select("text").write.option("lineSep", "\n").text(staging.toString())
    try:
        parts = {s.getPath().getName(): s for s in fs.listStatus(staging) if s.getPath().getName().startswith("part-")}
        # Part files are numbered by partition, so in the order of the lines.
        found = [parts[n].getPath() for n in sorted(parts, key=lambda n: int(n.split("-")[1])) if parts[n].getLen()]
        if not found and not fs.exists(out):
            return False
        if found:
            whole = _joined(spark, fs, found)
        else:
            whole = jvm.org.apache.hadoop.fs.Path(staging, "empty")
            fs.create(whole).close()
        tmp = jvm.org.apache.hadoop.fs.Path(f"{output_dir.rstrip('/')}/.{name}.{token}.tmp")
        if not fs.rename(whole, tmp):
            raise RuntimeError(f"could not rename {whole} to {tmp}")
        overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(out.toUri(), conf).rename(tmp, out, overwrite)
        return bool(found)
    finally:
        fs.delete(staging, True)


def publish_each(rows: DataFrame, group: str, folders: dict, with_input: DataFrame) -> list:
    """Publish one ``Combined.csv`` per group, each into its own folder.

    ``rows`` has ``group``, ``source_ip``, ``environment`` and ``position``; ``folders``
    maps a group to its output folder, and ``with_input`` lists the groups that had
    something to read.  Every folder is checked before anything is written.  Returns the groups published.
    """
    for folder in folders.values():
        require_folders(rows.sparkSession, folder)
    rows, with_input = stored(rows), stored(with_input.select(group).distinct())
    return [key for key, folder in folders.items() if publish_lines(csv_lines(
        rows.where(F.col(group) == key), ["source_ip", "environment"], RESULT_HEADER,
        has_input=with_input.where(F.col(group) == key).agg((F.count("*") > 0).alias("has_input"))), folder)]


def make_folder(spark: SparkSession, path: str) -> None:
    """Make ``path`` and the folders above it where they are missing."""
    target, fs, _ = _fs(spark, path)
    fs.mkdirs(target)


def commit_folder(df: DataFrame, path: str, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as Parquet so that ``path`` either holds all of it or does not exist.

    A folder that is already there is complete and stays as it is.  Returns whether ``df`` was written.
    """
    spark = df.sparkSession
    target, fs, _ = _fs(spark, path)
    if fs.exists(target):
        return False
    staging, _, _ = _fs(spark, f"{target.getParent().toString()}/_commit-{uuid.uuid4().hex}")
    df.write.parquet(staging.toString(), partitionBy=partition_by)
    if not fs.rename(staging, target):
        raise RuntimeError(f"could not rename {staging} to {target}")
    return True
