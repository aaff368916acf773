"""File-level operators: listing, name checks, headers, copies and decode failures."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from netfold.functions import csv, names
from netfold.sources import share as sh
from netfold.sources.logs import ShareLogs
from netfold.sources.records import LogScan

PARTIAL_NAME_PATTERN = r"\A\.Combined_([0-9]+)\.csv\z"

# DuckDB restatements of the listing jobs, used by the tests as an independent check.
SCAN_RECURSIVE_SQL = """
SELECT entry_id AS file_id, path, name, size_bytes,
       CAST(length(path) - length(replace(path, '/', '')) - 3 AS INTEGER) AS depth
FROM share_entries
WHERE kind = 'file' AND removed_at IS NULL AND starts_with(path, '/share/inbound/')
"""
_ACCEPTED_SQL = "regexp_full_match(name, '[^. ]* [^. ]*( [^. ]*)?[.]csv')"
FILTER_FILE_NAME_SQL = f"""
SELECT name, {_ACCEPTED_SQL} AS accepted
FROM (SELECT DISTINCT name FROM share_entries WHERE kind = 'file')
"""
PROJECT_ENVIRONMENT_SQL = f"""
SELECT name, array_to_string(string_split(split_part(name, '.', 1), ' ')[1:2], ' ') AS environment
FROM (SELECT DISTINCT name FROM share_entries WHERE kind = 'file' AND {_ACCEPTED_SQL})
"""
NAME_TOKENS_SQL = f"""
SELECT name, string_split(split_part(name, '.', 1), ' ')[1] AS region,
       string_split(split_part(name, '.', 1), ' ')[2] AS stage,
       string_split(split_part(name, '.', 1), ' ')[3] AS part
FROM (SELECT DISTINCT name FROM share_entries WHERE kind = 'file' AND {_ACCEPTED_SQL})
"""


def scan_recursive(share: sh.Share) -> DataFrame:
    """Every present file under the input root at any depth, with its depth below the root."""
    files = sh.files_under(share.entries)
    rel = F.col("path").substr(F.lit(len(sh.INBOUND_ROOT) + 1), F.length("path"))
    depth = (F.length(rel) - F.length(F.replace(rel, F.lit("/"), F.lit("")))).cast("int")
    return files.select("file_id", "path", "name", "size_bytes", depth.alias("depth"))


def filter_file_name(share: sh.Share) -> DataFrame:
    """Each distinct file name ever listed, and whether it is an input log name."""
    return (share.entries.where(F.col("kind") == "file").select("name").distinct()
            .select("name", names.name_accepted("name").alias("accepted")))


def _accepted_names(share: sh.Share) -> DataFrame:
    return (share.entries.where((F.col("kind") == "file") & names.name_accepted("name"))
            .select("name").distinct())


def project_environment(share: sh.Share) -> DataFrame:
    """Environment label of each accepted log name."""
    return _accepted_names(share).select("name", names.environment("name").alias("environment"))


def name_tokens(share: sh.Share) -> DataFrame:
    """Region, stage and optional part of each accepted log name."""
    t = names.name_tokens("name")
    return _accepted_names(share).select(
        "name", t.getItem(0).alias("region"), t.getItem(1).alias("stage"),
        F.when(F.size(t) == 3, t.getItem(2)).alias("part"))


def usable_files(logs: ShareLogs) -> DataFrame:
    """Header, Source IP position and usability of each candidate log file."""
    heads = logs.scan.headers.select("file_id", "header", "source_ip_position")
    return (logs.files.select("file_id").join(heads, "file_id", "left")
            .select("file_id", "header", "source_ip_position",
                    F.col("source_ip_position").isNotNull().alias("usable")))


def file_audit(logs: ShareLogs) -> DataFrame:
    """Status of every present input file: accepted, bad_name, empty or missing_column."""
    heads = logs.scan.headers.select("file_id", F.lit(True).alias("has_header"), "source_ip_position")
    files = logs.all_files.select("file_id", "path", "name")
    accepted = names.name_accepted("name")
    status = (F.when(~accepted, "bad_name")
              .when(F.col("has_header").isNull(), "empty")
              .when(F.col("source_ip_position").isNull(), "missing_column")
              .otherwise("accepted"))
    out = files.join(heads, "file_id", "left").withColumn("status", status)
    env = F.when(F.col("status") == "accepted", names.environment("name"))
    return out.select("file_id", "path", "status", env.alias("environment"))


def header_catalog(logs: ShareLogs) -> DataFrame:
    """Distinct header lines of the candidate logs with file counts and time span.

    Headers of several lines can share their first one; then the position is that of the smallest file id.
    """
    heads = logs.scan.headers.select(
        "file_id", F.substring_index("header_text", "\n", 1).alias("header"), "source_ip_position")
    files = logs.files.select("file_id", "modified_at")
    return (heads.join(files, "file_id")
            .groupBy("header")
            .agg(F.count("*").alias("files"),
                 F.min_by("source_ip_position", "file_id").alias("source_ip_position"),
                 F.min("modified_at").alias("first_modified_at"),
                 F.max("modified_at").alias("last_modified_at"))
            .select("header", "files", F.col("source_ip_position").isNotNull().alias("usable"),
                    "source_ip_position", "first_modified_at", "last_modified_at"))


def _distinct_lines(share: sh.Share, files: DataFrame) -> DataFrame:
    return share.lines.join(files.select("file_id"), "file_id", "left_semi").dropDuplicates(["file_id", "line_no"])


def duplicate_files(share: sh.Share) -> DataFrame:
    """Present input files that are byte-for-byte copies of another file.

    Each file gets a 128-bit order-independent fingerprint (two XOR-combined
    64-bit hashes of its numbered lines) plus its line count and final-newline
    flag; files agreeing on all of them are copies.  The fingerprint is built by
    a partial aggregation, so no file's lines are ever gathered in one place.
    """
    files = sh.files_under(share.entries).select("file_id", "name", "ends_with_newline")
    lines = _distinct_lines(share, files)
    prints = lines.groupBy("file_id").agg(
        F.count("*").alias("n_lines"),
        F.max(F.col("text").isNull()).alias("has_null"),
        F.bit_xor(F.xxhash64("line_no", "text")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("copy"), "text", "line_no")).alias("h2"),
    ).where(~F.col("has_null"))
    keyed = prints.join(files, "file_id")
    sig = ["n_lines", "h1", "h2", "ends_with_newline"]
    groups = keyed.groupBy(*sig).agg(
        F.min("file_id").alias("group_id"), F.count("*").alias("copies"),
        F.countDistinct("name").alias("distinct_names")).where(F.col("copies") >= 2)
    return keyed.join(groups, sig, "inner").select("file_id", "group_id", "copies", "distinct_names")


def decode_failures(share: sh.Share) -> DataFrame:
    """Present input files with an undecodable line and how many lines a reader loses."""
    files = sh.files_under(share.entries).select("file_id", "name")
    bad = (share.lines.where(F.col("text").isNull()).join(files.select("file_id"), "file_id", "left_semi")
           .groupBy("file_id").agg(F.min("line_no").alias("first_bad_line")))
    lines = share.lines.select("file_id", "line_no").join(bad, "file_id")
    per_file = lines.groupBy("file_id", "first_bad_line").agg(
        F.countDistinct("line_no").alias("lines_total"),
        F.countDistinct(F.when(F.col("line_no") >= F.col("first_bad_line"), F.col("line_no"))).alias("lines_lost"))
    return per_file.join(files, "file_id").select(
        "file_id", "first_bad_line", "lines_total", "lines_lost",
        names.name_accepted("name").alias("name_accepted"))


@F.pandas_udf(StringType())
def _fold_label(labels: pd.Series) -> pd.Series:
    """NFKC normalization, full case folding, then trimmed and collapsed white space."""
    return labels.map(lambda s: " ".join(unicodedata.normalize("NFKC", s).casefold().split()))


def environment_variants(share: sh.Share) -> DataFrame:
    """Environment labels that fold to the same text and so split one environment."""
    envs = sh.input_files(share.entries).groupBy("environment").agg(F.count("*").alias("files"))
    folded = envs.withColumn("folded", _fold_label("environment"))
    counts = folded.groupBy("folded").agg(F.count("*").alias("variants")).where(F.col("variants") >= 2)
    return folded.join(counts, "folded").select("environment", "folded", "variants", "files")


def _partial_files(share: sh.Share) -> DataFrame:
    files = sh.files_under(share.entries, sh.OUTBOUND_ROOT)
    n = F.regexp_extract("name", PARTIAL_NAME_PATTERN, 1)
    return (files.where(F.col("name").rlike(PARTIAL_NAME_PATTERN))
            .select("file_id", "path", sh.parent_folder("path").alias("output_dir"),
                    n.try_cast("decimal(38,0)").alias("runner")))


def partial_files(share: sh.Share, runners: int = 18) -> DataFrame:
    """Partial results the collect step reads: ``.Combined_<n>.csv`` with n below ``runners``."""
    return _partial_files(share).where(F.col("runner") < runners).withColumn("runner_id", F.col("runner").cast("int"))


def stale_partials(share: sh.Share, runners: int = 18) -> DataFrame:
    """Partial result files whose runner id is out of range, so collect never reads them."""
    stale = _partial_files(share).where(F.col("runner") >= runners)
    lines = share.lines.select("file_id", "line_no").join(stale.select("file_id"), "file_id", "left_semi")
    counts = lines.groupBy("file_id").agg(F.countDistinct("line_no").alias("lines"))
    return (stale.join(counts, "file_id", "left")
            .select("file_id", "output_dir", F.col("runner").try_cast("int").alias("runner_id"),
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def result_rows(share: sh.Share, files: DataFrame) -> DataFrame:
    """(source_ip, environment) rows of published or partial result files (``Source IP,Environment``).

    ``files`` needs ``file_id`` plus any columns to carry.  Values are taken
    verbatim after CSV unquoting; repeated lines count once.
    """
    scan = LogScan(share.lines, files.select("file_id"))
    recs = scan.records.join(scan.headers.select("file_id", "header_line"), "file_id")
    recs = recs.where(F.col("line_no") > F.col("header_line"))
    fields = csv.split_record("record")
    out = recs.select("file_id", "line_no", fields.getItem(0).alias("source_ip"),
                      csv.field_at(fields, F.lit(2)).alias("environment"))
    return scan.once(out.where(F.col("environment").isNotNull())).join(files, "file_id")
