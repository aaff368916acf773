"""Row-level operators: scanned records, validation, address keys and pair sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netfold.functions import csv, ipv4
from netfold.functions import names as nm
from netfold.operators.ordering import with_address_positions, with_positions
from netfold.sources import share as sh
from netfold.sinks.publish import commit_folder
from netfold.sources.logs import ShareLogs
from netfold.sources.records import LogScan

STANDARD_HEADER = ("Source IP", "Count", "Events per Second")
RATE_HEADERS = ("Events per Second", "Events / Second")
_SIGNED_INT = r"\A-?[0-9]+\z"


def scan_csv_by_header(logs: ShareLogs) -> DataFrame:
    """Raw records of every usable log: the field under each file's own Source IP column."""
    return logs.rows.select("file_id", "line_no", "source_ip", "environment")


def filter_valid_ip(logs: ShareLogs) -> DataFrame:
    """Scanned records whose address is valid, unchanged."""
    return logs.valid_rows.select("file_id", "line_no", "source_ip", "environment")


def rejected_records(logs: ShareLogs) -> DataFrame:
    """Scanned records whose address is not valid, with where they came from."""
    return logs.rejected_rows.select("file_id", "line_no", "source_ip", "environment")


def quarantine_records(logs: ShareLogs, path: str) -> DataFrame:
    """Write the rejected records as a table to the new folder ``path`` and read them from there."""
    rejected = rejected_records(logs)
    commit_folder(rejected, path)
    return rejected.sparkSession.read.schema(rejected.schema).parquet(path)


def ip_to_long(logs: ShareLogs) -> DataFrame:
    """Numeric sort key of every distinct valid address text."""
    return (logs.valid_rows.select("source_ip").distinct()
            .select("source_ip", ipv4.address_key("source_ip").alias("ip_key")))


def ip_octets(logs: ShareLogs) -> DataFrame:
    """Four integer octets of every distinct scanned address text, valid or not."""
    ips = logs.rows.select("source_ip").distinct()
    return ips.select("source_ip", *[ipv4.octet("source_ip", i).alias(f"o{i}") for i in range(1, 5)])


def address_forms(logs: ShareLogs) -> DataFrame:
    """Whether each valid address text is canonical, has a leading zero or trailing space."""
    ips = logs.valid_rows.select("source_ip").distinct()
    return ips.select("source_ip",
                      ipv4.is_canonical_address("source_ip").alias("strict"),
                      ipv4.has_leading_zero("source_ip").alias("leading_zero"),
                      ipv4.has_trailing_space("source_ip").alias("trailing_space"))


def distinct_pairs(logs: ShareLogs) -> DataFrame:
    """Distinct (source_ip, environment) among valid records, by raw text."""
    return logs.pairs


def union_batches(logs: ShareLogs) -> DataFrame:
    """Every valid record's (source_ip, environment), duplicates kept."""
    return logs.valid_rows.select("source_ip", "environment")


def aggregate_pairs(logs: ShareLogs) -> DataFrame:
    """Records and files per distinct pair (the count-style alternative to plain distinct)."""
    return logs.valid_rows.groupBy("source_ip", "environment").agg(
        F.count("*").alias("records"), F.countDistinct("file_id").alias("files"))


def sort_by_ip(logs: ShareLogs) -> DataFrame:
    """Distinct pairs with ip_key and their 1-based position in numeric address order."""
    return with_address_positions(logs.pairs).select("source_ip", "environment", "ip_key", "position")


def record_counts_per_file(logs: ShareLogs) -> DataFrame:
    """Per usable file: scanned rows, valid rows and distinct valid addresses."""
    valid = ipv4.is_valid_address("source_ip")
    counts = logs.rows.groupBy("file_id").agg(
        F.count("*").alias("records"),
        F.count(F.when(valid, 1)).alias("valid_records"),
        F.countDistinct(F.when(valid, F.col("source_ip"))).alias("distinct_valid"))
    usable = logs.scan.usable.select("file_id").join(logs.files.select("file_id", "environment"), "file_id")
    out = usable.join(counts, "file_id", "left")
    return out.select("file_id", "environment",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("records", "valid_records", "distinct_valid")])


def scan_csv_ragged_rows(logs: ShareLogs) -> DataFrame:
    """Per usable file: record counts by shape against the header, and blank lines after it."""
    scan = logs.scan
    n = F.size("fields")
    width = F.size("header")
    sizes = scan.once(scan.data_records.select("file_id", "line_no", "source_ip_position", n.alias("n"), width.alias("width")))
    shapes = sizes.groupBy("file_id").agg(
        F.count("*").alias("records"),
        F.count(F.when(F.col("n") == F.col("width"), 1)).alias("equal_records"),
        F.count(F.when(F.col("n") < F.col("width"), 1)).alias("short_records"),
        F.count(F.when(F.col("n") > F.col("width"), 1)).alias("long_records"),
        F.count(F.when(F.col("n") < F.col("source_ip_position"), 1)).alias("unreachable_records"))
    heads = scan.usable.select("file_id", "header_line", F.size("header").cast("int").alias("header_fields"))
    blank = (scan.blank_lines
             .join(heads.select("file_id", "header_line"), "file_id")
             .where(F.col("line_no") > F.col("header_line"))
             .groupBy("file_id").agg(F.count("*").alias("blank_lines")))
    out = heads.join(shapes, "file_id", "left").join(blank, "file_id", "left")
    counts = ("records", "equal_records", "short_records", "long_records", "unreachable_records", "blank_lines")
    return out.select("file_id", "header_fields", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def scan_csv_glob(share: sh.Share) -> DataFrame:
    """Positional read of files with exactly the standard header: first three fields per record."""
    files = sh.files_under(share.entries).where(F.col("name").endswith(".csv")).select("file_id", "name")
    scan = LogScan(share.lines, files.select("file_id"))
    std = F.array(*[F.lit(h) for h in STANDARD_HEADER])
    heads = scan.headers.where(F.col("header") == std).select("file_id", "header_line").join(files, "file_id")
    recs = scan.records.join(heads, "file_id").where(F.col("line_no") > F.col("header_line"))
    fields = csv.split_record("record")
    return scan.once(recs.select(
        "file_id", "line_no", F.col("name").alias("file_name"),
        fields.getItem(0).alias("source_ip"),
        csv.field_at(fields, F.lit(2)).alias("count_text"),
        csv.field_at(fields, F.lit(3)).alias("rate_text")))


def _rate_position() -> Column:
    """The first ``Events per Second`` column, or else ``Events / Second``; 0 without either."""
    return F.coalesce(F.nullif(F.array_position("header", RATE_HEADERS[0]), F.lit(0)), F.array_position("header", RATE_HEADERS[1]))


def _text_at(position: Column) -> Column:
    return F.when(position > 0, csv.field_at("fields", position))


def _number_at(position: Column) -> Column:
    text = _text_at(position)
    return F.when(text.rlike(_SIGNED_INT), text.try_cast("bigint"))


def traffic_table(logs: ShareLogs) -> DataFrame:
    """All scanned records as one typed table, whatever their files' headers.

    ``other_fields`` keeps, in order, what no column reads, so nothing of a record is lost.
    ``logs`` must carry ``modified_at``.
    """
    at = {"source_ip": F.col("source_ip_position"), "destination_ip": F.array_position("header", "Destination IP"),
          "event_count": F.array_position("header", "Count"), "event_rate": _rate_position(), "note": F.array_position("header", "Note")}
    read = F.array(*[p.cast("int") for p in at.values()])
    rest = F.filter("fields", lambda _, i: ~F.array_contains(read, i + 1))
    kinds = {name: _number_at if name.startswith("event_") else _text_at for name in at}
    rows = logs.scan.data_records.select("file_id", "line_no", "environment", "modified_at",
                                         *[kinds[name](p).alias(name) for name, p in at.items()], rest.alias("other_fields"))
    rows = logs.scan.once(rows.where(F.col("source_ip").isNotNull()))
    return rows.select("file_id", "line_no", "environment", "modified_at", "source_ip", "destination_ip", "event_count", "event_rate",
                       "note", "other_fields")


def traffic_rows(logs: ShareLogs) -> DataFrame:
    """Valid records with their count and rate fields located by header name.

    count is the field under the first ``Count`` column, rate the one under the
    first ``Events per Second`` column, or else ``Events / Second``; a field
    counts when it is an optional minus sign and ASCII digits, otherwise null.
    """
    d = logs.scan.data_records
    rows = d.select("file_id", "line_no", "environment",
                    csv.field_at("fields", "source_ip_position").alias("source_ip"),
                    _number_at(F.array_position("header", "Count")).alias("count"), _number_at(_rate_position()).alias("rate"))
    return logs.scan.once(rows.where(ipv4.is_valid_address("source_ip")))


def pair_traffic_totals(logs: ShareLogs) -> DataFrame:
    """Per distinct pair: summed counts, peak rate and how many records had a count."""
    return traffic_rows(logs).groupBy("source_ip", "environment").agg(
        F.sum("count").alias("total_count"), F.max("rate").alias("max_rate"),
        F.count("count").alias("parsed_records"))


def _integer(part: Column) -> Column:
    """A signed integer with white space around it, else null."""
    digits = F.regexp_extract(part, r"\A\s*([-+]?[0-9]+)\s*\z", 1)
    return F.when(digits != "", digits.try_cast("int"))


def example_octet_sort(share: sh.Share) -> DataFrame:
    """The bundled example: first field of every record after the header, ordered by octets."""
    files = (sh.files_under(share.entries).where(F.col("name").endswith(".csv"))
             .select("file_id", nm.example_environment("name").alias("environment")))
    scan = LogScan(share.lines, files)
    recs = scan.records.join(scan.headers.select("file_id", "header_line"), "file_id")
    recs = recs.where(F.col("line_no") > F.col("header_line"))
    rows = scan.once(recs.join(files, "file_id").select(
        "file_id", "line_no", csv.split_record("record").getItem(0).alias("source_ip"), "environment"))
    # The first field may be a count, so a part can be negative.
    rows = rows.select("*", *[_integer(F.try_element_at(F.split("source_ip", r"\."), F.lit(i))).alias(f"o{i}") for i in range(1, 5)])
    # Ties may take any order; file and line spread a very common address over several partitions.
    order = [F.col(c).asc_nulls_first() for c in ("o1", "o2", "o3", "o4", "environment", "file_id", "line_no")]
    return with_positions(rows, order)


def address_key_collisions(logs: ShareLogs) -> DataFrame:
    """Numeric keys written in more than one text form."""
    keyed = logs.pairs.withColumn("ip_key", ipv4.address_key("source_ip"))
    grouped = keyed.groupBy("ip_key").agg(
        F.sort_array(F.collect_set("source_ip")).alias("texts"),
        F.countDistinct("environment").alias("environments"))
    return grouped.where(F.size("texts") >= 2).select(
        "ip_key", "texts", F.size("texts").cast("bigint").alias("n_texts"), "environments")
