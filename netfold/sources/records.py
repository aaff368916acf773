"""Read CSV logs stored as physical lines into records, headers and source rows.

Input is one row per physical line (``file_id``, ``line_no``, ``text``).  A
file's text is its lines in ``line_no`` order; a line delivered twice counts
once; reading stops at the first line whose text is null (it could not be
decoded), losing it and every later line.  Line 1 loses a leading U+FEFF and
every line loses one trailing CR.  Blank lines outside quoted fields are
skipped; the first record is the header.

How it scales
-------------
Text stays where it is read.  One aggregation finds a few facts about each file:
its first line with text, its first undecodable line and whether any line leaves
a quoted field open.  Where none does, every line is a record of its own.

Only the other files need the quote state of each line, which depends on all
earlier lines.  Files can be huge, so lines are not grouped per file: narrow
rows of numbers are hash-partitioned by ``(file_id, chunk)``, where a chunk is a
run of ``2**chunk_bits`` consecutive line numbers.  Windows inside each chunk
compute the state for both possible start states, and a small table with one row
per chunk composes the chunks in order.  What remains are the lines of records
that span several; only their text is shuffled.  Jobs that need the Source IP
field alone put together only its own lines, however long the record is.  The lines of
these files are stored apart, so that the steps which need them don't read all lines again.

Repeated lines are removed last (:meth:`LogScan.once`), on the few columns a job keeps.
Small intermediate tables go to ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from netfold.functions import csv
from netfold.session import stored

DEFAULT_CHUNK_BITS = 17
#: Lines among which one task looks for repeated ones, about.
TASK_LINES = 1 << 18
#: Lines of files with open quoted fields for which one task finds the quote state, about.
STATE_LINES = 1 << 17
SOURCE_IP_HEADER = "Source IP"


def _parity(c: Column) -> Column:
    return F.pmod(c, F.lit(2)).cast("int")


@dataclass
class LogScan:
    """Lazily built stages of reading a set of log files.

    ``lines`` must have ``file_id``, ``line_no`` and ``text``; ``files`` has one
    row per file to read with ``file_id`` and any per-file columns (such as
    ``environment``).  Only lines of those files are read.  ``read`` may replace
    ``lines`` where files can be read apart (see :class:`netfold.sources.share.Share`).
    """

    lines: DataFrame
    files: DataFrame
    chunk_bits: int = DEFAULT_CHUNK_BITS
    read: Callable[[DataFrame], DataFrame] | None = None

    # ------------------------------------------------------------------ lines
    def _stripped(self, files: DataFrame) -> DataFrame:
        """Lines of ``files``; of more files where all lines are in one table."""
        lines = self.read(files) if self.read else self.lines
        return lines.select("file_id", "line_no", csv.strip_line("text", "line_no").alias("line"))

    @cached_property
    def _facts(self) -> DataFrame:
        """Per file with lines: ``header_line`` (the first with text), ``bad_line`` (the first undecodable one) and ``spans``."""
        files = self.files.select("file_id")
        lines = self._stripped(files).join(files, "file_id", "left_semi")
        return stored(lines.groupBy("file_id").agg(
            F.min(F.when(F.col("line") != "", F.col("line_no"))).alias("header_line"),
            F.min(F.when(F.col("line").isNull(), F.col("line_no"))).alias("bad_line"),
            F.coalesce(F.max(csv.ends_open_from_outside("line")), F.lit(False)).alias("spans"),
            F.count("*").alias("lines")))

    @cached_property
    def _size(self) -> Row:
        """Of all files: ``lines``, those in files that leave a quoted field open as ``open_lines``, and the greatest ``header_line``."""
        return self._facts.agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
                               F.coalesce(F.sum(F.when(F.col("spans"), F.col("lines"))), F.lit(0)).alias("open_lines"),
                               F.coalesce(F.max("header_line"), F.lit(0)).alias("header_line")).first()

    @cached_property
    def _tasks(self) -> int:
        return max(self.files.sparkSession.sparkContext.defaultParallelism, self._size.lines // TASK_LINES + 1)

    def once(self, rows: DataFrame) -> DataFrame:
        """Rows of lines delivered twice, once.  ``rows`` must hold ``file_id`` and ``line_no``.

        Hardly any line comes twice, so a task holds nearly all rows it gets.  They are dealt out to
        more tasks the more lines there are, so that none needs more memory for more input.
        """
        return self.spread(rows, "file_id", "line_no").distinct()

    def spread(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Rows dealt out by ``columns`` to more tasks the more lines there are, however small the rows are in bytes."""
        return rows.repartition(self._tasks, *columns)

    def _before_damage(self, facts: DataFrame, *read_by: str) -> DataFrame:
        """Lines of the files in ``facts`` before the first undecodable one."""
        lines = self._stripped(facts.select(*read_by)).join(facts, "file_id")
        return lines.where(F.col("line").isNotNull() & (F.col("bad_line").isNull() | (F.col("line_no") < F.col("bad_line"))))

    def _live(self, spans: bool) -> DataFrame:
        return self._before_damage(self._facts.where(F.col("spans") == spans), "file_id").select("file_id", "line_no", "line")

    def _kept(self, rows: DataFrame) -> DataFrame:
        """Rows about files that leave a quoted field open, stored; without such files there is nothing to store."""
        return stored(rows) if self._size.open_lines else rows.where(F.lit(False))

    def _dealt(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Rows of numbers dealt out by their count: they shrink so much that by their bytes one task would get millions."""
        return rows.repartition(self._size.open_lines // STATE_LINES + 1, *columns)

    @cached_property
    def _open_lines(self) -> DataFrame:
        """Lines of files that leave a quoted field open."""
        return self._kept(self._live(spans=True))

    @cached_property
    def _spanning(self) -> DataFrame:
        """Lines of records that span several: file_id, line_no and record_line, the record's first line."""
        lines = self._open_lines.select(
            "file_id", "line_no", F.shiftright("line_no", self.chunk_bits).alias("chunk"),
            csv.ends_open_from_outside("line").cast("int").alias("f0"), csv.ends_open_from_inside("line").cast("int").alias("f1"))
        lines = self._dealt(lines, "file_id", "chunk").dropDuplicates(["file_id", "chunk", "line_no"])
        lines = self._kept(self._relative_states(lines, Window.partitionBy("file_id", "chunk").orderBy("line_no"), "line_no"))
        joined = lines.join(self._kept(self._chunk_starts(lines)), ["file_id", "chunk"])
        inside = F.col("chunk_start") == 1
        start, end = (F.when(inside, F.col(f"{c}1")).otherwise(F.col(f"{c}0")) for c in ("st", "en"))
        first = F.coalesce(F.when(inside, F.col("rs1")).otherwise(F.col("rs0")), F.col("record_carry"))
        return self._kept(joined.where((start == 1) | (end == 1)).select("file_id", "line_no", first.alias("record_line")))

    @staticmethod
    def _relative_states(df: DataFrame, w: Window, order_col: str) -> DataFrame:
        """Start/end state of each row for chunk start state 0 (st0/en0) and 1 (st1/en1)."""
        excl = w.rowsBetween(Window.unboundedPreceding, -1)
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        is_const = F.col("f0") == F.col("f1")
        is_neg = (F.col("f0") == 1) & (F.col("f1") == 0)
        df = df.withColumn("neg_before", F.coalesce(F.sum(is_neg.cast("int")).over(excl), F.lit(0)))
        df = df.withColumn("const_val", F.last(F.when(is_const, F.col("f0")), ignorenulls=True).over(excl))
        df = df.withColumn("const_neg", F.last(F.when(is_const, F.col("neg_before")), ignorenulls=True).over(excl))
        fixed = F.col("const_val").isNotNull()
        fixed_state = _parity(F.col("const_val") + F.col("neg_before") - F.col("const_neg"))
        st0 = F.when(fixed, fixed_state).otherwise(_parity(F.col("neg_before")))
        st1 = F.when(fixed, fixed_state).otherwise(_parity(F.col("neg_before") + 1))
        df = df.withColumn("st0", st0).withColumn("st1", st1)
        df = df.withColumn("en0", F.when(F.col("st0") == 1, F.col("f1")).otherwise(F.col("f0")))
        df = df.withColumn("en1", F.when(F.col("st1") == 1, F.col("f1")).otherwise(F.col("f0")))
        df = df.withColumn("rs0", F.max(F.when(F.col("st0") == 0, F.col(order_col))).over(upto))
        df = df.withColumn("rs1", F.max(F.when(F.col("st1") == 0, F.col(order_col))).over(upto))
        return df.drop("neg_before", "const_val", "const_neg")

    @staticmethod
    def _chunk_starts(lines: DataFrame) -> DataFrame:
        """Per (file_id, chunk): quote state at the chunk's start and the last record start before it."""
        last = F.struct("en0", "en1")
        summary = lines.groupBy("file_id", "chunk").agg(
            F.max_by(last, "line_no").alias("tr"),
            F.max("rs0").alias("last_rs0"),
            F.max("rs1").alias("last_rs1"),
        ).select("file_id", "chunk", F.col("tr.en0").alias("f0"), F.col("tr.en1").alias("f1"),
                 "last_rs0", "last_rs1")
        # Only chunks after the first of a file need a carry; a file's first
        # chunk always starts outside quotes.
        wc = Window.partitionBy("file_id").orderBy("chunk")
        excl = wc.rowsBetween(Window.unboundedPreceding, -1)
        states = LogScan._relative_states(summary, wc, "chunk")
        # State entering each chunk: the composition of earlier chunks applied to 0.
        states = states.withColumn("chunk_start", F.col("st0"))
        carry = F.max(F.when(F.col("chunk_start") == 1, F.col("last_rs1")).otherwise(F.col("last_rs0"))).over(excl)
        return states.select("file_id", "chunk", "chunk_start", carry.alias("record_carry"))

    # ---------------------------------------------------------------- records
    @cached_property
    def _glued(self) -> DataFrame:
        """Records that span several lines: file_id, line_no (the first) and record."""
        return self._glue(self._spanning)

    def _glue(self, spanning: DataFrame) -> DataFrame:
        return (self._open_lines.join(spanning, ["file_id", "line_no"])
                .groupBy("file_id", F.col("record_line").alias("line_no"))
                .agg(F.array_sort(F.collect_set(F.struct("line_no", "line"))).alias("parts"))
                .select("file_id", "line_no", F.array_join(F.col("parts.line"), "\n").alias("record")))

    @cached_property
    def _long_source_ips(self) -> DataFrame:
        """The Source IP field of data records that span several lines: file_id, line_no (the first) and source_ip.

        A quoted field that never closes makes the rest of its file one record.  So the lines stay apart: their
        separators are counted, as numbers, and only the lines that hold a piece of this field are put together.
        """
        heads = self.usable.select("file_id", "header_line", "source_ip_position")
        inside = F.col("line_no") > F.col("record_line")  # a line that continues a record starts in a quoted field
        raw = csv.raw_fields(F.concat(F.when(inside, '"').otherwise(""), "line"))
        text = self._open_lines
        part = ["file_id", "record_line", "chunk"]
        lines = (text.join(self._spanning, ["file_id", "line_no"]).join(heads, "file_id").where("record_line > header_line")
                 .select(*part[:2], F.shiftright("line_no", self.chunk_bits).alias("chunk"), "line_no", "source_ip_position",
                         (F.size(raw) - 1).cast("long").alias("commas")))
        lines = self._dealt(lines, *part).dropDuplicates([*part, "line_no"])
        earlier = (Window.unboundedPreceding, -1)
        before = F.sum("commas").over(Window.partitionBy(*part).orderBy("line_no").rowsBetween(*earlier))
        lines = self._kept(lines.withColumn("before", F.coalesce(before, F.lit(0))))
        carry = F.sum("commas").over(Window.partitionBy(*part[:2]).orderBy("chunk").rowsBetween(*earlier))
        chunks = lines.groupBy(*part).agg(F.sum("commas").alias("commas")).select(*part, F.coalesce(carry, F.lit(0)).alias("carry"))
        place = F.col("source_ip_position") - F.col("before") - F.col("carry")
        holding = (lines.join(chunks, part).withColumn("place", place.cast("int")).where("place between 1 and commas + 1")
                   .select("file_id", "line_no", "record_line", "place"))
        piece = F.element_at(raw, F.col("place"))
        # A continued line's first piece begins with the quote put before it, which is not in the file.
        piece = F.when(inside & (F.col("place") == 1), F.substring(piece, 2, 2**31 - 1)).otherwise(piece)
        return (text.join(holding, ["file_id", "line_no"])
                .groupBy("file_id", F.col("record_line").alias("line_no"))
                .agg(F.array_sort(F.collect_set(F.struct("line_no", piece.alias("piece")))).alias("pieces"))
                .select("file_id", "line_no", csv.unquote(F.array_join("pieces.piece", "\n")).alias("source_ip")))

    @cached_property
    def _own_lines(self) -> DataFrame:
        """Lines that are not part of a longer record, blank ones included."""
        apart = self._open_lines.join(self._spanning, ["file_id", "line_no"], "left_anti")
        return self._live(spans=False).unionByName(apart)

    @property
    def _own_records(self) -> DataFrame:
        return self._own_lines.where(F.col("line") != "").withColumnRenamed("line", "record")

    @cached_property
    def records(self) -> DataFrame:
        """The CSV records: file_id, line_no (its first line), record (text, LF between lines).

        A record delivered twice is there twice; see :meth:`once`.
        """
        return self._own_records.unionByName(self._glued)

    @cached_property
    def blank_lines(self) -> DataFrame:
        """Blank lines between records: file_id and line_no."""
        return self.once(self._own_lines.where(F.col("line") == "").select("file_id", "line_no"))

    @cached_property
    def headers(self) -> DataFrame:
        """One row per file with a record: header_line, header_text, header (fields) and the Source IP position."""
        tops = self._facts.where("header_line is not null").withColumn("last_line", F.col("header_line"))
        first = self._before_damage(tops, "file_id", "last_line").where(
            (F.col("line_no") <= self._size.header_line) & (F.col("line_no") == F.col("header_line")))
        first = first.select("file_id", "header_line", "line").distinct()
        top = self._facts.select("file_id", F.col("header_line").alias("record_line"))
        longer = self._glue(self._spanning.join(top, ["file_id", "record_line"], "left_semi")).select("file_id", F.col("line_no").alias("header_line"), "record")
        text = F.coalesce("record", "line")
        heads = first.join(longer, ["file_id", "header_line"], "left").select("file_id", "header_line", text.alias("header_text"))
        heads = heads.withColumn("header", csv.split_record("header_text"))
        pos = F.array_position("header", SOURCE_IP_HEADER).cast("int")
        return stored(heads.withColumn("source_ip_position", F.when(pos > 0, pos)))

    @cached_property
    def usable(self) -> DataFrame:
        """Files whose header names a Source IP column, with header_line and position."""
        return self.headers.where(F.col("source_ip_position").isNotNull())

    @cached_property
    def data_records(self) -> DataFrame:
        """Records after the header of usable files, with the header joined.

        Columns: file_id, line_no, record, fields, header, source_ip_position,
        plus the per-file columns of ``files``.  As in :attr:`records`, some may be there twice.
        """
        return self._with_fields(self.records)

    def _with_fields(self, records: DataFrame) -> DataFrame:
        heads = self.usable.select("file_id", "header_line", "header", "source_ip_position")
        heads = stored(heads.join(self.files, "file_id"))  # as in source_rows
        recs = records.join(heads, "file_id")
        return recs.where(F.col("line_no") > F.col("header_line")).withColumn(
            "fields", csv.split_record("record"))

    @cached_property
    def source_fields(self) -> DataFrame:
        """As :attr:`source_rows`, but a row delivered twice may be there twice, and records without the field have null.

        Store the rows before choosing some by ``source_ip``: Spark would take each line apart again to decide.
        """
        extra = [c for c in self.files.columns if c != "file_id"]
        # Stored, so that Spark knows how small it is and need not shuffle the text to join it.
        heads = stored(self.usable.select("file_id", "header_line", "source_ip_position").join(self.files, "file_id"))
        rows = self._own_records.join(heads, "file_id").where("line_no > header_line")
        rows = rows.select("file_id", "line_no", csv.record_field("record", "source_ip_position").alias("source_ip"), *extra)
        longer = self._long_source_ips.join(heads, "file_id").select("file_id", "line_no", "source_ip", *extra)
        return rows.unionByName(longer)

    @cached_property
    def source_rows(self) -> DataFrame:
        """Rows of records that have a field at the Source IP position.

        Columns: file_id, line_no, source_ip, plus the per-file columns of ``files``.
        """
        rows = stored(self.once(self.source_fields))  # most jobs read these narrow rows several times
        return rows.where(F.col("source_ip").isNotNull())
