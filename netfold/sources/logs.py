"""Input logs of a share: which files are read and the rows they give.

:class:`ShareLogs` ties the share listing to the record reader and exposes the
stages every job builds on: the accepted input files, the rows found under each
file's ``Source IP`` column, the valid rows and the distinct pairs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netfold.functions import ipv4
from netfold.session import stored
from netfold.sources import share as sh
from netfold.sources.records import LogScan


class ShareLogs:
    """The input logs of ``share`` present at ``at`` (now when ``None``) under ``root``.

    ``files`` may replace the file selection (it needs ``file_id`` and
    ``environment`` plus any columns to carry into the rows).
    """

    def __init__(self, share: sh.Share, at=None, root: str = sh.INBOUND_ROOT,
                 files: DataFrame | None = None, carry: tuple[str, ...] = ()):
        self.share = share
        self.all_files = sh.files_under(share.entries, root, at) if files is None else None
        self.files = sh.input_files(share.entries, root, at) if files is None else files
        self.carry = tuple(carry)

    @cached_property
    def scan(self) -> LogScan:
        cols = ["file_id", "environment", *[c for c in self.carry if c != "environment"]]
        return LogScan(self.share.lines, self.files.select(*cols), read=self.share.read)

    @cached_property
    def rows(self) -> DataFrame:
        """file_id, line_no, source_ip, environment (+ carried columns): every scanned row."""
        return self.scan.source_rows

    @cached_property
    def valid_rows(self) -> DataFrame:
        return self.rows.where(ipv4.is_valid_address("source_ip"))

    @cached_property
    def rejected_rows(self) -> DataFrame:
        return self.rows.where(~ipv4.is_valid_address("source_ip"))

    @cached_property
    def pairs(self) -> DataFrame:
        """Distinct (source_ip, environment) of the valid rows, compared as raw text."""
        return self.valid_rows.select("source_ip", "environment").distinct()

    def addresses_by(self, *columns: str, first: Column | None = None) -> DataFrame:
        """Each valid address once per ``columns``, with the aggregate ``first`` of its rows if given.

        Rows delivered twice fall together here anyway, so they are not looked for before.
        """
        rows = self.scan.source_fields.select(*columns, "source_ip").distinct() if first is None else \
            self.scan.source_fields.groupBy(*columns, "source_ip").agg(first)
        # Stored before the check; see source_fields.
        return stored(rows).where(ipv4.is_valid_address("source_ip"))

    @cached_property
    def usable_count(self) -> DataFrame:
        """One row: the number of usable files."""
        return self.scan.usable.agg(F.count("*").alias("usable"))
