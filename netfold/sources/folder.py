"""A real folder of files as the tables that every job reads.

:func:`folder_share` lists a folder tree and gives its files' lines, so a job for a
share works on a mounted folder or an object store as well.  Spark's own file sources
pass over names that start with ``_`` or ``.``, empty files and anything they can't
decode; here such files count like any other.

Folders are listed by Spark tasks, one level of the tree after the other.  Files are
read in splits of a bounded size.  A line belongs to the split in which it begins, and its
number is the byte at which it begins, plus one; so numbers ascend without anyone counting the lines
of earlier splits.  A quoted field may run over any number of lines and splits: the record
reader carries its state along (see :mod:`netfold.sources.records`).

Executors open files with pyarrow, which knows local and mounted folders, ``hdfs:``,
``s3:`` and ``gs:``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netfold.session import stored
from netfold.sources.share import ENTRY_COLUMNS, Share

#: Bytes of a file that one task reads at a time, and bytes it holds at once.
SPLIT_BYTES = 128 << 20
BLOCK_BYTES = 8 << 20
#: Bytes read at once where only the first lines of files are wanted.
HEAD_BYTES = 1 << 16
#: Opening a file counts as reading so many bytes when files are dealt out to tasks.
OPEN_BYTES = 1 << 19
#: Lines of small files are handed on together, in batches of about so many bytes.
BATCH_BYTES = 1 << 20
#: How often a file is tried before it counts as unreadable.
ATTEMPTS = 3

_ENTRY = "path string, name string, kind string, size_bytes long, modified_at timestamp_ntz"


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path there.

    Paths are taken as they are: ``%20`` and ``+`` stand for themselves.
    """
    local = re.match(r"file:(?://(?=/))?(/.*)|(/.*)", folder, re.S)
    if local:
        return fs.LocalFileSystem(), local[1] or local[2]
    root, path = re.match(r"(\w+://[^/]*)(.*)", folder, re.S).groups()
    store, base = fs.FileSystem.from_uri(f"{root}/")
    return store, base.rstrip("/") + path


def list_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Every file and folder below ``folder``: path, name, kind ('file' or 'dir'), size_bytes and modified_at (UTC).

    A folder that can't be listed has no entries of its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                try:
                    found = store.get_file_info(fs.FileSelector(path, allow_not_found=True))
                except PermissionError:
                    continue
                found = [f for f in found if f.type in (fs.FileType.File, fs.FileType.Directory)]
                is_file = [f.type == fs.FileType.File for f in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f.path for f in found], pa.string()), pa.array([f.base_name for f in found], pa.string()),
                     pa.array(["file" if x else "dir" for x in is_file], pa.string()),
                     pa.array([f.size if x else None for f, x in zip(found, is_file)], pa.int64()),
                     pa.array([None if f.mtime_ns is None else f.mtime_ns // 1000 for f in found], pa.int64()).cast(pa.timestamp("us"))],
                    ["path", "name", "kind", "size_bytes", "modified_at"])

    _, top = open_store(folder)
    tasks = spark.sparkContext.defaultParallelism
    level, levels = spark.createDataFrame([(top.rstrip("/") or "/",)], "path string"), []
    while True:
        levels.append(stored(level.repartition(tasks, "path").mapInArrow(run, _ENTRY)))
        level = levels[-1].where("kind = 'dir'").select("path")
        if level.isEmpty():
            break
    found = levels[0]
    for more in levels[1:]:
        found = found.unionByName(more)
    return found


def _runs_of_lines(file, start: int, end: int, block: int) -> Iterator[tuple[int, bytes]]:
    """Whole lines from the first that begins in ``start:end``, in runs of about ``block`` bytes, each with its offset."""
    begin = max(start - 1, 0)  # a line begins at ``start`` if the byte before it ends one
    file.seek(begin)
    inside, held = start == 0, []
    while begin < end:
        piece = file.read(block)
        if not piece:
            if inside and held:
                yield begin, b"".join(held)
            return
        if not inside:
            cut = piece.find(b"\n") + 1
            begin += cut or len(piece)
            inside, piece = cut > 0, piece[cut:] if cut else b""
            if begin >= end:
                return
        cut = piece.rfind(b"\n") + 1
        if cut:
            run = b"".join([*held, piece[:cut]])
            yield begin, run
            begin += len(run)
            held = []
        if len(piece) > cut:
            held.append(piece[cut:])


def _decodes(line: bytes) -> bool:
    try:
        line.decode()
        return True
    except UnicodeDecodeError:
        return False


def _as_lines(run: bytes, offset: int, end: int) -> tuple[pa.Array, pa.Array]:
    """Numbers and texts of the lines that begin before ``end``; null where a line is not UTF-8."""
    raw = np.frombuffer(run, np.uint8)
    ends = np.flatnonzero(raw == 10)
    if not run.endswith(b"\n"):
        ends = np.append(ends, len(raw))
    starts = np.append(0, ends[:-1] + 1)
    n = int(np.searchsorted(starts, end - offset))
    starts, ends = starts[:n], ends[:n]
    body = raw[:ends[-1]]
    cuts = np.append(starts - np.arange(n), ends[-1] - n + 1).astype(np.int32)
    valid = None
    if not _decodes(run[:ends[-1]]):
        valid = pa.array([_decodes(run[a:b]) for a, b in zip(starts, ends)]).buffers()[1]
    texts = pa.Array.from_buffers(pa.string(), n, [valid, pa.py_buffer(cuts), pa.py_buffer(body[body != 10].tobytes())])
    return pa.array(starts + offset + 1), texts


def read_lines(files: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The lines of ``files`` (``file_id``, ``path`` and ``size_bytes``) as ``file_id``, ``line_no`` and ``text``.

    ``text`` is null for a line that is not UTF-8.  A file that can't be read gives a null line
    where reading stopped, so the record reader keeps what came before, as for any damaged file.
    """

    def lines(store: fs.FileSystem, path: str, start: int, end: int) -> Iterator[tuple[pa.Array, pa.Array]]:
        at, failed = start, 0
        while True:
            try:
                with store.open_input_file(path) as file:
                    # A buffer of the whole block would cost more than a small file.
                    block = min(block_bytes, max(end - at, HEAD_BYTES))
                    for offset, run in _runs_of_lines(file, at, end, block):
                        yield _as_lines(run, offset, end)
                        at = offset + len(run)
                return
            except OSError:
                failed += 1
                if failed == ATTEMPTS:
                    yield pa.array([at + 1]), pa.array([None], pa.string())
                    return

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)
        held, size = [], 0
        for batch in batches:
            for split in batch.to_pylist():
                for numbers, texts in lines(store, split["path"], split["start"], split["end"]):
                    held.append(pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(texts), split["file_id"], np.int64)), numbers, texts], ["file_id", "line_no", "text"]))
                    size += held[-1].nbytes
                    if size >= BATCH_BYTES:
                        yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                        held, size = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    files = files.where("size_bytes > 0")
    total, count = files.agg(F.coalesce(F.sum("size_bytes"), F.lit(0)), F.count("*")).first()
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, int((total + count * OPEN_BYTES) // (128 << 20)) + 1)
    starts = F.expr(f"sequence(0L, size_bytes - 1, {split_bytes}L)")
    splits = files.select("file_id", "path", "size_bytes", F.explode(starts).alias("start"))
    splits = splits.select("file_id", "path", "start", F.least(F.col("start") + split_bytes, "size_bytes").alias("end"))
    return splits.repartition(tasks, "file_id", "start").mapInArrow(run, "file_id long, line_no long, text string")


def folder_share(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES, entries: DataFrame | None = None) -> Share:
    """``folder`` as a share: its present files and folders, and their lines.

    ``entries`` may replace the listing, for instance by the changed files of an earlier one.
    """
    found = list_tree(spark, folder) if entries is None else entries
    missing = {"arrived_at": "timestamp_ntz", "removed_at": "timestamp_ntz", "ends_with_newline": "boolean"}
    found = stored(found.withColumn("entry_id", F.monotonically_increasing_id())
                   .withColumns({name: F.lit(None).cast(kind) for name, kind in missing.items()}).select(*ENTRY_COLUMNS))
    contents = found.where("kind = 'file'").select(F.col("entry_id").alias("file_id"), "path", "size_bytes")

    def read(files: DataFrame) -> DataFrame:
        """Lines of the given files only; of those with a ``last_line``, up to that one."""
        wanted = contents.join(files, "file_id")
        if "last_line" not in files.columns:
            return read_lines(wanted, folder, split_bytes)
        return read_lines(wanted.withColumn("size_bytes", F.least("size_bytes", "last_line")), folder, split_bytes, HEAD_BYTES)

    return Share(entries=found, lines=read(contents.select("file_id")), requests=None, read=read)
