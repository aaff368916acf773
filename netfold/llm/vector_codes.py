"""Compress vectors to short codes: one codebook entry per part of a vector.

Components become integers, so every sum is exact and results don't depend on
how rows are spread.  A vector is cut into equal parts, and each part position
has a codebook of its own.  To find the nearest entries, the distinct parts of a
batch are sorted and walked as a trie: parts that begin alike share the distances
summed over their common components, and a leaf takes the nearest entry and counts
as often as its part occurs.  Each task sums up what its rows add to the new
entries, so a round shuffles and collects only numbers of a fixed size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netfold.llm.tables import saved, table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Larger components count as this one, so that no sum leaves 64 bits.
LIMIT = 1 << 24
#: Leaves of a subtree that are walked side by side; it bounds the distances held at a time.
BLOCK = 4096


def _down(leaves: np.ndarray, entries: np.ndarray, depth: int, path: np.ndarray) -> np.ndarray:
    """Distances of all leaves of a small subtree, one level after the other."""
    nodes = np.zeros(len(leaves), np.int64)  # the node above each leaf
    near = path[None, :]
    fresh = np.zeros(len(leaves), bool)
    fresh[0] = True
    for level in range(depth, leaves.shape[1]):
        fresh[1:] |= leaves[1:, level] != leaves[:-1, level]
        first = np.flatnonzero(fresh)
        near = near[nodes[first]] + (leaves[first, level][:, None] - entries[:, level]) ** 2
        nodes = np.cumsum(fresh) - 1
    return near


def nearest(leaves: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry (ties: the lowest index) and its squared distance, for distinct parts in lexicographic order."""
    pick, best = np.zeros(len(leaves), np.int64), np.zeros(len(leaves), np.int64)
    todo = [(0, len(leaves), 0, np.zeros(len(entries), np.int64))] if len(leaves) else []
    while todo:  # depth first
        low, high, depth, path = todo.pop()
        if high - low <= BLOCK:
            near = _down(leaves[low:high], entries, depth, path)
            pick[low:high] = near.argmin(1)
            best[low:high] = near.min(1)
            continue
        values = leaves[low:high, depth]
        cuts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        for a, b in zip(cuts[::-1], np.append(cuts[1:], high - low)[::-1]):
            todo.append((low + a, low + b, depth + 1, path + (values[a] - entries[:, depth]) ** 2))
    return pick, best


def _distinct(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows in lexicographic order, which of them each row is, and how often each occurs."""
    order = np.lexsort(rows.T[::-1])
    ordered = rows[order]
    fresh = np.append(True, (ordered[1:] != ordered[:-1]).any(1))[:len(rows)]
    which = np.empty(len(rows), np.int64)
    which[order] = np.cumsum(fresh) - 1
    return ordered[fresh], which, np.bincount(which, minlength=int(fresh.sum()))


def _integers(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """Rows x parts x components; a vector that the parts don't divide evenly ends with zeros."""
    flat = np.asarray(vectors.flatten(), np.float64)
    flat = flat.reshape(len(vectors), len(flat) // max(len(vectors), 1))
    out = np.zeros((len(vectors), parts * width), np.int64)
    out[:, :flat.shape[1]] = np.clip(np.floor(flat * SCALE), -LIMIT, LIMIT)
    return out.reshape(len(vectors), parts, width)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _sums(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Per part position and entry: the sum of the parts nearest to it and, last, their number."""
    n_parts, n_entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for batch in batches:
            values = _integers(batch.column("vector"), n_parts, width)
            for p in range(n_parts if len(values) else 0):
                leaves, _, count = _distinct(values[:, p])
                pick, _ = nearest(leaves, books[p])
                np.add.at(total[p], pick, np.column_stack([leaves * count[:, None], count]))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["at", "n"])

    # At most one number per entry and component reaches the driver.
    found = rows.select("vector").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(n_parts * n_entries * (width + 1), np.int64)
    for at, n in found:
        out[at] = n
    return out.reshape(n_parts, n_entries, width + 1)


def learn_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (parts x entries x components) for ``rows`` with ``id`` and ``vector``.

    They start as the vectors with the smallest ids.  Each round moves every entry to the
    floor of the mean of the parts nearest to it; an entry without any stays.
    """
    first = rows.select("id", "vector").orderBy("id", "vector").limit(entries).toArrow()
    vectors = first.column("vector").combine_chunks()
    width = -(-len(vectors[0]) // parts) if len(vectors) else 1
    books = _integers(vectors, parts, width).transpose(1, 0, 2)
    for _ in range(rounds if len(vectors) else 0):
        total = _sums(rows, books)
        count = total[:, :, -1:]
        books = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books)
    return books


def encode(rows: DataFrame, books: np.ndarray, *carried: str) -> DataFrame:
    """``id``, the carried columns, ``code`` (two hex digits per part) and ``error`` (squared distance) of every vector."""
    n_parts, _, width = books.shape
    kept = ["id", *carried]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _integers(batch.column("vector"), n_parts, width)
            codes, error = np.zeros((len(values), n_parts), np.uint8), np.zeros(len(values), np.int64)
            for p in range(n_parts if len(values) else 0):
                leaves, which, _ = _distinct(values[:, p])
                pick, best = nearest(leaves, books[p])
                codes[:, p] = pick[which]
                error += best[which]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(error)],
                [*kept, "code", "error"])

    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.select(*kept, "vector").mapInArrow(run, f"{kinds}, code string, error long")


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Learn codebooks (at most 256 entries) from all vectors and encode every one of them.

    Returns ``vec_id``, ``code``, ``error``, ``label_error`` (the errors of all vectors with the
    same label together; null is a label too) and ``codebooks_sha256``.  Left out are vectors that
    are null or empty, hold a null or non-finite component, or differ in length from the vector
    with the smallest id.  Repeated rows count and come out as often as they occur.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label")).where(_usable(F.col("vector")))
    first = rows.orderBy("id", "vector").select(F.size("vector")).first()
    rows = rows.where(F.size("vector") == (first[0] if first else 0))
    books = learn_codebooks(rows, parts, entries, rounds)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = saved(encode(rows, books, "label"))
    sums = saved(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Compress all embeddings, with the error of each and of all that share its label."""
    return compress(table(spark, folder, "embeddings"))
