"""Find benchmark passages in documents.

A window is a fixed number of consecutive words of a benchmark item.  To occur
in a document, all its word shingles must occur there, so one of them is
enough to find candidates: the rarest.  These are joined with the documents'
shingles; around each match the words themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netfold.llm.tables import saved, table
from netfold.llm.words import ALNUM, Words, shingles, slices, words

WINDOW = 13
SHINGLE = 5


def _word_list(w: Words, a: int, b: int) -> list[bytes]:
    return [w.data[i:j].tobytes().lower() for i, j in zip(w.starts[a:b], w.ends[a:b])]


def _item_shingles(items: DataFrame, window: int, k: int) -> DataFrame:
    """Every shingle of every window, with the item's words around it.

    ``around`` holds all words that share a window with the shingle, ``lead`` of them before it.
    ``digest`` tells items apart that share an id or have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 200_000):
                w = words(part.column("text"), ALNUM)
                codes, item, at = shingles(w, k)
                count = np.diff(w.offsets)[item]
                first, last = np.maximum(at - (window - k), 0), np.minimum(at + window, count)
                around = [b" ".join(_word_list(w, int(o + a), int(o + b)))
                          for o, a, b in zip(w.offsets[item], first, last)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("item_id").take(pa.array(item)), part.column("digest").take(pa.array(item)), pa.array(codes.view(np.int64)), pa.array(at),
                     pa.array(at - first), pa.array(np.minimum(count, window)), pa.array(np.minimum(count, k)),
                     pa.array(np.maximum(count - window, 0)), pa.array(around, pa.binary())],
                    ["item_id", "digest", "shingle", "at", "lead", "window", "size", "last_window", "around"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.withColumn("digest", F.md5("text")).mapInArrow(
        run, f"item_id {kind}, digest string, shingle long, at long, lead long, window long, size long, last_window long, around binary")


def _anchors(items: DataFrame, window: int, k: int) -> DataFrame:
    """The rarest shingle of each window; rarity counts all items' shingles, ties go by hash."""
    every = saved(_item_shingles(items, window, k))
    counts = every.groupBy("shingle").count()
    spread = every.join(counts, "shingle").withColumn(
        "start", F.explode(F.sequence(F.greatest(F.lit(0), F.col("at") - (window - k)), F.least("at", "last_window"))))
    rarest = spread.groupBy("item_id", "digest", "start").agg(F.min(F.struct("count", "shingle")).alias("low"))
    used = rarest.select(F.col("low.shingle").alias("shingle")).distinct()
    return every.join(used, "shingle", "left_semi").drop("digest", "last_window").distinct()


def _document_shingles(docs: DataFrame, sizes: list[int]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                w = words(part.column("text"), ALNUM)
                for k in sizes:
                    codes, text, _ = shingles(w, k, short=False)
                    cuts = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), pa.array(np.full(part.num_rows, k)),
                         pa.ListArray.from_arrays(pa.array(cuts), pa.array(codes.view(np.int64)))],
                        ["doc_id", "size", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, size long, shingles array<long>")


def _covered(own: list[bytes], near: list[bytes], lead: int, window: int, size: int) -> tuple[int, int]:
    """The run of equal words around the shared shingle, from ``lead``; empty if it is no match or too short."""
    if own[lead:lead + size] != near[lead:lead + size] or len(own[lead:lead + size]) < size:
        return 0, 0
    a, b = lead, lead + size
    while a and own[a - 1] == near[a - 1]:
        a -= 1
    while b < len(near) and b < len(own) and own[b] == near[b]:
        b += 1
    return (a, b) if b - a >= window else (0, 0)


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                  shingle: int = SHINGLE) -> DataFrame:
    """How much of each document lies in windows of benchmark items.

    Words are runs of ASCII letters and digits and all characters outside ASCII,
    with A-Z lower-cased.  An item shorter than the window is one window.  Returns
    one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside an
    occurrence) and ``items`` (sorted distinct ids of items with one).  Null and
    empty texts have no words; items without words occur nowhere.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text"))
    anchors = saved(_anchors(items, window, min(shingle, window)))
    sizes = sorted(r[0] for r in anchors.select("size").distinct().collect())  # at most one per shingle size
    found = (_document_shingles(docs, sizes).select("doc_id", "size", F.posexplode("shingles").alias("at_doc", "shingle"))
             .join(anchors.drop("at"), ["shingle", "size"])
             .groupBy("doc_id").agg(F.collect_set(F.struct("at_doc", "item_id", "lead", "window", "size", "around")).alias("near")))
    found = saved(found)
    item_kind, kind = (df.schema[c].dataType.simpleString() for df, c in ((items, "item_id"), (docs, "doc_id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                w = words(part.column("text"), ALNUM)
                counts, hits, ids = np.diff(w.offsets), np.zeros(part.num_rows, np.int64), [[] for _ in range(part.num_rows)]
                near = part.column("near")
                for i in np.flatnonzero(np.asarray(near.is_valid())):
                    low, n = int(w.offsets[i]), int(counts[i])
                    hit, there = np.zeros(n, bool), set()
                    for c in near[int(i)].as_py():
                        start = c["at_doc"] - c["lead"]
                        around = c["around"].split(b" ")
                        cut = max(0, -start)  # the document begins within the item's words
                        own = _word_list(w, low + start + cut, low + min(n, start + len(around)))
                        a, b = _covered(own, around[cut:], c["lead"] - cut, c["window"], c["size"])
                        if b:
                            hit[start + cut + a:start + cut + b] = True
                            there.add(c["item_id"])
                    hits[i], ids[i] = hit.sum(), sorted(there, key=lambda x: (x is None, x))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts.astype(np.int64)), pa.array(hits),
                     pa.array(ids, pa.list_(item_type(near.type)))], ["doc_id", "n_words", "n_hit", "items"])

    def item_type(near: pa.DataType) -> pa.DataType:
        return near.value_type.field("item_id").type

    # One plan at every size: the texts meet their matches by id, and only the few matches are held in memory.
    joined = docs.join(found.withColumnRenamed("doc_id", "_id").hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    return joined.mapInArrow(run, f"doc_id {kind}, n_words long, n_hit long, items array<{item_kind}>")


def contaminated():
    """A document is contaminated when at least a twentieth of its words lie in benchmark windows."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents, with a digest of the items found."""
    found = find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    ids = F.sort_array(F.transform("items", lambda x: F.coalesce(x.cast("string"), F.lit(""))))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))
