"""Near-duplicate documents by their word shingles.

One hash function orders the shingles of all documents.  Each document retains
its lowest values as a sketch, and inverted lists bring documents together that
share retained values.  A list belongs to a small group of values rather than
one: a common phrase would otherwise put a large part of all documents in one
list.  Sketches estimate the similarity of the pairs in a list, and the whole
sets of shingles confirm it.

Documents with equal sets count as one from the start.  Each remaining document
is first compared with one partner; afterwards only lists that still hold
different groups are searched for links between these, so a large group of
copies never becomes a table of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netfold.llm.components import components
from netfold.llm.tables import saved, table
from netfold.llm.words import SPACED, mix, shingles, slices, words

#: Retained values per document.
SKETCH = 512
#: From this set size on, a list's key is the lowest ``RUN`` values of one of ``LANES`` classes of values.
LARGE, LANES, RUN = 128, 32, 5
#: Members of a list that are compared at a time.
BLOCK = 1000
#: How many standard deviations an estimate from sketches may be off.
DEVIATIONS = 4


def _sets(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in ascending order, and where each text's begin."""
    codes, text, _ = shingles(words(texts, SPACED), k)
    order = np.lexsort((codes, text))
    codes, text = codes[order], text[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])
    codes, text = codes[new], text[new]
    return codes, np.searchsorted(text, np.arange(len(texts) + 1))


def _list_keys(codes: np.ndarray, share: float) -> np.ndarray:
    """Keys of the inverted lists for one set of ascending values.

    Sets with the given Jaccard similarity share a key.  They differ in few values, so when the values
    are dealt into more lanes than that, some lane is the same in both.  For large sets the lowest
    values of each lane do: the chance that no lane agrees is a few in a million.
    """
    n, out = len(codes), []
    plans = []
    if n < LARGE:  # sizes of similar sets lie in the same class or in neighbouring ones
        step = 1.008 / share
        size = floor(log(n) / log(step))
        for c in (size, size + 1):
            lanes = floor((1 / share - 1) * step**c) + 1
            plans += [(c * 8 + turn, lanes, n) for turn in range(4 if lanes < 8 else 1)]
    if n >= LARGE * share - 1:
        plans.append((7, LANES, RUN))
    for plan, lanes, run in plans:
        lane = (mix(codes + np.uint64(plan)) % np.uint64(lanes)).astype(np.int64)
        order = np.argsort(lane, kind="stable")
        lane, own = lane[order], codes[order]
        first = np.flatnonzero(np.append(True, lane[1:] != lane[:-1]))
        rank = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
        own = np.where(rank < run, mix(own), np.uint64(0))
        out.append(mix(np.add.reduceat(own, first) + mix(lane[first].astype(np.uint64) + np.uint64(plan << 16))))
    return np.concatenate(out)


def sketches(docs: DataFrame, k: int, share: float) -> DataFrame:
    """``id``, ``n_shingles``, a 128-bit digest of the set (``d1``, ``d2``), list ``keys`` and the ``sketch``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                codes, cuts = _sets(part.column("text"), k)
                n = np.diff(cuts)
                sums = [np.append(0, np.cumsum(mix(codes ^ np.uint64(salt)), dtype=np.uint64)) for salt in (0x5BD1E995, 0xC2B2AE35)]
                digest = [(s[cuts[1:]] - s[cuts[:-1]]).view(np.int64) for s in map(lambda x: x.astype(np.uint64), sums)]
                own = [codes[a:b] for a, b in zip(cuts, cuts[1:])]
                keys = [_list_keys(x, share).view(np.int64) if len(x) else None for x in own]
                low = [(x[:SKETCH] >> np.uint64(32)).astype(np.uint32).view(np.int32) for x in own]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(n), *map(pa.array, digest), pa.array(keys, pa.list_(pa.int64())),
                     pa.array(low, pa.list_(pa.int32()))], ["id", "n_shingles", "d1", "d2", "keys", "sketch"])

    return docs.mapInArrow(run, "id long, n_shingles long, d1 long, d2 long, keys array<long>, sketch array<int>")


def confirm(pairs: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets of shingles are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a", 1_000_000):
                (x, at), (y, to) = (_sets(part.column(c), k) for c in ("text_a", "text_b"))
                good = np.zeros(part.num_rows, bool)
                for i in range(part.num_rows):
                    p, q = x[at[i]:at[i + 1]], y[to[i]:to[i + 1]]
                    both = len(np.intersect1d(p, q, assume_unique=True))
                    good[i] = 100 * both >= percent * (len(p) + len(q) - both) > 0
                yield part.select(["a", "b"]).filter(pa.array(good))

    return (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long"))


def _compare(ids: np.ndarray, groups: np.ndarray, sizes: np.ndarray, values: np.ndarray, share: float) -> list[tuple[int, int]]:
    """Pairs of members of different groups that may be linked, by their sketches.

    ``values`` has a sketch per row, filled up with the largest value.  Where two groups have a pair
    that is linked beyond doubt, this pair is enough.
    """
    found: dict[tuple[int, int], list] = {}
    counts = np.minimum(sizes, SKETCH)
    top = np.where(sizes > SKETCH, values[np.arange(len(ids)), counts - 1], np.uint32(0xFFFFFFFF))
    flags = np.zeros(1 << 16, bool)
    short = (values & np.uint32(0xFFFF)).astype(np.int64)
    there = np.arange(values.shape[1]) < counts[:, None]
    names, inverse, held = np.unique(groups, return_inverse=True, return_counts=True)
    order = np.argsort(held[inverse], kind="stable")  # members of the largest group need no turn of their own
    rank = np.argsort(np.lexsort((names, held)))[inverse]
    for i in order:
        others = np.flatnonzero((rank > rank[i]) & (sizes >= share * sizes[i]) & (sizes <= sizes[i] / share))
        if not len(others):
            continue
        own = short[i, :counts[i]]
        flags[own] = True
        limit = np.minimum(top[i], top[others])
        both = (flags[short[others]] & there[others]).sum(1)
        flags[own] = False
        union = (np.searchsorted(values[i, :counts[i]], limit, side="right")
                 + ((values[others] <= limit[:, None]) & there[others]).sum(1) - both)
        rough = both / np.maximum(union, 1)
        whole = (sizes[i] + sizes[others]) / (1 + share)  # the union's size if the two are just linked
        slack = np.where(limit == np.uint32(0xFFFFFFFF), 0.0, DEVIATIONS * np.sqrt(
            share * (1 - share) * (1 / np.maximum(union, 1) - 1 / whole).clip(0)))
        for j in np.flatnonzero(rough >= share - slack):
            key = (rank[i], rank[others[j]])
            sure = rough[j] >= share + slack[j] + 0.02
            pair = (sure, rough[j], int(ids[i]), int(ids[others[j]]))
            if sure:
                found[key] = [max([pair, *(p for p in found.get(key, []) if p[0])])]
            elif not (old := found.setdefault(key, [])) or not old[0][0]:
                old.append(pair)
    return [(min(p[2:]), max(p[2:])) for pairs in found.values() for p in pairs]


def _between_groups(members: DataFrame, share: float) -> DataFrame:
    """Search every list for possible links between different groups.

    ``members`` has ``key``, ``id``, ``component``, ``n_shingles``, ``sketch`` and ``blocks``, in which a long
    list is compared block by block.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def search(rows: list) -> list[tuple[int, int]]:
            ids, groups, sizes = (np.array([r[i] for r in rows]) for i in (1, 2, 3))
            if len(set(groups.tolist())) < 2:
                return []
            values = np.full((len(rows), max(len(r[4]) for r in rows)), 0xFFFFFFFF, np.uint32)
            for row, r in zip(values, rows):
                row[:len(r[4])] = r[4].view(np.uint32)
            return _compare(ids, groups, sizes, values, share)

        def batch_of(pairs: list) -> pa.RecordBatch:
            pairs = list(set(pairs))
            return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])

        rows, out = [], []
        for batch in batches:
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(5)]
            for r in zip(*columns):
                if rows and rows[-1][0] != r[0]:
                    out += search(rows)
                    rows = []
                rows.append(r)
            if len(out) > 10_000:
                yield batch_of(out)
                out = []
        if rows:
            out += search(rows)
        yield batch_of(out)

    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return (members.withColumn("own", own).withColumn("other", other)
            .withColumn("part", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")))
            .select("part", "id", "component", "n_shingles", "sketch")
            .repartition("part").sortWithinPartitions("part").mapInArrow(run, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent``.

    Words end at ASCII white space, with A-Z lower-cased; a text with fewer words than a
    shingle is one shingle.  Ids are integers.  Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links) and ``kept`` (whether
    that is its own).  Texts that are null or have no words link with nothing.  Rows that
    share an id count as one document with several texts; a row without an id has no component.
    """
    share = percent / 100
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    every = saved(sketches(docs, shingle, share))
    # Equal sets form a class that its smallest id stands for.
    filled = every.where("n_shingles > 0 and id is not null")
    classes = saved(filled.groupBy("d1", "d2", "n_shingles").agg(F.min("id").alias("class")))
    single = every.join(classes.select(F.col("class").alias("id")), "id", "left_semi")
    lists = single.select("id", F.explode("keys").alias("key"))
    shared = lists.groupBy("key").agg(F.min("id").alias("partner"), F.count("*").alias("length")).where("length > 1")
    lists = saved(lists.join(shared, "key"))
    texts = saved(docs.join(lists.select("id").distinct(), "id", "left_semi"))
    # First, each document meets the partner with which it shares most lists.
    first = (lists.where("id <> partner").groupBy("id", "partner").count()
             .groupBy("id").agg(F.max(F.struct("count", -F.col("partner"))).alias("best"))
             .select((-F.col("best.col2")).alias("a"), F.col("id").alias("b")))
    links = saved(confirm(first, texts, shingle, percent))
    # Then only links between groups are missing.
    groups = lists.join(components(links).withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    open_ = groups.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    members = (groups.join(open_.select("key"), "key", "left_semi")
               .join(every.select("id", "n_shingles", "sketch"), "id")
               .withColumn("blocks", F.ceil(F.col("length") / BLOCK)))
    more = confirm(_between_groups(members, share), texts, shingle, percent)
    whole = components(links.union(more)).withColumnRenamed("node", "class")
    ids = classes.join(whole, "class", "left").withColumn("component", F.coalesce("component", "class")).drop("class")
    return (every.select("id", "n_shingles", "d1", "d2").join(ids, ["d1", "d2", "n_shingles"], "left")
            .withColumn("component", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")))
            .select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.col("component")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents, by shingles of two words."""
    return near_duplicates(table(spark, folder, "documents"), shingle=2)
