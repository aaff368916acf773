"""How document filters overlap: what each one removes before or after the others.

For every range of document ids, each filter has a sorted list of the documents
that fail it.  One merge over all lists of a range counts the documents in every
combination of lists; where only one list has entries, it skips ahead to the next
entry of any other.  Every union and difference of the filters is a sum of these
counts, so ranges are counted apart and added up, in whatever order filters apply.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netfold.llm.tables import saved, table


def _gallop(ids: Sequence[int], low: int, x: int) -> int:
    """Where ``x`` belongs in the sorted ``ids`` from ``low`` on, looked for in doubling steps."""
    step = 1
    while low + step < len(ids) and ids[low + step] < x:
        low += step
        step *= 2
    return bisect_left(ids, x, low, min(low + step, len(ids)))


def count_regions(lists: list[Sequence[int]]) -> Counter:
    """How many ids lie in exactly which lists; bit i of a key stands for ``lists[i]``.  Lists are sorted, without repeats."""
    found: Counter = Counter()
    at = [0] * len(lists)
    live = [i for i, ids in enumerate(lists) if len(ids)]
    while live:
        heads = [lists[i][at[i]] for i in live]
        low = min(heads)
        lowest = [i for i, head in zip(live, heads) if head == low]
        if len(lowest) == 1:
            own = lowest[0]
            following = min((head for head in heads if head != low), default=None)
            end = len(lists[own]) if following is None else _gallop(lists[own], at[own], following)
            found[1 << own] += end - at[own]
            at[own] = end
        else:
            found[sum(1 << i for i in lowest)] += 1
            for i in lowest:
                at[i] += 1
        live = [i for i in live if at[i] < len(lists[i])]
    return found


def posting_lists(docs: DataFrame, conditions: list[str], part_col: str = "part", id_col: str = "doc_id") -> DataFrame:
    """Per part and range of ids: ``docs``, their number, and ``lists``, one for each of the boolean columns ``conditions``.

    A list holds the places, in id order within the range, of the documents for which the
    condition is true.  A range ends with a batch of rows, so none grows with the table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").to_pylist()
            cuts = [0, *[i for i in range(1, len(parts)) if parts[i] != parts[i - 1]], len(parts)]
            marks = [np.asarray(batch.column(c).fill_null(False).cast(pa.int8())) for c in conditions]
            spans = [(a, b) for a, b in zip(cuts, cuts[1:]) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array([parts[a] for a, _ in spans], pa.string()), pa.array([b - a for a, b in spans], pa.int64()),
                 pa.array([[np.flatnonzero(m[a:b]) for m in marks] for a, b in spans], pa.list_(pa.list_(pa.int64())))],
                ["part", "docs", "lists"])

    ranged = docs.select(F.col(part_col).alias("part"), F.col(id_col).alias("id"), *conditions)
    ranged = ranged.repartitionByRange("part", "id").sortWithinPartitions("part", "id")
    return ranged.mapInArrow(run, "part string, docs long, lists array<array<long>>")


def _regions(postings: DataFrame) -> DataFrame:
    """Per part: the documents in each combination of lists, as ``region`` (0: in none) and ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for row in batch.to_pylist():
                found = count_regions(row["lists"])
                found[0] = row["docs"] - sum(found.values())
                for region, n in found.items():
                    total[row["part"], region] += n
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, _ in total], pa.string()), pa.array([r for _, r in total], pa.int64()), pa.array(list(total.values()), pa.int64())],
            ["part", "region", "docs"])

    return postings.mapInArrow(run, "part string, region long, docs long").groupBy("part", "region").agg(F.sum("docs").alias("docs"))


_STEPS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _apply_in_order(docs: np.ndarray, filters: str) -> Iterator[tuple]:
    """For every order of the filters, what each step does; ``docs`` has a number for each region."""
    region, n = np.arange(len(docs)), len(filters)
    fails = [region >> i & 1 == 1 for i in range(n)]
    good, toxic = region >> n & 1 == 1, region >> n + 1 & 1 == 1
    rows, removed = [], Counter()
    for order in permutations(range(n)):
        gone = np.zeros(len(docs), bool)
        for step, i in enumerate(order, 1):
            here = fails[i] & ~gone
            again = fails[i] & gone
            gone = gone | here
            only = region & (1 << n) - 1 == 1 << i
            counts = [int(docs[on].sum()) for on in (~gone, here, again, only, here & good, here & toxic)]
            removed[i] += counts[1]
            rows.append((i, "".join(filters[j] for j in order), step, *counts))
    for i, *row in rows:
        yield (*row, removed[i])


def audit(docs: DataFrame, filters: str, part_col: str = "part", id_col: str = "doc_id") -> DataFrame:
    """What every filter does at every step of every order, per part.

    ``filters`` has a letter for each filter, the name of a boolean column that is true where a
    document fails it; ``good`` and ``toxic`` are boolean too, and null is false.  Returns
    ``part``, ``filter_order``, ``step`` and numbers of documents: ``kept`` after the step, ``removed``
    by it, ``redundant`` (failing it, but gone before), ``unique_fails`` (failing no other filter),
    ``good_lost`` and ``toxic_lost`` (removed here) and ``shapley`` (removed by this filter, over all orders).
    Rows that share an id count apart.  An empty table gives no rows.
    """
    n = len(filters)
    regions = _regions(posting_lists(docs, [*filters, "good", "toxic"], part_col, id_col))
    per_part = regions.groupBy("part").agg(F.collect_list(F.struct("region", "docs")).alias("regions"))  # at most 2 ** (n + 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.zeros(1 << n + 2, np.int64)
                for r in row["regions"]:
                    counts[r["region"]] = r["docs"]
                columns = list(zip(*_apply_in_order(counts, filters)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(columns[0]), pa.string()), pa.array(columns[0]), pa.array(columns[1], pa.int32()),
                     *[pa.array(c, pa.int64()) for c in columns[2:]]], ["part", "filter_order", "step", *_STEPS])

    return per_part.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in _STEPS))


def failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *carried: str) -> DataFrame:
    """Which of five common filters each document fails; a null text counts as empty.

    A: it has under 200 words.  B: under half of its words are different ones.  C: over 3 % of its
    characters are capitals A-Z.  D: it holds one of ``#$%&*|``.  E: a document with a smaller id has
    the same text (the same SHA-256 digest).  Words are runs of anything but ASCII white space.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    rows = saved(docs.select(
        F.col(id_col).alias("doc_id"), *carried, F.unhex(F.sha2(text, 256)).alias("digest"), F.size(words).alias("words"),
        F.size(F.array_distinct(words)).alias("kinds"), F.length(text).cast("long").alias("length"),
        F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long").alias("capitals"), text.rlike(r"[#$%&*|]").alias("D")))
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.join(saved(first), "digest", "left").select(
        "doc_id", *carried, (F.col("words") < 200).alias("A"), (100 * F.col("kinds").cast("long") < 50 * F.col("words")).alias("B"),
        (100 * F.col("capitals") > 3 * F.col("length")).alias("C"), "D", F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).alias("E"))


def document_filter_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the five filters over all documents by language, with what they cost in labelled documents."""
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    found = failures(table(spark, folder, "documents"), "doc_id", "text", "lang").join(labels, "doc_id", "left")
    return audit(found.withColumn("part", F.coalesce("lang", F.lit(""))), "ABCDE")
