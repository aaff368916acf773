"""Exact deduplication of texts.

Rows are grouped by a 128-bit hash of the text; inside a group the texts
themselves are compared, so two texts with the same hash stay apart.
Partial aggregation leaves one row per distinct text and task before the
shuffle, however many copies a text has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netfold.llm.tables import saved, table


def text_hash(text: Column) -> Column:
    """The 128-bit content hash."""
    return F.md5(text.cast("binary"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                digest: Callable[[Column], Column] = text_hash) -> DataFrame:
    """For every row: the row of its group of equal texts that stays.

    A null text counts as empty.  Returns one row per input row with ``id_col``,
    ``keep_id`` (the smallest or largest id of the group; null only if all are),
    ``group_size``, ``kept`` and ``text_sha256``.  Repeated rows share an id and
    so are kept or dropped together.  Other columns are ignored.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("hash", digest(F.col("text")))
    texts = rows.groupBy("hash", "text").agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = texts.groupBy("hash").agg(F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"),
                                       F.max("group_size").alias("group_size"))
    groups = saved(groups)
    clashing = groups.where("texts > 1").select("hash")
    marked = (rows.select("id", "hash", F.sha2("text", 256).alias("text_sha256"))
              .join(groups.where("texts = 1").drop("texts"), "hash"))
    if not clashing.isEmpty():  # different texts with one hash: match these rows on the text itself
        apart = rows.join(clashing, "hash")
        again = apart.groupBy("text").agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))
        marked = marked.unionByName(
            apart.join(again, "text").select("id", "hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    return marked.select(F.col("id").alias(id_col), "keep_id", "group_size",
                         F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def distinct_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One whole row per distinct text (null counts as empty), with the columns of ``docs``.

    Of equal texts the row with the smallest or largest id stays; of repeated rows with
    that id and text, any one.  An id may come with several texts.
    """
    kept = mark_copies(docs, id_col, text_col, keep).where("kept").select(F.col(id_col).alias("kept_id"), "text_sha256").distinct()
    digest = "kept text's digest"  # no column of a table is likely to have this name
    rows = docs.withColumn(digest, F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    same = F.col(id_col).eqNullSafe(F.col("kept_id")) & (F.col(digest) == kept["text_sha256"])
    return rows.join(kept, same, "left_semi").dropDuplicates([id_col, digest]).drop(digest)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Mark the exact copies among all documents; of equal texts the largest ``doc_id`` stays."""
    return mark_copies(table(spark, folder, "documents"), keep="largest")
