"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before kept and is written before the next reads
it.  All but the last return the columns of the documents table.  A null text counts as
an empty one everywhere, and empty tables pass through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netfold.llm.decontaminate import contaminated, find_passages
from netfold.llm.exact_dedup import distinct_texts
from netfold.llm.near_dedup import near_duplicates
from netfold.llm.packing import pack
from netfold.llm.quality import score_quality
from netfold.llm.tables import saved, table


def _only(docs: DataFrame, decided: DataFrame, drop: bool = False) -> DataFrame:
    """The rows whose ``doc_id`` is among the decided ones, or is not."""
    ids = decided.select(F.col("doc_id").alias("decided")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["decided"]), "left_anti" if drop else "left_semi")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Empty texts are judged like any other.  If one row of an id is rejected, so are all.
    """
    return _only(docs, score_quality(docs, table(spark, folder, "labels")).where("not accepted"), drop=True)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts: the one with the smallest id.

    So at most one empty text stays, and of repeated rows one.
    """
    return distinct_texts(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Texts without words and rows without an id stay.  Shingles have two words, so that texts
    with many small changes are found as well.
    """
    return _only(docs, near_duplicates(docs, shingle=2).where("not kept and doc_id is not null"), drop=True)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which at least a twentieth is benchmark passages.

    Empty texts stay.  If one row of an id has such a text, all of them go.
    """
    return _only(docs, find_passages(docs, table(spark, folder, "benchmark")).where(contaminated()), drop=True)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of what is left.

    An empty text is its end id alone; repeated rows are packed as often as they occur.
    """
    return pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality", good_quality),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder))
    return docs
