"""Find license names and notices in documents.

Every run of a few words (a gram) of a document is joined by its hash with the
places where it stands in the templates.  Matches of one template whose places in
the document and in the template differ by the same number lie on one diagonal:
they vote for the template to begin there.  A diagonal with all votes is the whole
template, word for word.  A word put in or left out moves the rest of a notice to a
diagonal nearby, so neighbouring ones are merged and judged together.

Grams are compared as text after the join, so equal hashes alone decide nothing.
Documents are read once, and only matches are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netfold.llm.tables import table
from netfold.llm.words import _LOWER, ALNUM, slices, spans


class Template(NamedTuple):
    """Words of a license text; with ``whole``, only the complete template counts."""

    label: str
    text: str
    whole: bool = False


#: Names by which documents state their license.
NAMES = (
    Template("gpl", "gnu general public license", True),
    Template("apache", "apache license", True),
    Template("cc-by", "cc by", True),
    Template("mit", "mit license", True),
)
#: Sentences from license texts, which stand in documents that don't name the license.
NOTICES = (
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    Template("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
)
#: Words of a gram; a shorter template is one gram.
GRAM = 5
#: Diagonals of a template are merged when they differ by at most so many words.
SLIP = 3
#: Share of a notice's grams that must be found.
SIMILAR = 0.6


def _grams(texts: pa.Array, sizes: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """For every size: the text of each gram, its first word's place there, and the words joined by spaces.

    Size 0 gives one empty gram per text, at its end.
    """
    s = spans(texts, ALNUM)
    text = np.repeat(np.arange(len(texts)), np.diff(s.offsets))
    place = np.arange(len(text)) - s.offsets[text]
    letters = _LOWER[s.data[ALNUM[s.data]]]
    cuts = np.append(0, np.cumsum(s.ends - s.starts)).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(text), [None, pa.py_buffer(cuts), pa.py_buffer(letters.tobytes())])
    yield np.arange(len(texts)), np.diff(s.offsets), pa.array([""] * len(texts))
    for size in sizes:
        n = len(text) - size + 1
        if n > 0:
            grams = pc.binary_join_element_wise(*[words.slice(i, n) for i in range(size)], " ")
            inside = np.flatnonzero(text[:n] == text[size - 1:])
            yield text[inside], place[inside], grams.take(pa.array(inside))


def _template_grams(spark: SparkSession, templates: Sequence[Template], gram: int) -> DataFrame:
    """Where each gram stands in the templates; its size depends on the templates alone.  The empty gram belongs to none."""
    rows = [("", None, 0)]
    for number, template in enumerate(templates):
        words = template.text.split()
        size = min(gram, len(words))
        rows += [(" ".join(words[i:i + size]), number, i) for i in range(len(words) - size + 1)]
    return spark.createDataFrame(rows, "template_gram string, template int, at int")


def _votes(docs: DataFrame, templates: Sequence[Template], gram: int) -> DataFrame:
    """Matches per document, template and diagonal; a document's row without a template has its number of words as diagonal."""
    sizes = sorted({min(gram, len(t.text.split())) for t in templates})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                for text, place, grams in _grams(part.column("text"), sizes):
                    at = pa.array(text)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("row").take(at), part.column("doc_id").take(at), pa.array(place.astype(np.int64)), grams],
                        ["row", "doc_id", "place", "gram"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    grams = docs.withColumn("row", F.monotonically_increasing_id()).select("row", "doc_id", "text").mapInArrow(
        run, f"row long, doc_id {kind}, place long, gram string")
    known = _template_grams(docs.sparkSession, templates, gram)
    same = (F.xxhash64("gram") == F.xxhash64("template_gram")) & (F.col("gram") == F.col("template_gram"))
    return grams.join(F.broadcast(known), same).groupBy(
        "row", "doc_id", "template", (F.col("place") - F.col("at")).alias("diagonal")).agg(F.count("*").alias("votes"))


def _merged(votes: DataFrame, templates: Sequence[Template], gram: int, slip: int, similar: float) -> DataFrame:
    """The verified occurrences among the votes: row, doc_id, template, start and similarity; words of a document as in the votes."""
    sizes = [len(t.text.split()) for t in templates]
    facts = [F.struct(F.lit(max(n - gram, 0) + 1).alias("grams"), F.lit(n).alias("words"), F.lit(t.whole).alias("whole"))
             for t, n in zip(templates, sizes)]
    votes = votes.withColumn("known", F.element_at(F.array(*facts), F.col("template") + 1))
    order = Window.partitionBy("row", "template", "whole").orderBy("diagonal")
    apart = F.col("whole") | (F.col("diagonal") - F.lag("diagonal").over(order) > slip)
    spans_ = (votes.withColumn("whole", F.coalesce("known.whole", F.lit(True)))
              .withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(order)))
    found = spans_.groupBy("row", "template", "span").agg(
        F.first("doc_id").alias("doc_id"), F.first("known").alias("known"), F.sum("votes").alias("votes"),
        F.max_by("diagonal", F.struct("votes", -F.col("diagonal"))).alias("start"))
    similarity = F.least(F.lit(1.0), F.col("votes") / F.col("known.grams"))
    enough = F.col("template").isNull() | (similarity >= F.when(F.col("known.whole"), 1.0).otherwise(similar))
    return found.where(enough).select("row", "doc_id", "template", "start", F.col("known.words").alias("words"), similarity.alias("similarity"))


def _inputs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))


def _labels(templates: Sequence[Template]) -> Column:
    return F.element_at(F.array(*[F.lit(t.label) for t in templates]), F.col("template") + 1)


def license_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     templates: Sequence[Template] = NAMES + NOTICES, gram: int = GRAM, slip: int = SLIP,
                     similar: float = SIMILAR) -> DataFrame:
    """Every place where a license is named or quoted.

    Words are runs of ASCII letters and digits and all characters outside ASCII, with A-Z
    lower-cased.  Returns ``doc_id``, ``label``, ``start`` (the first word, from 0), ``words`` (the
    template's length) and ``similarity``, the share of the template found in order.
    """
    found = _merged(_votes(_inputs(docs, id_col, text_col), templates, gram), templates, gram, slip, similar)
    return found.where("template is not null").select(
        F.col("doc_id").alias(id_col), _labels(templates).alias("label"), F.greatest(F.col("start"), F.lit(0)).alias("start"), "words", "similarity")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", names: Sequence[Template] = NAMES,
                  notices: Sequence[Template] = NOTICES, gram: int = GRAM, slip: int = SLIP, similar: float = SIMILAR) -> DataFrame:
    """The licenses of every document.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_named`` (places where a name
    stands), ``first_word`` and ``last_word`` (the smallest and largest of them), ``named`` and
    ``labels`` (sorted distinct labels by names alone, and by notices too) and ``score`` (the best
    similarity).  A null text has no words; repeated rows and ids are judged apart.
    """
    templates = (*names, *notices)
    found = _merged(_votes(_inputs(docs, id_col, text_col), templates, gram), templates, gram, slip, similar)
    label, known = _labels(templates), F.col("template") < len(names)
    named = F.when(known, F.col("start"))
    return found.groupBy("row").agg(
        F.first("doc_id").alias(id_col), F.max(F.when(F.col("template").isNull(), F.col("start"))).alias("n_words"), F.count(named).alias("n_named"),
        F.min(named).alias("first_word"), F.max(named).alias("last_word"), F.array_sort(F.collect_set(F.when(known, label))).alias("named"),
        F.array_sort(F.collect_set(label)).alias("labels"),
        F.coalesce(F.max(F.when(F.col("template").isNotNull(), F.col("similarity"))), F.lit(0.0)).alias("score")).drop("row")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that all documents name or quote."""
    return scan_licenses(table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.col("n_named").alias("n_base"), "first_word", "last_word",
        F.array_join("named", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
