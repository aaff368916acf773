"""A quality classifier that learns from few labels by co-training.

Two views of a document are learnt apart: its text and its metadata.  In each
round, either classifier labels the unlabelled documents that it is sure of, and
these join the other's training rows.  Held-out labels calibrate both views and
weigh them when they are combined, so a view that knows nothing has no say.

Only labelled rows are sampled, to a fixed number.  In every round Spark scores all
other documents and counts the features of those that a view is sure of; the features
that tell good from bad best reach the driver, where the other view starts from them.
So documents without a label also teach words that no labelled one has.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netfold.llm.tables import saved, table
from netfold.llm.words import _LOWER, SPACED, mix, slices, spans

#: Labelled rows that train the model, about.
MAX_LABELLED = 20_000
#: Features of a view that labelled rows may teach, and that the others may, by their connection with the labels.
MAX_FEATURES = 4_000
ROUNDS = 3
#: Calibrated probability from which a view is sure.
SURE = 0.98
BUCKETS = 1 << 20
METADATA = ("lang", "source", "n_chars")


def _part_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, salt: int) -> np.ndarray:
    code = np.full(len(starts), salt, np.uint64)
    for j in range(int((ends - starts).max(initial=0))):
        on = starts + j < ends
        code[on] = code[on] * np.uint64(0x100000001B3) + data[starts[on] + j] + np.uint64(1)
    return (mix(code) >> np.uint64(44)).astype(np.int32)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def _text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs: how words begin and end, and how the text is written."""
    data, starts, ends, offsets = spans(texts, SPACED)
    n = np.diff(offsets)
    text = np.repeat(np.arange(len(n)), n)
    low = _LOWER[data]
    stems = _part_hash(low, starts, np.minimum(starts + 5, ends), 1)
    tails = _part_hash(low, np.maximum(ends - 2, starts), ends, 2)
    pairs = _distinct(np.concatenate([text, text]) * BUCKETS + np.concatenate([stems, tails]))
    own, feature = pairs // BUCKETS, pairs % BUCKETS
    # Shares in eighths: different words, words that follow themselves, and words in capitals.
    whole = _part_hash(low, starts, np.minimum(starts + 12, ends), 3)
    kinds = np.bincount(_distinct(text * BUCKETS + whole) // BUCKETS, minlength=len(n))
    again = np.zeros(len(whole), bool)
    again[1:] = (whole[1:] == whole[:-1]) & (text[1:] == text[:-1])
    capital = (data[starts] != low[starts]) & (data[ends - 1 - (ends - starts) // 2] != low[ends - 1 - (ends - starts) // 2])
    rows = np.arange(len(n))
    style = [(8 * part // np.maximum(n, 1)).astype(np.int64) + 16 * k for k, part in enumerate(
        (kinds, np.bincount(text, again, len(n)), np.bincount(text, capital, len(n))))]
    style.append(np.log2(n + 1).astype(np.int64) + 48)
    return np.concatenate([own, *[rows] * len(style)]), np.concatenate([feature, *style])


def _metadata_features(part: pa.RecordBatch, columns: list[str]) -> tuple[np.ndarray, np.ndarray]:
    rows, out = [], []
    for name in columns:
        values = part.column(f"meta_{name}").to_pylist()
        if values and isinstance(next((v for v in values if v is not None), None), (int, float)):
            values = [None if v is None else int(np.log2(abs(v) + 1) * 2) for v in values]
        rows.append(np.arange(len(values)))
        out.append(np.array([zlib.crc32(f"{name}={v}".encode()) % BUCKETS for v in values], np.int64))
    return np.concatenate(rows) if rows else np.zeros(0, int), np.concatenate(out) if out else np.zeros(0, int)


class Linear:
    """Logistic regression on sets of features."""

    def __init__(self) -> None:
        self.features = np.zeros(0, np.int64)
        self.weights = np.zeros(0)
        self.bias = 0.0

    def fit(self, rows: np.ndarray, features: np.ndarray, n: int, y: np.ndarray, weight: np.ndarray,
            start: Linear | None = None, l2: float = 1.0, steps: int = 150) -> Linear:
        """``rows`` and ``features`` are pairs; row i has the label ``y[i]``.  What is learnt adds to ``start``."""
        before = start.margin(rows, features, n) if start else np.zeros(n)
        on = weight[rows] > 0
        rows, features = rows[on], features[on]
        self.features, at = np.unique(features, return_inverse=True)
        count = np.bincount(at, weight[rows], len(self.features))
        self.weights, self.bias = np.zeros(len(self.features)), 0.0
        speed, slope = np.zeros(len(self.features) + 1), np.zeros(len(self.features) + 1)
        for step in range(1, steps + 1):  # Adam on the whole sample
            p = _sigmoid(before + self.bias + np.bincount(rows, self.weights[at], n))
            gap = (p - y) * weight
            grad = np.append((np.bincount(at, gap[rows], len(count)) + l2 * self.weights) / (count + l2), gap.sum() / max(weight.sum(), 1))
            slope = 0.9 * slope + 0.1 * grad
            speed = 0.99 * speed + 0.01 * grad**2
            move = 0.1 * slope / (1 - 0.9**step) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-6)
            self.weights -= move[:-1]
            self.bias -= move[-1]
        return self.plus(start) if start else self

    def plus(self, other: Linear, times: float = 1.0, bias: float = 0.0) -> Linear:
        """The sum of this model and another one multiplied by ``times``."""
        out = Linear()
        both = np.concatenate([self.features, other.features])
        out.features, at = np.unique(both, return_inverse=True)
        out.weights = np.bincount(at, np.concatenate([self.weights, times * other.weights]), len(out.features))
        out.bias = self.bias + times * other.bias + bias
        return out

    def margin(self, rows: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
        if not len(self.features):
            return np.full(n, self.bias)
        at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
        return self.bias + np.bincount(rows, np.where(self.features[at] == features, self.weights[at], 0), n)


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of the columns of ``x`` and a bias, by Newton's method with a small penalty."""
    x = np.column_stack([x, np.ones(len(y))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hess = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 0.1 * np.eye(len(w))
        w -= np.linalg.solve(hess, x.T @ (p - y) + 0.1 * w)
    return w


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Views(NamedTuple):
    """A classifier of the text and one of the metadata, how sure each is, and what they say together."""

    models: list[Linear]
    scales: list[np.ndarray]  # slope and bias that turn a margin into a calibrated one
    weights: np.ndarray  # of both margins, and a bias

    def margins(self, found: Sequence[tuple[np.ndarray, np.ndarray]], n: int) -> np.ndarray:
        return np.column_stack([m.margin(*f, n) for m, f in zip(self.models, found)])


def fit_views(views: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, taught: list[Linear | None]) -> Views:
    """Fit both views to labelled rows; every fifth calibrates.  ``taught`` is what other documents have taught each view."""
    n = len(y)
    held = np.arange(n) % 5 == 0 if n >= 50 else np.zeros(n, bool)
    judge = held if held.any() else ~held
    models = []
    for view, start in zip(views, taught):
        if start:
            a, b = _logistic(start.margin(*view, n)[~held, None] / 4, y[~held])
            start = Linear().plus(start, max(a, 0) / 4, b)
        models.append(Linear().fit(*view, n, y, (~held).astype(float), start))
    margins = np.column_stack([m.margin(*v, n) for m, v in zip(models, views)]) / 4
    both = _logistic(margins[judge], y[judge])
    return Views(models, [_logistic(margins[judge, i:i + 1], y[judge]) / [4, 1] for i in (0, 1)], both / [4, 4, 1])


def _teach(docs: DataFrame, metadata: list[str], views: Views) -> list[Linear | None]:
    """What each view can learn from all documents that the other is sure of, as log odds of the best features.

    ``docs`` has ``id``, ``text`` and the metadata.  None where no document is surely good or none surely bad.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2, BUCKETS + 1), np.int64)  # view, label, feature; last, the documents
        for batch in batches:
            for part in slices(batch, "text"):
                n = part.num_rows
                found = _text_features(part.column("text")), _metadata_features(part, metadata)
                margins = views.margins(found, n)
                for own, other in ((0, 1), (1, 0)):
                    p = _sigmoid(views.scales[own][0] * margins[:, own] + views.scales[own][1])
                    for label, sure in enumerate((p < 1 - SURE, p > SURE)):
                        rows, features = found[other]
                        counts[other, label, :-1] += np.bincount(features[sure[rows]], minlength=BUCKETS)
                        counts[other, label, -1] += sure.sum()
        for view in (0, 1):
            at = np.flatnonzero(counts[view].any(0))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), view)), pa.array(at), *map(pa.array, counts[view][:, at])],
                                             ["view", "feature", "bad", "good"])

    counts = saved(docs.mapInArrow(run, "view long, feature long, bad long, good long")
                   .groupBy("view", "feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    totals = {r.view: (r.bad, r.good) for r in counts.where(F.col("feature") == BUCKETS).collect()}
    out: list[Linear | None] = []
    for view in (0, 1):
        bad, good = totals.get(view, (0, 0))
        if not bad or not good:
            out.append(None)
            continue
        own = counts.where((F.col("view") == view) & (F.col("feature") < BUCKETS) & (F.col("bad") + F.col("good") >= 3))
        best = own.orderBy(_connection(F.col("good"), F.col("bad") + F.col("good"), good / (bad + good)), "feature").limit(MAX_FEATURES)
        rows = np.array([(r.feature, r.bad, r.good) for r in best.orderBy("feature").collect()], np.int64).reshape(-1, 3)
        model = Linear()
        model.features = rows[:, 0]
        model.weights = np.log((rows[:, 2] + 0.5) / (good + 1)) - np.log((rows[:, 1] + 0.5) / (bad + 1))
        out.append(model)
    return out


def _connection(good: Column, n: Column, rate: float) -> Column:
    """Puts features first that are most unevenly spread over the two labels, by the chi-squared statistic."""
    return F.desc((good - rate * n) ** 2 / n)


def _local(sample: DataFrame, known: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Both views of the labelled rows and their labels; of the text's features only the ``known`` ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("words")
            features = np.asarray(words.flatten())
            on = np.isin(features, known)
            ends = np.append(0, np.cumsum(on))[np.asarray(words.offsets) - words.offsets[0].as_py()]
            own = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(features[on].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("good"), own, batch.column("meta").cast(pa.list_(pa.int32()))],
                                             ["id", "good", "words", "meta"])

    kind = sample.schema["id"].dataType.simpleString()
    rows = sample.mapInArrow(run, f"id {kind}, good double, words array<int>, meta array<int>").toArrow().sort_by("id")
    views = []
    for name in ("words", "meta"):
        column = rows.column(name).combine_chunks()
        counts = np.diff(np.asarray(column.offsets))
        views.append((np.repeat(np.arange(len(column)), counts), np.asarray(column.flatten())))
    return views, rows.column("good").to_numpy()


def train(docs: DataFrame, labels: DataFrame, metadata: list[str], rounds: int = ROUNDS) -> Views | None:
    """Learn from the labelled documents and all others.

    ``docs`` has ``id``, ``text`` and the metadata; ``labels`` has ``label_id`` and ``good`` (0 or 1).
    None if no document has a label.
    """
    labels = saved(labels.where("good is not null").groupBy("label_id").agg(F.min("good").cast("double").alias("good")))
    share = MAX_LABELLED / max(labels.count(), 1)
    chosen = labels.where(F.xxhash64("label_id").cast("double") / 2.0**64 + 0.5 < share)
    rows = docs.join(F.broadcast(chosen), F.col("id") == F.col("label_id"))  # about MAX_LABELLED ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                columns = [part.column("id"), part.column("good")]
                for own, feature in (_text_features(part.column("text")), _metadata_features(part, metadata)):
                    order = np.argsort(own, kind="stable")
                    cuts = np.searchsorted(own[order], np.arange(part.num_rows + 1)).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(cuts), pa.array(feature[order].astype(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, ["id", "good", "words", "meta"])

    kind = docs.schema["id"].dataType.simpleString()
    sample = saved(rows.drop("label_id").mapInArrow(run, f"id {kind}, good double, words array<long>, meta array<long>"))
    total = sample.agg(F.count("*").alias("n"), F.sum("good").alias("good")).first()
    if not total.n:
        return None
    best = (sample.select("good", F.explode("words").alias("feature"))
            .groupBy("feature").agg(F.count("*").alias("n"), F.sum("good").alias("good")).where("n >= 3")
            .orderBy(_connection(F.col("good"), F.col("n"), total.good / total.n), "feature").limit(MAX_FEATURES))
    useful = np.array([r[0] for r in best.select("feature").collect()], np.int64)
    taught: list[Linear | None] = [None, None]
    others = docs.join(F.broadcast(chosen), F.col("id") == F.col("label_id"), "left_anti")
    for turn in range(rounds):
        known = np.unique(np.append(useful, taught[0].features if taught[0] else []).astype(np.int64))
        model = fit_views(*_local(sample, known), taught)
        if turn < rounds - 1:
            taught = _teach(others, metadata, model)
    return model


def _inputs(docs: DataFrame, id_col: str, text_col: str, metadata: list[str]) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *[F.col(c).alias(f"meta_{c}") for c in metadata])


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  metadata: tuple[str, ...] = METADATA) -> DataFrame:
    """The probability that a document is good, for every row of ``docs``.

    ``labels`` has ``id_col``, ``quality`` and ``toxic``; good means quality 1 and not toxic.
    Returns ``doc_id``, ``text_score`` and ``metadata_score`` (margins of the two views),
    ``score`` (0 to 1) and ``accepted`` (0.5 or more).  A null text counts as empty; without
    any label every document is accepted with a score of 0.5.  Of several labels for one
    document the worse counts.
    """
    metadata = [c for c in metadata if c in docs.columns]
    docs = docs.select(id_col, text_col, *metadata)
    good = F.col("quality").eqNullSafe(1) & ~F.coalesce(F.col("toxic") == 1, F.lit(False))
    labels = labels.where("quality is not null or toxic is not null").select(F.col(id_col).alias("label_id"), good.cast("int").alias("good"))
    model = train(_inputs(docs, id_col, text_col, metadata), labels, metadata)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n = part.num_rows
                margins = np.zeros((n, 2))
                total = np.zeros(n)
                if model:
                    margins = model.margins((_text_features(part.column("text")), _metadata_features(part, metadata)), n)
                    total = margins @ model.weights[:2] + model.weights[2]
                score = _sigmoid(total)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(margins[:, 0]), pa.array(margins[:, 1]), pa.array(score), pa.array(score >= 0.5)],
                    ["doc_id", "text_score", "metadata_score", "score", "accepted"])

    kind = docs.schema[id_col].dataType.simpleString()
    return _inputs(docs, id_col, text_col, metadata).mapInArrow(
        run, f"doc_id {kind}, text_score double, metadata_score double, score double, accepted boolean")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a classifier learnt from the label table."""
    return score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
