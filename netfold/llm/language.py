"""Language identification for texts that may mix languages.

Byte trigrams give every word a score per language.  The script of a word rules
out languages that are not written in it.  Viterbi decoding with a penalty for
each change of language then labels the words, so a single odd word does not
break a span.  A text's language is the one that labels most of its letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netfold.llm.tables import table
from netfold.llm.words import _LOWER, slices, spans

BUCKETS = 1 << 15
#: Log-likelihood that a change of language costs.
SWITCH = 12.0
#: A language is a candidate for a script that holds at least this share of its words.
SCRIPT_SHARE = 0.001

LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Script of a character by the first byte of its UTF-8 form; 0 for symbols and following bytes.
SCRIPTS = np.zeros(256, np.uint8)
for _script, _first, _last in (
    (1, 0x41, 0x5A), (1, 0x61, 0x7A), (1, 0xC3, 0xCA),  # Latin
    (2, 0xCE, 0xCF),  # Greek
    (3, 0xD0, 0xD4),  # Cyrillic
    (4, 0xD5, 0xD7),  # Armenian, Hebrew
    (5, 0xD8, 0xDF),  # Arabic and other scripts of the region
    (6, 0xE0, 0xE1),  # South and Southeast Asian
    (7, 0xE3, 0xE9),  # Kana and Han
    (8, 0xEA, 0xED),  # Hangul
):
    SCRIPTS[_first:_last + 1] = _script
N_SCRIPTS = 9


def _trigrams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word's trigrams, with one space on both sides, and where each word's begin."""
    n = ends - starts
    first = np.cumsum(n) - n
    at = np.repeat(starts - first, n) + np.arange(n.sum())
    low = _LOWER[data].astype(np.uint32)
    own = low[at]
    before = low[at - 1]
    before[first] = 32
    after = low[np.minimum(at + 1, len(data) - 1)]
    after[first + n - 1] = 32
    code = (before << np.uint32(16) | own << np.uint32(8) | after) * np.uint32(2654435761)
    return (code >> np.uint32(17)).astype(np.int64), first


def _script_of(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.maximum.reduceat(SCRIPTS[data], starts) if len(starts) else np.zeros(0, np.uint8)


class Model:
    """Trigram log-probabilities and scripts of the languages learnt."""

    def __init__(self, languages: list[str], counts: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        self.usual = int(counts.sum(1).argmax()) if languages else 0  # the language of most letters
        smooth = counts + 0.5
        self.logs = np.log(smooth / smooth.sum(1, keepdims=True)).T.astype(np.float32)  # buckets x languages
        self.allowed = (scripts >= SCRIPT_SHARE * scripts.sum(1, keepdims=True)).T & (scripts.T > 0)
        self.allowed[~self.allowed.any(1)] = True  # a script that nobody uses rules nobody out


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Count trigrams and scripts of all rows with a language.

    What reaches the driver is a fixed number of counts per language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                data, starts, ends, offsets = spans(part.column("text"), LETTERS)
                if not len(starts):
                    continue
                buckets, first = _trigrams(data, starts, ends)
                scripts = _script_of(data, starts)
                names = part.column("lang").dictionary_encode()
                lang = np.repeat(names.indices.to_numpy(), np.diff(offsets))
                per_gram = np.repeat(lang, np.diff(np.append(first, len(buckets))))
                for i, name in enumerate(names.dictionary.to_pylist()):
                    own = totals.setdefault(name, np.zeros(BUCKETS + N_SCRIPTS, np.int64))
                    own[:BUCKETS] += np.bincount(buckets[per_gram == i], minlength=BUCKETS)
                    own[BUCKETS:] += np.bincount(scripts[lang == i], minlength=N_SCRIPTS)
        for name, own in totals.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(own[used])],
                                             ["lang", "bucket", "n"])

    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    counts = rows.mapInArrow(run, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table_ = np.zeros((len(languages), BUCKETS + N_SCRIPTS))
    table_[np.searchsorted(languages, counts["lang"]) if languages else [], counts["bucket"].astype(int)] = counts["n"]
    return Model(languages, table_[:, :BUCKETS], table_[:, BUCKETS:])


def viterbi(scores: np.ndarray, offsets: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best label of every word, for many texts side by side.

    ``scores`` is words x labels; text i has the words ``offsets[i]:offsets[i + 1]``.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = offsets[:-1][order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    alive = np.searchsorted(-lengths, -np.arange(steps), side="left")  # texts longer than t
    stay = np.ones(scores.shape, bool)
    come = np.zeros(len(scores), np.int16)
    total = np.zeros((len(lengths), scores.shape[1]), np.float32)
    for t in range(steps):
        n = alive[t]
        at, now = begins[:n] + t, total[:n]
        if t:
            come[at] = top = now.argmax(1)
            best = now[np.arange(n), top][:, None] - switch
            stay[at] = now >= best
            np.maximum(now, best, out=now)
        now += scores[at]
    labels = np.zeros(len(scores), np.int16)
    state = total.argmax(1)
    for t in range(steps - 1, -1, -1):
        n = alive[t]
        at = begins[:n] + t
        labels[at] = state[:n]
        state[:n] = np.where(stay[at, state[:n]], state[:n], come[at])
    return labels


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text.

    Returns ``doc_id``, ``lang_pred``, ``score`` (the share of letters in spans of that
    language) and ``spans``: runs of words in one language, in order, with their number
    of words.  A text that is null or has no letter gets ``und`` and a score of 0.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    languages = np.array([*model.languages, "und"], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 4_000_000):
                yield label(part)

    def label(part: pa.RecordBatch) -> pa.RecordBatch:
        data, starts, ends, offsets = spans(part.column("text"), LETTERS)
        docs_, n_lang = part.num_rows, len(model.languages)
        share, pick, runs = np.zeros(docs_), np.full(docs_, n_lang), [[] for _ in range(docs_)]
        if n_lang and len(starts):
            buckets, first = _trigrams(data, starts, ends)
            scores = np.add.reduceat(model.logs[buckets], first)
            script = _script_of(data, starts)
            scores[~model.allowed[script]] -= 1000
            scores[script == 0] = 0
            labels = viterbi(scores, offsets)
            text = np.repeat(np.arange(docs_), np.diff(offsets))
            weight = (ends - starts) * (script > 0)
            letters = np.bincount(text * n_lang + labels, weight, docs_ * n_lang).reshape(docs_, n_lang)
            total = letters.sum(1)
            some = total > 0
            pick[some] = letters[some].argmax(1)
            share[some] = letters[some].max(1) / total[some]
            change = np.ones(len(labels), bool)
            change[1:] = (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])
            at = np.flatnonzero(change)
            for i, lang, n in zip(text[at], labels[at], np.diff(np.append(at, len(labels)))):
                runs[i].append({"lang": languages[lang], "words": int(n)})
        lettered = np.asarray(part.column("lettered"))
        pick[lettered & (pick == n_lang)] = model.usual  # letters that the script table takes for symbols
        pick[~lettered], share[~lettered] = n_lang, 0
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(languages[pick], pa.string()), pa.array(share), pa.array(runs, run_type)],
            ["doc_id", "lang_pred", "score", "spans"])

    run_type = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())]))
    text = F.col(text_col)
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))  # punctuation and digits have scripts too, but no language
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), lettered.alias("lettered")).mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double, spans array<struct<lang:string,words:long>>")


def held_out(doc_id: Column) -> Column:
    """A third of the ids, by their checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from the documents that are not held out and identify the language of all."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = identify(docs, train(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
