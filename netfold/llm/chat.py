"""Chat conversations as token sequences with a loss mask.

A turn is formatted as ``start role separator text end``.  Start, separator and
end are reserved ids that no text encodes to.  Role and text are encoded on
their own, so tokens never span a boundary.  Control strings that occur in a
text are escaped, also for readers that see the sequence as text; decoding takes
the escape out again.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netfold.llm.packing import byte_bpe, token_ids
from netfold.llm.words import slices

#: Ids above the vocabulary's 50,257 and how they look in text.
START, SEPARATOR, END = 50_257, 50_258, 50_259
MARKS = {START: "<|turn|>", SEPARATOR: "<|says|>", END: "<|done|>"}

#: Strings that chat templates give a meaning.
CONTROL = [*MARKS.values(), "<|endoftext|>", "<|startoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>",
           "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]

# A control string may already hold backslashes after its first character; escaping adds one, reading takes one out.
_RAW = re.compile("|".join(rf"{re.escape(x[0])}(?=\\*{re.escape(x[1:])})" for x in CONTROL))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(x[0])})\\(?=\\*{re.escape(x[1:])})" for x in CONTROL))


def escape(text: str) -> str:
    return _RAW.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text)


def format_turns(turns: DataFrame, tokenizer_dir: str, loss_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Encode every turn by itself.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts count
    as empty.  Returns ``conv_id``, ``turn``, ``ids`` and ``loss`` (1 for the tokens of the
    text where the role is in ``loss_roles``).  A conversation is its turns in order;
    repeated turns are all part of it.
    """
    kinds = {f.name: f.dataType.simpleString() for f in turns.schema}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = lambda x: token_ids(x, tokenizer_dir).tolist()
        for batch in batches:
            for part in slices(batch, "text"):
                ids, losses = [], []
                for role, text in zip(part.column("role").to_pylist(), part.column("text").to_pylist()):
                    parts = [[START], encode(escape(role or "")), [SEPARATOR], encode(escape(text or "")), [END]]
                    ends = np.cumsum([len(x) for x in parts])
                    change = np.zeros(ends[-1], np.int8)  # the mask is the running sum of its changes
                    if role in loss_roles:
                        change[ends[2]] += 1
                        change[ends[3]] -= 1
                    ids.append([x for p in parts for x in p])
                    losses.append(np.cumsum(change, dtype=np.int8))
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), part.column("turn"), pa.array(ids, pa.list_(pa.int32())),
                     pa.array(losses, pa.list_(pa.int8()))], ["conv_id", "turn", "ids", "loss"])

    return turns.select("conv_id", "turn", "role", "text").mapInArrow(
        run, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, ids array<int>, loss array<byte>")


def read_turns(formatted: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Decode formatted turns: ``conv_id``, ``turn``, ``role``, ``text``, ``loss_text`` and ``formatted_chars``."""
    kinds = {f.name: f.dataType.simpleString() for f in formatted.schema}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = lambda x: tokenizer.decode(x.tolist())
        tokenizer = byte_bpe(tokenizer_dir)
        for batch in batches:
            rows = []
            for ids, loss in zip(batch.column("ids"), batch.column("loss")):
                ids, loss = (np.asarray(x.values) for x in (ids, loss))
                middle = int(np.flatnonzero(ids == SEPARATOR)[0])
                role, text = decode(ids[1:middle]), decode(ids[middle + 1:-1])
                learnt = decode(ids[loss == 1])
                rows.append((unescape(role), unescape(text), unescape(learnt),
                             len(role) + len(text) + sum(map(len, MARKS.values()))))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.string()] * 3 + [pa.int64()])]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("turn"), *columns],
                                                 ["conv_id", "turn", "role", "text", "loss_text", "formatted_chars"])

    return formatted.mapInArrow(run, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, text string, "
                                     "loss_text string, formatted_chars long")


def digest_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: digests over its turns in order.

    Turns are sorted by number, then role and text.  They stream through a task in
    that order, so no conversation is held in memory.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            values = [key, n, every.hexdigest(), chars, loss.hexdigest(), formatted]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        n = 0
        for batch in batches:
            types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            for part in slices(batch, "text"):
                for x in part.to_pylist():
                    if not n or x["conv_id"] != key:
                        if n:
                            yield row()
                        key, n, chars, formatted, every, loss = x["conv_id"], 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                    n += 1
                    every.update(f"{x['role']}\n{x['text']}\n".encode())
                    loss.update(x["loss_text"].encode())
                    chars += len(x["loss_text"])
                    formatted += x["formatted_chars"]
        if n:
            yield row()

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))


def formatted_conversations(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations and digest what is read back from the token sequences."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    turns = turns.select("conv_id", "turn", F.col("role"), F.col("text"))
    return digest_conversations(read_turns(format_turns(turns, folder), folder))
