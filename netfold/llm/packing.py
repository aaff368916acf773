"""Pack documents into training sequences of several context sizes.

Every size is a power of two.  A document first fills whole windows of the
largest size.  What is left is routed to the smallest size that holds it, each
size is packed from the largest down, and gaps are filled from shorter rests:
the longest that fits whole, else a cut one.  Full windows need no padding, and
the last, partly filled one is split into smaller full ones.

Each task packs its own part of the input in blocks of bounded size, so nothing
is shuffled and a lost task only repeats its own part.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netfold.llm.tables import table
from netfold.llm.words import slices

#: Tokens packed together.
BLOCK_TOKENS = 1_000_000
#: Tokens of a training step; all steps of a block but its last have exactly so many.
STEP_TOKENS = 65_536
END_OF_TEXT = 0

#: The vocabulary's published split pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def byte_bpe(folder: str):
    """The byte-level BPE tokenizer with 50k entries, from its rank file."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def _patient(folder: str, controls: bool):
    """The same tokenizer from its description, slower but without a limit on white space."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = not controls
    return tokenizer


@lru_cache(maxsize=1)
def control_strings(folder: str) -> tuple[str, ...]:
    """Strings that stand for control ids, such as the end of a text."""
    return tuple(t.content for t in _patient(folder, True).get_added_tokens_decoder().values())


def token_ids(text: str, folder: str, controls: bool = False) -> np.ndarray:
    """The ids of a text, whatever it holds.

    Control strings in it are ordinary text; with ``controls`` they become control ids.
    """
    if not (controls and any(c in text for c in control_strings(folder))):
        try:
            return byte_bpe(folder).encode_to_numpy(text)
        except ValueError:  # the split pattern gives up on very long runs of white space
            pass
    return np.array(_patient(folder, controls).encode(text, add_special_tokens=False).ids, np.uint32)


def pack_lengths(lengths: list[int], window: int = 1024) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of pieces (document index, start, length).

    Every sequence's total is a power of two of at most ``window``.
    """
    done: list[list[tuple[int, int, int]]] = []
    rests: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by length
    there = 0  # bit n is set if a rest of length n waits

    def put(doc: int, start: int, n: int) -> None:
        nonlocal there
        rests[n].append((doc, start))
        there |= 1 << n

    def take(n: int) -> tuple[int, int]:
        nonlocal there
        out = rests[n].pop()
        if not rests[n]:
            there &= ~(1 << n)
        return out

    for doc, n in enumerate(lengths):
        whole = n - n % window
        done += [[(doc, at, window)] for at in range(0, whole, window)]
        if n > whole:
            put(doc, whole, n - whole)
    while there:
        n = there.bit_length() - 1
        size = 1 << (n - 1).bit_length()
        pieces, gap = [(*take(n), n)], size - n
        while gap and there:
            if fits := there & ((2 << gap) - 1):
                m = fits.bit_length() - 1
                pieces.append((*take(m), m))
            else:
                m = (there & -there).bit_length() - 1  # the shortest is cut
                doc, start = take(m)
                pieces.append((doc, start, gap))
                put(doc, start + gap, m - gap)
                m = gap
            gap -= m
        if gap:
            done += _powers_of_two(pieces)
        else:
            done.append(pieces)
    return done


def _powers_of_two(pieces: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Split a partly filled window into full smaller ones, the largest first."""
    left, rest = sum(p[2] for p in pieces), pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        out = []
        while room:
            doc, start, n = rest.pop()
            if n > room:
                rest.append((doc, start + room, n - room))
                n = room
            out.append((doc, start, n))
            room -= n
        yield out


def pack(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text",
         window: int = 1024, step_tokens: int = STEP_TOKENS, controls: bool = False) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most ``window`` ids.

    A document is its token ids and an end id; a null or empty text is the end id
    alone.  Returns one row per piece: ``doc_id``, ``start`` (ids of the document
    before it), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence) and ``step`` (sequences of one
    training step, which hold ``step_tokens`` ids together).  Each id is in exactly one piece.
    Repeated rows are packed as often as they occur.  For ``controls`` see :func:`token_ids`.
    """
    kind = docs.schema[id_col].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 36
        sequence = step = base
        keys: list = []
        tokens: list[np.ndarray] = []
        waiting = 0

        def flush() -> pa.RecordBatch:
            nonlocal sequence, step, keys, tokens, waiting
            packed = pack_lengths([len(x) for x in tokens], window)
            packed.sort(key=lambda s: -sum(p[2] for p in s))  # powers of two in this order fill steps exactly
            rows, before = [], 0
            for pieces in packed:
                at = 0
                for doc, start, n in pieces:
                    rows.append((keys[doc], start, n, tokens[doc][start:start + n].tobytes(), len(tokens[doc]),
                                 sequence, at, step + before // step_tokens))
                    at += n
                before += at
                sequence += 1
            step += -(-before // step_tokens)
            keys, tokens, waiting = [], [], 0
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            types = [batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
            for part in slices(batch, "text"):
                for key, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = np.append(token_ids(text or "", tokenizer_dir, controls), END_OF_TEXT).astype("<u4")
                    keys.append(key)
                    tokens.append(ids)
                    waiting += len(ids)
                    if waiting >= BLOCK_TOKENS:
                        yield flush()
        if keys:
            yield flush()

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "step"]
    schema = (f"doc_id {kind.simpleString()}, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long, step long")
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents, with control strings as control ids; each piece has the CRC-32 of its ids instead of the ids."""
    pieces = pack(table(spark, folder, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"], controls=True)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "step")
