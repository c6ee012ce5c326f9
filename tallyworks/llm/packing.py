"""Packing tokenized documents into training sequences of a fixed length.

Each text is encoded, closed with an end id and cut at the sequence length. Whole pieces fill
sequences of their own; the rests are packed by vector bin packing: a sequence has room for so
many tokens, segments and loss-bearing tokens at once, and takes in turn the rest that fits and
whose needs, as a vector, have the largest dot product with the room left. Rests are packed in
groups of a few thousand by the task that reads them, so no ids are moved, memory stays small at
any corpus size, and each task leaves one poorly filled sequence or so.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import map_batches

#: How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Runs of white space that are too long for the split pattern, which backtracks over them.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{100000,}")
GROUP_ROWS = 4096

_PIECES = "doc_id long, start long, length long, doc_tokens long, loss_tokens long, ids binary"


class Limits(NamedTuple):
    """What one sequence may hold at most."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@lru_cache(maxsize=4)
def encoding(vocabulary: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a rank file; the id after its last is END_OF_TEXT."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(vocabulary), pat_str=pattern, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode_plain(vocabulary: str, text: str) -> list[int]:
    """A text's ids, where END_OF_TEXT is text like any other."""
    enc = encoding(vocabulary)
    ids: list[int] = []
    start = 0
    for run in LONG_SPACE.finditer(text) if len(text) >= 100_000 else ():
        # As the pattern has it: the last space of a run belongs to what follows.
        end = run.end() - (run.end() < len(text))
        ids += enc.encode_ordinary(text[start : run.start()])
        ids += encoding(vocabulary, "(?s:.+)").encode_ordinary(text[run.start() : end])
        start = end
    return ids + enc.encode_ordinary(text[start:]) if start else enc.encode_ordinary(text)


def encode(vocabulary: str, text: str) -> list[int]:
    """A text's ids; END_OF_TEXT written in a text becomes its reserved id."""
    first, *others = text.split(END_OF_TEXT)
    ids = encode_plain(vocabulary, first)
    for part in others:
        ids += [encoding(vocabulary).eot_token, *encode_plain(vocabulary, part)]
    return ids


def _pieces(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int, size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids = np.array([*encode(vocabulary, text or ""), end_id], "<u4")
            for start in range(0, len(ids), size):
                raw = ids[start : start + size].tobytes()
                rows.append((doc_id, start, len(raw) // 4, len(ids), len(raw) // 4, raw))
        if rows:
            kinds = [pa.int64()] * 5 + [pa.binary()]
            names = [f.split()[0] for f in _PIECES.split(", ")]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int = 1, size: int = 2048) -> DataFrame:
    """Every document's ids, closed with ``end_id``, in pieces of at most ``size`` ids.

    One row for each piece: doc_id, start (ids of the document before it), length, doc_tokens (of
    the whole document), loss_tokens (all, as plain text bears loss throughout) and the ids
    themselves as little-endian 32-bit numbers. A null text counts as empty.
    """
    read = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(read, partial(_pieces, vocabulary=vocabulary, end_id=end_id, size=size), _PIECES)


def pack_group(needs: np.ndarray, limits: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Bin and place in the bin of each item; ``needs`` has a row of amounts for each item.

    A bin takes, as long as any fits, the item with the largest dot product of its needs and
    the room left, both as shares of the limits; ties go to the first item. An item that
    exceeds a limit by itself gets a bin of its own.
    """
    shares = needs / np.array(limits, float)
    left = np.arange(len(needs))
    bins, places = np.zeros(len(needs), np.int64), np.zeros(len(needs), np.int64)
    current = 0
    while len(left):
        room, place = np.array(limits, np.int64), 0
        while True:
            fits = (needs[left] <= room).all(axis=1)
            if not fits.any():
                if place:
                    break
                best = 0
            else:
                best = int(np.argmax(np.where(fits, shares[left] @ (room / np.array(limits, float)), -1.0)))
            item = left[best]
            bins[item], places[item] = current, place
            room, place = room - needs[item], place + 1
            left = np.delete(left, best)
            if not len(left) or room.min() <= 0:
                break
        current += 1
    return bins, places


def _group_places(group: pa.Table, limits: Limits) -> tuple[np.ndarray, np.ndarray]:
    """Sequence of each piece within its group, and the tokens before the piece there."""
    length, loss = (group.column(c).to_numpy() for c in ("length", "loss_tokens"))
    order = np.argsort(-length, kind="stable")
    bins, places = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
    bins[order], places[order] = pack_group(np.column_stack((length, np.ones(len(length), np.int64), loss))[order], limits)
    order = np.lexsort((places, bins))
    before = np.cumsum(length[order]) - length[order]
    first = np.flatnonzero(np.concatenate(([True], np.diff(bins[order]) != 0)))
    offset = np.zeros(len(length), np.int64)
    offset[order] = before - np.repeat(before[first], np.diff(np.append(first, len(length))))
    return bins, offset


def _packed(batches: Iterator[pa.RecordBatch], limits: Limits) -> Iterator[pa.RecordBatch]:
    """Adds sequence_id and offset. At most GROUP_ROWS pieces and a batch are held at a time."""
    number = TaskContext.get().partitionId() << 40
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            whole = pc.greater_equal(batch.column("length"), limits.tokens)
            full = batch.filter(whole)
            yield _with(full, number + np.arange(full.num_rows), np.zeros(full.num_rows, np.int64))
            number += full.num_rows
            held.append(batch.filter(pc.invert(whole)))
        rests = sum(b.num_rows for b in held)
        if not rests or batch is not None and rests < GROUP_ROWS:
            continue
        table = pa.Table.from_batches(held)
        done = rests if batch is None else rests - rests % GROUP_ROWS
        for start in range(0, done, GROUP_ROWS):
            group = table.slice(start, min(GROUP_ROWS, done - start)).combine_chunks()
            bins, offset = _group_places(group, limits)
            yield _with(group.to_batches()[0], number + bins, offset)
            number += int(bins.max()) + 1
        held = table.slice(done).to_batches()


def _with(batch: pa.RecordBatch, sequence_id: np.ndarray, offset: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([*batch.columns, pa.array(sequence_id, pa.int64()), pa.array(offset, pa.int64())], names=[*batch.schema.names, "sequence_id", "offset"])


def pack_texts(docs: DataFrame, vocabulary: str, end_id: int = 1, limits: Limits = Limits()) -> DataFrame:
    """The same as :func:`pack` over :func:`token_pieces`, in one pass of Python."""
    read = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    packed = map_batches(read, partial(_packed_texts, vocabulary=vocabulary, end_id=end_id, limits=limits), f"{_PIECES}, sequence_id long, offset long")
    return packed.withColumn("ids_crc32", F.crc32("ids"))


def _packed_texts(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int, limits: Limits) -> Iterator[pa.RecordBatch]:
    return _packed(_pieces(batches, vocabulary, end_id, limits.tokens), limits)


def pack(pieces: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Adds sequence_id, offset (tokens before the piece in its sequence) and ids_crc32 to token pieces.

    ``pieces`` is what :func:`token_pieces` returns, other columns included, with its own
    loss_tokens where only some tokens bear loss. Sequence ids are unique but not gapless, and
    they follow the partitions of ``pieces``. No pieces give no rows.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    packed = map_batches(pieces, partial(_packed, limits=limits), f"{schema}, sequence_id long, offset long")
    return packed.withColumn("ids_crc32", F.crc32("ids"))
