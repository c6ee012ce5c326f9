"""Formatting conversations as token ids with a loss mask.

Each turn becomes: a reserved id that opens it, the role's ids, a reserved id that opens the
text, the text's ids, and a reserved id that closes it. Roles and texts are encoded by
themselves and spliced between the reserved ids, so no text can imitate a mark, and no merge
crosses one. The loss mask covers exactly what assistants say: it is the running sum of +1
where such a text begins and -1 where it ends.

Printed as plain text, the reserved ids read ``<turn>``, ``<says>`` and ``</turn>``. Where a
role or text has one of these itself, a backslash goes before it and backslashes in front are
doubled, which reading back undoes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import map_batches
from tallyworks.llm.packing import encode_plain, encoding

MARKS = ("<turn>", "<says>", "</turn>")
_PLAIN = re.compile(r"(?<!\\)(\\*+)(<turn>|<says>|</turn>|\Z)")
_ESCAPED = re.compile(r"(?<!\\)(\\++)(<turn>|<says>|</turn>|\Z)")
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """``text`` with every control string of the template made harmless."""
    if not text.endswith("\\") and not any(mark in text for mark in MARKS):
        return text
    return _PLAIN.sub(lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text) if "\\" in text else text


def assemble(segments: list[tuple[list[int], list[int], bool]], first_free: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids and loss mask of turns given as (role ids, text ids, learned), end to end; and each turn's end.

    ``first_free`` is the id of MARKS[0]; the next two follow.
    """
    lengths = np.array([(len(role), len(text)) for role, text, _ in segments], np.int64).reshape(-1, 2)
    ends = np.cumsum(lengths.sum(axis=1) + 3)
    ids = np.empty(ends[-1] if len(ends) else 0, np.int32)
    change = np.zeros(len(ids) + 1, np.int8)
    for (role, text, learned), end in zip(segments, ends.tolist()):
        body = end - len(text) - 1
        ids[body - len(role) - 2 : end] = [first_free, *role, first_free + 1, *text, first_free + 2]
        change[body] += learned
        change[end - 1] -= learned
    return ids, np.cumsum(change[:-1]).astype(bool), ends


_TURNS = "conv_id long, turn long, ids array<int>, loss array<boolean>"


def _formatted(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roles, texts = (([x or "" for x in batch.column(c).to_pylist()]) for c in ("role", "text"))
        segments = [(encode_plain(vocabulary, escape(r)), encode_plain(vocabulary, escape(t)), r == LEARNED_ROLE) for r, t in zip(roles, texts)]
        ids, loss, ends = assemble(segments, encoding(vocabulary).n_vocab)
        offsets = pa.array(np.concatenate(([0], ends)), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (ids, loss)]
        yield pa.record_batch([batch.column("conv_id"), batch.column("turn"), *lists], names=["conv_id", "turn", "ids", "loss"])


def format_turns(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """Every row of ``conversations`` (conv_id, turn, role, text) as ids and loss mask.

    Returns conv_id, turn, ids and loss; a conversation is its rows in the order of turn. Null
    roles and texts count as empty. The reserved ids are the three after the vocabulary's last.
    """
    read = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    return map_batches(read, partial(_formatted, vocabulary=vocabulary), _TURNS)


def read_turn(ids: np.ndarray, loss: np.ndarray, vocabulary: str) -> tuple[str, str, str, int]:
    """Role, text, learned text and printed length of one formatted turn."""
    enc = encoding(vocabulary)
    body = int(np.flatnonzero(ids == enc.n_vocab + 1)[0])
    role, text, learned = (enc.decode_bytes(part.tolist()).decode() for part in (ids[1:body], ids[body + 1 : -1], ids[loss]))
    return unescape(role), unescape(text), unescape(learned), len(role) + len(text) + sum(map(len, MARKS))


_DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digested(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal conv_id; only the running digests are kept of it."""
    current: object = batches  # no conversation yet
    turns = loss_chars = printed = 0
    said, learned = hashlib.sha256(), hashlib.sha256()

    def row() -> tuple:
        return current, turns, said.hexdigest(), loss_chars, learned.hexdigest(), printed

    for batch in batches:
        done = []
        for conv_id, ids, loss in zip(batch.column("conv_id").to_pylist(), batch.column("ids"), batch.column("loss")):
            if conv_id != current:
                if current is not batches:
                    done.append(row())
                current, turns, loss_chars, printed = conv_id, 0, 0, 0
                said, learned = hashlib.sha256(), hashlib.sha256()
            role, text, kept, length = read_turn(ids.values.to_numpy(), loss.values.to_numpy(zero_copy_only=False), vocabulary)
            said.update(f"{role}\n{text}\n".encode())
            learned.update(kept.encode())
            turns, loss_chars, printed = turns + 1, loss_chars + len(kept), printed + length
        yield _digest_rows(done)
    if current is not batches:
        yield _digest_rows([row()])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=[f.split()[0] for f in _DIGESTS.split(", ")])


def conversation_digests(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """What formatted conversations say, read back from their ids.

    Returns for each conversation: conv_id, n_turns, turns_sha256 (over role, line feed, text
    and line feed of every turn), loss_chars and loss_sha256 (characters and digest of all text
    under the loss mask) and formatted_chars (length of the printed form). Turns with equal
    numbers are taken in the order of their ids. A conversation of any length is read as a stream.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "ids")
    return map_batches(ordered, partial(_digested, vocabulary=vocabulary), _DIGESTS)
