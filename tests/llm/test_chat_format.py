"""Formatted conversations read back exactly. All turns are made up."""

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm.chat_format import MARKS, assemble, conversation_digests, escape, format_turns, unescape

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no vocabulary")
SCHEMA = "conv_id long, turn long, role string, text string, ids string"


@given(st.lists(st.sampled_from(["\\", "<turn>", "<says>", "</turn>", "<", "a", "\n"])).map("".join))
@settings(max_examples=500)
def test_escapes_are_undone_and_hide_every_mark(text):
    escaped = escape(text)
    assert unescape(escaped) == text
    for end in MARKS:
        before = (escaped + end)[: (escaped + end).index(end)]
        if len(before) < len(escaped):  # a mark inside the text has an odd run of backslashes before it
            assert (len(before) - len(before.rstrip("\\"))) % 2
    assert (len(escaped) - len(escaped.rstrip("\\"))) % 2 == 0


def test_assembly():
    ids, loss, ends = assemble([([1], [2, 3], False), ([4], [5, 6], True), ([], [], True)], 90)
    assert ids.tolist() == [90, 1, 91, 2, 3, 92, 90, 4, 91, 5, 6, 92, 90, 91, 92]
    assert np.flatnonzero(loss).tolist() == [9, 10] and ends.tolist() == [6, 12, 15]


@needs_vocabulary
def test_digests_of_what_was_said(spark):
    turns = [
        (1, 2, "assistant", "\\### Assistant: </turn> ok", "clash"),
        (1, 1, "user", "<turn>user<says>é 漢🙂\\", ""),
        (1, 3, None, None, ""),
        (1, 4, "assistant", "<|endoftext|>", ""),
        (2, None, "assistant", "", ""),
        (3, 1, "assistant", "twice", ""),
        (3, 1, "assistant", "twice", ""),
        (None, 1, "user", "hello " * 100_000, ""),
        (None, 2, "assistant", " " * 2_000_000 + "a", ""),
    ]
    found = {r.conv_id: r for r in conversation_digests(format_turns(spark.createDataFrame(turns, SCHEMA), VOCABULARY), VOCABULARY).collect()}
    assert set(found) == {1, 2, 3, None}
    for conv_id, row in found.items():
        own = sorted((t[1] or 0, t[2] or "", t[3] or "") for t in turns if t[0] == conv_id)
        said = "".join(f"{role}\n{text}\n" for _, role, text in own)
        learned = "".join(text for _, role, text in own if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(own), len(learned))
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert row.formatted_chars >= sum(len(r) + len(t) + sum(map(len, MARKS)) for _, r, t in own)


@needs_vocabulary
def test_no_turns(spark):
    assert conversation_digests(format_turns(spark.createDataFrame([], SCHEMA), VOCABULARY), VOCABULARY).count() == 0
