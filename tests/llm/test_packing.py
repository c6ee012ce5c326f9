"""Packed pieces against the ids of the tokenizers library. All texts are made up."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyworks.llm.packing import Limits, pack, pack_group, pack_texts, token_pieces

FOLDER = os.environ.get("TOKENIZER_DIR", "")
VOCABULARY = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no vocabulary")
SCHEMA = "doc_id long, text string, length string, part string"
TEXTS = [None, "", " ", "Plain words, 12 of them.", "été ß 漢字 🙂 it's", "a<|endoftext|>b", "\n\n  tab\t", "x" * 9000, "many words " * 3000, "same", "same"]


def test_every_id_lies_in_one_piece(spark):
    rows = [(k, t, "clash", "clash") for k, t in enumerate(TEXTS)] + [(3, TEXTS[3], "", "")]
    rows += [(100 + k, "word " * (k % 37 * 5), "", "") for k in range(400)]
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    limits = Limits(tokens=256, segments=20, loss_tokens=256)
    packed = pack(token_pieces(spark.createDataFrame(rows, SCHEMA), VOCABULARY, size=256), limits).collect()
    wanted = {k: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for k, t, *_ in rows}
    found, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        ids = wanted[r.doc_id]
        assert r.doc_tokens == len(ids) and bytes(r.ids) == ids[r.start : r.start + r.length].tobytes()
        assert r.ids_crc32 == zlib.crc32(r.ids)
        found[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, ids in wanted.items():
        copies = 2 if k == 3 else 1
        assert sum(n for _, n in found[k]) == copies * len(ids)
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces[:-1])]).tolist()
        assert sum(n for _, n in pieces) <= 256 and len(pieces) <= 20


def test_very_long_runs_have_the_usual_ids(spark):
    end = "<|endoftext|>"
    texts = [run * 2_000_000 + "a b" for run in (" ", "\n", "!")] + ["word" + "\u00a0 " * 300_000 + end + " " * 150_000, " " * 150_000 + "\nx" + "\x1c" * 150_000 + "x" + " " * 150_000 + "\tx"]
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    packed = pack(token_pieces(spark.createDataFrame([(k, t, "", "") for k, t in enumerate(texts)], SCHEMA), VOCABULARY)).orderBy("doc_id", "start").collect()
    for k, text in enumerate(texts):
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in packed if r.doc_id == k), "<u4")
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_little_is_left_empty(spark):
    rows = [(k, "word " * (k * 7919 % 900), "", "") for k in range(6000)]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    packed = pack_texts(docs, VOCABULARY)
    assert sorted(map(tuple, packed.collect())) == sorted(map(tuple, pack(token_pieces(docs, VOCABULARY)).select(packed.columns).collect()))
    used, sequences = packed.selectExpr("sum(length)", "count(DISTINCT sequence_id)").first()
    assert used / (2048 * sequences) > 0.99


def test_no_documents(spark):
    assert pack(token_pieces(spark.createDataFrame([], SCHEMA), VOCABULARY)).count() == 0


def test_limits_hold_at_once():
    rng = np.random.default_rng(2)
    needs = np.column_stack((rng.integers(1, 100, 500), np.ones(500, int), rng.integers(0, 60, 500)))
    limits = (128, 5, 64)
    bins, places = pack_group(needs, limits)
    for b in np.unique(bins):
        assert (needs[bins == b].sum(axis=0) <= limits).all()
        assert sorted(places[bins == b]) == list(range((bins == b).sum()))
    floor = (needs.sum(axis=0) / limits).max()
    assert len(np.unique(bins)) <= 1.15 * floor + 1


def test_an_item_beyond_the_limits_stays_alone():
    bins, _ = pack_group(np.array([[200, 1, 0], [10, 1, 0], [10, 1, 0]]), (100, 9, 9))
    assert bins[0] not in bins[1:] and bins[1] == bins[2]
