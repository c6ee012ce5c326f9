"""Quality scores on held-out documents. Texts that are written here are made up."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tallyworks.llm import quality
from tallyworks.llm.queries import page_facts
from tallyworks.llm.quality import frequent_grams, quality_scores

SCHEMA = "doc_id long, text string, site string, score double"


def test_held_out_documents_and_odd_rows(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for k in range(1200):
        words = [rng.choice("river stone window garden letter music paper".split()) + rng.choice(("", "s", ",")) for _ in range(rng.randrange(20, 90))]
        good = k % 5 > 0
        if not good:
            words = [f"{w.upper()}!!" for w in words] if k % 2 else [f"{w}$$$ |" for w in words]
        rows.append((k, " ".join(words), rng.choice("ab") if good else rng.choice("abccc"), 0.5))
        labels.append((k, int(good)))
    odd = [(None, None, None, None), (5000, "", None, None), (5001, "x" * 3_000_000, "a", None), (7, rows[7][1], "a", 0.1)]
    docs = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    known = spark.createDataFrame([x for x in labels if x[0] % 3 == 0] + [(None, 1), (10, None), (11, 5)], "doc_id long, quality int")
    found = quality_scores(docs, known, [F.col("site")]).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found)
    truth = dict(labels)
    held = [(r.score >= 0.5) == bool(truth[r.doc_id]) for r in found if r.doc_id in truth and r.doc_id % 3]
    assert sum(held) >= 0.97 * len(held)


def test_no_labels_and_no_documents(spark):
    docs, none = spark.createDataFrame([(1, "a b", "s", 0.0)], SCHEMA), spark.createDataFrame([], "doc_id long, quality int")
    assert quality_scores(docs, none, [F.col("site")]).first().score == 0.5
    assert quality_scores(docs.where("doc_id > 1"), none, [F.col("site")]).count() == 0


def test_each_view_learns_and_teaches(spark, sf001):
    """Labels of every third document are held out; each view must beat calling all documents good."""
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    truth = {r.doc_id: r.quality for r in labels.where("doc_id % 3 = 0 AND quality IN (0, 1)").collect()}
    found = quality_scores(docs, labels.where("doc_id % 3 <> 0"), page_facts()).collect()
    bad = sum(not q for q in truth.values())
    for view in ("content_score", "page_score", "score"):
        wrong = sum((r[view] >= 0.5) != bool(truth[r.doc_id]) for r in found if r.doc_id in truth)
        assert wrong <= bad / 4, (view, wrong, bad)
    known = {r.doc_id for r in labels.collect()}
    for view in ("content_score", "page_score"):
        sure = Counter(r[view] >= 0.5 for r in found if r.doc_id not in known and not 1 - quality.CONFIDENT < r[view] < quality.CONFIDENT)
        assert sure[True] and sure[False], (view, sure)


def test_grams_of_texts_in_pieces(monkeypatch):
    text = bytes(96 + np.random.default_rng(3).geometric(0.4, 5000).astype(np.uint8))  # some letters are frequent
    whole = frequent_grams(text)
    monkeypatch.setattr(quality, "PIECE", 7)
    assert (frequent_grams(text) == whole).all() and 0 < whole.sum() < 4096
    assert not frequent_grams(b"").any() and not frequent_grams(b"ab").any() and frequent_grams(b"abc").sum() == 1
