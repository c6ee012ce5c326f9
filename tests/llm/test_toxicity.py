"""Toxicity scores, held out, and the segment scan against all segments. All texts are made up."""

import random

import numpy as np
from tallyworks.llm.toxicity import fit_scorer, maximal_segments, toxicity

SCHEMA = "doc_id long, text string, score double, passages string"


def corpus(n, rng):
    neutral = [f"{a}{b}" for a in "bdfgklm" for b in ("aro", "ine", "ula", "esto", "omi", "ilk", "ant")]
    rows, labels = [], []
    for k in range(n):
        words = [rng.choice(neutral) for _ in range(rng.randrange(5, 120))]
        toxic = k % 4 == 0
        for _ in range(rng.randrange(1, 5) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(("Vileword", "nastyish", f"grump{rng.choice(neutral)}")))
        rows.append((k, " ".join(words), 1.0, "clash"))
        labels.append((k, int(toxic)))
    return rows, labels


def test_held_out_documents_and_odd_rows(spark):
    rows, labels = corpus(800, random.Random(1))
    odd = [(None, None, 1.0, ""), (9001, "", 1.0, ""), (9002, "vileword", 1.0, ""), (9002, "vileword", 1.0, ""), (9003, "baro " * 200_000 + "nastyish vileword", 1.0, "")]
    docs = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    known = spark.createDataFrame([x for x in labels if x[0] % 3] + [(None, 1), (5, None)], "doc_id long, toxic int")
    found = toxicity(docs, fit_scorer(docs, known)).collect()
    assert len(found) == len(rows) + len(odd)
    held = {r.doc_id: r.score >= 0.7 for r in found if r.doc_id is not None and r.doc_id < 800 and r.doc_id % 3 == 0}
    right = sum(held[k] == bool(t) for k, t in labels if k in held)
    assert right >= 0.97 * len(held)
    by_id = {r.doc_id: r for r in found}
    assert by_id[None].score == by_id[9001].score == min(r.score for r in found)
    assert by_id[None].passages == [] and by_id[9002].score >= 0.7
    assert [(p.start, p.end) for p in by_id[9003].passages] == [(200_000, 200_002)]


def test_no_labels_and_no_documents(spark):
    docs, none = spark.createDataFrame([(1, "a b", 1.0, "")], SCHEMA), spark.createDataFrame([], "doc_id long, toxic int")
    scorer = fit_scorer(docs, none)
    assert toxicity(docs, scorer).first().score < 0.01
    assert toxicity(docs.where("doc_id > 1"), scorer).count() == 0


def segments_by_definition(scores):
    """Splits around the best segment again and again."""

    def best(low, high):
        sums = [(sum(scores[i:j]), -(j - i), i, j) for i in range(low, high) for j in range(i + 1, high + 1)]
        if not sums or max(sums)[0] <= 0:
            return []
        _, _, i, j = max(sums)
        return [*best(low, i), (i, j), *best(j, high)]

    return best(0, len(scores))


def test_maximal_segments():
    rng = random.Random(5)
    for _ in range(300):
        scores = [rng.choice((-3, -2, -1.5, 1.1, 2.3, 4.7)) + rng.random() / 100 for _ in range(rng.randrange(12))]
        assert [(s, e) for s, e, _ in maximal_segments(np.array(scores))] == segments_by_definition(scores)
