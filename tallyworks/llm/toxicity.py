"""Toxic passages and a toxicity score for whole documents.

Every word has a log-odds of standing in a toxic rather than a clean document, with a
Dirichlet prior that pulls rare words towards no opinion. A word counts under its full form
and two of its stems, so unseen inflections of a toxic word are known; the most certain of the
three decides. Less a fixed cost for each word, these are scores whose sum is negative over clean text.
One linear scan finds all maximal-scoring segments: the passages that no extension or cut would
improve.

Clean documents also have such segments by chance, and their best scores follow an
extreme-value law, so a segment's score turns into the number of equal ones that a clean text
of that length would have. A document's evidence is the sum over its segments of how unlikely
each is, and a logistic curve fitted on labelled documents makes it a probability. Word
statistics and calibration use separate halves of the labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import map_batches
from tallyworks.llm.hashing import ALPHANUMERIC, word_hashes

#: At most this many labelled documents are used to fit the scorer.
LABELLED_ROWS = 60_000
STEMS = (None, 6, 4)
PRIOR = 0.5
WORD_COST = 2.0
#: Documents that must contain a form before it can count as toxic.
LEAST_DOCUMENTS = 2
MOST_EVIDENCE = 20.0


class Scorer(NamedTuple):
    """Word scores (sorted hashes of forms), the chance law of segments, and the final curve."""

    forms: np.ndarray
    scores: np.ndarray
    decay: float
    rate: float
    intercept: float
    slope: float


def _forms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A row of hashes for each word, a column for each of STEMS; and words per text."""
    columns = [word_hashes(texts, ALPHANUMERIC, stem) for stem in STEMS]
    return np.column_stack([h ^ np.uint64(k) for k, (h, _) in enumerate(columns)]), columns[0][1]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean documents of a batch have each form."""
    for batch in batches:
        forms, counts = _forms([t or b"" for t in batch.column("text").to_pylist()])
        toxic = batch.column("toxic").to_numpy()
        ends = np.cumsum(counts)
        found = {0: [np.zeros(0, np.uint64)], 1: [np.zeros(0, np.uint64)]}
        for end, count, label in zip(ends, counts, toxic):
            found[int(label)].append(np.unique(forms[end - count : end]))
        for label, sets in found.items():
            form, documents = np.unique(np.concatenate(sets), return_counts=True)
            yield pa.record_batch([pa.array(form.view(np.int64)), pa.array(np.full(len(form), label)), pa.array(documents)], names=["form", "toxic", "documents"])


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a sequence as (start, end, score), in order.

    Each has a positive sum that no shorter or longer segment inside the gaps between the
    others exceeds. Linear in the sequence; only positive scores cost a step.
    """
    total = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[tuple[int, int, float, float]] = []
    links: list[int] = []
    for place in np.flatnonzero(scores > 0).tolist():
        start, low, high = place, total[place], total[place + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = links[j]
            if j < 0 or found[j][3] >= high:
                break
            start, low = found[j][0], found[j][2]
            del found[j:], links[j:]
        found.append((start, place + 1, low, high))
        links.append(j)
    return [(start, end, float(high - low)) for start, end, low, high in found]


def _word_scores(forms: np.ndarray, known: np.ndarray, scores: np.ndarray) -> np.ndarray:
    best = np.full(len(forms), -WORD_COST)
    if len(known):
        for column in forms.T:
            at = np.minimum(np.searchsorted(known, column), len(known) - 1)
            best = np.maximum(best, np.where(known[at] == column, scores[at], -WORD_COST))
    return best


_SEGMENTS = "doc_id long, doc_key long, toxic int, n_words long, starts array<int>, ends array<int>, scores array<double>"


def _segmented(batches: Iterator[pa.RecordBatch], known: np.ndarray, scores: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forms, counts = _forms([t or b"" for t in batch.column("text").to_pylist()])
        each = _word_scores(forms, known, scores)
        segments = [maximal_segments(each[end - count : end]) for end, count in zip(np.cumsum(counts), counts)]
        columns = [pa.array([[s[k] for s in found] for found in segments], pa.list_(kind)) for k, kind in enumerate((pa.int32(), pa.int32(), pa.float64()))]
        yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "doc_key", "toxic")), pa.array(counts), *columns], names=[f.split()[0] for f in _SEGMENTS.split(", ")])


def _evidence(scores: np.ndarray, words: int, decay: float, rate: float) -> np.ndarray:
    """How unlikely each segment is in a clean text: minus the log of its expected number."""
    return np.maximum(0.0, decay * scores - np.log(rate * max(1, words)))


def _fitted_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression of ``y`` on ``x`` by Newton steps, with a small ridge."""
    design = np.column_stack((np.ones(len(x)), x))
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (y - p) - 1e-2 * weights
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2), gradient)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return float(weights[0]), float(weights[1])


def fit_scorer(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> Scorer:
    """Learns from ``labels`` (doc_id, toxic 0 or 1; nulls are left out).

    At most ``labelled_rows`` labelled documents are used, chosen by a hash of doc_id. Without
    labelled documents of both kinds, every score is the share of toxic ones (0 if there are none).
    """
    spark = docs.sparkSession
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"), F.xxhash64("doc_id").alias("deal"))
        .orderBy("deal", "toxic")
        .limit(labelled_rows)
    )
    # The rows are at most labelled_rows of a few bytes, so they go to every task.
    texts = docs.select(F.col("doc_id").cast("long"), F.lit(0).cast("long").alias("doc_key"), F.col("text").cast("binary")).join(F.broadcast(chosen), "doc_id")
    learned, held = texts.where("pmod(deal, 4) < 2").select("text", "toxic"), texts.where("pmod(deal, 4) >= 2").drop("deal")
    sizes = dict(chosen.where("pmod(deal, 4) < 2").groupBy("toxic").count().collect())
    toxic_docs, clean_docs = sizes.get(1, 0), sizes.get(0, 0)
    forms = (
        map_batches(learned, _counted, "form long, toxic long, documents long")
        .groupBy("form")
        .agg(F.expr("sum(documents * toxic) AS a"), F.expr("sum(documents * (1 - toxic)) AS b"))
        .where(f"a >= {LEAST_DOCUMENTS} AND a * {max(1, clean_docs)} > b * {max(1, toxic_docs)}")
        .toPandas()
    )
    a, b = forms["a"].to_numpy(float), forms["b"].to_numpy(float)
    odds = np.log((a + PRIOR) / (toxic_docs - a + PRIOR)) - np.log((b + PRIOR) / np.maximum(PRIOR, clean_docs - b + PRIOR))
    certain = odds - np.sqrt(1 / (a + PRIOR) + 1 / (b + PRIOR))
    kept = certain > WORD_COST
    known = forms["form"].to_numpy(np.int64).view(np.uint64)[kept]
    order = np.argsort(known)
    known, scores = known[order], (certain[kept] - WORD_COST)[order]
    rows = map_batches(held, partial(_segmented, known=known, scores=scores), _SEGMENTS).select("toxic", "n_words", "scores").toPandas()
    toxic = rows["toxic"].to_numpy(float)
    if not 0 < toxic.sum() < len(toxic):
        share = float(toxic.mean()) if len(toxic) else 0.0
        return Scorer(known[:0], scores[:0], 1.0, 1.0, float(np.log((share + 1e-6) / (1 - share + 1e-6))), 0.0)
    clean = rows[rows["toxic"] == 0]
    chance = np.concatenate([np.zeros(0), *clean["scores"]])
    decay = (len(chance) + 1) / (chance.sum() + 1)
    rate = (len(chance) + 1) / (clean["n_words"].sum() + 1)
    x = np.array([min(MOST_EVIDENCE, _evidence(np.asarray(s), n, decay, rate).sum()) for s, n in zip(rows["scores"], rows["n_words"])])
    intercept, slope = _fitted_curve(x, toxic)
    return Scorer(known, scores, decay, rate, intercept, max(0.0, slope))


_SCORED = "doc_id long, doc_key long, score double, passages array<struct<start: int, end: int, surprise: double>>"


def _scored(batches: Iterator[pa.RecordBatch], scorer: Scorer) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("surprise", pa.float64())]))
    for batch in _segmented(batches, scorer.forms, scorer.scores):
        scores, passages = [], []
        for n, starts, ends, found in zip(*(batch.column(c).to_pylist() for c in ("n_words", "starts", "ends", "scores"))):
            surprise = _evidence(np.array(found, float), n, scorer.decay, scorer.rate)
            scores.append(1 / (1 + np.exp(-scorer.intercept - scorer.slope * min(MOST_EVIDENCE, surprise.sum()))))
            passages.append([{"start": s, "end": e, "surprise": x} for s, e, x in zip(starts, ends, surprise.tolist()) if x > 0])
        yield pa.record_batch([batch.column("doc_id"), batch.column("doc_key"), pa.array(scores, pa.float64()), pa.array(passages, kind)], names=["doc_id", "doc_key", "score", "passages"])


def toxicity(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """Scores every whole text of ``docs`` (doc_id, text; other columns are not looked at).

    Returns a row for each document: doc_id, doc_key (hash of doc_id and text), score (0 to 1),
    and passages: the toxic segments, as first word, word after the last, and surprise (minus the log of how many such segments a
    clean text of that length has). Null and empty texts have no passages and the lowest score.
    """
    read = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("doc_key"), F.col("text").cast("binary"), F.lit(0).alias("toxic"))
    return map_batches(read, partial(_scored, scorer=scorer), _SCORED)
