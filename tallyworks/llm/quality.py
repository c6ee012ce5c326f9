"""Document quality by co-training on two views.

One classifier sees which character sequences are frequent in the text, the other what is known about
the page and how it is set: its site, size, lines, capitals and symbols. Both are naive Bayes over
a few thousand yes-or-no features, so a fit is a count over all documents. In each
round, either teaches the other: documents without a label count for one view under the label
of which the other is confident. In the end both views' log-odds are calibrated on labelled
documents that took no part in the counts, and added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import map_batches
from tallyworks.llm.hashing import SPACED, word_hashes
from tallyworks.workspace import stage

ROUNDS = 3
LEVELS = 16
MEASURES = ("upper", "digits", "symbols", "spaces", "repeated", "distinct", "words", "line")
#: Values of page columns are hashed to this many features.
PAGE_FEATURES = 4096
#: A view teaches the other where it is at least this sure, and would be if both labels were equally frequent.
CONFIDENT = 0.97
BINS = 64
#: Sequences of three bytes are hashed to this many features, a power of two.
GRAMS = 4096
#: A sequence counts as frequent in a text from this multiple of the mean frequency on.
FREQUENT = 16
#: Longer texts are counted in pieces of this many bytes.
PIECE = 1 << 20

_FEATURES = "doc_id long, quality int, part int, content binary, page array<int>"
_CHARACTERS = np.zeros((3, 256), bool)
_CHARACTERS[0, 65:91] = True
_CHARACTERS[1, 48:58] = True
_CHARACTERS[2, [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"-()?"]] = True


def text_measures(texts: list[bytes]) -> np.ndarray:
    """A row of shares between 0 and 1 for each text, in the order of MEASURES."""
    hashes, counts = word_hashes(texts, SPACED)
    out = np.zeros((len(texts), len(MEASURES)))
    for k, (text, end, count) in enumerate(zip(texts, np.cumsum(counts), counts)):
        size = max(1, len(text))
        often = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        own = hashes[end - count : end]
        out[k, :3] = _CHARACTERS @ often / size
        out[k, 3] = (size - often[~SPACED].sum()) / size
        out[k, 4] = np.count_nonzero(own[1:] == own[:-1]) / max(1, count)
        out[k, 5] = len(np.unique(own)) / max(1, count) ** 0.9
        out[k, 6] = np.log2(count + 1) / 24
        out[k, 7] = np.log2(count / (often[10] + 1) + 1) / 24
    return np.clip(out, 0, 1)


def frequent_grams(text: bytes) -> np.ndarray:
    """For each feature, whether it is frequent in the text; in a short one, all that occur are."""
    counts = np.zeros(GRAMS, np.int64)
    for start in range(0, len(text) - 2, PIECE):
        a = np.frombuffer(text[start : start + PIECE + 2], np.uint8).astype(np.uint32)
        mixed = (a[:-2] << 16 | a[1:-1] << 8 | a[2:]) * np.uint32(2654435769)
        counts += np.bincount(mixed >> np.uint32(20), minlength=GRAMS)
    return counts * GRAMS > counts.sum() * FREQUENT


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or b"" for t in batch.column("text").to_pylist()]
        content = pa.array([np.packbits(frequent_grams(t)).tobytes() for t in texts], pa.binary())
        levels = np.minimum(LEVELS - 1, (np.sqrt(text_measures(texts)) * LEVELS).astype(np.int32))
        levels += PAGE_FEATURES + LEVELS * np.arange(len(MEASURES), dtype=np.int32)
        known = batch.column("page").flatten().to_numpy().reshape(len(texts), -1) if texts else levels[:, :0]
        page = pa.array(list(np.hstack((known, levels))), pa.list_(pa.int32()))
        yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "quality", "part")), content, page], names=[f.split()[0] for f in _FEATURES.split(", ")])


def _log_odds(counts: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Naive Bayes log-odds of good quality; ``counts`` has documents by label and feature, then by label.

    A feature that no counted document has says nothing. As features depend on each other, their
    sum is divided by the root of their number; the calibration does the rest.
    """
    table, totals = counts[:, :-1], counts[:, -1:] + 1
    weights = np.log(table / totals + 1 / totals.sum())
    evidence = features @ (weights[1] - weights[0]).astype(np.float32)
    return np.log(totals[1, 0] / totals[0, 0]) + evidence / np.sqrt(np.maximum(1, features.sum(axis=1)))


def _bin(odds: np.ndarray) -> np.ndarray:
    return np.clip(np.round(odds * 2) + BINS // 2, 0, BINS - 1).astype(np.int64)


class Views:
    """Both classifiers: counts and a calibration (intercept, slope) each. None before the first fit."""

    def __init__(self) -> None:
        self.counts: list[np.ndarray] | None = None
        self.curves = [(0.0, 1.0), (0.0, 1.0)]
        self.prior = 0.0

    def odds(self, views: list[np.ndarray]) -> list[np.ndarray]:
        return [_log_odds(c, f) for c, f in zip(self.counts, views)]

    def calibrated(self, views: list[np.ndarray]) -> list[np.ndarray]:
        return [a + b * o for (a, b), o in zip(self.curves, self.odds(views))]


def _views(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Both views' features, a row of zeros and ones for each document."""
    n = batch.num_rows
    content = np.frombuffer(b"".join(batch.column("content").to_pylist()), np.uint8).reshape(n, -1)
    page = np.zeros((n, _SIZES[1]), np.float32)
    page[np.arange(n)[:, None], batch.column("page").flatten().to_numpy().reshape(n, -1)] = 1
    return [np.unpackbits(content, axis=1).astype(np.float32), page]


_COUNTED = "view int, label int, feature int, n long"
_SIZES = (GRAMS, PAGE_FEATURES + LEVELS * len(MEASURES))


def _rows(found: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32()] * 3 + [pa.int64()]
    return pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*found)) or [()] * 4, kinds)], names=["view", "label", "feature", "n"])


def _taught(batches: Iterator[pa.RecordBatch], views: Views) -> Iterator[pa.RecordBatch]:
    """Feature counts by label, with the other view's confident opinions as labels."""
    sure = np.log(CONFIDENT / (1 - CONFIDENT))
    counts = [np.zeros((2, size + 1), np.int64) for size in _SIZES]
    for batch in batches:
        if not batch.num_rows:
            continue
        features = _views(batch)
        known = batch.column("quality").fill_null(-1).to_numpy()
        learns = batch.column("part").to_numpy() > 0
        labels = [np.where(learns, known, -1)] * 2
        if views.counts is not None:
            good, bad = sure + max(0.0, views.prior), min(0.0, views.prior) - sure
            opinions = [np.where(o >= good, 1, np.where(o <= bad, 0, -1)) for o in views.calibrated(features)]
            labels = [np.where(known >= 0, own, other) for own, other in zip(labels, opinions[::-1])]
        for own, seen, count in zip(labels, features, counts):
            for label in (0, 1):
                count[label, :-1] += seen[own == label].sum(axis=0).astype(np.int64)
                count[label, -1] += np.count_nonzero(own == label)
    yield _rows([(k, *map(int, place), int(count[tuple(place)])) for k, count in enumerate(counts) for place in np.argwhere(count)])


def _held(batches: Iterator[pa.RecordBatch], views: Views) -> Iterator[pa.RecordBatch]:
    """Labelled documents that took no part in the counts, by label and binned log-odds."""
    for batch in batches:
        kept = batch.filter(pa.array((batch.column("part").to_numpy() == 0) & (batch.column("quality").fill_null(-1).to_numpy() >= 0)))
        if kept.num_rows:
            labels = kept.column("quality").to_numpy()
            yield _rows([(k, label, b, 1) for k, o in enumerate(views.odds(_views(kept))) for label, b in zip(labels.tolist(), _bin(o).tolist())])


def _curve(bins: np.ndarray) -> tuple[float, float]:
    """Logistic curve over binned log-odds (documents by label and bin), held near the identity."""
    x = (np.arange(BINS) - BINS // 2) / 2
    design = np.column_stack((np.ones(BINS), x))
    start = weights = np.array([0.0, 1.0])
    total = bins.sum(axis=0)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (bins[1] - total * p) - (weights - start)
        step = np.linalg.solve((design * (total * p * (1 - p))[:, None]).T @ design + np.eye(2), gradient)
        weights = weights + np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return float(weights[0]), float(max(0.0, weights[1]))


def _summed(counted: DataFrame, sizes: tuple[int, int]) -> list[np.ndarray]:
    """At most two numbers for each feature of a view, whatever the number of documents."""
    out = [np.zeros((2, size)) for size in sizes]
    for view, label, feature, n in counted.groupBy("view", "label", "feature").agg(F.sum("n")).collect():
        out[view][label, feature] += n
    return out


_SCORES = "doc_id long, score double, content_score double, page_score double"


def _judged(batches: Iterator[pa.RecordBatch], views: Views) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            content, page = views.calibrated(_views(batch))
            scores = [1 / (1 + np.exp(-np.clip(x, -500, 500))) for x in (content + page - views.prior, content, page)]
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, scores)], names=[f.split()[0] for f in _SCORES.split(", ")])


def quality_scores(docs: DataFrame, labels: DataFrame, page_columns: list[Column], rounds: int = ROUNDS) -> DataFrame:
    """The probability that each document is of good quality.

    ``docs`` has doc_id and text; ``page_columns`` are expressions over it for the page view.
    ``labels`` has doc_id and quality (1 good, 0 bad; nulls and other values count as none; of
    several labels the lowest holds). Returns a row for each document: doc_id, score, and what
    each view alone gives: content_score and page_score.

    All labelled documents count, three in four for the fits and the rest for calibration, and
    all others as far as a view is confident. Null texts count as empty, null page values are
    a value of their own. Texts of any length are seen whole. Without any labels, all scores are one half.
    """
    spark = docs.sparkSession
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").cast("int").alias("quality"))
    page = F.array(*(F.pmod(F.xxhash64(F.lit(k), c.cast("string")), F.lit(PAGE_FEATURES)).cast("int") for k, c in enumerate(page_columns)))
    described = docs.select(F.col("doc_id").cast("long"), F.lit(None).cast("int").alias("quality"), F.pmod(F.xxhash64("doc_id"), F.lit(4)).cast("int").alias("part"), F.col("text").cast("binary"), page.alias("page"))
    features = map_batches(described, _described, _FEATURES).drop("quality").join(known, "doc_id", "left")
    features = stage(spark, features.select("doc_id", "quality", "part", "content", "page"), "document-features")
    views = Views()
    for _ in range(rounds):
        views.counts = _summed(map_batches(features, partial(_taught, views=views), _COUNTED), (_SIZES[0] + 1, _SIZES[1] + 1))
        held = _summed(map_batches(features, partial(_held, views=views), _COUNTED), (BINS, BINS))
        views.curves = [_curve(bins) for bins in held]
        good, bad = held[0][1].sum(), held[0][0].sum()
        views.prior = float(np.log((good + 1) / (bad + 1)))
    return map_batches(features, partial(_judged, views=views), _SCORES)
