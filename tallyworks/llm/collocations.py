"""Word sequences that occur together far more often than their parts suggest.

Counts are kept as streams, one row for each phrase, built by length: a phrase is only counted
if the phrases it starts and ends with are frequent, which a bit filter of bounded size tells.
The streams are then read in two orders. In prefix order, a phrase follows the phrases that it
starts with, and in suffix order those that it ends with, so two sort-merge joins in these
orders find the counts of both parts of every cut. The same joined rows tell how often a phrase
is merely part of a longer one. No step keeps a table of phrases in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.batches import map_batches
from tallyworks.llm.hashing import byte_class, mix, slices, words_of_slice
from tallyworks.workspace import stage

#: Bytes that end a piece of text; no phrase goes across them.
BREAKS = [*b".,;:!?", *range(0x0A, 0x0E)]
WORDS = byte_class([0x20, 0x09, *BREAKS])
_BREAK = ~byte_class(BREAKS)
#: Bits of the filter for each frequent phrase, and at most. A full filter only lets more rows through.
BITS_EACH, MOST_BITS = 16, 1 << 28
#: Phrases are ranked in so many parts before their first ones are ranked together.
RANKED_PARTS = 64

_COUNTS = "lang string, words array<long>, word string, count long"


def _keys(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words."""
    rolled = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for j in range(length):
        rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + hashes[j : j + len(rolled)]
    return mix(rolled)


def _rows(lang: str, words: np.ndarray, spelled: list[str | None], counts: np.ndarray) -> pa.RecordBatch:
    lists = pa.FixedSizeListArray.from_arrays(pa.array(words.view(np.int64).ravel()), words.shape[1]).cast(pa.list_(pa.int64()))
    columns = [pa.array([lang] * len(counts), pa.string()), lists, pa.array(spelled, pa.string()), pa.array(counts, pa.int64())]
    return pa.record_batch(columns, names=[f.split()[0] for f in _COUNTS.split(", ")])


def _counted(batches: Iterator[pa.RecordBatch], length: int, frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases of ``length`` words in each stretch of text, by language.

    ``frequent`` is the bit filter of the phrases one word shorter. Single words are all
    counted, with their spelling; the row without a word has their number.
    """
    for batch in batches:
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            if text:
                texts.setdefault(lang, []).append(text)
        for lang, found in texts.items():
            salt = np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8).digest(), np.uint64)
            last, last_pieces, before = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
            for data in slices(b"\n".join(found), WORDS):
                hashes, starts, ends = words_of_slice(data, WORDS)
                hashes = mix(hashes ^ salt)
                if length == 1:
                    each, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                    spelled = [data[starts[k] : ends[k]].lower().decode() for k in first.tolist()]
                    yield _rows(lang, each[:, None], spelled, counts)
                    yield _rows(lang, np.zeros((1, 1), np.uint64), [None], np.array([len(hashes)]))
                    continue
                broken = np.cumsum(_BREAK[np.frombuffer(data, np.uint8)])
                # The last words of the stretch before come along, as phrases may begin there.
                hashes, pieces = np.concatenate((last, hashes)), np.concatenate((last_pieces, before + broken[starts]))
                last, last_pieces, before = hashes[1 - length :], pieces[1 - length :], before + int(broken[-1])
                if len(hashes) < length:
                    continue
                parts = _keys(hashes, length - 1).view(np.int64) & (64 * len(frequent) - 1)
                known = (frequent[parts >> 6] >> (parts & 63).astype(np.uint64)) & np.uint64(1) == 1
                at = np.flatnonzero(known[:-1] & known[1:] & (pieces[length - 1 :] == pieces[: 1 - length]))
                _, first, counts = np.unique(_keys(hashes, length)[at], return_index=True, return_counts=True)
                yield _rows(lang, hashes[at[first][:, None] + np.arange(length)], [None] * len(counts), counts)


def _keyed(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The keys of phrases of ``length`` words."""
    for batch in batches:
        words = batch.column("words").flatten().to_numpy().view(np.uint64).reshape(-1, length)
        # Runs across two phrases are left out.
        yield pa.record_batch([pa.array(_keys(words.ravel(), length)[::length].view(np.int64))], names=["key"])


def _bit_filter(phrases: DataFrame, length: int) -> np.ndarray | None:
    """The keys of ``phrases`` as set bits of at most MOST_BITS; None without phrases."""
    count = phrases.count()
    if not count:
        return None
    size = min(MOST_BITS, 1 << max(12, (BITS_EACH * count).bit_length()))
    spots = map_batches(phrases.select("words"), partial(_keyed, length=length), "key long").selectExpr(f"(key & {size - 1}L) div 64 AS place", "shiftleft(1L, CAST(key & 63 AS INT)) AS bit")
    spots = spots.groupBy("place").agg(F.expr("bit_or(bit) AS bits")).toPandas()
    bits = np.zeros(size // 64, np.uint64)
    bits[spots["place"].to_numpy(np.int64)] = spots["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur at least ``least`` times in a language.

    ``docs`` has lang and text. Returns two tables. The first has lang, words (a hash for each
    word), word (the spelling of a single word, else null) and count. The second has lang and
    n, the number of all words.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    streams, bits = [], None
    for length in range(1, longest + 1):
        counted = map_batches(texts, partial(_counted, length=length, frequent=bits), _COUNTS)
        counted = counted.groupBy("lang", "words", "word").agg(F.sum("count").alias("count"))
        total = f"{length} = 1 AND word IS NULL"
        stream = stage(spark, counted.where(f"count >= {least} OR {total}"), "phrase-counts")
        if length == 1:
            totals = stream.where(total).select("lang", F.col("count").alias("n"))
            stream = stream.where("word IS NOT NULL")
        streams.append(stream)
        bits = _bit_filter(stream, length)
        if bits is None:
            break
    return reduce(DataFrame.unionByName, streams), totals


def _cuts(phrases: DataFrame) -> DataFrame:
    """Every cut of every phrase in two, with the counts a of the phrase, l of its first and r of its last part."""
    cuts = phrases.where("size(words) > 1").select("lang", "words", F.col("count").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    # Reversed, phrases sort by their last words.
    cuts = cuts.selectExpr("*", "slice(words, 1, k) AS head", "slice(reverse(words), 1, size(words) - k) AS tail")
    by_prefix = phrases.selectExpr("lang", "words AS head", "count AS l").hint("merge")
    by_suffix = phrases.selectExpr("lang", "reverse(words) AS tail", "count AS r").hint("merge")
    return cuts.join(by_prefix, ["lang", "head"]).join(by_suffix, ["lang", "tail"])


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, covered: int = 80, top: int | None = None) -> DataFrame:
    """Phrases of 2 to ``longest`` words, those that stick together most first.

    ``docs`` has lang (null counts as ``und``) and text; other columns are ignored. Words are
    runs without spaces and tabs, A-Z count as a-z, and no phrase goes across ``.,;:!?`` or a
    line end. All counts are those of a language. A phrase that occurs a times, cut in two
    parts that occur l and r times, scores 2000000 * a / (l + r), rounded down; its lowest cut
    counts, of equal ones the first. Phrases below ``least`` occurrences are left out, and so
    are those of which a single longer phrase has at least ``covered`` hundredths.

    Returns lang, rank (from 1, ties by a, then in byte order of the phrase), phrase (words
    joined by single spaces), a, l, r, n (words of the language) and score; with ``top``, the
    first so many of each language. Null and empty texts have no words, repeated rows count
    each time, and a table without frequent phrases gives no rows. Words are told apart by
    64-bit hashes.
    """
    spark = docs.sparkSession
    phrases, totals = frequent_phrases(docs, longest, least)
    cuts = stage(spark, _cuts(phrases), "phrase-cuts")
    score = "2000000 * CAST(a AS DECIMAL(20, 0)) div (CAST(l AS DECIMAL(20, 0)) + r)"
    best = cuts.selectExpr("lang", "words", "a", f"struct({score} AS score, k, l, r) AS cut").groupBy("lang", "words", "a").agg(F.min("cut").alias("cut"))
    # A phrase inside a longer one is also inside one that has a single word more, before or after it.
    mostly = f"100 * CAST(a AS DECIMAL(20, 0)) >= {covered} * CAST({{}} AS DECIMAL(20, 0))"
    parts = cuts.where(f"k = size(words) - 1 AND {mostly.format('l')}").select("lang", F.col("head").alias("words"))
    parts = parts.unionByName(cuts.where(f"k = 1 AND {mostly.format('r')}").select("lang", F.reverse("tail").alias("words"))).distinct()
    kept = best.join(parts, ["lang", "words"], "left_anti")
    spelled = phrases.where("word IS NOT NULL").select("lang", F.col("words")[0].alias("hash"), "word")
    placed = kept.select("*", F.posexplode("words").alias("place", "hash")).join(spelled, ["lang", "hash"])
    named = placed.groupBy("lang", "words", "a", "cut").agg(F.expr("array_join(array_sort(collect_list(struct(place, word))).word, ' ') AS phrase"))
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    if top is not None:
        named = named.withColumn("part", F.expr(f"pmod(xxhash64(phrase), {RANKED_PARTS})"))
        named = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    ranked = ranked if top is None else ranked.where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
