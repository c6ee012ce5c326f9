"""Finding benchmark texts inside training documents with a positional index.

The index keeps postings of training words: document, position, and the words up to nine
places either side. Each run of ten benchmark words is looked up under its rarest word only,
by counts over the whole corpus, so the long postings of common words are never read. The
other words' positions, shifted by their distance from the rare one, are then intersected in
place on the stored neighbourhood. The result has exact phrases and looser matches nearby.

All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.workspace import stage

WINDOW = 10
#: Words are runs of these, after A-Z became a-z: digits, a-z and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bits in the fixed-size filter that says which words can be worth a posting.
FILTER_WORDS = 1 << 14


def words(text: Column | str) -> Column:
    """All words of a text in order; null gives none."""
    lowered = F.translate(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), UPPER, LOWER)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def _neighbours(array: str, place: str, window: int) -> tuple[str, str]:
    """SQL for the words before ``place`` (nearest first) and after it; places count from 0."""
    reach = window - 1
    before = f"reverse(slice({array}, greatest({place} - {reach}, 0) + 1, least({place}, {reach})))"
    return before, f"slice({array}, {place} + 2, {reach})"


def _anchors(benchmark: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """The places of benchmark items that are the rarest word of some window.

    Words that no document has don't count, as they have no postings to look up. Returns item_id, need (words that must match in a row), term, before and after.
    """
    items = benchmark.select("item_id", words("text").alias("terms")).where("size(terms) > 0")
    items = items.select("item_id", "terms", F.xxhash64("item_id", "terms").alias("item_key")).dropDuplicates(["item_key"])
    placed = items.select("item_key", F.posexplode("terms").alias("place", "term")).join(counts, "term", "left")
    frequencies = placed.groupBy("item_key").agg(
        F.expr("transform(array_sort(collect_list(struct(place, coalesce(occurrences, 0L) AS occurrences))), x -> struct(x.occurrences, x.place))").alias("found")
    )
    starts = f"sequence(0, greatest(size(terms) - {window}, 0))"
    before, after = _neighbours("terms", "place", window)
    return (
        items.join(frequencies, "item_key")
        .withColumn("place", F.explode(F.expr(f"array_distinct(transform({starts}, s -> array_min(filter(slice(found, s + 1, {window}), x -> x.occurrences > 0)).place))")))
        .where("place IS NOT NULL")
        .selectExpr("item_id", f"least(size(terms), {window}) AS need", "terms[place] AS term", f"{before} AS before", f"{after} AS after")
    )


def _filter_bits(terms: DataFrame) -> Column:
    """The terms as a bit filter: an array of FILTER_WORDS numbers, whatever their count."""
    spark = terms.sparkSession
    spot = terms.select(F.expr(f"pmod(xxhash64(term), {FILTER_WORDS * 64})").alias("spot"))
    filled = spot.groupBy(F.expr("spot div 64").alias("id")).agg(F.expr("bit_or(shiftleft(1L, CAST(spot % 64 AS INT)))").alias("bits"))
    every = spark.range(FILTER_WORDS).join(filled, "id", "left")
    return every.agg(F.expr("transform(array_sort(collect_list(struct(id, coalesce(bits, 0L) AS bits))), x -> x.bits)")).scalar()


def _run(ours: str, theirs: str) -> str:
    """SQL for how many leading elements of two arrays are equal."""
    same = f"zip_with({ours}, {theirs}, (x, y) -> coalesce(x = y, false))"
    return f"(CASE WHEN array_position({same}, false) > 0 THEN array_position({same}, false) - 1 ELSE size({same}) END)"


def positional_index(docs: DataFrame, terms: DataFrame, window: int = WINDOW) -> DataFrame:
    """Postings of ``terms`` in all documents, a row for each document.

    Returns doc_id, doc_key (of id and text), n_words, and postings: an array of (term,
    position, before, after). A few postings of other words may be among them.
    """
    spotted = (
        docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), words("text").alias("words"))
        .withColumn("bits", _filter_bits(terms))
        .selectExpr(
            "doc_id",
            "doc_key",
            "words",
            f"""filter(transform(words, (w, i) -> IF(getbit(bits[CAST(pmod(xxhash64(w), {FILTER_WORDS * 64}) div 64 AS INT)],
                       CAST(pmod(xxhash64(w), {FILTER_WORDS * 64}) % 64 AS INT)) = 1, i, NULL)), i -> i IS NOT NULL) AS places""",
        )
    )
    before, after = _neighbours("words", "i", window)
    posting = f"named_struct('term', words[i], 'position', i, 'before', {before}, 'after', {after})"
    return spotted.selectExpr("doc_id", "doc_key", "size(words) AS n_words", f"transform(places, i -> {posting}) AS postings")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, nearby: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Where benchmark texts occur in documents.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns two tables. The
    first has a row for each document: doc_id, doc_key and n_words. The second has a row for
    each match: doc_key, item_id, start and length in words, and exact. An exact match is a run
    of at least ``window`` equal words, or a whole shorter item. Any other match has at least
    the share ``nearby`` of the item's words around a rare one, in any order, in the same
    stretch of the document; it covers the rare word alone.

    Null texts and texts without words have no words and match nothing. Equal rows share a
    doc_key. Either table may be empty.
    """
    spark = docs.sparkSession
    vocabulary = benchmark.select(F.explode(words("text")).alias("term")).distinct()
    counts = docs.select(F.explode(words("text")).alias("term")).join(stage(spark, vocabulary, "benchmark-words"), "term", "left_semi")
    counts = stage(spark, counts.groupBy("term").agg(F.count("*").alias("occurrences")), "word-counts")
    anchors = stage(spark, _anchors(benchmark, counts, window), "rarest-words")
    index = stage(spark, positional_index(docs, anchors.select("term").distinct(), window), "positional-index")
    postings = index.where("size(postings) > 0").select("doc_key", F.inline("postings")).distinct()
    rare = anchors.select("item_id", "need", "term", F.col("before").alias("item_before"), F.col("after").alias("item_after"))
    met = postings.join(rare, "term").selectExpr(
        "doc_key",
        "item_id",
        "need",
        "position",
        f"{_run('before', 'item_before')} AS reach_back",
        f"{_run('after', 'item_after')} AS reach_on",
        "size(array_intersect(concat(before, after), concat(item_before, item_after))) AS shared",
        "size(array_distinct(concat(item_before, item_after))) AS of",
    )
    exact = F.expr("reach_back + reach_on + 1 >= need")
    matches = met.where(exact | F.expr(f"of > 0 AND shared >= {nearby} * of")).select(
        "doc_key",
        "item_id",
        F.when(exact, F.expr("position - reach_back")).otherwise(F.col("position")).cast("long").alias("start"),
        F.when(exact, F.expr("reach_back + reach_on + 1")).otherwise(1).cast("long").alias("length"),
        exact.alias("exact"),
    )
    return index.select("doc_id", "doc_key", "n_words"), matches.distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document's share of benchmark words, by exact matches.

    Returns a row for each document: doc_id, doc_key, n_words, n_hit (words inside a match,
    each counted once) and items (sorted ids of the matched items, as strings).
    """
    rows, matches = benchmark_matches(docs, benchmark, window)
    spans = matches.where("exact").selectExpr("doc_key", "item_id", "start", "start + length AS end")
    by_place = "PARTITION BY doc_key ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    hits = (
        spans.selectExpr("*", f"greatest(start, coalesce(max(end) OVER ({by_place}), start)) AS fresh")
        .groupBy("doc_key")
        .agg(F.expr("sum(greatest(end - fresh, 0L)) AS n_hit"), F.expr("array_sort(collect_set(CAST(item_id AS STRING))) AS items"))
    )
    found = rows.join(hits, "doc_key", "left")
    return found.select("doc_id", "doc_key", F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.expr("CAST(array() AS ARRAY<STRING>)")).alias("items"))
