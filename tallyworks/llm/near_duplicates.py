"""Groups of documents whose sets of word shingles are alike, found exactly.

Two documents link when the shared part of their shingle sets is at least ``percent``
hundredths of the united part; groups are the connected components of these links.

The join treats sets by size. A small set lists all subsets of the size that a partner must
share with it: equal subsets prove a link, so one grouping settles them. A large set enters
inverted lists under its rarest shingles, enough of them that linked sets must meet in a list,
and the lists are scanned for partners. The boundary between small and large is the one with
the least estimated work for the given sizes.

Documents with equal sets count as one set throughout. Lists are scanned on small outlines of
the sets, which bound the shared part from above; only what passes is compared on whole sets.
Lists of more than ``LONG_LIST`` sets are scanned in pairs of blocks and yield spanning links,
never all pairs, so a large family of near copies spreads over many tasks and returns few rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import map_batches
from tallyworks.llm.components import components
from tallyworks.llm.hashing import mix, shingle_sets
from tallyworks.workspace import stage

#: Small sets have at most this many shingles, wherever the cheapest boundary lies.
MOST_SMALL = 24
#: Estimated work of one posting of an inverted list, in listed subsets.
POSTING_COST = 8
#: Shingle counts are kept in this many cells, a table of fixed size.
CELLS = 1 << 20
SLICES = 64
LONG_LIST = 128
BLOCK = 512

_SUMMARY = "doc_id long, doc_key long, n_shingles long, digest long, outline binary, elements binary, slice int, counts binary"


def required_overlap(n: int, m: int, percent: int) -> int:
    """The fewest shared shingles that link sets of ``n`` and ``m`` shingles."""
    return -(-percent * (n + m) // (100 + percent))


def _partner_sizes(n: int, largest: int, percent: int) -> list[int]:
    return [m for m in range(1, largest + 1) if required_overlap(n, m, percent) <= min(n, m)]


def _subset_count(n: int, largest: int, percent: int) -> int:
    """How many subsets a set of ``n`` lists if sets up to ``largest`` count as small."""
    sizes = _partner_sizes(n, largest, percent)
    return 0 if sizes == [n] and required_overlap(n, n, percent) == n else sum(comb(n, required_overlap(n, m, percent)) for m in sizes)


def _prefix_length(n: int, percent: int) -> int:
    """Linked sets share one of their first shingles in any common order, if this many count."""
    return n - -(-percent * n // 100) + 1


def cheapest_boundary(sizes: dict[int, int], percent: int) -> int:
    """The largest size of a small set, by least estimated work.

    ``sizes`` has the number of sets for each size up to MOST_SMALL. Sets that may link with a
    large one enter the inverted lists as well.
    """

    def work(boundary: int) -> int:
        listed = sum(count * _subset_count(n, boundary, percent) for n, count in sizes.items() if n <= boundary)
        scanned = sum(count * POSTING_COST * _prefix_length(n, percent) for n, count in sizes.items() if 100 * n >= percent * (boundary + 1))
        return listed + scanned

    return min(range(MOST_SMALL + 1), key=work)


def _outline(shingles: np.ndarray) -> np.ndarray:
    """Counts of the shingles by their last bits, in half to a quarter as many cells."""
    cells = 1 << max(4, len(shingles).bit_length() - 2)
    counts = np.bincount((shingles & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.minimum(counts, 255).astype(np.uint8)


def _digest(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles ^ np.uint64(len(shingles))).sum(dtype=np.uint64)], np.uint64)).view(np.int64)[0])


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch.column("text").to_pylist()]


def _table(columns: dict[str, object], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.record_batch([pa.array(columns[name], kinds[kind]) for name, kind in fields], names=[name for name, _ in fields])


def _summaries(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """A row for each document, and at the end the task's shingle counts by cell."""
    cells = np.zeros(CELLS, np.uint32)
    for batch in batches:
        sets = shingle_sets(_texts(batch), width)
        for s in sets:
            if len(s):
                np.add.at(cells, (s >> np.uint64(44)).astype(np.int64), 1)
        none = [None] * len(sets)
        yield _table(
            {
                "doc_id": batch.column("doc_id"),
                "doc_key": batch.column("doc_key"),
                "n_shingles": [len(s) for s in sets],
                "digest": [_digest(s) for s in sets],
                "outline": [_outline(s).tobytes() for s in sets],
                "elements": [s.tobytes() if len(s) <= MOST_SMALL else None for s in sets],
                "slice": none,
                "counts": none,
            },
            _SUMMARY,
        )
    if cells.any():
        none = [None] * SLICES
        yield _table(
            dict.fromkeys(("doc_id", "doc_key", "n_shingles", "digest", "outline", "elements"), none)
            | {"slice": list(range(SLICES)), "counts": [c.tobytes() for c in np.split(cells, SLICES)]},
            _SUMMARY,
        )


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the tasks' counts, slice by slice."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
            total[k] = total.get(k, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
    if total:
        yield _table({"slice": list(total), "counts": [c.tobytes() for c in total.values()]}, "slice int, counts binary")


def frequent_cells(summaries: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Cells that hold clearly more shingles than chance gives them, and their counts.

    They only decide the order of shingles, which no result depends on.
    """
    parts = summaries.where("slice IS NOT NULL").select("slice", "counts").repartition("slice")
    parts = map_batches(parts, _summed, "slice int, counts binary")
    counts = np.zeros((SLICES, CELLS // SLICES), np.int64)
    for k, part in parts.collect():
        counts[k] += np.frombuffer(part, np.int64)
    counts = counts.ravel()
    mean = counts.mean()
    cells = np.flatnonzero(counts > mean + 8 * mean**0.5 + 8)
    return cells, counts[cells]


def _postings(batches: Iterator[pa.RecordBatch], width: int, percent: int, least: int, cells: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each set's first shingles, rare ones first; sets met before in this task are skipped."""
    met: set[int] = set()
    for batch in batches:
        tokens, owners, sizes = [], [], []
        for s in shingle_sets(_texts(batch), width):
            if len(s) < max(1, least) or (digest := _digest(s)) in met:
                continue
            met.add(digest)
            cell = (s >> np.uint64(44)).astype(np.int64)
            at = np.minimum(np.searchsorted(cells, cell), max(0, len(cells) - 1))
            often = np.where(cells[at] == cell, counts[at], 0) if len(cells) else np.zeros(len(s), np.int64)
            first = s[np.argsort(often, kind="stable")[: _prefix_length(len(s), percent)]]
            tokens.append(first.view(np.int64))
            owners.append(np.full(len(first), digest))
            sizes.append(np.full(len(first), len(s)))
        if tokens:
            yield _table({"token": np.concatenate(tokens), "digest": np.concatenate(owners), "n": np.concatenate(sizes)}, "token long, digest long, n long")


def _subsets(batches: Iterator[pa.RecordBatch], boundary: int, percent: int) -> Iterator[pa.RecordBatch]:
    """All subsets that a small set may share with a linked one, under the pair's sizes."""
    for batch in batches:
        keys, owners, leads = [], [], []
        for digest, raw in zip(batch.column("digest").to_pylist(), batch.column("elements").to_pylist()):
            s = np.frombuffer(raw, np.uint64)
            n = len(s)
            for m in _partner_sizes(n, boundary, percent):
                shared = required_overlap(n, m, percent)
                if n == m == shared:
                    continue
                rows = s[np.array(list(combinations(range(n), shared)))]
                pair = np.uint64(min(n, m) * 1000 + max(n, m))
                keys.append(mix(mix(rows).sum(axis=1, dtype=np.uint64) + pair).view(np.int64))
                owners.append(np.full(len(rows), digest))
                leads.append(np.full(len(rows), digest) if n <= m else np.full(len(rows), None))
        if keys:
            yield _table({"key": np.concatenate(keys), "digest": np.concatenate(owners), "lead": pa.array(np.concatenate(leads), pa.int64(), from_pandas=True)}, "key long, digest long, lead long")


def _small_links(classes: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Links among small sets: whoever lists a subset links with a set of the pair's smaller size."""
    listed = classes.where(F.col("n_shingles").between(1, boundary)).select("digest", "elements")
    listed = map_batches(listed, partial(_subsets, boundary=boundary, percent=percent), "key long, digest long, lead long")
    leads = listed.groupBy("key").agg(F.min("lead").alias("lead"), F.min("digest").alias("least"), F.max("digest").alias("most"))
    leads = leads.where("lead IS NOT NULL AND least < most").select("key", F.col("lead").alias("a"))
    return listed.select("key", F.col("digest").alias("b")).join(leads, "key").where("a <> b").select("a", "b").distinct()


def _folded(outline: np.ndarray, cells: int) -> np.ndarray:
    return outline.reshape(-1, cells).sum(axis=0, dtype=np.uint16)


def _possible(sizes: np.ndarray, outlines: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places whose sizes and outlines allow a link."""
    order = np.argsort(sizes, kind="stable")
    n = sizes[order]
    until = np.searchsorted(n, 100 * n // percent, side="right")
    levels: dict[int, np.ndarray] = {}
    firsts, seconds = [], []
    for i in range(len(n) - 1):
        if until[i] <= i + 1:
            continue
        own = outlines[order[i]]
        cells = len(own)
        if cells not in levels:
            levels[cells] = np.array([_folded(outlines[k], cells) if len(outlines[k]) >= cells else np.zeros(cells, np.uint16) for k in order])
        shared = np.minimum(levels[cells][i], levels[cells][i + 1 : until[i]]).sum(axis=1, dtype=np.int64)
        good = np.flatnonzero((100 + percent) * shared >= percent * (n[i] + n[i + 1 : until[i]]))
        firsts.append(np.full(len(good), order[i]))
        seconds.append(order[i + 1 + good])
    return (np.concatenate(firsts), np.concatenate(seconds)) if firsts else (np.zeros(0, np.int64),) * 2


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The runs of equal ``token`` in rows sorted by it; a run may span batches."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        token = batch.column("token").to_numpy()
        cuts = np.flatnonzero(token[1:] != token[:-1]) + 1
        if rest and rest[-1].column("token")[0].as_py() != token[0]:
            yield pa.Table.from_batches(rest)
            rest = []
        start = 0
        for cut in cuts.tolist():
            yield pa.Table.from_batches([*rest, batch.slice(start, cut - start)])
            rest, start = [], cut
        rest.append(batch.slice(start))
    if rest:
        yield pa.Table.from_batches(rest)


def _scan(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Possible links within each short inverted list."""
    found: set[tuple[int, int]] = set()

    def out() -> pa.RecordBatch:
        pairs = np.array(sorted(found), np.int64).reshape(-1, 2)
        found.clear()
        return _table({"a": pairs[:, 0], "b": pairs[:, 1]}, "a long, b long")

    for group in _groups(batches):
        digest = group.column("digest").to_numpy()
        i, j = _possible(group.column("n").to_numpy(), [np.frombuffer(o, np.uint8) for o in group.column("outline").to_pylist()], percent)
        found.update(zip(np.minimum(digest[i], digest[j]).tolist(), np.maximum(digest[i], digest[j]).tolist()))
        if len(found) > 50_000:
            yield out()
    yield out()


def _members(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Those members of each pair of blocks that may link with another member."""
    for group in _groups(batches):
        places = np.unique(np.concatenate(_possible(group.column("n").to_numpy(), [np.frombuffer(o, np.uint8) for o in group.column("outline").to_pylist()], percent)))
        if len(places):
            yield _table({"token": group.column("token").to_numpy()[places], "digest": group.column("digest").to_numpy()[places]}, "token long, digest long")


def _spanning(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links that join the members of a pair of blocks as far as all their links would."""
    for group in _groups(batches):
        digest = group.column("digest").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in group.column("elements").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        terms, term, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        kept = often[term] > 1
        place = np.cumsum(often > 1) - 1
        term, owner = place[term[kept]], owner[kept]
        shared = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(term, kind="stable")
        term, owner = term[order], owner[order]
        for low in range(0, int(place[-1]) + 1, 4096):
            span = slice(*np.searchsorted(term, [low, low + 4096]))
            has = np.zeros((len(sets), 4096), np.float32)
            has[owner[span], term[span] - low] = 1
            shared += has @ has.T
        linked = (100 + percent) * shared.astype(np.int64) >= percent * (sizes[:, None] + sizes)
        label = np.arange(len(sets))
        while True:
            least = np.where(linked, label, len(sets)).min(axis=1)
            least = np.minimum(least, label)[np.minimum(least, label)]
            if (least == label).all():
                break
            label = least
        far = np.flatnonzero(label != np.arange(len(sets)))
        if len(far):
            yield _table({"a": digest[label[far]], "b": digest[far]}, "a long, b long")


def _whole_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = shingle_sets(_texts(batch), width)
        yield _table({"digest": [_digest(s) for s in sets], "elements": [s.tobytes() for s in sets]}, "digest long, elements binary")


def _same(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose whole sets link."""
    for batch in batches:
        good = []
        for x, y in zip(batch.column("elements").to_pylist(), batch.column("others").to_pylist()):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = np.sort(np.concatenate((x, y)), kind="stable")
            good.append(bool((100 + percent) * int((both[1:] == both[:-1]).sum()) >= percent * len(both)))
        yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def _by_token(df: DataFrame) -> DataFrame:
    return df.repartition("token").sortWithinPartitions("token")


def _large_links(texts: DataFrame, classes: DataFrame, summaries: DataFrame, boundary: int, width: int, percent: int) -> DataFrame:
    """Links of every large set, by scanning inverted lists of rare shingles."""
    spark = texts.sparkSession
    cells, counts = frequent_cells(summaries)
    least = -(-percent * (boundary + 1) // 100)
    postings = map_batches(texts, partial(_postings, width=width, percent=percent, least=least, cells=cells, counts=counts), "token long, digest long, n long")
    # One exchange by token serves the removal of repeated postings and the measuring of lists.
    lists = (
        postings.repartition("token")
        .dropDuplicates(["token", "digest"])
        .selectExpr("*", "count(*) OVER (PARTITION BY token) AS length", "bit_xor(xxhash64(digest)) OVER (PARTITION BY token) AS content")
        .where("length > 1")
    )
    lists = stage(spark, lists, "inverted-lists")
    # Copies of a passage make many equal lists; one of each is scanned.
    chosen = lists.groupBy("length", "content").agg(F.min("token").alias("token")).select("token")
    lists = lists.join(chosen, "token").join(classes.select("digest", "outline"), "digest")
    short = _by_token(lists.where(f"length <= {LONG_LIST}").select("token", "digest", "n", "outline"))
    pairs = stage(spark, map_batches(short, partial(_scan, percent=percent), "a long, b long").distinct(), "possible-links")
    blocks = (
        lists.where(f"length > {LONG_LIST}")
        .withColumn("blocks", F.expr(f"CAST(ceil(length / {BLOCK}) AS INT)"))
        .withColumn("own", F.expr("CAST(pmod(xxhash64(digest, 1), blocks) AS INT)"))
        .withColumn("other", F.explode(F.expr("CASE WHEN blocks = 1 THEN array(0) ELSE filter(sequence(0, blocks - 1), x -> x <> own) END")))
        .select(F.expr("xxhash64(token, least(own, other), greatest(own, other))").alias("token"), "digest", "n", "outline")
    )
    members = stage(spark, map_batches(_by_token(blocks), partial(_members, percent=percent), "token long, digest long"), "possible-members")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("digest")).unionByName(members.select("digest")).distinct()
    # The whole set of a class comes from one document of it.
    keys = wanted.join(classes.select("digest", "doc_key"), "digest").select("doc_key")
    sets = texts.join(keys, "doc_key", "left_semi").select("text")
    sets = stage(spark, map_batches(sets, partial(_whole_sets, width=width), "digest long, elements binary").dropDuplicates(["digest"]), "compared-sets")
    compared = pairs.join(sets.withColumnRenamed("digest", "a"), "a").join(sets.select(F.col("digest").alias("b"), F.col("elements").alias("others")), "b")
    linked = map_batches(compared.select("a", "b", "elements", "others"), partial(_same, percent=percent), "a long, b long")
    members = _by_token(members.join(sets, "digest").select("token", "digest", "elements"))
    spanning = map_batches(members, partial(_spanning, percent=percent), "a long, b long")
    return linked.unionByName(spanning)


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every document, over whole texts and all documents.

    ``docs`` needs the columns doc_id (integer) and text; others are ignored. Shingles are
    runs of ``width`` words, words are runs of anything but ASCII white space, and A-Z count
    as a-z. A shorter text is one shingle. Returns one row for each input row: doc_id, doc_key
    (hash of doc_id and text), n_shingles, group_key (equal within a group, null without
    shingles), and component_id, the smallest doc_id that links reach from it.

    Null and empty texts, and texts without words, have no shingles and stay alone. Repeated
    rows are copies of each other. A row without doc_id belongs to its group like any other;
    if the whole group has none, its component_id is null. An empty table gives no rows.

    Sets are told apart by 64-bit digests of 64-bit shingle hashes.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("doc_key"), F.col("text").cast("binary"))
    summaries = stage(spark, map_batches(texts, partial(_summaries, width=width), _SUMMARY), "shingle-summaries")
    rows = summaries.where("slice IS NULL")
    classes = (
        rows.where("n_shingles > 0")
        .groupBy("digest")
        .agg(*(F.min(c).alias(c) for c in ("doc_id", "doc_key", "n_shingles")), F.min_by("outline", "doc_key").alias("outline"), F.min_by("elements", "doc_key").alias("elements"))
    )
    classes = stage(spark, classes, "shingle-classes")
    sizes = dict(classes.where(f"n_shingles <= {MOST_SMALL}").groupBy("n_shingles").count().collect())
    boundary = cheapest_boundary(sizes, percent)
    links = _small_links(classes, boundary, percent).unionByName(_large_links(texts, classes, summaries, boundary, width, percent))
    joined = components(links)
    grouped = classes.select("digest", "doc_id").join(joined.withColumnRenamed("node", "digest"), "digest", "left")
    grouped = stage(spark, grouped.select("digest", "doc_id", F.coalesce("component", "digest").alias("component")), "near-duplicate-classes")
    named = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(named, "component").select("digest", F.col("component").alias("group_key"), "component_id")
    return rows.join(named, "digest", "left").select("doc_id", "doc_key", "n_shingles", "group_key", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
