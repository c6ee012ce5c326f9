"""Near-duplicate groups against a comparison of all pairs, on texts made up for the test."""

import random

import pytest
from tallyworks.llm import near_duplicates as N
from tallyworks.llm.components import components
from tallyworks.llm.hashing import SPACED, shingle_sets, word_hashes

SCHEMA = "doc_id long, text string, digest int, token string"


def grouped(rows, width, percent):
    """Smallest doc_id and set size of each row's group, by comparing all sets."""
    sets = []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    label = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                b = sets[j]
                if a and b and label[i] != label[j] and 100 * len(a & b) >= percent * len(a | b):
                    low, high = sorted((label[i], label[j]))
                    label = [low if x == high else x for x in label]
                    changed = True
    least = {}
    for i, row in enumerate(rows):
        least[label[i]] = min(least.get(label[i], row[0]), row[0])
    return sorted((row[0], len(s), least[label[i]]) for i, (row, s) in enumerate(zip(rows, sets)))


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "one", "One", "one two three", "é É", "é é"]
    for size in (4, 6, 7, 8, 9, 12, 16, 20, 26, 40, 90, 200):
        for _ in range(3):
            base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
            texts += [edited(base, k, rng) for k in (0, 0, 1, 1, 2, 3, 5)]
            texts += [" ".join(base[1:]), " ".join(base[:-1]), " ".join(base + ["more"])]
    shared = " ".join(f"s{k}" for k in range(60))
    texts += [f"{edited(['x'] * 60, 60, rng)} {shared}" for _ in range(20)]
    texts.append("long " * 5 + "x" * 100_000)
    rng.shuffle(texts)
    return [(10 * k, t, k, "clash") for k, t in enumerate(texts)]


@pytest.mark.parametrize("width, percent, long_list", [(4, 85, 128), (5, 80, 128), (3, 80, 3)])
def test_groups_equal_those_of_all_pairs(spark, made_up, monkeypatch, width, percent, long_list):
    monkeypatch.setattr(N, "LONG_LIST", long_list)
    monkeypatch.setattr(N, "BLOCK", 4)
    found = N.near_duplicate_groups(spark.createDataFrame(made_up, SCHEMA), width, percent)
    rows = sorted((r.doc_id, r.n_shingles, r.component_id) for r in found.collect())
    assert rows == grouped(made_up, width, percent)


def test_empty_table_missing_ids_and_repeated_rows(spark):
    assert N.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c", 0, ""), (None, "x", 0, ""), (5, "a b c", 0, ""), (5, "a b c", 0, "")]
    found = N.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 5), (5, 5), (5, 5)]


def test_small_sets_need_no_lists():
    """Where all sets are small, listing subsets is the cheaper way; with none, the boundary is zero."""
    assert N.cheapest_boundary({8: 1000, 9: 1000}, 85) >= 9
    assert N.cheapest_boundary({}, 85) == 0


def test_words_are_split_and_hashed_as_bytes():
    texts = [b"", b" a  B\tb\x0bA ", "é É x y".encode(), b"w" * 70 + b" " + b"w" * 71]
    hashes, counts = word_hashes(texts, SPACED)
    assert counts.tolist() == [len(t.split()) for t in texts]
    a, b, b2, a2, *rest = hashes.tolist()
    assert (a, b) == (a2, b2) and a != b and len(set(rest)) == len(rest)
    assert [len(s) for s in shingle_sets([b"a b a b a b", b"a b", b""], 2)] == [2, 1, 0]


def test_long_texts_hash_like_their_words():
    words = [f"word{k % 9999}".encode() for k in range(300_000)]
    assert word_hashes([b" ".join(words)])[0].tolist() == word_hashes(words)[0].tolist()


def test_components_of_chains_and_cycles(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    edges = spark.createDataFrame([*chain, (7, 3), (3, 9), (9, 7), (9, 7), (5, 5), (None, 1)], "a long, b long")
    found = {r.node: r.component for r in components(edges).collect()}
    assert found == {k: 100 for k in range(100, 161)} | {3: 3, 7: 3, 9: 3}
    assert components(edges.where("a > 1000")).count() == 0
