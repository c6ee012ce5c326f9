"""Benchmark matches against a plain search for every window. All texts are made up."""

import random
import re

from tallyworks.llm.decontamination import benchmark_matches, contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS, ITEMS = "doc_id long, text string, words string, item_id string", "item_id long, text string, term string"


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def searched(docs, items, window=10):
    runs = {}
    for item, text, *_ in items:
        own = words_of(text)
        size = min(window, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            runs.setdefault(tuple(own[k : k + size]), set()).add(str(item))
    out = []
    for doc_id, text, *_ in docs:
        own, hit, found = words_of(text), set(), set()
        for size in {len(r) for r in runs}:
            for k in range(len(own) - size + 1):
                if names := runs.get(tuple(own[k : k + size])):
                    hit.update(range(k, k + size))
                    found |= names
        out.append((doc_id, len(own), len(hit), sorted(found)))
    return sorted(out, key=repr)


def test_hits_equal_those_of_a_plain_search(spark):
    rng = random.Random(8)
    common = ["the", "a", "of", "Is", "É", "é", "x1"]

    def word():
        return rng.choice(common) if rng.random() < 0.7 else f"w{rng.randrange(60)}"

    items = [(k, " ".join(word() for _ in range(rng.randrange(1, 40))), "clash") for k in range(30)]
    items += [(90, None, ""), (91, "?!", ""), (92, "the the the the the the the the the the the the", ""), (92, "Solo", ""), (5, items[5][1], "")]
    docs = [(None, None, "", ""), (1, "", "", ""), (2, "solo THE", "", ""), (2, "solo THE", "", ""), (3, "the " * 5000, "", "")]
    for k in range(120):
        parts = [word() for _ in range(rng.randrange(30))]
        source = WORD.findall(rng.choice(items)[1] or "")
        start = rng.randrange(len(source) + 1)
        parts += source[start : start + rng.randrange(40)] + [word() for _ in range(rng.randrange(30))]
        docs.append((10 + k, ", ".join(parts).upper() if k % 2 else "\n".join(parts), "clash", "clash"))
    found = contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=repr) == searched(docs, items)


def test_near_matches_and_empty_tables(spark):
    phrase = "zebra quilts over nine dim lamps under one red arch"
    docs = spark.createDataFrame([(1, phrase.replace("dim ", "very dim "), "", ""), (2, "nothing here", "", "")], DOCS)
    items = spark.createDataFrame([(7, phrase, "")], ITEMS)
    _, matches = benchmark_matches(docs, items)
    assert {(r.item_id, r.exact) for r in matches.collect()} == {(7, False)}
    assert contamination(docs, items.where("item_id = 0")).where("n_hit = 0").count() == 2
    assert contamination(docs.where("doc_id = 0"), items).count() == 0


def test_a_near_copy_is_found_around_a_word_that_no_document_has(spark):
    item = [f"rare{k}" for k in range(15)]
    docs = spark.createDataFrame([(1, " ".join(["start", *item[:7], "other", *item[8:], "end"])), (2, "start other end")], "doc_id long, text string")
    _, matches = benchmark_matches(docs, spark.createDataFrame([(5, " ".join(item))], "item_id long, text string"))
    assert {(r.item_id, r.exact) for r in matches.collect()} == {(5, False)}
