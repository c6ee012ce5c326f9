"""Phrases against a plain count of all word sequences. All texts are made up."""

import random
import re
from collections import Counter

from tallyworks.llm.collocations import collocations

SCHEMA = "doc_id long, lang string, text string, words string, key string"


def brute_force(rows, longest, least, covered, top):
    """Every rule of the operator, on exact counts of all phrases."""
    out = []
    for lang in {r[1] or "und" for r in rows}:
        counts, n = Counter(), 0
        for r in rows:
            if (r[1] or "und") == lang:
                lowered = re.sub("[A-Z]", lambda m: m[0].lower(), r[2] or "")
                for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
                    words = re.findall(r"[^\x20\x09]+", piece)
                    n += len(words)
                    counts.update(tuple(words[i : i + k]) for k in range(1, longest + 2) for i in range(len(words) - k + 1))
        found = {p: a for p, a in counts.items() if 2 <= len(p) <= longest and a >= least}
        hidden = {q[i:j] for q, a in found.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and 100 * a >= covered * counts[q[i:j]]}
        scored = []
        for p, a in found.items():
            if p not in hidden:
                score, _, left, right = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, k + 1, p.decode(), -a, left, right, n, -s) for k, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def test_against_a_plain_count(spark):
    rng = random.Random(3)
    words = ["red", "Fox", "ran", "été", "漢字", "x" * 70, "o'clock", "\x01", "a\x00b", "12"]
    rows = [(1, "en", None, "clash", ""), (2, None, "", "clash", ""), (3, "en", " \t\n.,", "", ""), (3, "en", " \t\n.,", "", "")]
    for k in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r", "? "]) for _ in range(rng.randrange(60)))
        rows.append((k, rng.choice(["en", "en", "en", "de", None]), text + rng.choice(["", "New York City hall", "new york"]), "", ""))
    rows += rows[50:60]
    given = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for top in (7, 10_000):
        found = sorted(map(tuple, collocations(given, least=8, top=top).collect()))
        assert found == brute_force(rows, 4, 8, 80, top)
    assert found == sorted(map(tuple, collocations(given, least=8).collect()))


def test_a_text_longer_than_a_slice(spark):
    text = "one two three four " * 150_000
    rows = [(1, "en", text, "", "")]
    [found] = collocations(spark.createDataFrame(rows, SCHEMA), longest=2, covered=101).where("phrase = 'two three'").collect()
    assert (found.a, found.l, found.r, found.n) == (150_000, 150_000, 150_000, 600_000)


def test_nothing_frequent(spark):
    assert collocations(spark.createDataFrame([(1, "en", "too few words", "", "")], SCHEMA), top=5).count() == 0
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
