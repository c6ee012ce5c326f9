"""Hashes of words and shingles. All texts are made up."""

import numpy as np

from tallyworks.llm.hashing import PLACES, word_hashes


def test_long_words_with_swapped_blocks_differ():
    a, b = b"x" + b"a" * (PLACES - 1), b"y" + b"a" * (PLACES - 1)
    hashes, _ = word_hashes([a + b + b + a, b + a + a + b, a + b + a + b])
    assert len(set(hashes.tolist())) == 3


def test_random_long_words_have_hashes_of_their_own():
    rng = np.random.default_rng(4)
    blocks = [bytes(rng.choice([97, 98], PLACES).astype(np.uint8)) for _ in range(4)]
    words = {b"".join(blocks[k] for k in rng.integers(0, 4, 5)) for _ in range(900)}
    hashes, counts = word_hashes(sorted(words))
    assert len(set(hashes.tolist())) == len(words) and (counts == 1).all()


def test_upper_case_and_place_in_the_text_change_nothing():
    word = b"Long" * 40
    hashes, _ = word_hashes([b"", word + b" b " + word.lower()])
    assert hashes[0] == hashes[2] != hashes[1]
