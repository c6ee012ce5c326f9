"""Word and shingle hashes of whole texts, computed on byte arrays inside tasks.

A word's hash is the wrapped sum of one random 64-bit number for each (byte, place in the
word), mixed afterwards, so a batch of texts takes a few array operations and no loop over
words. Places repeat after PLACES bytes; each such block then has a random factor of its own. A-Z count as a-z. Equal words have equal hashes everywhere, since the table of random
numbers comes from a fixed seed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLICE_BYTES = 1 << 20
PLACES = 32


def byte_class(delimiters: list[int]) -> np.ndarray:
    """Which of the 256 bytes belong to words, if ``delimiters`` don't."""
    inside = np.ones(256, bool)
    inside[delimiters] = False
    return inside


#: Words are runs of anything but ASCII white space.
SPACED = byte_class([32, *range(9, 14)])
#: Words are runs of ASCII letters, digits and any non-ASCII characters.
ALPHANUMERIC = byte_class([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def _place_table() -> np.ndarray:
    table = np.random.default_rng(20_240).integers(1, 2**63, (PLACES, 256), dtype=np.uint64)
    table[:, 65:91] = table[:, 97:123]
    return table.ravel()


_TABLE = _place_table()


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def words_of_slice(data: bytes, inside: np.ndarray, prefix: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word of ``data``; with ``prefix``, its first bytes are hashed only."""
    raw = np.frombuffer(data, np.uint8)
    mask = np.zeros(len(raw) + 2, np.int8)
    mask[1:-1] = inside[raw]
    edge = np.diff(mask)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    at = np.flatnonzero(mask[1:-1])
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(at)) - np.repeat(first, lengths)
    value = _TABLE[(place % PLACES) * 256 + raw[at]]
    if lengths.max() > PLACES:
        value = value * (mix((place // PLACES).astype(np.uint64)) | np.uint64(1))
    if prefix:
        value = np.where(place < prefix, value, np.uint64(0))
    return mix(np.add.reduceat(value, first)), starts, ends


def word_hashes(texts: list[bytes], inside: np.ndarray = SPACED, prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """All words' hashes in order, and the number of words of each text.

    ``prefix`` hashes only so many leading bytes of each word, so words with a common stem agree.

    Texts are hashed in slices of about a megabyte, cut between words, so that the working
    arrays stay small however long a text is.
    """
    hashes: list[np.ndarray] = []
    counts = np.zeros(len(texts), np.int64)
    gathered: list[bytes] = []
    owners: list[int] = []
    size = 0

    def flush() -> None:
        nonlocal size
        if gathered:
            found, starts, _ = words_of_slice(b"\n".join(gathered), inside, prefix)
            offsets = np.cumsum([0] + [len(g) + 1 for g in gathered[:-1]])
            which = np.searchsorted(offsets, starts, side="right") - 1
            np.add.at(counts, owners, np.bincount(which, minlength=len(gathered)))
            hashes.append(found)
            gathered.clear()
            owners.clear()
            size = 0

    for k, text in enumerate(texts):
        for piece in slices(text, inside):
            gathered.append(piece)
            owners.append(k)
            size += len(piece)
            if size >= SLICE_BYTES:
                flush()
    flush()
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)), counts


def slices(text: bytes, inside: np.ndarray) -> Iterator[bytes]:
    """``text`` in parts of about SLICE_BYTES that end between words (one word stays whole)."""
    start = 0
    while len(text) - start > SLICE_BYTES:
        end = start + SLICE_BYTES
        while end < len(text):
            gaps = np.flatnonzero(~inside[np.frombuffer(text, np.uint8, min(4096, len(text) - end), end)])
            if len(gaps):
                end += int(gaps[0])
                break
            end = min(len(text), end + 4096)
        yield text[start:end]
        start = end
    yield text[start:]


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` spaced words, as sorted 64-bit hashes.

    A text with fewer words has its whole word sequence as its one shingle, a text without
    words the empty set.
    """
    hashes, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    n = len(hashes)
    rolled = np.zeros(max(0, n - width + 1), np.uint64)
    for j in range(width):
        rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + hashes[j : j + len(rolled)]
    rolled = mix(rolled)
    out = []
    for end, count in zip(ends.tolist(), counts.tolist()):
        if count >= width:
            found = np.sort(rolled[end - count : end - width + 1])
            if len(found) > 1:
                found = found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif count:
            whole = np.uint64(count)
            for word in hashes[end - count : end]:
                whole = np.uint64((int(whole) * 0xD6E8FEB86659FD93 + int(word)) & 0xFFFFFFFFFFFFFFFF)
            found = mix(np.array([whole], np.uint64))
        else:
            found = np.zeros(0, np.uint64)
        out.append(found)
    return out
