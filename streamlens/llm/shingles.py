"""Hashes of words and of word shingles, computed for many texts at once with numpy.

Words are separated by ASCII white space and compared without regard to the
case of A-Z. All arithmetic is modulo 2^64.
"""

from __future__ import annotations

import numpy as np

CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_RANDOM = np.random.default_rng(2_024)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PLACE = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def chunks(texts, limit: int = CHUNK_BYTES):
    """Split texts (None counts as empty) into runs of encoded texts of about ``limit`` bytes."""
    run, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if run and size + len(data) > limit:
            yield run
            run, size = [], 0
        run.append(data)
        size += len(data) + 1
    if run:
        yield run


def word_spans(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts, where each word starts and ends, and the number of words of each text."""
    data = np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True))
    text_ends = np.cumsum([len(d) + 1 for d in encoded])
    return data, edges[::2], edges[1::2], np.diff(np.searchsorted(edges[::2], text_ends), prepend=0)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _powers(_BASE, len(data)))])
    return mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data))[starts])


def word_hashes(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the number of words of each text."""
    data, starts, ends, counts = word_spans(encoded)
    return span_hashes(data, starts, ends), counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and their number per text.

    A text with fewer words has one shingle of all its words; one without
    words has none.
    """
    firsts = np.cumsum(counts) - counts
    per_text = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    at = np.repeat(firsts - (np.cumsum(per_text) - per_text), per_text) + np.arange(per_text.sum())
    last = np.repeat(firsts + counts, per_text)
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        inside = at + k < last
        out += np.where(inside, words[np.minimum(at + k, max(len(words) - 1, 0))] * _PLACE[k], np.uint64(0))
    return mix(out), per_text


def text_digests(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Two independent 64-bit digests of the word sequence of each text."""
    out = np.zeros((len(counts), 2), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        firsts = (np.cumsum(counts) - counts)[full]
        place = np.arange(len(words)) - np.repeat(firsts, counts[full])
        for k in range(2):
            powers = _powers(_PLACE[40 + k], int(counts.max()))
            out[full, k] = np.add.reduceat(mix(words + _PLACE[50 + k]) * powers[place], firsts)
    return out + counts[:, None].astype(np.uint64)
