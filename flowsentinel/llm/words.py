"""Words of whole Arrow text columns as numpy arrays of positions and 64-bit hashes.

A text column is one byte buffer with offsets, so word bounds and hashes are
computed for all its texts at once, without a Python object per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of words made of letters, digits and everything outside ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Bytes of words that end only at ASCII white space.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes hashed at once; a single longer word is digested on its own.
SPAN = 1 << 18


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


_BASE = 0x9E3779B97F4A7C15
_CODE = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_CODE[0x41:0x5B] = _CODE[0x61:0x7B]  # A-Z hash as a-z


def _powers(base: int) -> np.ndarray:
    steps = np.full(SPAN, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWER, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def text_chunks(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` with at most ``most_bytes`` bytes each, or one row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    row, done = 0, 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(sizes, done + most_bytes, "right")))
        yield row, end
        row, done = end, int(sizes[end - 1])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins, with the end last; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    begins = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    found = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return found[begins[0] : begins[-1]], begins - begins[0]


def word_bounds(data: np.ndarray, begins: np.ndarray, of_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; no word spans two texts."""
    inside = of_word[data]
    cut = begins[(begins > 0) & (begins < len(data))]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[cut] = inside[cut]
    last[cut - 1] = inside[cut - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, A-Z taken as a-z."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        at = starts[i]
        if ends[i] - at > SPAN:
            out[i] = int.from_bytes(hashlib.blake2b(data[at : ends[i]].tobytes().lower(), digest_size=8).digest(), "little")
            i += 1
            continue
        j = int(np.searchsorted(ends, at + SPAN, "right"))
        sums = _CODE[data[at : ends[j - 1]]]
        sums *= _POWER[: len(sums)]
        np.cumsum(sums, out=sums)
        s, e = starts[i:j] - at, ends[i:j] - at
        before = sums[s - 1]
        before[0] = 0  # the first word starts the span
        out[i:j] = _mix((sums[e - 1] - before) * _INVERSE[s])
        i = j
    return out


def hash_words(words: list[str]) -> np.ndarray:
    """The hashes :func:`word_hashes` gives to these words."""
    data, begins = text_bytes(pa.array(words, pa.string()))
    return word_hashes(data, begins[:-1], begins[1:])


def words_per_text(starts: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Index of each text's first word, with the number of all words last."""
    return np.searchsorted(starts, begins, "left")
