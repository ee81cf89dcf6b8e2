"""Words, word codes and rolling fingerprints of whole batches of text, computed with numpy.

A batch is held as one run of UTF-8 bytes with a newline after each text, so that nothing found in
it can reach over the end of a text.  A null text has no bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A batch is handled in slices of about this many bytes; the arrays built for one take some
# forty times as much.
SLICE_BYTES = 1 << 20

# Powers for fingerprints are kept for lengths that are multiples of this.
GRAIN = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_WORD = re.compile(rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+")

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Bytes:
    """The bytes of some texts; text i lies at ``bounds[i]:bounds[i + 1] - 1``."""

    data: np.ndarray
    bounds: np.ndarray


def join_texts(texts: pa.Array | pa.ChunkedArray) -> Bytes:
    """Concatenate texts, each followed by a newline."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(lengths + 1)])
    if not len(texts):
        return Bytes(np.empty(0, np.uint8), bounds)
    after, end = (pa.scalar(x, pa.large_binary()) for x in (b"", b"\n"))
    joined = pc.binary_join_element_wise(texts, after, end)
    _, offsets, data = joined.buffers()
    first = np.frombuffer(offsets, np.int64)[joined.offset]
    return Bytes(np.frombuffer(data, np.uint8)[first : first + bounds[-1]], bounds)


def slice_bounds(texts: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of texts that hold about ``most`` bytes together, as (first, count); a longer text is alone."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64) + 1)
    start, base = 0, 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, base + most, side="right")))
        yield start, stop - start
        start, base = stop, int(ends[stop - 1])


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The same runs, as arrays."""
    return (texts.slice(start, count) for start, count in slice_bounds(texts, most))


def word_runs(text: bytes, most: int = 4 * SLICE_BYTES) -> Iterator[list[bytes]]:
    """The words between white space, in lists from stretches of about ``most`` bytes."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + most)
        stop = space.start() if space else len(text)
        yield text[start:stop].split()
        start = stop


def stretches(text: bytes, most: int, words: int) -> Iterator[tuple[bytes, int]]:
    """Parts of a long text cut at white space, each with its own length and the next ``words`` words after it."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + most)
        stop = after = space.start() if space else len(text)
        for _ in range(words):
            word = _WORD.match(text, after)
            after = word.end() if word else len(text)
        yield text[start:after], stop - start
        start = stop


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


@lru_cache(maxsize=1)
def _word_bytes() -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to a word, and each byte's value with A-Z taken as a-z."""
    inside = np.zeros(256, bool)
    inside[0x80:] = True
    for first, last in ("09", "az", "AZ"):
        inside[ord(first) : ord(last) + 1] = True
    values = _byte_values().copy()
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return inside, values


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    rise, fall = np.full(size, _BASE, np.uint64), np.full(size, _BASE_INVERSE, np.uint64)
    rise[0] = fall[0] = 1
    return np.cumprod(rise), np.cumprod(fall)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal and different ones different."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in rising order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


class Fingerprints:
    """64-bit fingerprints of any stretch of a run of bytes, from running sums."""

    def __init__(self, data: np.ndarray, values: np.ndarray | None = None):
        size = -(-(len(data) + 1) // GRAIN) * GRAIN
        rise, self._fall = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_byte_values() if values is None else values)[data] * rise[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._fall[starts])

    def windows(self, width: int) -> np.ndarray:
        """The fingerprint of each stretch of ``width`` bytes, by its start."""
        count = max(0, len(self._sums) - width)
        return mix((self._sums[width:] - self._sums[:count]) * self._fall[:count])


@dataclass
class Words:
    """The words of some texts in order; text i has the words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


def words_of(texts: Bytes) -> Words:
    """Runs of letters, digits and non-ASCII characters; A-Z counts as a-z in their 64-bit codes."""
    inside, values = _word_bytes()
    edges = np.flatnonzero(np.diff(inside[texts.data].view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    codes = Fingerprints(texts.data, values).of(starts, ends)
    return Words(starts, ends, codes, np.searchsorted(starts, texts.bounds))


def shingles_of(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints of ``width`` consecutive words per text, in rising order, and their bounds.

    A text of fewer words, but not none, has one shingle: all its words.
    """
    counts = np.diff(words.bounds)
    total = len(words.codes)
    sums = np.zeros(total, np.uint64)
    used = np.repeat(np.minimum(counts, width), counts)
    for k in range(width):
        part = words.codes[k:] * np.uint64((_BASE * (2 * k + 3) ** 9) % (1 << 64) | 1)
        sums[: total - k] += np.where(used[: total - k] > k, part, np.uint64(0))
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(total) - np.repeat(words.bounds[:-1], counts)
    keep = place <= np.repeat(np.maximum(counts - width, 0), counts)
    text, sums = text[keep], mix(sums[keep])
    order = np.argsort(sums, kind="stable")
    order = order[np.argsort(text[order], kind="stable")]
    text, sums = text[order], sums[order]
    first = np.ones(len(sums), bool)
    first[1:] = (sums[1:] != sums[:-1]) | (text[1:] != text[:-1])
    text, sums = text[first], sums[first]
    return sums, np.searchsorted(text, np.arange(len(counts) + 1))
