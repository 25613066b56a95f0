"""Word shingles of whole columns of text, hashed with array operations.

Words are maximal runs of characters other than space, tab, line feed, vertical tab, form feed and
carriage return, after lower-casing A-Z. A batch of texts is one byte buffer, so a word's hash is a
sum over its bytes and no Python loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
SPACES = np.array([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D], dtype=np.uint8)
IS_SPACE = np.isin(np.arange(256, dtype=np.uint8), SPACES)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the splitmix64 finaliser)."""
    x = values.astype(U64) + U64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary array without nulls, and each text's first byte."""
    texts = texts.cast(pa.large_binary()) if not pa.types.is_large_binary(texts.type) else texts
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def text_blocks(texts: pa.Array, most: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Row ranges that hold at most `most` bytes of text each; a longer text is a range of its own."""
    _, starts = buffer_of(texts)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(starts, starts[begin] + most, side="right")) - 1)
        yield begin, end
        begin = end


def run_hashes(
    data: np.ndarray, starts: np.ndarray, separator: np.ndarray, lower: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes between separators: a 64-bit hash and the first byte of each, and each text's first run."""
    inside = ~separator
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[starts[:-1][starts[:-1] < len(data)]] = False
    first = np.flatnonzero(inside & ~before)
    if not len(first):
        return np.zeros(0, dtype=U64), first, np.zeros(len(starts), dtype=np.int64)
    at = np.flatnonzero(inside)
    run_starts = np.searchsorted(at, first)
    lengths = np.diff(np.append(run_starts, len(at)))
    place = np.arange(len(at)) - np.repeat(run_starts, lengths)
    weights = mix(np.arange(lengths.max(), dtype=U64))
    letters = LOWER[data[at]] if lower else data[at]
    sums = np.add.reduceat((letters.astype(U64) + U64(1)) * weights[place], run_starts)
    return mix(sums), first, np.searchsorted(first, starts)


def word_hashes(data: np.ndarray, starts: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, of the lower-cased text where asked, and each text's first word."""
    hashes, _, bounds = run_hashes(data, starts, IS_SPACE[data], lower)
    return hashes, bounds


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, and each text's first one.

    A text of fewer than `width` words has one shingle, its whole word sequence; one without words
    has none.
    """
    words, bounds = word_hashes(*buffer_of(texts))
    counts = np.diff(bounds)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(counts)), sizes)
    start = np.arange(len(owner)) - np.repeat(ends - sizes, sizes) + np.repeat(bounds[:-1], sizes)
    length = np.minimum(counts, width)[owner]
    weights = mix(np.arange(1000, 1000 + width, dtype=U64)) | U64(1)
    padded = np.append(words, np.zeros(width, dtype=U64))
    total = length.astype(U64)
    for j in range(width):
        total = total + np.where(j < length, padded[start + j] * weights[j], U64(0))
    hashed = mix(total)
    order = np.lexsort((hashed, owner))
    hashed, owner = hashed[order], owner[order]
    fresh = np.ones(len(hashed), dtype=bool)
    fresh[1:] = (hashed[1:] != hashed[:-1]) | (owner[1:] != owner[:-1])
    return hashed[fresh], np.searchsorted(owner[fresh], np.arange(len(counts) + 1))
