"""64-bit hashes of words and word shingles for whole Arrow string columns.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and carriage
return (or, if asked for, ASCII punctuation), with A-Z lower-cased. All functions work on the UTF-8 bytes with numpy, a few megabytes
and two thousand rows at most at a time, so that memory depends neither on how many rows a batch holds nor on how short they are. A longer
text is read in parts that end between words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000
CHUNK_ROWS = 2000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BYTES = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_POWERS = np.multiply.accumulate(np.full(256, _BASE, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64 bits)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(longest: int) -> np.ndarray:
    if longest <= len(_POWERS):
        return _POWERS
    return np.multiply.accumulate(np.full(longest, _BASE, np.uint64))


def byte_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for chunks of whole rows of a string column; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        last = min(last, first + CHUNK_ROWS)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def hashed_words(texts: pa.Array, punctuation: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, word hashes, bounds) for chunks of rows of a string column.

    The words of the chunk's row ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``; null texts have none.
    Without ``punctuation``, only ASCII letters and digits and all other scripts make words.
    """
    for first, data, offsets in byte_chunks(texts):
        if len(data) <= CHUNK_BYTES:
            yield first, *_words(data, offsets, punctuation)
        else:  # one long text
            parts = [_words(part, np.array([0, len(part)]), punctuation)[0] for part in _between_words(data)]
            yield first, np.concatenate(parts), np.array([0, sum(map(len, parts))])


def _between_words(data: np.ndarray) -> Iterator[np.ndarray]:
    """Parts of a long text; each but the last ends with a blank or another break."""
    begin = 0
    while begin < len(data):
        end = begin + CHUNK_BYTES
        while end < len(data) and data[end - 1] != 32 and not 9 <= data[end - 1] <= 13:
            end += 1
        yield data[begin:end]
        begin = end


def _words(data: np.ndarray, offsets: np.ndarray, punctuation: bool) -> tuple[np.ndarray, np.ndarray]:
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    if not punctuation:
        inside = _WORD_BYTES[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[rows] = inside[rows]  # a word never runs on into the next row
    at = np.flatnonzero(inside)
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    first = np.flatnonzero(begins[at])
    lengths = np.diff(np.append(first, len(at)))
    place = np.arange(len(at)) - np.repeat(first, lengths)
    terms = (data[at].astype(np.uint64) + np.uint64(1)) * _powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(terms, first)), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, repeats included, and their bounds by row.

    A row with fewer words has its whole sequence as its one shingle; a row without words has none.
    """
    counts = np.diff(bounds)
    runs = np.maximum(counts - size + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(runs)])
    rows = np.repeat(np.arange(len(counts)), runs)
    at = bounds[rows] + np.arange(ends[-1]) - ends[rows]
    left = bounds[rows + 1] - at
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        word = words[np.minimum(at + k, len(words) - 1)] if len(words) else out
        out = np.where(left > k, mix(out * _BASE + word + np.uint64(k + 1)), out)
    return out, ends
