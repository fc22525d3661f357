"""Vectorised hashing of words and windows over Arrow batches of texts.

The functions work on the UTF-8 bytes of many texts at once. A polynomial
prefix hash modulo 2^64 gives the hash of any run of symbols from two array
look-ups, so hashing every word or every window of a batch takes a fixed
number of NumPy passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_SYMBOLS = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)

#: Byte classes: 0 separates tokens, every change of class starts a new token.
WORD_CLASSES = np.ones(256, np.uint8)
WORD_CLASSES[[9, 10, 11, 12, 13, 32]] = 0
PUNCTUATED_CLASSES = WORD_CLASSES.copy()
PUNCTUATED_CLASSES[[i for i in range(33, 127) if not chr(i).isalnum()]] = 2

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def run_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``symbols[start:end]``; equal runs have equal hashes wherever they stand."""
    power, inverse = _power_tables(len(symbols) + 1)
    prefix = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * power[:-1], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * inverse[starts])


def window_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` symbols."""
    starts = np.arange(max(0, len(symbols) - size + 1))
    return run_hashes(symbols, starts, starts + size)


def byte_symbols(data: np.ndarray) -> np.ndarray:
    return _SYMBOLS[data]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every window of ``width`` values, in two passes over blocks."""
    n = len(values)
    if n < width:
        return values[:0]
    top = np.iinfo(values.dtype).max
    blocks = np.full(-(-n // width) * width, top, values.dtype)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[: n - width + 1], forward[width - 1 : n])


def text_chunks(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with their texts as one byte array and its offsets (one more than rows).

    A slice holds about ``limit`` bytes of text and at least one row, so memory
    follows the longest text and not the batch. A null text is empty.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_binary())
        if not len(texts):
            continue
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
            yield batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            first = last


def tokens(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of the tokens, and the number of the first token of each text (one more than texts)."""
    kind = classes[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    edges = np.flatnonzero(change)
    inside = kind[edges[:-1]] > 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = WORD_CLASSES, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every token, and the number of the first token of each text."""
    starts, ends, first = tokens(data, offsets, classes)
    return run_hashes(_SYMBOLS[LOWER[data] if lower else data], starts, ends), first


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word windows that lie in one text, and the number of the first of each text.

    A text with fewer words than a window has its whole word sequence as its
    only shingle; a text without words has none.
    """
    count = np.diff(first)
    number = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    bounds = np.concatenate([[0], np.cumsum(number)])
    starts = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - first[:-1], number)
    return run_hashes(hashes, starts, starts + np.repeat(np.minimum(count, size), number)), bounds
