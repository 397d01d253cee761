"""Hash the words of whole Arrow batches with array arithmetic, without a Python loop per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
# Bytes are hashed in pieces of about this size, so that temporary arrays stay in the cache.
_PIECE = 1 << 18

# ASCII letters and digits and every byte of a multi-byte character make up words.
LETTERS_AND_DIGITS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
# Everything but tab, line feed, vertical tab, form feed, carriage return and space.
NOT_WHITE_SPACE = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])
# One fixed random value for each byte.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every output bit depends on every input bit."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts as one array, and where each text starts and the last ends."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    body = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body[offsets[0] : offsets[-1]], offsets - offsets[0]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, _PIECE + 1)
_INVERSE_POWERS = _powers(_INVERSE, _PIECE + 1)


def _runs(body: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words; a text's start always ends the word before it."""
    member = inside[body]
    before = np.empty_like(member)
    before[:1] = False
    before[1:] = member[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(body)]
    fresh = before.copy()
    fresh[cuts] = False
    starts = np.flatnonzero(member & ~fresh)
    ends_here = before & (~member)
    ends_here[cuts] |= before[cuts]
    ends = np.flatnonzero(ends_here)
    if len(member) and member[-1]:
        ends = np.append(ends, len(member))
    return starts, ends


def _span_hashes(body: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        stop = max(int(np.searchsorted(ends, low + _PIECE, side="right")), at + 1)
        high = int(ends[stop - 1])
        if high - low <= _PIECE:
            powers, inverse = _POWERS, _INVERSE_POWERS
        else:  # one word longer than a piece
            powers, inverse = _powers(_BASE, high - low + 1), _INVERSE_POWERS
        total = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[body[low:high]] * powers[: high - low], out=total[1:])
        s, e = starts[at:stop] - low, ends[at:stop] - low
        out[at:stop] = (total[e] - total[s]) * inverse[s]
        at = stop
    return mix(out + (ends - starts).astype(np.uint64))


def word_hashes(texts: pa.Array | pa.ChunkedArray, inside: np.ndarray = LETTERS_AND_DIGITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The 64-bit hash of every word, the words' lengths in bytes, and where each text's words start.

    ``inside`` says which bytes belong to words. The words of text i are those from the third
    result's entry i up to entry i + 1.
    """
    body, offsets = text_bytes(texts)
    starts, ends = _runs(body, offsets, inside)
    return _span_hashes(body, starts, ends), ends - starts, np.searchsorted(starts, offsets)


def word_spans(body: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word of the texts in ``body`` starts and ends, and its 64-bit hash; see ``text_bytes``."""
    starts, ends = _runs(body, offsets, inside)
    return starts, ends, _span_hashes(body, starts, ends)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and where each text's runs start.

    A text with fewer words, but at least one, has one run of all its words.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    row = np.repeat(np.arange(len(counts)), runs)
    first = bounds[:-1][row] + np.arange(len(row)) - out_bounds[:-1][row]
    last = bounds[1:][row]
    out = np.zeros(len(row), dtype=np.uint64)
    padded = np.append(words, np.zeros(size, dtype=np.uint64))
    for k in range(size):
        part = np.where(first + k < last, padded[first + k], np.uint64(k + 1))
        out = out * _BASE + part
    return mix(out), out_bounds


def distinct_by_text(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each text, and where each text's values start."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    fresh = np.ones(len(values), dtype=bool)
    fresh[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    return values[fresh], np.searchsorted(row[fresh], np.arange(len(bounds)))


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts in ``column`` take about ``most_bytes``, one row at least.

    Array arithmetic needs many times the memory of the texts; this bounds it.
    """
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(batch):
            stop = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + most_bytes, side="right")))
            yield batch.slice(at, stop - at)
            at = stop
