"""Words of Arrow text columns as 64-bit fingerprints, computed in numpy.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. ASCII capitals count as lower case. The
fingerprint depends on the word alone, so equal words have equal
fingerprints in every task and every run. Different words share one with a
chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20     # text hashed at a time, so that scratch arrays stay small
SLICE_BYTES = 4 << 20     # text of a batch that is handled at a time

_SPACES = np.frombuffer(b" \t\n\v\f\r", np.uint8)
_IS_SPACE = np.isin(np.arange(256), _SPACES)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers; different seeds give unrelated results."""
    x = values + np.uint64((seed * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    codes = np.arange(256)
    codes[65:91] += 32
    values = mix(codes.astype(np.uint64), 1)
    values[_IS_SPACE] = 0
    return values


_BYTE_VALUES = _byte_values()
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _ensure_powers(size: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < size:
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps = np.full(size, _BASE_INVERSE, np.uint64)
        steps[0] = 1
        _inverse_powers = np.multiply.accumulate(steps)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset where each text begins (one more at the end); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _cut(is_space: np.ndarray, begin: int) -> int:
    """End of the piece that starts at ``begin``: just past a space, or the end of the bytes."""
    size = PIECE_BYTES
    while begin + size < len(is_space):
        spaces = np.flatnonzero(is_space[begin:begin + size])
        if len(spaces):
            return begin + int(spaces[-1]) + 1
        size *= 2
    return len(is_space)


def word_fingerprints(texts: pa.Array, breaks: np.ndarray = _IS_SPACE,
                      prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words in order, and for each text the index of its first word (one more at the end).

    ``breaks`` says for each byte value whether it separates words; white
    space does by default. With ``prefix`` only that many first bytes of a
    word count.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    is_space = breaks[data]
    begins = ~is_space
    begins[1:] &= is_space[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] |= ~is_space[first]
    starts = np.flatnonzero(begins)
    found, begin = [], 0
    while begin < len(data):
        end = _cut(is_space, begin)
        own = starts[np.searchsorted(starts, begin):np.searchsorted(starts, end)] - begin
        if len(own):
            _ensure_powers(end - begin)
            terms = _BYTE_VALUES[data[begin:end]] * _powers[:end - begin]
            terms[is_space[begin:end]] = 0
            if prefix is None:
                sums = np.add.reduceat(terms, own)
            else:
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
                sums = total[np.minimum(own + prefix, np.append(own[1:], end - begin))] - total[own]
            found.append(mix(sums * _inverse_powers[own]))
        begin = end
    words = np.concatenate(found) if found else np.empty(0, np.uint64)
    return words, np.searchsorted(starts, offsets)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` bytes of text, or of one row where its text is longer."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + size, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end
