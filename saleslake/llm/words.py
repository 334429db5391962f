"""Word and shingle hashes of whole Arrow batches of text.

The hashes are computed over the batch's UTF-8 bytes with numpy, so no Python
object is made per word.  They depend on the text alone: every task, executor
and run gives a word the same 64-bit value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWER]

# White space is the space and the five control characters from tab to carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Letters: ASCII letters and every byte of a longer UTF-8 sequence.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all of its bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; sorting integers is much faster than hashing them."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def byte_slices(
    texts: pa.Array, most: int = SLICE_BYTES, most_rows: int = 1 << 20
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about ``most`` bytes; a null is an empty text.

    A text longer than ``most`` is a run of its own: texts are never cut.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
        stop = min(stop, row + most_rows)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def take_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, up to ``length``."""
    global _powers, _inverses
    if len(_powers) < length + 1:
        size = max(length, SLICE_BYTES) + 1
        steps = np.full(size, _BASE, dtype=np.uint64)
        steps[0] = 1
        tables = [np.multiply.accumulate(steps)]
        steps[1:] = np.uint64(pow(int(_BASE), -1, 2**64))
        tables.append(np.multiply.accumulate(steps))
        if length > 4 * SLICE_BYTES:  # one huge text: do not keep its tables
            return tables[0], tables[1]
        _powers, _inverses = tables
    return _powers, _inverses


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word of a slice, and for each text the index of its first word.

    ``inside`` tells for each byte value whether it belongs to a word.  The third
    array has one entry more than there are texts.
    """
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    word = inside[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    edges = offsets[offsets < len(data)]
    begins[edges] = word[edges]
    ends = word.copy()
    ends[:-1] &= ~word[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] = word[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, ignore_case: bool = True) -> np.ndarray:
    """64-bit hash of each span of bytes; with ``ignore_case``, A-Z are taken as a-z."""
    if not len(starts):
        return np.empty(0, np.uint64)
    powers, inverses = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    values = _LOWER_VALUES if ignore_case else _BYTE_VALUES
    np.cumsum(values[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes of ``size`` words.

    A text of fewer words is one shingle of all its words; one without words has none.
    """
    weights = mix(np.arange(1, size + 1, dtype=np.uint64) * _BASE) | np.uint64(1)
    runs = max(0, len(words) - size + 1)
    shingles = np.zeros(runs, dtype=np.uint64)
    for k in range(size):
        shingles += words[k : k + runs] * weights[k]
    shingles = mix(shingles)
    sets = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin >= size:
            sets.append(distinct(shingles[begin : end - size + 1]))
        elif end > begin:
            short = (words[begin:end] * weights[: end - begin]).sum(dtype=np.uint64) + np.uint64(end - begin)
            sets.append(mix(np.array([short], dtype=np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
