"""Words and shingles of whole Arrow string columns as NumPy hash arrays.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``, with A-Z lower-cased. Texts
are hashed straight from the column's buffer, in pieces cut at white space, so memory follows the
piece and not the text. Hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 18
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
SIGNS = np.arange(256) < 128  # ASCII characters other than letters and digits, white space included
for _first, _last in ("09", "AZ", "az"):
    SIGNS[ord(_first) : ord(_last) + 1] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RNG = np.random.Generator(np.random.PCG64(20240611))
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_STEP = np.uint64(0x9E3779B97F4A7C13)
_STEP_INV = np.uint64(pow(0x9E3779B97F4A7C13, -1, 2**64))
_PLACES = _RNG.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    up = _powers(_STEP, PIECE + 1)
    down = _powers(_STEP_INV, PIECE + 1)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The shared tables, or larger ones for a single word longer than a piece."""
        if n <= len(cls.up):
            return cls.up, cls.down
        return _powers(_STEP, n), _powers(_STEP_INV, n)


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; null reads as the empty text."""
    column = pc.fill_null(column, "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or not len(ends):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def _pieces(data: np.ndarray, breaks: np.ndarray) -> Iterator[tuple[int, int]]:
    at = 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        while end < len(data) and not breaks[data[end]]:
            gap = breaks[data[end : end + 4096]]
            end += int(gap.argmax()) if gap.any() else len(gap)
        yield at, end
        at = end


def words(column: pa.Array, heads: tuple[int, ...] = (), breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, starts, ends, first): every word of a column, its byte span in the column's
    buffer, and for each text the index of its first word (one entry more than texts).

    With ``heads``, hashes has a row for the whole word and one for its first k bytes for each k.
    ``breaks`` says for each byte whether it separates words: white space, or ``SIGNS`` as well.
    """
    data, offsets = string_buffers(column)
    hashes, starts, ends = [], [], []
    for a, b in _pieces(data, breaks):
        piece = data[a:b]
        word = ~breaks[piece]
        cut = np.zeros(b - a + 1, dtype=bool)
        cut[offsets[np.searchsorted(offsets, a) : np.searchsorted(offsets, b)] - a] = True
        begin = word.copy()
        begin[1:] &= ~word[:-1] | cut[1:-1]
        stop = word.copy()
        stop[:-1] &= ~word[1:] | cut[1:-1]
        s, e = np.flatnonzero(begin), np.flatnonzero(stop) + 1
        up, down = _Powers.of(b - a + 1)
        sums = np.zeros(b - a + 1, dtype=np.uint64)
        np.cumsum(_BYTE[piece] * up[: b - a], out=sums[1:])
        own = [mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))]
        for k in heads:
            to = np.minimum(s + k, e)
            own.append(mix((sums[to] - sums[s]) * down[s] ^ np.uint64(k << 40)))
        hashes.append(np.stack(own) if heads else own[0])
        starts.append(s + a)
        ends.append(e + a)
    if not hashes:
        none = np.zeros(0, dtype=np.int64)
        empty = np.zeros((1 + len(heads), 0) if heads else 0, dtype=np.uint64)
        return empty, none, none, np.zeros(len(offsets), dtype=np.int64)
    s = np.concatenate(starts)
    return np.concatenate(hashes, axis=-1), s, np.concatenate(ends), np.searchsorted(s, offsets)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(values, first): the shingles of ``size`` words of each text in order, repeats included.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    """
    count = np.diff(first)
    n = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], n)
    total = np.zeros(len(at), dtype=np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    for k in range(size):
        total += padded[at + k] * _PLACES[k]
    for t in np.flatnonzero((count > 0) & (count < size)):
        own = hashes[first[t] : first[t + 1]]
        total[begin[t]] = (own * _PLACES[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(total), begin


def slices(batch: pa.RecordBatch, text: str, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts hold about ``limit`` bytes together; a longer text comes alone."""
    size = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), dtype=np.int64)
    at, total = 0, 0
    for i, n in enumerate(size):
        if i > at and total + n > limit:
            yield batch.slice(at, i - at)
            at, total = i, 0
        total += n
    if at < len(size):
        yield batch.slice(at)
