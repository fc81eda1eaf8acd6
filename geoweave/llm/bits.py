"""Bit filters over 64-bit hashes, built by all tasks together and small enough to send to each.

A filter has a fixed number of bits. One that fills up answers "maybe" more often, so whoever uses
it must confirm a hit; nothing is ever missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK = 1 << 16  # bytes of a filter in one row
SCHEMA = "block int, once binary, again binary"


def places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each hash in a filter of ``bits`` bits (a power of two)."""
    mask = np.uint64(bits - 1)
    return hashes & mask, (hashes >> np.uint64(32)) * np.uint64(0x9E3779B1) >> np.uint64(7) & mask


def _filled(hashes: np.ndarray, bits: int) -> np.ndarray:
    flags = np.zeros(bits, dtype=bool)
    for at in places(hashes, bits):
        flags[at] = True
    return np.packbits(flags, bitorder="little")


def contains(filled: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the filter."""
    found = np.ones(len(hashes), dtype=bool)
    for at in places(hashes, len(filled) * 8):
        found &= (filled[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return found


def task_filters(seen: list[np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    """Rows of one task's two filters: hashes it saw, and hashes it saw at least twice.

    Blocks are compressed, so a small task sends little however large the filter is.
    """
    hashes, count = np.unique(np.concatenate(seen or [np.zeros(0, dtype=np.uint64)]), return_counts=True)
    if not len(hashes):
        return
    filters = [_filled(h, bits).reshape(-1, min(BLOCK, bits // 8)) for h in (hashes, hashes[count > 1])]
    once, again = ([pa.compress(block, codec="lz4", asbytes=True) for block in f] for f in filters)
    yield pa.RecordBatch.from_arrays([pa.array(range(len(once)), pa.int32()), pa.array(once, pa.binary()), pa.array(again, pa.binary())], names=["block", "once", "again"])


def seen_again(filters: DataFrame, bits: int) -> np.ndarray:
    """The filter of hashes seen at least twice over all tasks' filters (``bits`` / 8 bytes)."""
    size = min(BLOCK, bits // 8)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for block, *sent in zip(*batch.columns, strict=True):
                o, a = (np.frombuffer(pa.decompress(x.as_buffer(), decompressed_size=size, codec="lz4"), dtype=np.uint8) for x in sent)
                once, again = done.setdefault(block.as_py(), (np.zeros(size, dtype=np.uint8), np.zeros(size, dtype=np.uint8)))
                again |= a | (once & o)
                once |= o
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(done, pa.int32()), pa.array([again.tobytes() for _, again in done.values()], pa.binary())], names=["block", "again"])

    out = np.zeros(bits // 8, dtype=np.uint8)
    for r in filters.repartition("block").mapInArrow(merged, "block int, again binary").collect():
        out[r.block * size : (r.block + 1) * size] = np.frombuffer(r.again, dtype=np.uint8)
    return out
