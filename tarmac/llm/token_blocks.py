"""Patched frame-of-reference coding of integer streams.

Ids are cut into blocks. A block stores its minimum and every id's distance from it, packed at the
width that holds most of them (a percentile); the few larger distances are kept whole in an exception
list. A segment's header gives each block's minimum, width and start, so any block can be decoded
alone. Distances are packed by bit planes: bit ``k`` of all ids of a block lies together, which numpy
packs and unpacks for all blocks of one width at once.

Layout, little-endian: ids (u64), blocks (u32), exceptions (u32); per block minimum (u32), start of
its planes in the payload (u32) and width (u8); the payload; per exception its place in the segment
(u32) and distance (u32).
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 512
_HEAD = struct.Struct("<QII")


def encode(ids: np.ndarray, percentile: float = 98.0) -> bytes:
    """One segment for up to 2**32 unsigned 32-bit ids."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    padded = np.empty(blocks * BLOCK, np.uint32)
    padded[:n], padded[n:] = ids, ids[-1] if n else 0
    table = padded.reshape(blocks, BLOCK)
    low = table.min(axis=1) if blocks else np.zeros(0, np.uint32)
    gap = table - low[:, None]
    rank = min(BLOCK - 1, int(BLOCK * percentile / 100))
    usual = np.partition(gap, rank, axis=1)[:, rank] if blocks else low
    width = np.ceil(np.log2(usual.astype(np.float64) + 1)).astype(np.uint8)
    over = (gap.astype(np.uint64) >> width[:, None].astype(np.uint64)) > 0
    places = np.flatnonzero(over).astype("<u4")
    beyond = gap[over].astype("<u4")
    size = width.astype(np.int64) * (BLOCK // 8)
    start = np.cumsum(size) - size
    payload = np.zeros(int(size.sum()), np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == w)
        planes = np.stack([np.packbits((gap[rows] >> np.uint32(k)).astype(np.uint8) & 1, axis=1) for k in range(w)], axis=1)
        payload[start[rows][:, None] + np.arange(w * BLOCK // 8)] = planes.reshape(len(rows), -1)
    return b"".join([_HEAD.pack(n, blocks, len(places)), low.astype("<u4").tobytes(), start.astype("<u4").tobytes(),
                     width.tobytes(), payload.tobytes(), places.tobytes(), beyond.tobytes()])


def decode(data: bytes) -> np.ndarray:
    """The ids of a segment."""
    n, blocks, exceptions = _HEAD.unpack_from(data)
    at = _HEAD.size
    low = np.frombuffer(data, "<u4", blocks, at)
    start = np.frombuffer(data, "<u4", blocks, at + 4 * blocks).astype(np.int64)
    width = np.frombuffer(data, np.uint8, blocks, at + 8 * blocks)
    at += 9 * blocks
    payload = np.frombuffer(data, np.uint8, int(width.astype(np.int64).sum()) * (BLOCK // 8), at)
    at += len(payload)
    gap = np.zeros((blocks, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == w)
        planes = payload[start[rows][:, None] + np.arange(w * BLOCK // 8)].reshape(len(rows), w, BLOCK // 8)
        part = np.zeros((len(rows), BLOCK), np.uint32)
        for k in range(w):
            part |= np.unpackbits(planes[:, k], axis=1).astype(np.uint32) << np.uint32(k)
        gap[rows] = part
    flat = gap.reshape(-1)
    flat[np.frombuffer(data, "<u4", exceptions, at)] = np.frombuffer(data, "<u4", exceptions, at + 4 * exceptions)
    return (gap + low[:, None]).reshape(-1)[:n]
