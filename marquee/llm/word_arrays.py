"""Words and windows of many texts at once, as numpy arrays over an Arrow batch.

A string's hash is a polynomial over its bytes, taken from running sums, so the hash of any
word or window costs one subtraction and one multiplication.  Hashes have 64 bits; equal
strings always have equal hashes, and callers treat equal hashes as equal strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
#: Texts are taken in blocks of about so many bytes, which bounds the memory of a task; a
#: longer text makes a block of its own.
BLOCK_BYTES = 1 << 20
#: For steps that hold many arrays of a block at once.
SMALL_BLOCK_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
MIX = U64(0xD6E8FEB86659FD93)
BYTE_VALUES = np.random.Generator(np.random.PCG64(20240607)).integers(1, 2**63, 256, dtype=np.uint64)

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
SAME = np.arange(256, dtype=np.uint8)
LOWER = SAME.copy()
LOWER[ord("A"):ord("Z") + 1] += 32


class _Powers:
    """BASE**i and BASE**-i modulo 2**64, grown to the longest text seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, U64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            for name, factor in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
                steps = np.full(max(1 << n.bit_length(), SMALL_BLOCK_BYTES * 2), factor, U64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.up[:n + 1], self.down[:n + 1]


_POWERS = _Powers()


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> U64(32))) * MIX
    h = (h ^ (h >> U64(29))) * MIX
    return h ^ (h >> U64(32))


def window_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair of bounds."""
    n = len(values)
    up, down = _POWERS.upto(n)
    sums = np.zeros(n + 1, U64)
    np.cumsum(values * up[:n], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(U64))


def every_window(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of each ``width`` consecutive values."""
    n = len(values)
    up, down = _POWERS.upto(n)
    sums = np.zeros(n + 1, U64)
    np.cumsum(values * up[:n], out=sums[1:])
    h = sums[width:] - sums[:max(0, n - width + 1)]
    h *= down[:len(h)]
    h ^= h >> U64(32)
    h *= MIX
    h ^= h >> U64(29)
    return h


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values, in log2(width) passes."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


class Block(NamedTuple):
    """Some texts of a batch: their rows, joined bytes, and where each text begins and ends."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(texts: pa.Array | pa.ChunkedArray, most: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts in blocks; a missing text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        last = min(last, len(texts))
        yield Block(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """``bounds[i]:bounds[i + 1]`` are the words of the block's i-th text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def text_of_each(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def _slices(data: np.ndarray, separators: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of slices of about BLOCK_BYTES, each ending before a separator."""
    at = 0
    while at < len(data):
        end = at + BLOCK_BYTES
        while end < len(data) and not (found := separators[data[end:end + 4096]]).any():
            end += 4096
        end = min(len(data), end + int(found.argmax())) if end < len(data) else len(data)
        yield at, end
        at = end


def words_of(block: Block, separators: np.ndarray = WHITE_SPACE, letters: np.ndarray = SAME) -> Words:
    """The words between ``separators`` bytes, hashed after mapping bytes by ``letters``.

    A long text, which makes a block of its own, is worked in slices.
    """
    if len(block.offsets) > 2:
        return _words(block.data, block.offsets, separators, letters)
    parts = [(at, _words(block.data[at:end], np.array([0, end - at]), separators, letters))
             for at, end in _slices(block.data, separators)] or [(0, _words(block.data, block.offsets, separators, letters))]
    if len(parts) == 1:
        return parts[0][1]
    hashes = np.concatenate([w.hashes for _, w in parts])
    return Words(hashes, np.concatenate([w.starts + at for at, w in parts]),
                 np.concatenate([w.ends + at for at, w in parts]), np.array([0, len(hashes)]))


def _words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, letters: np.ndarray) -> Words:
    inside = ~separators[data]
    edges = np.zeros(len(inside) + 1, bool)
    edges[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
    starts = np.flatnonzero(inside & (~before | edges[:-1]))
    after = np.concatenate([inside[1:], [False]]) if len(inside) else inside
    ends = np.flatnonzero(inside & (~after | edges[1:])) + 1
    hashes = window_hashes(BYTE_VALUES[letters[data]], starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def whole_windows(bounds: np.ndarray, width: int, count: int) -> np.ndarray:
    """For each of ``count`` window starts, whether ``width`` units fit into the same text."""
    fits = np.zeros(count, bool)
    room = np.diff(bounds) - width + 1
    steps = np.zeros(count + 1, np.int64)
    full = room > 0
    np.add.at(steps, bounds[:-1][full], 1)
    np.add.at(steps, (bounds[:-1] + room)[full], -1)
    fits[:] = np.cumsum(steps)[:count] > 0
    return fits


def covered(starts: np.ndarray, width: int, count: int) -> np.ndarray:
    """Which of ``count`` units lie in a window of ``width`` that begins at one of ``starts``."""
    steps = np.zeros(count + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + width, -1)
    return np.cumsum(steps)[:count] > 0
