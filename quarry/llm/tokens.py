"""Vectorised splitting and hashing of text inside Arrow batches.

The operators of this package look at every word of every document. Doing
that with Python strings costs about a microsecond a word; here a block of
documents is split and hashed with a handful of array operations on its bytes
instead. Blocks are bounded in bytes, so a batch of long documents never
multiplies the memory of a task; only one text longer than a block is held
alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_SEGMENT = 1 << 16

# Words are runs of anything but a space or the control characters 9 to 13.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, *range(9, 14)]] = True

# Also splits at ASCII punctuation, so that "word," and "word" are the same.
PUNCTUATION = WHITE_SPACE.copy()
PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
AS_IS = np.arange(256, dtype=np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """base**0 .. base**(length - 1) modulo 2**64, kept for the next block."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        steps = np.full(max(length, _SEGMENT + 1), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def chain(codes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` neighbouring codes, in order."""
    n = max(0, len(codes) - length + 1)
    out = codes[:n].copy()
    for k in range(1, length):
        out = mix(out * np.uint64(_BASE) + codes[k : k + n])
    return out


@dataclass
class Tokens:
    """The tokens of neighbouring rows of a batch, in reading order.

    ``bounds[i]:bounds[i + 1]`` are the tokens of row ``first + i``; ``start``
    and ``end`` are byte positions in ``data``, where that row's text begins at
    ``offsets[i]``.
    """

    first: int
    bounds: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    codes: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def row_of_token(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.bounds))

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``length`` tokens within a row, and their row bounds."""
        sizes = np.maximum(np.diff(self.bounds) - length + 1, 0)
        hashes = chain(self.codes, length)
        inside = np.zeros(len(self.codes) + 1, np.int64)
        np.add.at(inside, self.bounds[:-1], (sizes > 0).astype(np.int64))
        np.add.at(inside, self.bounds[:-1] + sizes, -(sizes > 0).astype(np.int64))
        keep = np.cumsum(inside)[: len(hashes)] > 0
        return hashes[keep], np.concatenate([[0], np.cumsum(sizes)])


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of data[start:end] for each span; spans ascend and do not overlap."""
    out = np.empty(len(start), np.uint64)
    done = 0
    while done < len(start):
        base = int(start[done])
        upto = max(done + 1, int(np.searchsorted(end, base + _SEGMENT, "right")))
        a, b = start[done:upto] - base, end[done:upto] - base
        part = data[base : int(end[upto - 1])]
        terms = (part.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(part))[: len(part)]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(terms, out=sums[1:])
        out[done:upto] = (sums[b] - sums[a]) * _power_table(_INVERSE, len(part))[a]
        done = upto
    return mix(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and UTF-8 bytes of a string column; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return at, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def token_blocks(
    column: pa.Array,
    breaks: np.ndarray = WHITE_SPACE,
    fold: np.ndarray = LOWER,
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[Tokens]:
    """Split every text of a string column, block by block.

    ``breaks`` marks the bytes between tokens and ``fold`` maps each byte
    before hashing (by default A-Z to lower case).
    """
    at, data = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + block_bytes, "right")) - 1)
        offsets = at[first : last + 1] - at[first]
        raw = data[at[first] : at[last]]
        gap = breaks[raw]
        edge = np.zeros(len(raw) + 1, bool)
        edge[offsets] = True
        inside = ~gap
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= gap[:-1] | edge[1:-1]
        ends[:-1] &= gap[1:] | edge[1:-1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        folded = fold[raw]
        yield Tokens(first, np.searchsorted(start, offsets), offsets, raw, start, end, hash_spans(folded, start, end))
        first = last
