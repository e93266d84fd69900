"""Text columns as flat numpy arrays: bytes, words, shingles and model walks.

Operators that must look at every word of every document call these helpers
inside ``mapInArrow``. A batch is cut into slices of bounded size, so memory
does not follow the number of rows in a batch; a single text longer than the
bound is one slice of its own and is processed whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
"""Text that a worker describes at once; hashing its words takes some forty times as much memory."""

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_MULTIPLIER = 0x5851F42D4C957F2D
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers: dict[str, np.ndarray] = {}


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows whose ``column`` holds about ``limit`` bytes at most."""
    sizes = np.diff(text_bytes(batch.column(column))[1])
    start, total = 0, 0
    for i, n in enumerate(sizes):
        if i > start and total + n > limit:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += int(n)
    if start < batch.num_rows:
        yield batch.slice(start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (nulls are empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so it adds no collisions)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(name: str, base: int, n: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[name] = table
    return table[:n]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of non-blank bytes, and the first word of each text (with an end)."""
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[:-1] = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    starts = np.flatnonzero((inside == 1) & ((before == 0) | edge))
    ends = np.flatnonzero((before == 1) & ((inside == 0) | edge))
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, A-Z lower-cased if wanted, and the first word of each text (with an end)."""
    starts, ends, first = word_spans(data, bounds)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.multiply((_LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1), _power_table("up", _MULTIPLIER, len(data)), out=total[1:])
    np.cumsum(total, out=total)
    words = (total[ends] - total[starts]) * _power_table("down", _INVERSE, len(data) + 1)[starts]
    return mix(words + (ends - starts).astype(np.uint64)), first


def shingles(words: np.ndarray, first: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text its distinct hashes of ``width`` successive words, sorted.

    A text of fewer words gives one hash of its whole sequence, one without words none.
    """
    joined = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    for k in range(width):
        joined = mix(joined + words[k : k + len(joined)] * np.uint64(0x9E3779B97F4A7C15 + 2 * k))
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= width:
            yield np.unique(joined[a : b - width + 1])
        elif b > a:
            short = np.uint64(b - a)
            for w in words[a:b]:
                short = mix(np.array([short]) * np.uint64(_MULTIPLIER) + w)[0]
            yield np.array([short], dtype=np.uint64)
        else:
            yield np.zeros(0, dtype=np.uint64)


def phrases(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words that start at each place, built from halves, quarters and so on."""
    found, length = None, 0
    power, span = words, 1
    while True:
        if width & span:
            rest = power[length:]
            found = rest if found is None else mix(found[: len(rest)] * np.uint64(_MULTIPLIER) + rest)
            length += span
        if length == width:
            return found
        power = mix(power[: len(power) - span] * np.uint64(_INVERSE) + power[span:]) if len(power) > span else power[:0]
        span *= 2


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """A list column with one numpy array per row."""
    offsets = np.zeros(len(values) + 1, dtype=np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.zeros(0, np.int64)
    if pa.types.is_int64(kind):
        flat = flat.astype(np.uint64).view(np.int64) if flat.dtype == np.uint64 else flat.astype(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=kind))


def windows(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into windows of ``length`` bytes: start, size and text number of each, longest first."""
    sizes = np.diff(bounds)
    counts = -(-sizes // length)
    owner = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = bounds[owner] + place * length
    width = np.minimum(length, bounds[owner + 1] - starts)
    order = np.argsort(-width, kind="stable")
    return starts[order], width[order], owner[order]
