"""Hashes of words and word shingles, computed for whole batches of texts at once.

Words are the runs of bytes other than ASCII white space in UTF-8, with A-Z
lower-cased; no other letter changes.  The value of a hash depends on the words
alone, so it is the same in every process and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in groups of about so many bytes; a longer text is a group of its own.
GROUP_BYTES = 1 << 18
#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
BYTE_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse, modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, 2 * GROUP_BYTES)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column end to end, and the offsets of its texts (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), offsets


def groups(offsets: np.ndarray, size: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Cut texts into runs of about ``size`` bytes, as first and last-plus-one index."""
    first, n = 0, len(offsets) - 1
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        end = min(max(end, first + 1), n)
        yield first, end
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of the texts; returns the hashes and the offsets of each text's words."""
    begin = int(offsets[0])
    data, bounds = data[begin : int(offsets[-1])], offsets - begin
    n = len(data)
    if not n:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    inside = ~IS_SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < n)]  # no word runs on into the next text
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    up, down = _powers(n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * up, out=sums[1:])
    hashes = (sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64)
    return mix(hashes), np.searchsorted(first, bounds)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words of each text, repeats included.

    A text with fewer words gives one hash, of its whole word sequence; a text
    without words gives none.
    """
    counts = np.diff(offsets)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(bounds[-1], dtype=np.uint64)
    owner = np.repeat(np.arange(len(counts)), sizes)
    at = np.arange(len(out)) - bounds[owner] + offsets[owner]
    length = np.minimum(counts[owner], width)
    for step in range(width):
        used = length > step
        if used.all():
            out = mix(out * np.uint64(BASE) + words[at + step])
        else:
            out[used] = mix(out[used] * np.uint64(BASE) + words[at[used] + step])
    return out, bounds


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, its distinct shingle hashes in ascending order."""
    data, offsets = utf8(column)
    for first, end in groups(offsets):
        hashes, bounds = shingle_hashes(*word_hashes(data, offsets[first : end + 1]), width)
        for i in range(end - first):
            yield np.unique(hashes[bounds[i] : bounds[i + 1]])
