"""Words of whole texts as NumPy arrays: where they lie, and 64-bit hashes of words and of word windows.

A batch of texts is looked at as one run of UTF-8 bytes, so no Python object is made per word. Hashes are
polynomials modulo 2**64 taken from running sums, which gives the hash of any span in constant time; the same
words give the same hash on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that belong to a word, by byte value: everything but blank and the control characters tab to return.
PLAIN = np.ones(256, bool)
PLAIN[[0x20, *range(0x09, 0x0E)]] = False
#: Letters A-Z, a-z, digits and every byte outside ASCII.
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Byte values with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BLOCK = 1 << 18
_SLICE_BYTES = 1 << 19


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@lru_cache(maxsize=8)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def run(b: int) -> np.ndarray:
        out = np.full(n, b, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return run(_BASE), run(pow(_BASE, -1, 2**64))


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair; starts and ends both ascend."""
    out = np.empty(len(start), np.uint64)
    lo = 0
    while lo < len(start):
        hi = max(lo + 1, int(np.searchsorted(end, start[lo] + _BLOCK, side="right")))
        at = start[lo]
        part = values[at : end[hi - 1]]
        up, down = _powers(max(_BLOCK, 1 << int(len(part)).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=sums[1:])
        out[lo:hi] = (sums[end[lo:hi] - at] - sums[start[lo:hi] - at]) * down[start[lo:hi] - at]
        lo = hi
    return mix(out)


class Words:
    """The words of some texts.

    ``start`` and ``end`` are byte positions in ``data``; the words of text i are those from ``first[i]`` to
    ``first[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray):
        self.data, self.offsets = data, offsets
        inside = word_bytes[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(_BYTE_VALUES[self.data], self.start, self.end)

    def windows(self, size: int) -> np.ndarray:
        """Numbers of the words at which a window of ``size`` words of one text starts."""
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(self.start))
        return np.flatnonzero(left >= size)

    def kept_text(self, i: int, keep: np.ndarray) -> bytes:
        """Text i's words that ``keep`` marks, joined by one space."""
        lo, hi = self.first[i], self.first[i + 1]
        raw = self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()
        at = self.offsets[i]
        pick = np.flatnonzero(keep[lo:hi]) + lo
        return b" ".join([raw[a:b] for a, b in zip((self.start[pick] - at).tolist(), (self.end[pick] - at).tolist())])


def window_hashes(hashes: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each start."""
    return span_hashes(hashes, start, start + size)


def slices(column: pa.Array, fold_case: bool = False, word_bytes: np.ndarray = PLAIN) -> Iterator[tuple[int, int, Words]]:
    """The column's whole texts (null: empty) in runs of about half a megabyte: first row, last row + 1, words."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _SLICE_BYTES, side="right")) - 1)
        part = data[offsets[row] : offsets[last]]
        yield row, last, Words(LOWER[part] if fold_case else part, offsets[row : last + 1] - offsets[row], word_bytes)
        row = last


def cutter(columns: list[str], spans: str, word_bytes: np.ndarray = PLAIN):
    """For ``mapInArrow``: ``text`` without the words of the ``spans`` column (ascending, disjoint [from, to) pairs).

    What stands between two words of a span goes with them; a text without spans stays as it is.
    """
    text_at, spans_at = columns.index("text"), columns.index(spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = batch.column(spans_at).to_pylist()
            if any(cuts):
                texts = batch.column(text_at).to_pylist()
                for lo, hi, words in slices(batch.column(text_at), word_bytes=word_bytes):
                    for i in (i for i in range(hi - lo) if cuts[lo + i]):
                        raw, at, done, parts = texts[lo + i].encode(), words.offsets[i], 0, []
                        for a, b in cuts[lo + i]:
                            parts.append(raw[done : words.start[words.first[i] + a] - at])
                            done = words.end[words.first[i] + b - 1] - at
                        texts[lo + i] = b"".join([*parts, raw[done:]]).decode()
                new = [pa.array(texts, f.type) if k == text_at else batch.column(k) for k, f in enumerate(batch.schema)]
                batch = pa.RecordBatch.from_arrays(new, schema=batch.schema)
            yield batch

    return run
