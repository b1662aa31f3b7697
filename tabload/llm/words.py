"""Words and word shingles of whole texts as 64-bit hashes, computed in bulk.

Texts are hashed straight from the bytes of an Arrow column, a few megabytes at
a time, so a task needs the same memory for many short texts as for few long
ones. Equal words get equal hashes on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes hashed at once, which take about eighty times as much memory; a single longer text is one chunk of its own.
CHUNK_BYTES = 200_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = bytes(range(256)).lower()

#: Word separators, as tables of 256 flags: ASCII white space, every ASCII byte but letters
#: and digits, or every ASCII byte but letters.
SPACES = bytes(i in b"\t\n\v\f\r " for i in range(256))
NOT_ALPHANUMERIC = bytes(i < 128 and not chr(i).isalnum() for i in range(256))
NOT_LETTER = bytes(i < 128 and not chr(i).isalpha() for i in range(256))

_powers = {_BASE: np.ones(1, dtype=np.uint64), _INVERSE: np.ones(1, dtype=np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread every bit of each 64-bit value over all bits; one-to-one for a given seed."""
    h = h ^ np.uint64(seed * 0xD6E8FEB86659FD93 % (1 << 64))
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words:
    """The words of a run of texts, lower-cased in A-Z.

    ``hashes``, ``starts`` and ``ends`` (byte positions in ``data``, the
    lower-cased texts end to end) have one entry per word; the words of text ``i`` are ``first[i]:first[i + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = SPACES):
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = bytes((texts.buffers()[2] or pa.py_buffer(b"")).slice(offsets[0], offsets[-1] - offsets[0])).translate(_LOWER)
        data = np.frombuffer(raw, dtype=np.uint8)
        self.offsets = offsets - offsets[0]
        self.data = raw
        edge = np.ones(len(data) + 2, dtype=bool)
        edge[1:-1] = np.frombuffer(raw.translate(separators), dtype=bool)
        inside = ~edge
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[self.offsets] = True
        self.starts = np.flatnonzero(inside[1:] & (edge[:-1] | cut))
        self.ends = np.flatnonzero(inside[:-1] & (edge[1:] | cut))
        self.first = np.searchsorted(self.starts, self.offsets)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        # A byte counts at least 1, so that words ending in NUL differ from those without it.
        np.cumsum((data + np.uint64(1)) * _powers_of(_BASE, len(data)), out=sums[1:])
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * _powers_of(_INVERSE, len(data) + 1)[self.starts])

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``size`` words, and where those of each text begin.

        A text of fewer words has its whole word sequence as one shingle; a
        text without words has none.
        """
        counts = np.diff(self.first)
        n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        begin = np.concatenate([[0], np.cumsum(n)])
        at = np.arange(begin[-1]) + np.repeat(self.first[:-1] - begin[:-1], n)
        padded = np.concatenate([self.hashes, np.zeros(size, dtype=np.uint64)])
        length = np.repeat(np.minimum(counts, size), n)
        out = length.astype(np.uint64)
        for k in range(size):
            word = padded[at + k]
            word[length <= k] = 0
            out = out * np.uint64(_BASE) + word
        return mix(out), begin


def chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows holding about ``CHUNK_BYTES`` of text each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(sizes)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)
