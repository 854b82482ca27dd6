"""Byte-level text kernels: whole Arrow batches of texts are cut into words and hashed by numpy at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts are handled in blocks of about this many bytes; only a single longer text makes a larger block.
BLOCK_BYTES = 1 << 20

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def byte_class(separators: bytes) -> np.ndarray:
    """A flag per byte value: whether it belongs to a word, given the bytes that separate words."""
    flags = np.ones(256, bool)
    flags[np.frombuffer(separators, np.uint8)] = False
    return flags


NOT_SPACE = byte_class(WHITE_SPACE)
# Letters a-z and A-Z, digits, and every byte of a character beyond ASCII.
ALPHANUMERIC = byte_class(bytes(b for b in range(0x80) if not chr(b).isalnum()))

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 2**64, 256, np.uint64)
_BYTE_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can be used alone."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return values ^ (values >> np.uint64(32))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        steps = np.empty((2, n), np.uint64)
        steps[0], steps[1] = _BASE, pow(_BASE, -1, 2**64)
        steps[:, 0] = 1
        _powers = tuple(np.multiply.accumulate(steps, axis=1))
    return _powers[0][:n], _powers[1][:n]


class Words:
    """The words of several texts: ``start`` and ``end`` as byte positions in ``data``, ``text`` as the text's number."""

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray):
        self.data, self.offsets = text_bytes(texts)
        n = len(self.data)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = word_bytes[self.data]
        first = np.zeros(n + 1, bool)
        first[self.offsets] = True
        self.start = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
        self.end = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
        self.text = np.searchsorted(self.offsets, self.start, side="right") - 1
        self.bounds = np.searchsorted(self.start, self.offsets)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word that ignores the case of A-Z."""
        return mix(span_hashes(self.data, self.start, self.end))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A polynomial hash of each span of bytes, the same wherever the span lies. The case of A-Z is ignored."""
    powers, inverse = _base_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:-1], out=sums[1:])
    return (sums[end] - sums[start]) * inverse[start]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts, with the end of the last one. Null is empty."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def blocks(batch: pa.RecordBatch | pa.Array, texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator:
    """Cut a batch into runs of rows whose texts have at most ``limit`` bytes, or a single row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


_RUN_KEYS = _rng.integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of n consecutive words, given the words' hashes. Runs may cross texts."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total += words[i : len(words) - n + 1 + i] * _RUN_KEYS[i]
    return mix(total)


def fold(id_column: str, n: int) -> Column:
    """A row's part, from 0 to n - 1, by the CRC-32 of its id as text; a null id is in part 0."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % n, F.lit(0))


FILTER_BITS = 1 << 23


def hash_filter(rows: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """Flags of fixed size for the 64-bit hashes in a column: an unset flag proves that a hash is not there.

    The driver receives at most bits / 64 numbers, whatever the number of rows, as Arrow columns: as Python
    rows they would take over ten times the memory. ``bits`` is a power of two.
    """
    bit = F.col(column).bitwiseAND(F.lit(bits - 1))
    parts = (
        rows.select(F.floor(bit / 64).cast("int").alias("part"), F.expr("1L").alias("one"), (bit % 64).cast("int").alias("at"))
        .select("part", F.expr("shiftleft(one, at)").alias("flag"))
        .groupBy("part")
        .agg(F.bit_or("flag").alias("flags"))
        .toArrow()
    )
    flags = np.zeros(bits // 64, np.int64)
    flags[parts["part"].to_numpy()] = parts["flags"].to_numpy()
    return flags.view(np.uint64)


# The largest filter that is made to fit. With more hashes it proves less, and the joins that follow do more.
MOST_FILTER_BITS = 1 << 28


def sized_filter(rows: DataFrame, column: str) -> np.ndarray:
    """A ``hash_filter`` with at least eight flags for each row, up to MOST_FILTER_BITS."""
    return hash_filter(rows, column, min(max(FILTER_BITS, 1 << (8 * rows.count()).bit_length()), MOST_FILTER_BITS))


def may_contain(flags: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each hash whether its flag is set."""
    bit = hashes & np.uint64(64 * len(flags) - 1)
    return (flags[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
