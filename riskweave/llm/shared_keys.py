"""Which 64-bit keys occur often in a corpus: exact counting, fixed-size answer.

Tasks count the keys of their texts and deal them out by range.  Each range is
counted as one group, and marks the keys that reach a level in its own stretch
of a bitmap.  The bitmap's size is fixed, so it can go to every task whatever
the size of the corpus; a key that isn't marked certainly stays below the
level, and a marked one most likely reaches it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskweave.llm.arrow_tasks import Rows, map_groups, map_partitions
from riskweave.llm.word_codes import U64

#: Bits per level, as a power of two: 16 MB.
SLOT_BITS = 27
#: Keys that a task counts before it sends them on.
TASK_KEYS = 3_000_000


class Levels:
    """Bitmaps of the keys that reach each level, looked up by a key's top bits.

    The bitmaps are sparse and stay compressed, range by range, until a task
    looks something up; the driver only passes them on.
    """

    def __init__(self, packed: dict[int, list[bytes]], n_levels: int, bits: int):
        self._packed, self._n_levels, self._bits = packed, n_levels, bits
        self._bitmaps: list[np.ndarray] = []

    def _unpack(self) -> None:
        width = 1 << (SLOT_BITS - 3 - self._bits)
        self._bitmaps = [np.zeros(width << self._bits, np.uint8) for _ in range(self._n_levels)]
        for place, marks in self._packed.items():
            for bitmap, packed in zip(self._bitmaps, marks):
                bitmap[place * width:(place + 1) * width] = np.frombuffer(
                    zlib.decompress(packed), np.uint8)

    def reached(self, keys: np.ndarray) -> np.ndarray:
        """Number of levels each key seems to reach."""
        if not self._bitmaps:
            self._unpack()
        slot = keys >> U64(64 - SLOT_BITS)
        byte, bit = slot >> U64(3), (slot & U64(7)).astype(np.uint8)
        return sum((bits[byte] >> bit) & 1 for bits in self._bitmaps)


def range_bits(df: DataFrame) -> int:
    """Bits of a key that name its range: some ranges for each shuffle partition."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return int(np.clip(np.ceil(np.log2(partitions * 2)), 4, 16))


def _dealt(keys: np.ndarray, bits: int) -> Rows:
    """Distinct keys with counts, by range; the 32 bits after the range's remain."""
    keys, counts = np.unique(keys, return_counts=True)
    ranges = (keys >> U64(64 - bits)).astype(np.int64)
    short = ((keys >> U64(32 - bits)) & U64(0xFFFFFFFF)).astype(np.uint32)
    names, first = np.unique(ranges, return_index=True)
    rows: Rows = {"range": names, "once": [], "more": [], "counts": []}
    for a, b in zip(first, [*first[1:], len(keys)]):
        one = counts[a:b] == 1
        rows["once"].append(short[a:b][one].tobytes())
        rows["more"].append(short[a:b][~one].tobytes())
        rows["counts"].append(counts[a:b][~one].astype(np.uint32).tobytes())
    return rows


def find_shared(texts: DataFrame, keys_of: Callable[[list[bytes]], np.ndarray],
                levels: tuple[int, ...] = (2,)) -> Levels:
    """Count the keys of all texts and mark those that occur ``levels`` times or more."""
    bits = range_bits(texts)

    def task(parts) -> Iterator[Rows]:
        held, size = [], 0
        for part in parts:
            held.append(keys_of(part.column("text").to_pylist()))
            size += len(held[-1])
            if size >= TASK_KEYS:
                yield _dealt(np.concatenate(held), bits)
                held, size = [], 0
        if size:
            yield _dealt(np.concatenate(held), bits)

    def mark(table: pa.Table) -> Rows:
        column = lambda name: np.frombuffer(b"".join(table.column(name).to_pylist()), np.uint32)
        once, more, times = column("once"), column("more"), column("counts")
        keys, place = np.unique(np.concatenate([once, more]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([np.ones(len(once)), times]))
        marks = []
        for level in levels:
            slots = np.zeros(1 << (SLOT_BITS - bits), np.uint8)
            slots[keys[counts >= level] >> np.uint32(32 - SLOT_BITS + bits)] = 1
            marks.append(zlib.compress(np.packbits(slots, bitorder="little").tobytes(), 1))
        return {"range": [table.column("range")[0].as_py()], "bitmaps": [marks]}

    dealt = map_partitions(texts.select("text"), task,
                           "range long, once binary, more binary, counts binary")
    marked = map_groups(dealt, "range", mark, "range long, bitmaps array<binary>")
    packed = {row.range: [bytes(marks) for marks in row.bitmaps] for row in marked.collect()}
    return Levels(packed, len(levels), bits)
