"""A count-min sketch that is sharded because its size grows with the input.

Each source builds a sparse sketch of its keys and partitions it by key range. A shard merges the
parts for one range and responds with one bit per entry, set if the estimated count exceeds one.
There are no false negatives: duplicate keys are always flagged.

With millions of sources and shards, an all-to-all shuffle would carry a single entry per row, so
each sender is limited to ``fan_out`` receivers. If there are more shards, intermediate relays are
added. Each relay merges one key range from ``fan_out`` sources, splits it into smaller ranges, and
later routes the responses back.
"""

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdshelf.llm.arrays import splitmix64, lengths_to_offsets
from holdshelf.operators.joins import spread

PARTS_SCHEMA = "source long, part long, entries binary"
_RESPONSE_SCHEMA = "source long, part long, repeated binary"
# A depth of 3 with 4 counters per entry gives a false positive rate of about 1% for unique keys.
_SKETCH_DEPTH, _COUNTERS_PER_ENTRY = 3, 4
_KEYS_PER_SHARD = 1 << 31


@dataclass(frozen=True)
class SketchLayout:
    """A layout of ``fan_out ** levels`` shards, reached in ``levels`` partitioning rounds."""

    fan_out: int
    levels: int

    @classmethod
    def with_shards(cls, shards: int, max_fan_out: int) -> "SketchLayout":
        """Return the layout with the fewest levels that provides at least ``shards`` shards."""
        if max_fan_out < 2:
            raise ValueError(f"max_fan_out must be at least 2, not {max_fan_out}")
        levels = next(levels for levels in count(1) if max_fan_out**levels >= shards)
        return cls(
            next(fan_out for fan_out in count(1) if fan_out**levels >= shards), levels
        )

    @property
    def keys_per_part(self) -> int:
        """The width of each key range at the first partitioning level."""
        return self.fan_out ** (self.levels - 1) * _KEYS_PER_SHARD

    @property
    def _entry_bytes(self) -> int:
        return ((2 * self.keys_per_part - 1).bit_length() + 7) // 8

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Map unsigned 64-bit hashes to sketch keys."""
        return (hashes % (self.fan_out * self.keys_per_part)).view(np.int64)

    def pack(self, entries: np.ndarray) -> bytes:
        """Delta-encode ascending entries into byte planes, which compress well in a shuffle."""
        deltas = np.diff(entries, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8)
        return deltas[:, : self._entry_bytes].T.tobytes()

    def unpack(self, packed: bytes) -> np.ndarray:
        """Decode entries encoded by ``pack``."""
        planes = np.frombuffer(packed, np.uint8).reshape(self._entry_bytes, -1)
        deltas = np.zeros((planes.shape[1], 8), np.uint8)
        deltas[:, : len(planes)] = planes.T
        return np.cumsum(deltas.view("<i8"))


class SparseSketch:
    """The distinct ``keys`` of one source or relay, weighted by ``counts`` (default: 1 each)."""

    def __init__(
        self, layout: SketchLayout, keys: np.ndarray, counts: np.ndarray | None = None
    ):
        self._layout = layout
        self._keys, self._entry_of = np.unique(keys, return_inverse=True)
        self._is_twice = np.bincount(self._entry_of, counts) > 1
        self._parts, self._sizes = np.unique(
            self._keys // layout.keys_per_part, return_counts=True
        )

    def parts(self, source: int, part_offset: int = 0) -> pa.Table:
        """Serialize to ``PARTS_SCHEMA``. Each entry is a part-relative key, then a duplicate bit."""
        entries = self._keys % self._layout.keys_per_part << 1 | self._is_twice
        bounds = pairwise(lengths_to_offsets(self._sizes))
        packed = [self._layout.pack(entries[start:end]) for start, end in bounds]
        return pa.table(
            {
                "source": np.full(len(packed), source, np.int64),
                "part": part_offset + self._parts,
                "entries": pa.array(packed, pa.binary()),
            }
        )

    def repeated(self, responses: pa.Table) -> np.ndarray:
        """Decode the responses to ``parts`` into an estimated duplicate flag per input key."""
        packed = zip(
            responses.sort_by("part")["repeated"].to_pylist(), self._sizes, strict=True
        )
        bits = [
            np.unpackbits(np.frombuffer(data, np.uint8), count=size)
            for data, size in packed
        ]
        return np.concatenate(bits or [[]])[self._entry_of] == 1


class _ReceivedParts:
    """The ``keys`` and ``counts`` decoded from the parts received by one shard or relay."""

    def __init__(self, layout: SketchLayout, parts: pa.Table):
        entries_by_part = list(map(layout.unpack, parts["entries"].to_pylist()))
        entries = np.concatenate(entries_by_part)
        self.keys = entries >> 1
        self.counts = (entries & 1).astype(np.uint32) + 1
        self._senders = parts.select(["source", "part"])
        self._offsets = lengths_to_offsets(list(map(len, entries_by_part)))

    def answers(self, is_repeated: np.ndarray) -> pa.Table:
        packed = [
            np.packbits(bits).tobytes()
            for bits in np.split(is_repeated, self._offsets[1:-1])
        ]
        return self._senders.append_column("repeated", pa.array(packed))


def estimate_counts(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each key's total count with a count-min sketch, which never underestimates."""
    width = _COUNTERS_PER_ENTRY * len(keys)
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    for row in range(_SKETCH_DEPTH):
        buckets = (splitmix64(keys.astype(np.uint64) | row << 32) % width).view(
            np.int64
        )
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def merge_sketches(parts: DataFrame, layout: SketchLayout) -> DataFrame:
    """Merge ``PARTS_SCHEMA`` rows; return each one's ``source``, ``part`` and ``repeated`` bitmap."""

    def flag_duplicates(group: pa.Table) -> pa.Table:
        received = _ReceivedParts(layout, group)
        return received.answers(estimate_counts(received.keys, received.counts) > 1)

    if layout.levels == 1:
        return parts.groupBy("part").applyInArrow(flag_duplicates, _RESPONSE_SCHEMA)
    return _merge_through_relays(parts, layout)


def _merge_through_relays(parts: DataFrame, layout: SketchLayout) -> DataFrame:
    """Merge sketches recursively through intermediate relays.

    Each relay receives one key range from ``fan_out`` sources, or about one source's worth of data.
    """
    child_layout = SketchLayout(layout.fan_out, layout.levels - 1)

    def forward_parts(group: pa.Table) -> pa.Table:
        received = _ReceivedParts(layout, group)
        merged = SparseSketch(child_layout, received.keys, received.counts)
        return merged.parts(
            group["relay"][0].as_py(), group["part"][0].as_py() * layout.fan_out
        )

    def route_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
        received = _ReceivedParts(layout, group)
        merged = SparseSketch(child_layout, received.keys, received.counts)
        return received.answers(merged.repeated(responses))

    relay_id, parent_part = (
        expr(f"{column} div {layout.fan_out}") for column in ("source", "part")
    )
    relays_df = spread(parts.withColumn("relay", relay_id), "relay", "part")
    responses_df = merge_sketches(
        relays_df.groupBy("relay", "part").applyInArrow(forward_parts, PARTS_SCHEMA),
        child_layout,
    )
    responses_by_relay = responses_df.withColumn("whole", parent_part).groupBy(
        "source", "whole"
    )
    cogrouped = (
        relays_df.toDF(*relays_df.columns)
        .groupBy("relay", "part")
        .cogroup(responses_by_relay)
    )
    return cogrouped.applyInArrow(route_responses, _RESPONSE_SCHEMA)
