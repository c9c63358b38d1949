"""Hash sharding over a fixed set of virtual slots, using only built-in Spark functions.

Each record is hashed to one of a few thousand slots, and a small, versioned map assigns slots to shards.
Rebalancing updates the map, so only records in reassigned slots need to be rewritten.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, split, when, xxhash64

from orderlake.errors import ConcurrentWriteError
from orderlake.llm.corpus import text_or_empty
from orderlake.sources import files

SLOTS = 4096


@dataclass(frozen=True)
class Records:
    """Column expressions used to shard a record: its id, 64-bit group hash and size."""

    identity: Column
    group: Column
    size: Column

    @classmethod
    def of_documents(
        cls, id_column: str = "doc_id", text_column: str = "text"
    ) -> Records:
        """Build a spec that groups identical texts. Size is UTF-8 bytes plus a separator; null counts as empty."""
        text = text_or_empty(text_column)
        return cls(col(id_column), xxhash64(text), octet_length(text).cast("long") + 1)

    def slot(self, slots: int, split_groups: Sequence[int]) -> Column:
        """Hash each group to a slot, salting records in `split_groups` by id to spread them across slots."""
        salt = when(self.group.isin(list(split_groups)), self.identity)
        return pmod(xxhash64(self.group, salt), lit(slots)).cast("int")


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard assignment, including the groups too large for a single shard."""

    version: int
    shards: int
    shard_of_slot: list[int]
    split_groups: list[int]

    def moved_since(self, previous: SlotMap) -> list[int]:
        """Return the slots assigned to a different shard than in `previous`."""
        return [
            slot
            for slot, shard in enumerate(self.shard_of_slot)
            if shard != previous.shard_of_slot[slot]
        ]


def load_slot_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> SlotMap | None:
    """Load a slot map version (the latest by default) from `map_dir`, or return None if it does not exist."""
    path = files.last_match(
        spark, map_dir, "slots_*.json" if version is None else _file_name(version)
    )
    return SlotMap(**json.loads(files.read_text(spark, path))) if path else None


def _file_name(version: int) -> str:
    return f"slots_{version:010d}.json"


def _oversized_groups(df: DataFrame, spec: Records, num_shards: int) -> list[int]:
    """Return the groups larger than the average shard size. There are always fewer than `num_shards`."""
    total_bytes = df.agg(F.sum(spec.size)).first()[0] or 0
    group_sizes_df = df.groupBy(spec.group.alias("group")).agg(
        F.sum(spec.size).alias("bytes")
    )
    return [
        row.group
        for row in group_sizes_df.where(
            col("bytes") > total_bytes / num_shards
        ).collect()
    ]


def _rebalance_slots(
    slot_bytes: Mapping[int, int], assignment: Sequence[int | None], num_shards: int
) -> list[int]:
    """Keep slots that fit their shard's target size and greedily assign the rest to the least-loaded shard."""
    target_bytes = -(-sum(slot_bytes.values()) // num_shards)
    new_assignment = list(assignment)
    loads = [0] * num_shards
    unassigned_slots = []
    for slot in sorted(
        range(len(assignment)), key=lambda slot: -slot_bytes.get(slot, 0)
    ):
        shard, size = assignment[slot], slot_bytes.get(slot, 0)
        if (
            shard is not None
            and shard < num_shards
            and (not size or not loads[shard] or loads[shard] + size <= target_bytes)
        ):
            loads[shard] += size
        elif size:
            unassigned_slots.append(slot)
        else:
            new_assignment[slot] = slot % num_shards
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in unassigned_slots:
        load, new_assignment[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + slot_bytes[slot], new_assignment[slot]))
    return new_assignment


def rebalance(
    df: DataFrame, spec: Records, map_dir: str, shards: int, slots: int = SLOTS
) -> SlotMap:
    """Balance bytes across `shards` shards, write the next slot map version to `map_dir` and return it.

    The first version fixes the number of `slots`, which should be far above the maximum expected shard count.
    Later versions only move slots off overloaded or removed shards. One sum per slot is collected to the driver.
    A group stays in one shard unless it has ever exceeded the target shard size. Empty input yields a
    round-robin map.
    """
    spark = df.sparkSession
    latest_map = load_slot_map(spark, map_dir)
    assignment = latest_map.shard_of_slot if latest_map else [None] * slots
    if not 1 <= shards <= len(assignment):
        raise ValueError(
            f"shards must be between 1 and the number of slots, {len(assignment)}"
        )
    split_groups = sorted(
        {
            *(latest_map.split_groups if latest_map else []),
            *_oversized_groups(df, spec, shards),
        }
    )
    slot_bytes = dict(
        df.groupBy(spec.slot(len(assignment), split_groups))
        .agg(F.sum(spec.size))
        .collect()
    )
    new_map = SlotMap(
        latest_map.version + 1 if latest_map else 1,
        shards,
        _rebalance_slots(slot_bytes, assignment, shards),
        split_groups,
    )
    if not files.create_atomically(
        spark,
        map_dir,
        _file_name(new_map.version),
        json.dumps(asdict(new_map)).encode(),
    ):
        raise ConcurrentWriteError(
            f"version {new_map.version} of {map_dir} was written by another job"
        )
    return new_map


def assign_shards(df: DataFrame, spec: Records, slot_map: SlotMap) -> DataFrame:
    """Add or replace the `virtual_slot` and `shard` columns without a shuffle.

    Rows with a null id are assigned normally. Duplicate rows are preserved and assigned to the same shard.
    """
    slot = spec.slot(len(slot_map.shard_of_slot), slot_map.split_groups)
    shard_lookup = split(lit(",".join(map(str, slot_map.shard_of_slot))), ",").cast(
        "array<int>"
    )
    return df.withColumns({"virtual_slot": slot, "shard": shard_lookup[slot]})


def write_shards(df: DataFrame, spec: Records, slot_map: SlotMap, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Large shards are split across multiple write tasks."""
    sharded_df = assign_shards(df, spec, slot_map).hint("rebalance", "shard")
    sharded_df.sortWithinPartitions("shard", "virtual_slot").write.partitionBy(
        "shard"
    ).parquet(path)
