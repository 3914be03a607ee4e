"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Groups of co-located documents are processed in descending size order, and each is assigned to the
least-loaded shard. Groups of equal size are interchangeable, so the scheduler streams over a
histogram of group sizes and computes each shard's quota per size. A corpus of n bytes has fewer
than sqrt(2n) distinct sizes. The resulting loads are identical to those from scheduling the groups
one at a time.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    desc,
    get,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    unhex,
)

from meterlake.operators.cumulative import with_running_totals
from meterlake.operators.joins import salted_left_join
from meterlake.workspace import materialize

_IDENTITY_COLUMNS = ("doc_id", "size", "text_crc32")


def _assign_to_least_loaded(
    heap: list[tuple[int, int]], size: int, num_groups: int
) -> Counter[int]:
    """Assign groups of equal `size`, updating the (load, shard) heap. Return counts per shard."""
    assigned: Counter[int] = Counter()
    if num_groups > 8 * len(heap):
        # Fast path: bulk-fill all shards to the highest target load these groups can reach.
        def groups_needed(target: int) -> Counter[int]:
            return +Counter({shard: -((load - target) // size) for load, shard in heap})

        targets = range(heap[0][0], heap[0][0] + size * num_groups + 1)
        assigned = groups_needed(
            targets[
                bisect_right(
                    targets, num_groups, key=lambda x: groups_needed(x).total()
                )
                - 1
            ]
        )
        heap[:] = sorted((load + size * assigned[shard], shard) for load, shard in heap)
    for _ in range(num_groups - assigned.total()):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        assigned[shard] += 1
    return assigned


def _compute_shard_quotas(groups: DataFrame, num_shards: int) -> DataFrame:
    """For each `load`, return the assigned shards (`takers`) and cumulative quotas (`last_ranks`)."""

    def schedule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heap = [(0, shard) for shard in range(num_shards)]
        for batch in batches:
            quotas = [
                _assign_to_least_loaded(heap, row["load"], row["count"])
                for row in batch.to_pylist()
            ]
            shard_ids = pa.array(map(list, quotas), pa.list_(pa.int32()))
            ranks = pa.array(
                [list(accumulate(q.values())) for q in quotas], pa.list_(pa.int64())
            )
            yield pa.record_batch(
                {"load": batch["load"], "takers": shard_ids, "last_ranks": ranks}
            )

    histogram = (
        groups.groupBy("load").count().repartition(1).sortWithinPartitions(desc("load"))
    )
    return histogram.mapInArrow(
        schedule, "load long, takers array<int>, last_ranks array<long>"
    )


def _with_rank(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Add a 1-based `rank` within each `key`, scaling to any number of rows per key."""
    counted = df.withColumns({"order": order_by, "rows": lit(1)})
    return with_running_totals(counted, [key], "order", ["rows"]).select(
        *df.columns, col("running_rows").alias("rank")
    )


def _identity_columns() -> list[Column]:
    content = coalesce(col("text").cast("binary"), lit(b""))
    columns = col("doc_id"), length(content).cast("long") + 1, crc32(content)
    return [column.alias(name) for column, name in zip(columns, _IDENTITY_COLUMNS)]


def assign_shards(
    documents: DataFrame, num_shards: int = 16, together: Column | str = "text"
) -> DataFrame:
    """Build a manifest with each document's `doc_id`, `size`, `text_crc32`, `shard` and `slot`.

    Rows with the same `together` value get adjacent slots in one shard; null is treated as empty.
    `size` is the text's length in UTF-8 bytes plus 1, and slots are contiguous from 0. A group
    larger than the average shard gets its own shard, and the rest are balanced across the others.

    Null text has size 1 and checksum 0. Load ties go to the lowest shard id, and groups of equal
    size are ordered by digest. Duplicate rows and rows with a null id each get a slot. Other
    columns are ignored. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    group_key = (col(together) if isinstance(together, str) else together).cast(
        "string"
    )
    digest = substring(unhex(sha2(coalesce(group_key, lit("")), 256)), 1, 16)
    # A materialized row id distributes even duplicate rows across many tasks.
    row_id = monotonically_increasing_id().alias("serial")
    members = materialize(
        documents.select(*_identity_columns(), digest.alias("group"), row_id)
    )
    groups = materialize(members.groupBy("group").agg(F.sum("size").alias("load")))

    ranked = materialize(_with_rank(groups, "load", col("group")))
    shard_index = F.size(
        F.filter("last_ranks", lambda last_rank: last_rank < col("rank"))
    )
    group_shards = salted_left_join(
        ranked, _compute_shard_quotas(groups, num_shards), "load", spread_by="group"
    ).select("group", get("takers", shard_index).alias("shard"))
    assigned = materialize(
        salted_left_join(members, group_shards, "group", spread_by="serial")
    )
    return _with_rank(
        assigned, "shard", struct("group", *_IDENTITY_COLUMNS, "serial")
    ).select(*_IDENTITY_COLUMNS, "shard", (col("rank") - 1).alias("slot"))


def write_shards(documents: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write `slot`, `doc_id` and `text` to the new directory `path`, partitioned by shard.

    Large shards are written by multiple tasks; each file holds a sorted, contiguous slot range.
    """
    join_key = struct(*_IDENTITY_COLUMNS).alias("key")
    texts = documents.select(
        struct(*_identity_columns()).alias("key"), "text"
    ).dropDuplicates(["key"])
    (
        manifest.select(join_key, "shard", "slot", "doc_id")
        .join(texts, "key")
        .drop("key")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
