"""Mix data sources to target weights using Sainte-Lague apportionment.

Each source's documents are concatenated in a seeded order into a repeating stream, which is split
into blocks of equal word count. The mix has a fixed number of blocks. They are allocated one at a
time to the source with the highest quotient target / (2 * blocks + 1), and the resulting sequence
is divided evenly among the shards. Every shard therefore has integer quotas close to the weights,
and rounding error in one shard is offset in the next. Each source fills its quotas from the start
of its stream.

Only one row per source is collected to the driver, and the text column is never shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    transform,
    xxhash64,
)

from meterlake.operators.cumulative import with_running_totals
from meterlake.session import create_small_df
from meterlake.workspace import materialize

MAX_SOURCES = 100_000
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Either a mapping from source name to weight, or a function that takes all source names (sorted by
# code point, nulls last) and returns their weights.
Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

_BLOCKS_PER_SMALLEST_TARGET = 200
_PLAN_SCHEMA = {
    "planned_source": "string",
    "source_size": "bigint",
    "target": "double",
    "stretches": "array<struct<shard: int, epoch: int, first: bigint, last: bigint>>",
}


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], max_epochs: int
) -> list[float]:
    """Split the total size by weight, redistributing any excess over `max_epochs` * source size."""
    targets = [0.0] * len(sizes)
    active_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    remaining_words = Fraction(sum(sizes))
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            max_epochs * sizes[source],
            remaining_words * active_weights[source] / remaining_weight,
        )
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def allocate_sainte_lague(
    targets: Sequence[float], seats: int, limits: Sequence[int]
) -> list[int]:
    """Allocate `seats` blocks by highest quotient, capped at `limits`. Ties go to the lower index."""
    # Pre-allocate by rounding a slightly smaller total; the loop would assign these blocks first.
    scale = max(0, seats - len(targets)) / (sum(targets) or 1)
    allocated = [
        min(limit, int(target * scale + 0.5)) for target, limit in zip(targets, limits)
    ]
    sources = [source for source, target in enumerate(targets) if target]
    heap = sorted(
        (-targets[source] / (2 * allocated[source] + 1), source) for source in sources
    )
    remaining = seats - sum(allocated)
    while remaining and heap:
        _, source = heapq.heappop(heap)
        if allocated[source] < limits[source]:
            allocated[source], remaining = allocated[source] + 1, remaining - 1
            heapq.heappush(
                heap, (-targets[source] / (2 * allocated[source] + 1), source)
            )
    return allocated


def _split_source_stream(shard_ends: Sequence[int], size: int) -> Iterator[dict]:
    """Split the allocated part of a source's stream into segments at shard and epoch boundaries."""
    for shard, (start, stop) in enumerate(pairwise([0, *shard_ends])):
        while start < stop:
            epoch, segment_start = divmod(start, size)
            segment_end = min(size, segment_start + stop - start)
            yield {
                "shard": shard,
                "epoch": epoch,
                "first": segment_start,
                "last": segment_end,
            }
            start += segment_end - segment_start


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    The mix has the same word count as the corpus and includes each document at most `max_epochs`
    times. Sources without a weight are excluded. Blocks contain `block_words` words, or fewer if
    needed to meet the smallest target to within 0.5%.
    """

    weights: Weights
    max_epochs: int = 3
    shards: int = 16
    block_words: int = 1024
    seed: int = 0

    def draw(self) -> Column:
        """Return the seeded hash used as a row's sort key within its source."""
        return xxhash64(lit(self.seed), "doc_id", "text")

    def plan(self, source_sizes: Mapping[str | None, int]) -> Iterator[tuple]:
        """Yield the name, size, target and selected stream segments of each source."""
        names = sorted(source_sizes, key=lambda name: (name is None, name))
        sizes = [source_sizes[name] for name in names]
        if callable(self.weights):
            weights = self.weights(names)
        else:
            weights = [self.weights.get(name, 0) for name in names]
        if any(weight < 0 for weight in weights):
            raise ValueError("Weights cannot be negative")
        targets = compute_capped_targets(sizes, weights, self.max_epochs)

        min_target = min(filter(None, targets), default=0)
        block_size = max(
            1, min(self.block_words, int(min_target / _BLOCKS_PER_SMALLEST_TARGET))
        )
        n_blocks = round(sum(targets) / block_size)
        limits = [self.max_epochs * size // block_size for size in sizes]
        cumulative_allocations = [
            allocate_sainte_lague(
                targets, n_blocks * (shard + 1) // self.shards, limits
            )
            for shard in range(self.shards)
        ]
        for name, size, target, block_counts in zip(
            names, sizes, targets, zip(*cumulative_allocations)
        ):
            yield name, size, target, list(
                _split_source_stream([block_size * n for n in block_counts], size)
            )


def _is_planned_source() -> Column:
    return col("source").cast("string").eqNullSafe(col("planned_source"))


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the word spans that each document contributes to the mix.

    Returns `doc_id`, `source`, `draw`, `size`, `source_size`, `target`, `spans` and `taken` for
    each input row. `size` is the word count of the full text, split on ASCII whitespace. Each entry
    in `spans` assigns `words` words, starting at `first_word`, to a `shard` in a given `epoch`.
    `taken` is the total word count across spans.

    Null texts have size 0 and are never selected, and a null source is treated as its own source.
    Duplicate rows and rows with a null ID are all counted. Other columns are ignored, and empty
    input produces empty output. Raises ValueError if there are more than `MAX_SOURCES` sources;
    group them first in that case.
    """
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = documents.select(
        "doc_id",
        col("source").cast("string"),
        config.draw().alias("draw"),
        size.alias("size"),
    )
    # Materialize a tie-breaker so duplicate rows, which share a sort key, can span multiple ranges.
    rows = materialize(doc_sizes.withColumn("serial", monotonically_increasing_id()))
    source_sizes = rows.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(f"A mix can weigh at most {MAX_SOURCES} sources")
    plan = create_small_df(
        documents.sparkSession, config.plan(dict(source_sizes)), _PLAN_SCHEMA
    )

    doc_start = col("running_size") - col("size")
    doc_end = col("running_size")

    def compute_overlap(segment: Column) -> Column:
        return least(doc_end, segment["last"]) - greatest(doc_start, segment["first"])

    def build_span(segment: Column) -> Column:
        return struct(
            segment["shard"].alias("shard"),
            segment["epoch"].alias("epoch"),
            greatest(segment["first"] - doc_start, lit(0)).alias("first_word"),
            compute_overlap(segment).alias("words"),
        )

    spans = transform(
        F.filter("stretches", lambda segment: compute_overlap(segment) > 0), build_span
    )
    keyed_rows = rows.withColumn("place", struct("draw", "serial"))
    return (
        with_running_totals(keyed_rows, ["source"], "place", ["size"])
        .join(broadcast(plan), _is_planned_source())
        .select(*doc_sizes.columns, "source_size", "target", spans.alias("spans"))
        .withColumn(
            "taken",
            aggregate("spans.words", lit(0).cast("long"), lambda acc, x: acc + x),
        )
    )


def build_mixed_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix as full rows of `documents`, repeating each row once per time it is selected.

    If a source's last block ends mid-document, that copy is included only when at least half of it
    is covered. Duplicate rows are all repeated the same number of times.
    """
    # Copy counts never increase along the seeded order, so a few sort-key cutoffs per source
    # determine the count for every row.
    cutoffs = (
        mix_sources(documents, config)
        .filter("size > 0")
        .groupBy(
            "source", F.round(col("taken") / col("size")).cast("int").alias("copies")
        )
        .agg(F.max("draw").alias("last_draw"))
        .groupBy(col("source").alias("planned_source"))
        .agg(collect_list(struct("copies", "last_draw")).alias("steps"))
    )
    return (
        documents.filter(col("text").rlike(WORD_PATTERN))
        .select(struct("*").alias("row"), "source", config.draw().alias("draw"))
        .join(broadcast(cutoffs), _is_planned_source())
        .withColumn(
            "steps",
            F.filter("steps", lambda cutoff: col("draw") <= cutoff["last_draw"]),
        )
        .select(inline(array_repeat("row", array_max("steps.copies"))))
    )
