"""Join helpers for inputs of unknown size and for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

# Only a 64-bit hash of each key is broadcast, so this many keys take about 64 MB.
MAX_BROADCAST_KEYS = 2_000_000


def possible_matches(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return a superset of the `rows` whose `keys` occur in `wanted`, using a broadcast semi-join.

    Use it as a prefilter to reduce the shuffle of an exact join or aggregation. `wanted` is counted
    first, so it should be materialized. If it exceeds `max_keys` rows, the broadcast is skipped and
    `rows` is returned unfiltered; the exact step still produces the same result.
    """
    if wanted.count() > max_keys:
        return rows
    hashes = broadcast(wanted.select(xxhash64(*keys).alias("wanted_hash")))
    return rows.join(hashes, xxhash64(*keys) == col("wanted_hash"), "left_semi")


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join `rows` to a `lookup` table with one row per `key`, salting the key to handle skew.

    The salt is a hash of `spread_by` modulo the shuffle partition count. Each lookup row is
    replicated only for the salts its key uses. `rows` is read twice, so materialize it first.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_rows = rows.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(num_partitions))
    )
    salted_lookup = salted_rows.select(key, "_salt").distinct().join(lookup, key)
    return salted_rows.join(salted_lookup, [key, "_salt"], "left").drop("_salt")
