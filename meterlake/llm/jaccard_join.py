"""Exact Jaccard self-join on word shingles, using prefix filtering under multiple token orderings.

When all shingle sets are sorted by the same global ordering, any two sets that meet the threshold
must share a token in their prefixes. This holds for any ordering, so the prefix filters of several
orderings can be combined without false negatives:

1. Hash order needs no statistics. It prunes sets that overlap too little with every other set.
2. Ascending frequency keeps boilerplate out of the prefixes. It determines which sets share a tile.
3. Additional seeded orderings prune each tile's candidate pairs before verification.

Identical sets are deduplicated before comparison, and the dense clique of a large cluster is only
compared against a single pivot. The remaining work is split into tiles of bounded size, and
candidate pairs are never shuffled out of their tile. Shingles are compared by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from meterlake.llm.batches import apply_text_udf, splitmix64, struct_array
from meterlake.llm.components import (
    EDGE_SUMMARY_SCHEMA,
    EdgeAggregator,
    assign_duplicate_clusters,
)
from meterlake.operators.joins import possible_matches, salted_left_join
from meterlake.workspace import Materializer, interim_tables, materialize

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_MATRIX_CELLS = 1 << 22
# Shingle budget per tile row, so that tiles are bounded by total shingles as well as row count.
_SHINGLES_PER_ROW = 1500


@dataclass(frozen=True)
class _JaccardSimilarity:
    words: int
    percent: int
    orders: int

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingle hashes of `text` in ascending order."""
        # On bytes, lower() and split() are ASCII-only: A-Z, space, and tab through carriage return.
        words = text.lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        count = max(len(words) - self.words + 1, min(len(words), 1))
        shingles = hashes[:count]
        for shift in range(1, min(self.words, len(words))):
            shingles = (
                shingles * np.uint64(_GOLDEN_RATIO) + hashes[shift : shift + count]
            )
        shingles.sort()
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap a set of `size` shingles needs to match another set."""
        return -(-size * self.percent // 100)

    def prefix(self, shingles: np.ndarray, order: int) -> np.ndarray:
        """Return the set's prefix under the given seeded ordering; order 0 is hash order."""
        ranks = splitmix64(shingles + np.uint64(order)) if order else shingles
        return np.sort(ranks)[: len(ranks) - self.least_overlap(len(ranks)) + 1]

    def long_prefix(self, shingles: np.ndarray) -> np.ndarray:
        """Return the hash-order prefix extended by k tokens; matching sets share at least k + 1."""
        min_overlap = self.least_overlap(len(shingles))
        return shingles[: len(shingles) - min_overlap + 1 + min_overlap // 12]

    def column(self, whole: bool) -> Column:
        """Build a struct of each row's shingle set: `size`, `least_overlap`, `digest` and `tokens`.

        `tokens` holds the full set if `whole` is true, and the extended prefix otherwise.
        """

        def compute_shingle_sets(texts: pa.Array) -> pa.Array:
            sets = [
                self.shingles(text)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
            tokens = sets if whole else map(self.long_prefix, sets)
            return struct_array(
                size=pa.array(map(len, sets), pa.int64()),
                least_overlap=pa.array(
                    [self.least_overlap(len(s)) for s in sets], pa.int64()
                ),
                digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                tokens=pa.array(
                    [s.view(np.int64) for s in tokens], pa.list_(pa.int64())
                ),
            )

        schema = "size long, least_overlap long, digest binary, tokens array<long>"
        return apply_text_udf(compute_shingle_sets, schema)


def _holders(sets: DataFrame) -> DataFrame:
    """Return the document frequency (`holders`) and smallest set key (`anchor`) of each `token`."""
    return (
        sets.select("key", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("holders"), F.min("key").alias("anchor"))
    )


def _filter_candidates(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Drop the `groups` whose extended prefix has too many unique tokens to match another set."""
    # A token is unique to a set if its frequency equals the number of copies of its anchor set.
    unique_counts = (
        _holders(rows).groupBy("anchor", "holders").count().toDF("key", "copies", "own")
    )
    return (
        groups.join(unique_counts, ["key", "copies"], "left")
        .filter(coalesce("own", lit(0)) <= col("size") - col("least_overlap"))
        .drop("own")
    )


def _with_full_token_sets(
    candidates: DataFrame, texts: DataFrame, similarity: _JaccardSimilarity
) -> DataFrame:
    """Add the full `tokens` array to `candidates` by re-reading one text per candidate."""
    return (
        possible_matches(texts, candidates, ["id"])
        .join(candidates, ["id", "text_hash"])
        .dropDuplicates(["id", "text_hash"])
        .select(
            *candidates.columns, similarity.column(whole=True)["tokens"].alias("tokens")
        )
    )


def _build_candidate_buckets(
    sets: DataFrame, percent: int, store: Materializer
) -> DataFrame:
    """Assign sets to buckets so that sets with overlapping rarest-first prefixes share a bucket.

    A token's bucket ID is the smallest anchor of its anchor set. The tokens of a near-duplicate
    cluster then tend to map to the same bucket, so each set is shuffled once, not once per token.
    Returns one row per `key` and bucket (`meeting`), with the set's `size`, its lower-numbered
    buckets (`earlier`) and its mean token frequency (`commonness`).
    """
    shared_tokens = store(_holders(sets).filter("holders > 1"))
    set_window = Window.partitionBy("key")
    suffix_size = F.sum("count").over(
        set_window.orderBy(desc("holders"), desc("anchor"))
    )
    mean_frequency = F.sum(col("holders") * col("count")).over(set_window) / col("size")
    anchors = store(
        sets.select("key", "size", explode("tokens").alias("token"))
        .join(shared_tokens, "token")
        .groupBy("key", "size", "holders", "anchor")
        .count()
        .withColumns({"from_the_end": suffix_size, "commonness": mean_frequency})
        .filter(100 * col("from_the_end") >= percent * col("size"))
        .select("key", "size", "commonness", "anchor")
        .distinct()
    )
    anchor_buckets = store(
        anchors.groupBy("key").agg(F.min("anchor")).toDF("anchor", "leader")
    )
    return store(
        anchors.join(anchor_buckets, "anchor", "left")
        .groupBy("key", "size", "commonness")
        .agg(collect_set(coalesce("leader", "anchor")).alias("meetings"))
        .withColumn("meeting", explode("meetings"))
        .withColumn(
            "earlier", F.filter("meetings", lambda bucket: bucket < col("meeting"))
        )
        .drop("meetings")
    )


def _part_count(condition: Column, tile_rows: int) -> Column:
    """Build an aggregate for the number of chunks needed for a bucket's rows matching `condition`."""
    total_shingles = F.sum(when(condition, col("size")))
    return ceil(
        greatest(count_if(condition), total_shingles / _SHINGLES_PER_ROW) / tile_rows
    )


def _find_cliques(
    sets: DataFrame,
    buckets: DataFrame,
    percent: int,
    tile_rows: int,
    store: Materializer,
) -> DataFrame:
    """Find the members of each oversized bucket that are close enough to its pivot to all match.

    The pivot is the member with the highest mean token frequency. Two sets containing a and b of
    its p tokens share at least a + b - p. One comparison per member therefore verifies every pair
    in the clique, no matter how many pages were generated from the same template.
    """
    pivot_key = F.max(struct("commonness", "key"))["key"].alias("key")
    large_buckets = store(
        buckets.groupBy("meeting")
        .agg(pivot_key, _part_count(lit(True), tile_rows).alias("parts"))
        .filter("parts > 1")
    )
    pivots = store(
        sets.join(large_buckets, "key").select("meeting", col("tokens").alias("pivot"))
    )
    # Pairs are counted in their first shared bucket: this one, if a member has no earlier bucket.
    eligible = buckets.filter(F.size("earlier") == 0).join(
        large_buckets, "meeting", "left_semi"
    )
    overlap = F.size(array_intersect("tokens", "pivot")).cast("long")
    return store(
        sets.join(store(eligible.select("key", "meeting")), "key")
        .join(pivots, "meeting")
        .filter(
            (100 + percent) * (2 * overlap - F.size("pivot"))
            >= 2 * percent * col("size")
        )
        .select("key", "meeting", "digest", "id", "copies")
    )


def _summarize_clique_edges(cliques: DataFrame) -> DataFrame:
    """Summarize the edges within each clique, using the same schema as the tile output."""
    totals = cliques.groupBy("meeting").agg(
        F.sum("copies").alias("total"), F.min("id").alias("root")
    )
    members = salted_left_join(cliques, totals, "meeting", spread_by="key")
    return members.selectExpr("digest", "id", "total - copies AS links", "root")


def _replicate_to_tiles(
    sets: DataFrame,
    buckets: DataFrame,
    cliques: DataFrame,
    tile_rows: int,
    store: Materializer,
) -> DataFrame:
    """Replicate each set to every tile that needs it. A tile is a pair of chunks of one bucket.

    Clique chunks are numbered after the non-clique chunks and are only paired with those.
    """
    in_clique = isnotnull("core")
    clique_flags = cliques.select("key", "meeting", lit(True).alias("core"))
    members = buckets.join(clique_flags, ["key", "meeting"], "left")
    chunk_counts = store(
        members.groupBy("meeting")
        .agg(
            _part_count(~in_clique, tile_rows).alias("loose_parts"),
            _part_count(in_clique, tile_rows).alias("core_parts"),
            F.count("*").alias("members"),
        )
        .filter("members > 1 AND loose_parts > 0")
    )
    set_hash = xxhash64("digest")
    n_non_clique = col("loose_parts")
    n_clique = col("core_parts")
    chunk = when(in_clique, n_non_clique + pmod(set_hash, n_clique)).otherwise(
        pmod(set_hash, n_non_clique)
    )
    paired_chunks = sequence(
        lit(0), when(in_clique, n_non_clique).otherwise(n_non_clique + n_clique) - 1
    )
    return (
        members.join(chunk_counts, "meeting")
        .join(sets, "key")
        .withColumn("other", explode(paired_chunks))
        .select(
            "meeting",
            least(chunk, "other").alias("low"),
            greatest(chunk, "other").alias("high"),
            (chunk <= col("other")).alias("is_low"),
            *["digest", "id", "copies", "earlier", "tokens"],
        )
    )


def _intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the `left` x `right` matrix of intersection sizes. Not valid for self-pairs."""
    codes = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    rows = np.repeat(np.arange(len(sets), dtype=np.int32), list(map(len, sets)))[
        is_shared[codes]
    ]
    columns = (np.cumsum(is_shared, dtype=np.int32) - 1)[codes[is_shared[codes]]]

    overlaps = np.zeros((len(left), len(right)))
    n_shared = int(is_shared.sum())
    block_width = _MATRIX_CELLS // len(sets)
    for start in range(0, n_shared, block_width):
        in_block = (start <= columns) & (columns < start + block_width)
        incidence = np.zeros(
            (len(sets), min(block_width, n_shared - start)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps


def _join_tile(tile: pa.Table, similarity: _JaccardSimilarity) -> pa.Table:
    sets = [tokens.view(np.uint64) for tokens in tile["tokens"].to_numpy()]
    sizes = np.array(list(map(len, sets)))
    is_low = tile["is_low"].to_numpy()
    left = np.flatnonzero(is_low)
    right = left if tile["low"][0] == tile["high"][0] else np.flatnonzero(~is_low)

    # Count each pair only in its first shared bucket.
    candidates = _intersection_sizes(tile["earlier"].to_numpy(), left, right) == 0
    if left is right:
        candidates &= left[:, None] < right
    for order in range(similarity.orders):
        candidates &= (
            _intersection_sizes(
                [similarity.prefix(s, order) for s in sets], left, right
            )
            > 0
        )

    aggregator = EdgeAggregator(tile)
    if candidates.any():
        left_mask = candidates.any(axis=1)
        right_mask = candidates.any(axis=0)
        left, right = left[left_mask], right[right_mask]
        intersection = _intersection_sizes(sets, left, right)
        union = sizes[left, None] + sizes[right] - intersection
        is_similar = 100 * intersection >= similarity.percent * union
        left_idx, right_idx = np.nonzero(
            candidates[left_mask][:, right_mask] & is_similar
        )
        aggregator.add(left[left_idx], right[right_idx])
    return aggregator.table()


def find_near_duplicate_texts(
    documents: DataFrame,
    percent: int = 75,
    words: int = 5,
    *,
    orders: int = 3,
    tile_rows: int = 1024,
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

    Returns `doc_id`, `n_shingles`, `n_links`, `component_id` and `kept` for each input row.

    Each text is ASCII-lowercased, split on ASCII whitespace and converted to a set of shingles of
    `words` words; a shorter text is a single shingle. Two rows match if their Jaccard similarity is
    at least `percent` percent. `component_id` is the smallest ID in the connected component, and
    `kept` flags the rows with that ID. Pairs are filtered under `orders` seeded orderings in tiles
    of 2 * `tile_rows` sets; neither setting affects the result.

    Texts are never truncated. Rows with a null ID, a null text or no words match nothing. Duplicate
    rows are all returned, and each counts as a link. Other columns are ignored, and empty input
    produces empty output.

    To handle skew, frequent tokens are aggregated before the shuffle. These tokens and large
    buckets are only joined with materialized tables, so adaptive query execution can split their
    partitions.
    """
    if not 0 < percent <= 100 or words < 1:
        raise ValueError("percent must lie in 1 to 100, and words must be at least 1")
    similarity = _JaccardSimilarity(words, percent, orders)
    texts = documents.selectExpr(
        "bigint(doc_id) AS id", "xxhash64(text) AS text_hash", "text"
    )
    is_matchable = isnotnull("id") & (col("size") > 0)

    with interim_tables(documents.sparkSession) as store:
        # Materialize the surrogate keys with the rows so they are stable across downstream tasks.
        rows = store(
            texts.select("id", "text_hash", similarity.column(whole=False).alias("set"))
            .select(
                "id", "text_hash", "set.*", monotonically_increasing_id().alias("key")
            )
            .withColumn("digest", when(is_matchable, col("digest")))
        )
        groups = store(
            rows.filter(is_matchable)
            .groupBy("digest", "size", "least_overlap")
            .agg(
                F.min("id").alias("id"),
                min_by("text_hash", "id").alias("text_hash"),
                F.min("key").alias("key"),
                F.count("*").alias("copies"),
            )
        )
        candidates = store(_filter_candidates(rows.filter(is_matchable), groups))
        sets = store(_with_full_token_sets(candidates, texts, similarity))
        buckets = _build_candidate_buckets(sets, percent, store)
        cliques = _find_cliques(sets, buckets, percent, tile_rows, store)
        edge_summaries = store(
            _replicate_to_tiles(sets, buckets, cliques, tile_rows, store)
            .groupBy("meeting", "low", "high")
            .applyInArrow(
                lambda tile: _join_tile(tile, similarity), EDGE_SUMMARY_SCHEMA
            )
            .union(_summarize_clique_edges(cliques))
        )
        clusters = assign_duplicate_clusters(
            rows.select("id", "size", "digest"), groups, edge_summaries
        )
        return materialize(
            clusters.withColumnsRenamed({"id": "doc_id", "size": "n_shingles"})
        )


def drop_near_duplicates(
    documents: DataFrame, percent: int = 75, words: int = 5
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster, with all its columns.

    Rows sharing an ID are deduplicated to one. Rows with a null ID match nothing and are all kept.
    """
    kept_ids = (
        find_near_duplicate_texts(documents, percent, words)
        .filter("kept")
        .select("doc_id")
    )
    deduplicated = (
        documents.select("doc_id", struct("*").alias("row"))
        .join(kept_ids, "doc_id", "left_semi")
        .withColumn(
            "rank", row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
        )
        .filter("rank = 1")
    )
    return deduplicated.select("row.*").union(documents.filter(isnull("doc_id")))
