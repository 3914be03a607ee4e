"""Find each document's top-k BM25 neighbours using a block-partitioned inverted index.

Every block queries every block with all terms of its documents, so the search is exact and
quadratic in the corpus size. Blocks are stored in small groups (the `team` column), which are paired
on a round-robin schedule. Each task loads two groups and scores them in both directions. Only the
running top-k hits carry over between rounds, so task memory is bounded and disk usage is linear in
the corpus size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from meterlake.llm.batches import lengths_to_offsets, release_memory, run_starts
from meterlake.session import session_settings
from meterlake.workspace import interim_tables, materialize

BLOCK_SCHEMA = (
    "first long, size long, words binary, holders binary, docs binary, weights binary"
)
_TOP_K_SCHEMA = (
    "team long, first long, own_scores binary, scores binary, neighbours binary"
)
_HIT_SCHEMA = "doc long, neighbour long, closeness double, rank int"

_SCORES_AT_ONCE = 1 << 19
# Rare terms are accumulated in a strip of score rows that fits in CPU cache with its postings.
_SCORES_PER_STRIP = 1 << 16
_POSTINGS_AT_ONCE = 1 << 14
# Posting lists are read in lines of this width, which is faster than per list or per posting.
_LINE = 4
_WAITING_HITS = 1 << 17
# Terms shared by more than one in this many document pairs are scored by matrix multiplication.
_FREQUENT_TERM_CUTOFF = 128
_BLOCKS_PER_GROUP = 6
# Spark would otherwise run a union of single partitions as one task.
_TASK_PER_PAIR_SETTINGS = {"spark.sql.unionOutputPartitioning": "false"}


class IndexBlock(NamedTuple):
    """Posting lists, sorted by term, for `size` documents numbered consecutively from `first`."""

    first: int
    size: int
    words: np.ndarray
    starts: np.ndarray
    docs: np.ndarray
    weights: np.ndarray

    def row(self) -> pa.RecordBatch:
        """Serialize the block as one row of `BLOCK_SCHEMA`."""
        doc_dtype = np.min_scalar_type(self.size)
        arrays = {
            "words": self.words.astype("<u8"),
            "holders": np.diff(self.starts).astype(doc_dtype),
            "docs": self.docs.astype(doc_dtype),
            "weights": self.weights.astype("<f4"),
        }
        values = {name: [array.tobytes()] for name, array in arrays.items()}
        return pa.record_batch({"first": [self.first], "size": [self.size], **values})

    def postings(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated documents and weights for the term indices in `words`."""
        indices = _concat_ranges(self.starts[words], np.diff(self.starts)[words])
        return self.docs[indices], self.weights[indices]

    def matrix(self, words: np.ndarray) -> np.ndarray:
        """Return the dense term-document weight matrix for the term indices in `words`."""
        matrix = np.zeros((len(words), self.size), np.float32)
        row_offsets = np.repeat(
            np.arange(len(words)) * self.size, np.diff(self.starts)[words]
        )
        docs, weights = self.postings(words)
        matrix.ravel()[row_offsets + docs] = weights
        return matrix


def _block(row: pa.StructScalar) -> IndexBlock:
    first = row["first"].as_py()
    size = row["size"].as_py()
    doc_dtype = np.min_scalar_type(size)
    dtypes = {"words": "<u8", "holders": doc_dtype, "docs": doc_dtype, "weights": "<f4"}
    vocab, doc_freqs, *postings = (
        np.frombuffer(row[name].as_buffer(), dtypes[name]) for name in dtypes
    )
    return IndexBlock(first, size, vocab, lengths_to_offsets(doc_freqs), *postings)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    indices = np.repeat(starts + lengths - lengths.cumsum(), lengths)
    indices += np.arange(len(indices))
    return indices


def _pack_postings(indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Pack each index (low 32 bits) and weight (high 32 bits) into an int64 to copy them together."""
    return (
        np.column_stack([indices.astype("<i4"), weights.view("<i4")])
        .view("<i8")
        .ravel()
    )


class _ScoringBlock:
    """An index block preprocessed once for scoring against multiple other blocks."""

    def __init__(self, block: IndexBlock) -> None:
        self._block = block
        self._holders = np.diff(block.starts)
        self._line_counts = -(-self._holders // _LINE)
        self._line_starts = lengths_to_offsets(self._line_counts)
        # Pad the last line of each posting list with dummy columns past the last document.
        self._lines = np.tile(block.size + np.arange(_LINE), (self._line_starts[-1], 1))
        posting_idx = _concat_ranges(_LINE * self._line_starts[:-1], self._holders)
        self._lines.ravel()[posting_idx] = _pack_postings(block.docs, block.weights)

    def scores(self, one: IndexBlock) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (start offset, forward scores, reverse scores) per batch of documents in `one`.

        Forward scores use the batch's documents as queries; reverse scores use this block's.
        Both matrices have a row per document in the batch and a column per document in this block.
        Their buffers are overwritten by the next batch.
        """
        target = self._block
        _, query_idx, target_idx = np.intersect1d(
            one.words, target.words, True, return_indices=True
        )
        query_doc_freqs = np.diff(one.starts)[query_idx]
        is_dense = (
            _FREQUENT_TERM_CUTOFF * query_doc_freqs * self._holders[target_idx]
            > one.size * target.size
        )
        query_matrix = np.ascontiguousarray(one.matrix(query_idx[is_dense]).T)
        target_matrix = target.matrix(target_idx[is_dense])
        query_mask = (query_matrix > 0).astype(np.float32)
        target_mask = (target_matrix > 0).astype(np.float32)

        query_docs, weights = one.postings(query_idx[~is_dense])
        order = query_docs.argsort(kind="stable")
        query_starts = lengths_to_offsets(np.bincount(query_docs, minlength=one.size))
        term_idx = np.repeat(target_idx[~is_dense], query_doc_freqs[~is_dense])[order]
        weights = weights[order]
        batch_size = max(1, _SCORES_AT_ONCE // target.size)
        buffers = np.empty((2, min(batch_size, one.size), target.size), np.float32)
        for start in range(0, one.size, batch_size):
            forward, reverse = buffers[:, : one.size - start]
            np.matmul(
                query_mask[start : start + batch_size], target_matrix, out=forward
            )
            np.matmul(
                query_matrix[start : start + batch_size], target_mask, out=reverse
            )
            self._add_rare(
                forward,
                reverse,
                query_starts[start : start + batch_size + 1],
                term_idx,
                weights,
            )
            yield start, forward, reverse

    def _add_rare(
        self,
        forward: np.ndarray,
        reverse: np.ndarray,
        starts: np.ndarray,
        words: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add rare-term scores in place. `starts` delimits each row's `words` and `weights`.

        A pair's forward and reverse scores are the real and imaginary parts of one complex number,
        so a single pass updates both.
        """
        width = self._block.size + _LINE
        height = min(len(forward), max(1, _SCORES_PER_STRIP // width))
        strip = np.zeros((height, width), np.complex64)
        for first_row in range(0, len(forward), height):
            rows = slice(first_row, first_row + height)
            bounds = starts[first_row : first_row + height + 1]
            unpadded = strip[: len(bounds) - 1, :-_LINE]
            span = slice(bounds[0], bounds[-1])
            postings = _pack_postings(
                np.repeat(width * np.arange(len(unpadded)), np.diff(bounds)),
                weights[span],
            )
            unpadded.real, unpadded.imag = forward[rows], reverse[rows]
            for query_postings, target_postings in self._matches(postings, words[span]):
                flat_idx = query_postings + target_postings
                flat_idx &= 0xFFFFFFFF
                query_postings.view("<f4")[::2] = target_postings.view("<f4")[1::2]
                np.add.at(strip.ravel(), flat_idx, query_postings.view("<c8"))
            forward[rows], reverse[rows] = unpadded.real, unpadded.imag

    def _matches(
        self, query_postings: np.ndarray, words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Join `query_postings` to this block's postings by term, in batches of bounded size."""
        line_counts = self._line_counts[words]
        lengths = _LINE * line_counts
        offsets = lengths_to_offsets(line_counts)
        shifts = self._line_starts[words] - offsets[:-1]
        batch_starts = run_starts(_LINE * offsets[:-1] // _POSTINGS_AT_ONCE).tolist()
        for start, stop in pairwise([*batch_starts, len(words)]):
            line_idx = shifts[start:stop].repeat(line_counts[start:stop])
            line_idx += np.arange(offsets[start], offsets[stop])
            yield query_postings[start:stop].repeat(
                lengths[start:stop]
            ), self._lines.take(line_idx, 0).ravel()


class _TopKHits:
    """The running top `count` neighbours of each document in `block`, excluding self-matches."""

    def __init__(
        self, block: IndexBlock, count: int, previous_hits: pa.StructScalar | None
    ) -> None:
        self.block, self._count = block, count
        self._scores = np.zeros((block.size, count), "<f4")
        self._docs = np.zeros((block.size, count), "<i8")
        if previous_hits is not None:
            self._scores[:], self._docs[:] = _deserialize_hits(previous_hits, count)
        self._waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def meet(self, others: Iterable[_TopKHits]) -> None:
        """Score this block against `others`, which may include itself, and update both sides' hits."""
        target = _ScoringBlock(self.block)
        for other in others:
            for start, forward, reverse in target.scores(other.block):
                if other is self:
                    np.fill_diagonal(forward[:, start:], 0)
                else:
                    self._offer(0, other.block.first + start, reverse, 1)
                other._offer(start, self.block.first, forward, 0)
            other._merge()
            self._merge()

    def _offer(self, start: int, first: int, scores: np.ndarray, axis: int) -> None:
        """Buffer the top-k candidates in `scores`.

        Queries run along `axis` and are numbered from `start`; candidates are numbered from `first`.
        """
        query_rows = slice(start, start + scores.shape[axis])
        # On a tie, a candidate replaces the k-th hit only if its document number is smaller.
        kth_scores = self._scores[query_rows, -1]
        thresholds = np.where(
            first < self._docs[query_rows, -1],
            kth_scores,
            np.nextafter(kth_scores, np.float32("inf")),
        )
        is_candidate = scores >= np.expand_dims(thresholds, 1 - axis)
        if np.count_nonzero(is_candidate) > self._count * len(thresholds):
            batch_kth_scores = np.partition(scores, -self._count, 1 - axis).take(
                -self._count, 1 - axis
            )
            is_candidate &= scores >= np.expand_dims(batch_kth_scores, 1 - axis)
        flat_idx = np.flatnonzero(is_candidate)
        coords = np.divmod(flat_idx, scores.shape[1])
        self._waiting.append(
            (start + coords[axis], first + coords[1 - axis], scores.take(flat_idx))
        )
        if sum(len(queries) for queries, _, _ in self._waiting) > _WAITING_HITS:
            self._merge()

    def _merge(self) -> None:
        if not self._waiting:
            return
        queries = np.flatnonzero(
            np.bincount(np.concatenate([hits[0] for hits in self._waiting]))
        )
        current_hits = (
            queries.repeat(self._count),
            self._docs[queries].ravel(),
            self._scores[queries].ravel(),
        )
        hit_queries, docs, scores = map(
            np.concatenate, zip(current_hits, *self._waiting)
        )
        order = np.lexsort((docs, -scores, hit_queries))
        top_idx = order[
            hit_queries[order].searchsorted(queries)[:, None] + np.arange(self._count)
        ]
        self._docs[queries], self._scores[queries], self._waiting = (
            docs[top_idx],
            scores[top_idx],
            [],
        )

    def row(self, team: int) -> pa.RecordBatch:
        """Serialize the hits as one row of `_TOP_K_SCHEMA`."""
        self_scores = np.bincount(
            self.block.docs, self.block.weights, self.block.size
        ).astype("<f8")
        arrays = {
            "own_scores": self_scores,
            "scores": self._scores,
            "neighbours": self._docs,
        }
        values = {name: [array.tobytes()] for name, array in arrays.items()}
        return pa.record_batch({"team": [team], "first": [self.block.first], **values})


def _deserialize_hits(
    row: pa.StructScalar, count: int
) -> tuple[np.ndarray, np.ndarray]:
    scores = np.frombuffer(row["scores"].as_buffer(), "<f4").reshape(-1, count)
    return scores, np.frombuffer(row["neighbours"].as_buffer(), "<i8").reshape(
        -1, count
    )


def _explode_hits(row: pa.StructScalar, count: int) -> pa.RecordBatch:
    scores, docs = _deserialize_hits(row, count)
    self_scores = np.frombuffer(row["own_scores"].as_buffer(), "<f8")
    queries, ranks = np.nonzero(scores)
    return pa.record_batch(
        {
            "doc": row["first"].as_py() + queries,
            "neighbour": docs[queries, ranks],
            "closeness": scores[queries, ranks] / self_scores[queries],
            "rank": ranks.astype(np.int32) + 1,
        }
    )


def _score_group_pair(
    rows: Iterable[pa.StructScalar], count: int
) -> Iterator[pa.RecordBatch]:
    """Score two block groups against each other, or one against itself, and update their top-k hits."""
    rows, groups = list(rows), defaultdict(list)
    previous_hits = {
        row["first"].as_py(): row for row in rows if not row["size"].is_valid
    }
    for row in rows:
        if row["size"].is_valid:
            block = _block(row)
            groups[row["team"].as_py()].append(
                _TopKHits(block, count, previous_hits.get(block.first))
            )
    first_group, *other_groups = groups.values()
    for i, block_hits in enumerate(other_groups[0] if other_groups else first_group):
        block_hits.meet(first_group if other_groups else first_group[: i + 1])
    return (
        hits.row(group_id) for group_id, members in groups.items() for hits in members
    )


def _run_scoring_round(
    round_input: DataFrame, num_groups: int, round_id: int, count: int
) -> DataFrame:
    """Score all group pairs whose ids sum to `round_id` modulo `num_groups`; return the top-k hits."""

    def score_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        for _, pair_rows in groupby(rows, lambda row: row["meeting"].as_py()):
            yield from _score_group_pair(pair_rows, count)
        release_memory()

    # Each pair reads only its own groups' partitions, which avoids reshuffling or broadcasting the index.
    pair_dfs = [
        round_input.filter(f"team IN ({left}, {right})")
        .selectExpr("*", f"{left} AS meeting")
        .coalesce(1)
        for left in range(num_groups)
        if left <= (right := (round_id - left) % num_groups)
    ]
    return reduce(DataFrame.union, pair_dfs).mapInArrow(score_pairs, _TOP_K_SCHEMA)


def _team_count(blocks: int, cores: int) -> int:
    """Choose a group count that keeps groups small and spreads each round evenly over all cores."""
    task_waves = math.ceil((blocks / _BLOCKS_PER_GROUP + 1) / (2 * cores))
    return min(blocks, 2 * cores * task_waves - 1)


def find_top_k_neighbours(
    index: DataFrame, blocks: int, count: int, doc_offsets: Sequence[int] = ()
) -> DataFrame:
    """Return the top `count` neighbours of each `doc` in `index`, with `rank` starting at 1.

    `blocks` is the number of index blocks. `closeness` is the `neighbour`'s score divided by the
    document's score against itself. Ties go to the smaller document number, and documents with no
    terms in common are never neighbours. Pass each block's `first` document number in `doc_offsets`
    to read the index only once.
    """
    spark = index.sparkSession
    num_groups = _team_count(blocks, spark.sparkContext.defaultParallelism)
    doc_offsets = np.sort(
        doc_offsets or [row.first for row in index.select("first").collect()]
    )
    # Blocks of the same topic are adjacent, so round-robin assignment balances the load across groups.
    group_id = array_position(lit(doc_offsets), col("first")) % num_groups
    with interim_tables(spark) as store, ExitStack() as previous_round:
        round_input = index = store(index.withColumn("team", group_id), "team")
        for round_id in range(num_groups):
            with session_settings(
                spark, _TASK_PER_PAIR_SETTINGS
            ), ExitStack() as current_round:
                store_round = current_round.enter_context(interim_tables(spark))
                top_hits = store_round(
                    _run_scoring_round(round_input, num_groups, round_id, count), "team"
                )
                previous_round.close()
                previous_round.push(current_round.pop_all())
            round_input = index.unionByName(top_hits.drop("own_scores"), True)
        return materialize(top_hits).mapInArrow(
            lambda batches: (
                _explode_hits(row, count)
                for batch in batches
                for row in batch.to_struct_array()
            ),
            _HIT_SCHEMA,
        )
