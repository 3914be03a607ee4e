"""Pack related documents into training sequences using BM25 retrieval.

Each document queries the corpus-wide BM25 index and is clustered with its nearest neighbours into
a shard of bounded size. Within a shard, the first document of a context window is its seed: the
unused documents are ranked against it, and the top ones fill the window. A document that overflows
is split, and its remainder seeds the next window, so only a shard's last window can be short.

All scores use corpus-wide document frequencies and average document length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrays_zip,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from meterlake.llm.batches import (
    lengths_to_offsets,
    release_memory,
    run_starts,
    splitmix64,
    iter_text_slices,
    sanitized_text,
)
from meterlake.llm.retrieval import BLOCK_SCHEMA, IndexBlock, find_top_k_neighbours
from meterlake.llm.tokenizing import Encoder
from meterlake.operators.joins import MAX_BROADCAST_KEYS
from meterlake.session import session_settings, create_small_df
from meterlake.workspace import interim_tables, materialize

PIECE_SCHEMA = (
    "doc_id long, copy long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
_BLOCK_STATS_SCHEMA = (
    "block long, docs binary, postings binary, sizes array<long>, "
    "words array<long>, holders array<long>, different long, length long"
)
_SHARDED_DOCS_SCHEMA = (
    "doc_id long, ids binary, first_copy long, copies long, holders binary, shard long"
)

_TOPIC_BUCKETS = 4096
# Fixed cost added to each row's text size, to cap the row count in shards of very short texts.
_ROW_OVERHEAD_BYTES = 256
_SHARDS_PER_TASK = 4
# Duplicates of a row are split into runs, sized so that this many fill a shard.
_RUNS_PER_SHARD = 4
_TERM_BITS = np.uint64(40)
# Each block is a single multi-megabyte row, so limit Arrow batches to a few of them.
_BLOCK_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
# Standard BM25 parameters: term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75


def _bm25_weights(
    docs: np.ndarray,
    term_freqs: np.ndarray,
    holders: np.ndarray,
    corpus_stats: tuple[int, int],
) -> np.ndarray:
    """Return the BM25 weight of each posting.

    `holders` contains the document frequencies, and `corpus_stats` is (document count, word count).
    """
    num_docs, num_words = corpus_stats
    idf = np.log1p((num_docs - holders + 0.5) / (holders + 0.5))
    length_norm = _K1 * (
        1 - _B + _B * np.bincount(docs, term_freqs) / (num_words / num_docs or 1)
    )
    return idf * term_freqs * (_K1 + 1) / (term_freqs + length_norm[docs])


class Bm25Index:
    """In-memory index for exact BM25 scoring within one shard.

    Postings must be sorted by document. Posting lists of frequent terms are stored as dense rows.
    If the shard is only part of the corpus, pass the corpus-wide `weights` of its postings.
    """

    def __init__(
        self,
        size: int,
        docs: np.ndarray,
        terms: np.ndarray,
        term_freqs: np.ndarray,
        weights: np.ndarray | None = None,
    ) -> None:
        self._size = size
        self._terms = pa.array(terms).dictionary_encode().indices.to_numpy()
        self._doc_starts = lengths_to_offsets(np.bincount(docs, minlength=size))

        doc_freqs = np.bincount(self._terms)
        if weights is None:
            weights = _bm25_weights(
                docs, term_freqs, doc_freqs[self._terms], (size, term_freqs.sum())
            )

        is_frequent = 12 * doc_freqs > size
        self._dense_row = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)
        is_dense = is_frequent[self._terms]
        self._dense = np.zeros((is_frequent.sum(), size), np.float32)
        self._dense[self._dense_row[self._terms[is_dense]], docs[is_dense]] = weights[
            is_dense
        ]

        sparse_idx = np.flatnonzero(~is_dense)[self._terms[~is_dense].argsort()]
        self._list_starts = lengths_to_offsets(doc_freqs * ~is_frequent)
        self._list_docs = docs[sparse_idx]
        self._list_weights = weights[sparse_idx]

    def scores(self, seed: int) -> np.ndarray:
        """Score every document, using all terms of document `seed` as the query."""
        terms = self._terms[self._doc_starts[seed] : self._doc_starts[seed + 1]]
        starts = self._list_starts[terms]
        lengths = self._list_starts[terms + 1] - starts
        offsets = lengths_to_offsets(lengths)
        postings = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
        sparse_scores = np.bincount(
            self._list_docs[postings], self._list_weights[postings], self._size
        )
        dense_rows = self._dense_row[terms]
        return sparse_scores + self._dense[dense_rows[dense_rows >= 0]].sum(axis=0)


def _build_postings(
    encoded: pa.LargeListArray, first_doc: int, word_ends: np.ndarray
) -> tuple:
    """Return postings as (document, term, frequency) arrays. A term hashes one word's token ids."""
    token_ids = encoded.values.to_numpy()
    offsets = encoded.offsets.to_numpy()
    is_word_start = np.append(True, word_ends[token_ids])
    is_word_start[offsets] = True
    word_starts = np.flatnonzero(is_word_start[:-1])
    token_hashes = splitmix64(np.arange(1, len(word_ends) + 1, dtype=np.uint64))
    term_mask = (np.uint64(1) << _TERM_BITS) - np.uint64(1)
    terms = np.add.reduceat(token_hashes[token_ids], word_starts) & term_mask
    word_counts = np.diff(word_starts.searchsorted(offsets))
    docs = np.repeat(np.arange(len(encoded), dtype=np.uint64), word_counts)
    keys = np.sort((docs << _TERM_BITS) | terms)
    key_starts = run_starts(keys)
    docs = first_doc + (keys[key_starts] >> _TERM_BITS).astype(np.int64)
    return docs, keys[key_starts] & term_mask, np.diff(key_starts, append=len(keys))


def _retrieval_order(
    index: Bm25Index, lengths: Sequence[int], copies: np.ndarray, window: int
) -> Iterator[tuple[int, int]]:
    """Yield (document, copy number) pairs in packing order."""
    window_offset = 0
    for copy in range(copies.max()):
        # Mask documents that are already used with -inf.
        mask = np.where(copies > copy, 0, -np.inf)
        scores = mask.copy()
        for _ in range(np.count_nonzero(copies > copy)):
            doc = int(scores.argmax())
            yield doc, copy
            scores[doc] = mask[doc] = -np.inf
            if window_offset == 0 or window_offset + lengths[doc] > window:
                scores = mask + index.scores(doc)
            window_offset = (window_offset + lengths[doc]) % window


def _token_id_dtype(word_ends: np.ndarray) -> np.dtype:
    return np.min_scalar_type(len(word_ends) - 1)


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(values.itemsize * offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _tokenize_documents(
    rows: pa.Table, encoder: Encoder, word_ends: np.ndarray
) -> pa.Table:
    """Return token `ids`, `copies` and `size` per document or duplicate run, sorted by `doc_id`."""
    run_keys = ["doc_id", "text", "first_copy"]
    docs = (
        rows.group_by([*run_keys, "shard"], use_threads=False)
        .aggregate([("copies", "sum")])
        .sort_by([(name, "ascending") for name in run_keys])
    )
    token_ids = [
        _to_binary_array(
            chunk.values.to_numpy().astype(_token_id_dtype(word_ends)),
            chunk.offsets.to_numpy(),
        )
        for chunk in map(
            encoder.encode, iter_text_slices(docs["text"].combine_chunks())
        )
    ]
    row_bytes = (
        pc.binary_length(docs["text"]).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "ids": pa.chunked_array(token_ids),
            "first_copy": docs["first_copy"].cast(pa.int64()),
            "copies": docs["copies_sum"],
            "size": row_bytes * docs["copies_sum"].to_numpy(),
            "shard": docs["shard"],
        }
    )


def _iter_token_ids(
    docs: pa.Table, word_ends: np.ndarray
) -> Iterator[pa.LargeListArray]:
    """Yield the stored `ids` in the encoder's output format, one chunk of documents at a time."""
    dtype = _token_id_dtype(word_ends)
    for chunk in iter_text_slices(docs["ids"].combine_chunks()):
        offsets = (
            lengths_to_offsets(pc.binary_length(chunk).to_numpy()) // dtype.itemsize
        )
        token_ids = np.frombuffer(b"".join(chunk.to_pylist()), dtype)
        yield pa.LargeListArray.from_arrays(offsets, token_ids.astype(np.uint32))


def _pack_shard(
    docs: pa.Table,
    word_ends: np.ndarray,
    window: int,
    end_id: int,
    corpus_stats: tuple[int, int] | None,
) -> pa.Table:
    token_ids, postings = [], []
    for encoded in _iter_token_ids(docs, word_ends):
        postings.append(_build_postings(encoded, len(token_ids), word_ends))
        doc_ends = encoded.offsets.to_numpy()[1:]
        terminated_ids = np.insert(encoded.values.to_numpy(), doc_ends, end_id)
        token_ids += np.split(
            terminated_ids, (doc_ends + np.arange(1, len(doc_ends) + 1))[:-1]
        )
    posting_docs, terms, term_freqs = map(np.concatenate, zip(*postings))
    weights = None
    if corpus_stats:
        doc_freqs = np.frombuffer(
            b"".join(docs["holders"].to_pylist()), _doc_frequency_dtype(corpus_stats)
        )
        weights = _bm25_weights(
            posting_docs, term_freqs, doc_freqs.astype(np.int64), corpus_stats
        )
    index = Bm25Index(len(token_ids), posting_docs, terms, term_freqs, weights)
    lengths = np.array(list(map(len, token_ids)))
    copies = docs["copies"].to_numpy()
    order, copy_numbers = np.array(
        list(_retrieval_order(index, lengths.tolist(), copies, window))
    ).T

    # Concatenate the token ids in packing order, then split at document and window boundaries.
    token_stream = np.concatenate([token_ids[doc] for doc in order]).astype(
        "<u4", copy=False
    )
    doc_starts = lengths_to_offsets(lengths[order])
    boundaries = np.union1d(doc_starts, np.arange(0, len(token_stream), window))
    order_idx = doc_starts.searchsorted(boundaries[:-1], "right") - 1
    return pa.table(
        {
            "doc_id": docs["doc_id"].take(order[order_idx]),
            "copy": docs["first_copy"].to_numpy()[order[order_idx]]
            + copy_numbers[order_idx],
            "start": boundaries[:-1] - doc_starts[order_idx],
            "length": np.diff(boundaries),
            "doc_tokens": lengths[order[order_idx]],
            "sequence_id": (docs["shard"][0].as_py() << 32) + boundaries[:-1] // window,
            "offset": boundaries[:-1] % window,
            "ids": _to_binary_array(token_stream, boundaries),
        }
    )


def _row_bytes() -> Column:
    return octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES


def _collapse_hot_duplicates(
    rows: DataFrame, hot_keys: DataFrame, run_bytes: int, num_tasks: int
) -> DataFrame:
    """Collapse the rows of each hot key into runs of `copies` starting at `first_copy`.

    Each run gets a salted `draw` hash. Duplicates are counted before the shuffle, and generating
    a key's runs is spread over up to `num_tasks` tasks.
    """
    copies_per_run = greatest(lit(1), floor(run_bytes / _row_bytes()))
    last_copy = col("total") - 1
    task_starts = sequence(
        lit(0), least(last_copy, copies_per_run * (num_tasks - 1)), copies_per_run
    )
    runs = (
        rows.join(hot_keys, "draw", "left_semi")
        .groupBy("doc_id", "text", "draw")
        .agg(F.min("bucket").alias("bucket"), F.count("*").alias("total"))
        .withColumn("lead", explode(task_starts))
        .repartition(num_tasks, "draw", "lead")
        .withColumn(
            "first_copy",
            explode(sequence("lead", last_copy, copies_per_run * num_tasks)),
        )
        .withColumn("copies", least(copies_per_run, col("total") - col("first_copy")))
        .withColumn("draw", xxhash64("draw", "first_copy"))
    )
    return rows.join(hot_keys, "draw", "left_anti").unionByName(
        runs.drop("lead", "total")
    )


def _task_count(rows: DataFrame, shards: int) -> int:
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return min(shards, max(cores, shards // _SHARDS_PER_TASK))


def _apply_per_shard(
    rows: DataFrame, shards: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    def process_shard(shard):
        result = func(shard)
        release_memory()
        return result

    num_tasks = _task_count(rows, shards)
    return (
        rows.withColumn("task", (col("shard") * num_tasks / shards).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "shard")
        .applyInArrow(process_shard, schema)
    )


def _shard_by_topic(
    documents: DataFrame, topic: Column | str, shard_bytes: int
) -> tuple[DataFrame, int]:
    """Range-partition documents by topic into equal shards; return the rows and the shard count.

    Each topic gets a contiguous range proportional to its size, and its documents are hashed to
    positions in that range. Large topics therefore span many shards, while small ones share a
    shard. A hot key (a row with more duplicates than fit in one run) gets one position per run.
    """
    spark = documents.sparkSession
    run_bytes = shard_bytes // _RUNS_PER_SHARD
    rows = documents.select(
        col("doc_id").cast("long"),
        sanitized_text().alias("text"),
        pmod(xxhash64(topic), lit(_TOPIC_BUCKETS)).alias("bucket"),
        lit(0).alias("first_copy"),
        lit(1).alias("copies"),
    ).withColumn("draw", xxhash64("doc_id", "text"))
    is_hot_key = (F.count("*") > 1) & (F.sum(_row_bytes()) > run_bytes)
    size_stats = materialize(
        rows.groupBy("draw")
        .agg(
            F.min("bucket").alias("bucket"),
            when(is_hot_key, col("draw")).alias("crowd"),
            F.sum(_row_bytes()).alias("size"),
        )
        .groupBy("bucket", "crowd")
        .agg(F.sum("size").alias("size"))
    )
    buckets = sorted(
        size_stats.groupBy("bucket").agg(F.sum("size"), F.count("crowd")).collect()
    )
    *starts, total_bytes = lengths_to_offsets([size for _, size, _ in buckets]).tolist()
    bucket_ranges = create_small_df(
        spark,
        [(bucket, size, start) for (bucket, size, _), start in zip(buckets, starts)],
        {"bucket": "bigint", "size": "bigint", "start": "bigint"},
    )
    num_shards = max(1, math.ceil(total_bytes / shard_bytes))
    num_tasks = _task_count(rows, num_shards)

    if num_hot_keys := sum(count for _, _, count in buckets):
        hot_keys = size_stats.select(col("crowd").alias("draw")).dropna()
        can_broadcast = num_hot_keys <= MAX_BROADCAST_KEYS
        rows = _collapse_hot_duplicates(
            rows,
            broadcast(hot_keys) if can_broadcast else hot_keys,
            run_bytes,
            num_tasks,
        )
    position = col("start") + pmod("draw", col("size"))
    sharded_rows = (
        rows.join(broadcast(bucket_ranges), "bucket")
        .withColumn("shard", floor(position / max(total_bytes, 1) * num_shards))
        .select("doc_id", "text", "first_copy", "copies", "shard")
    )
    return sharded_rows, num_shards


def _doc_frequency_dtype(corpus_stats: tuple[int, int]) -> np.dtype:
    return np.min_scalar_type(corpus_stats[0])


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(value: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(value.as_py()).read_all()


def _apply_per_block(
    blocks: DataFrame, func: Callable[[pa.StructScalar], pa.RecordBatch], schema: str
) -> DataFrame:
    return blocks.mapInArrow(
        lambda batches: (
            func(row) for batch in batches for row in batch.to_struct_array()
        ),
        schema,
    )


def _compute_block_stats(
    rows: pa.Table, encoder: Encoder, word_ends: np.ndarray
) -> pa.Table:
    """Return a block's documents, postings and term statistics as one row. Duplicates count once."""
    docs = _tokenize_documents(rows, encoder, word_ends)
    postings = []
    doc_offset = 0
    for encoded in _iter_token_ids(docs, word_ends):
        postings.append(_build_postings(encoded, doc_offset, word_ends))
        doc_offset += len(encoded)
    posting_docs, terms, term_freqs = map(np.concatenate, zip(*postings))
    vocab, term_idx = np.unique(terms, return_inverse=True)
    is_first_copy = docs["first_copy"].to_numpy() == 0
    is_counted = is_first_copy[posting_docs]
    columns = [
        *(array.astype(np.int32) for array in (posting_docs, term_idx, term_freqs)),
        is_counted,
    ]
    return pa.table(
        {
            "block": rows["shard"][:1],
            "docs": [_serialize_table(docs)],
            "postings": [
                _serialize_table(pa.table(columns, ["doc", "word", "count", "counted"]))
            ],
            "sizes": [docs["size"].to_numpy()],
            "words": [vocab.view(np.int64)],
            "holders": [np.bincount(term_idx[is_counted], minlength=len(vocab))],
            "different": [is_first_copy.sum()],
            "length": [term_freqs[is_counted].sum()],
        }
    )


def _corpus_doc_frequencies(blocks: DataFrame) -> DataFrame:
    """Return the corpus-wide document frequencies of the terms in each `block`."""
    terms = blocks.select("block", inline(arrays_zip("words", "holders")))
    doc_freqs = terms.groupBy("words").agg(F.sum("holders").alias("total"))
    sorted_terms = sort_array(collect_list(struct("words", "total")))
    block_freqs = (
        terms.join(doc_freqs, "words")
        .groupBy("block")
        .agg(sorted_terms["total"].alias("totals"))
    )
    return (
        blocks.select("block")
        .join(block_freqs, "block", "left")
        .withColumn("totals", coalesce("totals", F.array()))
    )


def _build_index_block(
    row: pa.StructScalar, first: int, corpus_stats: tuple[int, int]
) -> pa.RecordBatch:
    postings = _deserialize_table(row["postings"])
    postings = postings.filter(postings["counted"])
    docs, term_idx, term_freqs = (
        postings[name].to_numpy() for name in ("doc", "word", "count")
    )
    vocab = row["words"].values.to_numpy()
    weights = _bm25_weights(
        docs, term_freqs, row["totals"].values.to_numpy()[term_idx], corpus_stats
    )
    starts = lengths_to_offsets(np.bincount(term_idx, minlength=len(vocab)))
    order = term_idx.argsort(kind="stable")
    return IndexBlock(
        first, len(row["sizes"]), vocab, starts, docs[order], weights[order]
    ).row()


def _cluster_into_shards(
    batches: Iterator[pa.RecordBatch], count: int, shard_bytes: int
) -> np.ndarray:
    """Assign each of `count` documents to a shard using size-bounded union-find.

    `batches` must contain all document sizes, followed by the neighbour edges, best first. An edge
    merges two clusters if they fit in one shard, and clusters are never split. Edges are streamed,
    so only three integers per document are kept in memory.
    """
    parent_array = np.arange(count)
    size_array = np.zeros(count, np.int64)
    parents = memoryview(parent_array)
    sizes = memoryview(size_array)

    def find_roots(docs: np.ndarray) -> np.ndarray:
        roots = parent_array[docs]
        while ((ancestors := parent_array[roots]) != roots).any():
            roots = ancestors
        parent_array[docs] = roots
        return roots

    def find_root(doc: int) -> int:
        while parents[doc] != doc:
            parents[doc] = parents[parents[doc]]
            doc = parents[doc]
        return doc

    for batch in batches:
        size_rows = batch.filter(batch["neighbour"].is_null())
        size_array[size_rows["doc"].to_numpy()] = size_rows["size"].to_numpy()
        edges = batch.filter(batch["neighbour"].is_valid())
        src_roots = find_roots(edges["doc"].to_numpy())
        dst_roots = find_roots(edges["neighbour"].to_numpy())
        # Clusters only grow, so an edge that cannot merge its clusters now can safely be dropped.
        can_merge = (src_roots != dst_roots) & (
            size_array[src_roots] + size_array[dst_roots] <= shard_bytes
        )
        for doc, neighbour in zip(
            src_roots[can_merge].tolist(), dst_roots[can_merge].tolist()
        ):
            src_root = find_root(doc)
            dst_root = find_root(neighbour)
            if (
                src_root != dst_root
                and sizes[src_root] + sizes[dst_root] <= shard_bytes
            ):
                parents[src_root] = dst_root
                sizes[dst_root] += sizes[src_root]

    shard_ids = np.zeros(count, np.int64)
    shard_id = 0
    used_bytes = 0
    for root in (doc for doc in range(count) if parents[doc] == doc):
        if used_bytes and used_bytes + sizes[root] > shard_bytes:
            shard_id, used_bytes = shard_id + 1, 0
        shard_ids[root] = shard_id
        used_bytes += sizes[root]
    for doc in range(count):
        shard_ids[doc] = shard_ids[find_root(doc)]
    return shard_ids


def _unpack_sharded_documents(
    row: pa.StructScalar, corpus_stats: tuple[int, int]
) -> pa.RecordBatch:
    """Unpack a block's documents with their shard and corpus-wide document frequencies (`holders`)."""
    docs = _deserialize_table(row["docs"])
    postings = _deserialize_table(row["postings"])
    doc_freqs = (
        row["totals"].values.to_numpy().astype(_doc_frequency_dtype(corpus_stats))
    )
    doc_ends = postings["doc"].to_numpy().searchsorted(np.arange(1, len(docs)))
    packed_freqs = [
        freqs.tobytes()
        for freqs in np.split(doc_freqs[postings["word"].to_numpy()], doc_ends)
    ]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].combine_chunks(),
            "ids": docs["ids"].combine_chunks(),
            "first_copy": docs["first_copy"].combine_chunks(),
            "copies": docs["copies"].combine_chunks(),
            "holders": packed_freqs,
            "shard": row["shards"].values,
        }
    )


def _shard_by_neighbours(
    block_stats: DataFrame, shard_bytes: int, neighbours: int
) -> tuple[DataFrame, int, tuple[int, int]]:
    """Reshard documents by nearest neighbours; return the rows, shard count and corpus statistics."""
    spark = block_stats.sparkSession
    with session_settings(spark, _BLOCK_SETTINGS), interim_tables(spark) as store:
        blocks = store(block_stats)
        doc_freqs = store(_corpus_doc_frequencies(blocks))
        summary = blocks.select(
            "block", F.size("sizes"), "different", "length"
        ).collect()
        block_ids, doc_counts, distinct_counts, word_counts = zip(*sorted(summary))
        corpus_stats = (sum(distinct_counts), sum(word_counts))
        doc_offsets = lengths_to_offsets(doc_counts).tolist()
        offset_by_block = dict(zip(block_ids, doc_offsets))

        def join_on_block(first: DataFrame, *others: DataFrame) -> DataFrame:
            joined = first.repartition(len(block_ids), "block")
            for other in others:
                joined = joined.join(
                    other.repartition(len(block_ids), "block").hint("merge"), "block"
                )
            return joined

        def build_index(row: pa.StructScalar) -> pa.RecordBatch:
            return _build_index_block(
                row, offset_by_block[row["block"].as_py()], corpus_stats
            )

        def explode_sizes(row: pa.StructScalar) -> pa.RecordBatch:
            docs = offset_by_block[row["block"].as_py()] + np.arange(len(row["sizes"]))
            return pa.record_batch({"doc": docs, "size": row["sizes"].values})

        def assign_shard_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard_ids = _cluster_into_shards(batches, doc_offsets[-1], shard_bytes)
            for block_id, (start, stop) in zip(block_ids, pairwise(doc_offsets)):
                yield pa.record_batch(
                    {"block": [block_id], "shards": [shard_ids[start:stop]]}
                )

        index = _apply_per_block(
            join_on_block(blocks.drop("docs", "holders"), doc_freqs),
            build_index,
            BLOCK_SCHEMA,
        )
        assignments = store(
            _apply_per_block(
                blocks.select("block", "sizes"), explode_sizes, "doc long, size long"
            )
            .unionByName(
                find_top_k_neighbours(
                    index, len(block_ids), neighbours, doc_offsets[:-1]
                ),
                True,
            )
            .repartition(1)
            .sortWithinPartitions(asc_nulls_first("rank"), desc("closeness"), "doc")
            .select("doc", "size", "neighbour")
            .mapInArrow(assign_shard_ids, "block long, shards array<long>")
        )
        rows = _apply_per_block(
            join_on_block(
                blocks.select("block", "docs", "postings"), doc_freqs, assignments
            ),
            lambda row: _unpack_sharded_documents(row, corpus_stats),
            _SHARDED_DOCS_SCHEMA,
        )
        return (
            materialize(rows),
            assignments.agg(F.max(array_max("shards"))).first()[0] + 1,
            corpus_stats,
        )


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    window: int = 4096,
    end_id: int = 2,
    *,
    topic: Column | str | None = None,
    shard_bytes: int = 8 << 20,
    neighbours: int = 16,
) -> DataFrame:
    """Pack documents into sequences of at most `window` tokens, with one row per document piece.

    Each document is encoded as its token ids followed by `end_id`, for a total of `doc_tokens`.
    A piece holds `length` of those tokens from position `start`, stored in `ids` as little-endian
    uint32 values, and is located at `offset` within sequence `sequence_id`.

    Windows are filled from shards of `shard_bytes` of text. A document shares a shard with its top
    `neighbours` in the corpus, unless merging their clusters would exceed the shard size. Clusters
    are merged in order of neighbour rank, then by descending similarity. Clusters with the same
    `topic`, such as a language, are placed next to each other. The search is quadratic in the
    corpus size.

    Every token appears in exactly one piece, regardless of text length, and null text is treated
    as empty. Ties go to the smaller `doc_id`, with nulls last. Duplicate rows are all packed and
    distinguished by a zero-based `copy` number; each shard packs all first copies before any second
    copy, to keep duplicates out of the same window. Heavily duplicated rows are spread across shards
    like any other rows. Other columns are ignored, and empty input produces empty output.
    """
    word_ends = encoder.word_ends()
    rows, num_shards = _shard_by_topic(
        documents, lit(0) if topic is None else topic, shard_bytes
    )

    def tokenize_and_pack(texts: pa.Table) -> pa.Table:
        return _pack_shard(
            _tokenize_documents(texts, encoder, word_ends),
            word_ends,
            window,
            end_id,
            None,
        )

    if num_shards == 1:
        return _apply_per_shard(rows, num_shards, tokenize_and_pack, PIECE_SCHEMA)
    block_stats = _apply_per_shard(
        rows,
        num_shards,
        lambda block: _compute_block_stats(block, encoder, word_ends),
        _BLOCK_STATS_SCHEMA,
    )
    rows, num_shards, corpus_stats = _shard_by_neighbours(
        block_stats, shard_bytes, neighbours
    )

    def sort_and_pack(docs: pa.Table) -> pa.Table:
        docs = docs.sort_by(
            [(name, "ascending") for name in ("doc_id", "ids", "first_copy")]
        )
        return _pack_shard(docs, word_ends, window, end_id, corpus_stats)

    return _apply_per_shard(rows, num_shards, sort_and_pack, PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate the `ids` of each `sequence_id` and list its pieces' `doc_ids` and `lengths`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
