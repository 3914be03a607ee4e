import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterlake.llm import packing, queries, retrieval
from meterlake.llm.packing import Bm25Index, assemble_sequences, pack_documents
from meterlake.llm.retrieval import IndexBlock, find_top_k_neighbours
from meterlake.llm.tokenizing import WORD_BPE, Encoder
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    generate_text,
    read_table_rows,
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / WORD_BPE))

    def encode_with_eos(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, 2], "<u4").tobytes()

    return encode_with_eos


@pytest.fixture(scope="module")
def encoder():
    return Encoder.word_bpe()


def group_pieces(pieces, key, offset_col):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[key(piece)].append(piece)
    for group in groups.values():
        ends = list(accumulate(piece.length for piece in group))
        assert [piece[offset_col] for piece in group] == [0, *ends[:-1]]
    return groups


def group_by_sequence(pieces):
    return group_pieces(pieces, lambda piece: piece.sequence_id, "offset")


def test_scores_match_bm25_formula():
    bags = [
        Counter(map(hash, generate_text(seed, seed % 40).split()))
        for seed in range(120)
    ]
    postings = [
        (doc, term, n) for doc, bag in enumerate(bags) for term, n in bag.items()
    ]
    doc_freq = Counter(term for bag in bags for term in bag)
    mean_length = np.mean([bag.total() for bag in bags])

    def score(query, bag):
        length_norm = 1.2 * (0.25 + 0.75 * bag.total() / mean_length)
        idf = {
            t: math.log(1 + (120 - doc_freq[t] + 0.5) / (doc_freq[t] + 0.5))
            for t in query
        }
        return sum(idf[t] * bag[t] * 2.2 / (bag[t] + length_norm) for t in query)

    index = Bm25Index(len(bags), *map(np.array, zip(*postings)))

    for seed in (0, 1, 39, 77):
        expected = [score(bags[seed], bag) for bag in bags]
        assert index.scores(seed) == pytest.approx(expected, rel=1e-5)


def test_packing_is_lossless_and_only_final_sequences_are_partial(
    spark, encoder, encode
):
    rows = [
        *((n, generate_text(n, 3 * n), "ab"[n % 3 == 0]) for n in range(90)),
        *EDGE_CASE_DOCUMENTS,
    ]

    packed_df = pack_documents(
        documents(spark, rows), encoder, 256, topic="lang", shard_bytes=300_000
    )

    assert get_executed_plan(packed_df).count(" Exchange ") == 1
    pieces = packed_df.collect()
    pieces_by_doc = group_pieces(
        pieces, lambda piece: (piece.doc_id, piece.copy, piece.doc_tokens), "start"
    )
    rebuilt = [
        (key[0], b"".join(piece.ids for piece in group))
        for key, group in pieces_by_doc.items()
    ]
    assert Counter(rebuilt) == Counter((row[0], encode(row[1])) for row in rows)
    sequences = {
        key: b"".join(p.ids for p in group)
        for key, group in group_by_sequence(pieces).items()
    }
    assert all(
        len(ids) == 4 * 256 for key, ids in sequences.items() if key + 1 in sequences
    )
    assert max(map(len, sequences.values())) == 4 * 256
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_sequences_follow_seed_topic_and_contain_no_duplicates(spark, encoder):
    topics = [(f"{letter}a", f"{letter}o", f"{letter}ix") for letter in "bdfgk"]
    rows = [(n, generate_text(n, 20, topics[n % 5])) for n in range(200)]

    pieces = pack_documents(documents(spark, rows * 2), encoder, 256).collect()

    sequence_doc_ids = [
        [piece.doc_id for piece in group]
        for group in group_by_sequence(pieces).values()
    ]
    assert (
        np.mean([len({doc_id % 5 for doc_id in ids}) == 1 for ids in sequence_doc_ids])
        > 0.85
    )
    assert all(len(set(ids)) == len(ids) for ids in sequence_doc_ids)


def brute_force_scores(texts):
    """Return the query-by-document BM25 score matrix, with self-scores set to zero."""
    bags = [Counter(text.split()) for text in texts]
    terms = sorted(set().union(*bags))
    term_freq = np.array([[bag[term] for term in terms] for bag in bags])
    doc_freq = (term_freq > 0).sum(axis=0)
    lengths = term_freq.sum(axis=1, keepdims=True)
    idf = np.log(1 + (len(bags) - doc_freq + 0.5) / (doc_freq + 0.5))
    weights = (
        idf
        * term_freq
        * 2.2
        / (term_freq + 1.2 * (0.25 + 0.75 * lengths / lengths.mean()))
    )
    return (term_freq > 0) @ weights.T * (1 - np.eye(len(bags)))


def test_seeds_are_packed_with_nearest_neighbours_in_multi_shard_corpus(spark, encoder):
    vocabulary = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / WORD_BPE)
    ).get_vocab()
    words = sorted(
        token[:-4] for token in vocabulary if re.fullmatch("[a-z]{5}</w>", token)
    )
    # Synthetic texts of random words. Documents n and n + 200 share ten words.
    rng = random.Random(0)
    shared_words = [rng.sample(words, 10) for _ in range(200)]
    texts = [
        " ".join(shared_words[n % 200] + rng.choices(words[:300], k=n % 23))
        for n in range(400)
    ]
    scores = brute_force_scores(texts)
    df = documents(spark, [(n, text, "abc"[n % 3]) for n, text in enumerate(texts)])

    pieces = pack_documents(
        df, encoder, 128, topic="lang", shard_bytes=12_000
    ).collect()

    shard_by_doc = {piece.doc_id: piece.sequence_id >> 32 for piece in pieces}
    shards = np.array([shard_by_doc[n] for n in range(400)])
    assert len(set(shards)) > 10
    assert np.mean(shards[scores.argmax(axis=1)] == shards) == 1
    unused = np.ones(400, bool)
    for _, group in sorted(group_by_sequence(pieces).items()):
        seed, *neighbours = (piece.doc_id for piece in group)
        unused[seed] = False
        for doc in neighbours:
            best_score = scores[seed, unused & (shards == shards[seed])].max()
            assert scores[seed, doc] == pytest.approx(best_score, rel=1e-5)
            unused[doc] = False


def test_blockwise_search_matches_full_index_search(spark):
    rng = np.random.default_rng(0)
    weights = rng.random((150, 400)) * (
        rng.random((150, 400)) < 1 / np.arange(2, 402) ** 0.7
    )
    weights[140:] = 0
    blocks = []
    for start, stop in pairwise([0, 1, 60, 140, 150]):
        terms, docs = np.nonzero(weights[start:stop].T)
        unique_terms, offsets = np.unique(terms, return_index=True)
        postings = (
            unique_terms,
            np.append(offsets, len(docs)),
            docs,
            weights[start + docs, terms],
        )
        blocks.append(IndexBlock(start, stop - start, *postings).row())
    scores = (weights > 0) @ weights.T * (1 - np.eye(150))

    neighbours = find_top_k_neighbours(
        spark.createDataFrame(pa.Table.from_batches(blocks)), 4, 3
    ).collect()

    assert {(row.doc, row.rank): row.neighbour for row in neighbours} == {
        (doc, rank): neighbour
        for doc in range(150)
        for rank, neighbour in enumerate(np.argsort(-scores[doc])[:3], start=1)
        if scores[doc, neighbour] > 0
    }


@pytest.mark.parametrize("teams", [1, 2, 3])
def test_block_groups_find_exact_neighbours_with_tied_scores(spark, monkeypatch, teams):
    monkeypatch.setattr(retrieval, "_team_count", lambda blocks, cores: teams)
    for name in ("_SCORES_AT_ONCE", "_POSTINGS_AT_ONCE", "_WAITING_HITS"):
        monkeypatch.setattr(retrieval, name, 64)
    rng = np.random.default_rng(1)
    weights = rng.integers(1, 4, (160, 300)) * (
        rng.random((160, 300)) < 1 / np.arange(2, 302)
    )
    weights[::9] = weights[0]
    blocks = []
    for start, stop in pairwise([0, 2, 30, 55, 90, 91, 130, 160]):
        terms, docs = np.nonzero(weights[start:stop].T)
        unique_terms, offsets = np.unique(terms, return_index=True)
        postings = (
            unique_terms,
            np.append(offsets, len(docs)),
            docs,
            weights[start + docs, terms],
        )
        blocks.append(IndexBlock(start, stop - start, *postings).row())
    scores = (weights > 0) @ weights.T * (1 - np.eye(160))

    neighbours_df = find_top_k_neighbours(
        spark.createDataFrame(pa.Table.from_batches(blocks)), 7, 4
    )

    assert "CartesianProduct" not in get_executed_plan(neighbours_df)
    assert {
        (row.doc, row.rank): (row.neighbour, row.closeness)
        for row in neighbours_df.collect()
    } == {
        (doc, rank): (neighbour, scores[doc, neighbour] / weights[doc].sum())
        for doc in range(160)
        for rank, neighbour in enumerate(
            np.argsort(-scores[doc], kind="stable")[:4], start=1
        )
        if scores[doc, neighbour] > 0
    }


def make_index_block(weights, first_doc=0):
    terms, docs = np.nonzero(weights.T)
    unique_terms, offsets = np.unique(terms, return_index=True)
    postings = (unique_terms, np.append(offsets, len(docs)), docs, weights[docs, terms])
    return IndexBlock(first_doc, len(weights), *postings)


@pytest.mark.parametrize(
    ("size", "posting_bytes"), [(255, 5), (256, 6), (65_535, 6), (65_536, 8)]
)
def test_block_serialization_round_trips_and_uses_smallest_dtype(size, posting_bytes):
    block = make_index_block(np.arange(1, 3 * size + 1).reshape(size, 3))

    row = block.row()

    assert row.nbytes < posting_bytes * len(block.docs) + 100
    assert all(map(np.array_equal, retrieval._block(row.to_struct_array()[0]), block))


@pytest.mark.parametrize("at_once", [1, 2000, 1 << 16])
def test_rare_term_scores_are_exact_in_both_directions_for_any_posting_count(
    monkeypatch, at_once
):
    for name in ("_SCORES_PER_STRIP", "_POSTINGS_AT_ONCE"):
        monkeypatch.setattr(retrieval, name, at_once)
    monkeypatch.setattr(retrieval, "_SCORES_AT_ONCE", 30_000)
    rng = np.random.default_rng(2)
    left = rng.integers(1, 9, (255, 200)) * (rng.random((255, 200)) < 0.02)
    right = rng.integers(1, 9, (300, 200)) * (
        rng.random((300, 200)) < np.arange(200) / 500
    )
    left[100:200] = 0
    left_block, right_block = (
        retrieval._block(make_index_block(w).row().to_struct_array()[0])
        for w in (left, right)
    )

    batches = [
        np.stack(score_pair)
        for _, *score_pair in retrieval._ScoringBlock(right_block).scores(left_block)
    ]

    forward_scores, reverse_scores = np.concatenate(batches, axis=1)
    assert np.array_equal(forward_scores, (left > 0) @ right.T)
    assert np.array_equal(reverse_scores, left @ (right > 0).T)


@pytest.mark.parametrize(
    "broadcast_keys", [10, 0], ids=["few crowds", "too many to broadcast"]
)
def test_heavily_duplicated_rows_are_distributed_across_shards(
    spark, encoder, encode, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(packing, "MAX_BROADCAST_KEYS", broadcast_keys)
    copy_counts = {(n, generate_text(n, 30)): 1 for n in range(200)}
    copy_counts |= {
        (500, generate_text("hot", 30)): 701,
        (None, None): 900,
        (501, generate_text("long", 900)): 3,
    }
    df = documents(spark, list(Counter(copy_counts).elements()))

    pieces = pack_documents(df, encoder, 256, shard_bytes=20_000).collect()

    pieces_by_doc = group_pieces(
        pieces, lambda piece: (piece.doc_id, piece.copy), "start"
    )
    assert {
        key: b"".join(piece.ids for piece in group)
        for key, group in pieces_by_doc.items()
    } == {
        (doc_id, copy): encode(text)
        for (doc_id, text), n in copy_counts.items()
        for copy in range(n)
    }
    rows_by_shard = Counter(
        piece.sequence_id >> 32 for piece in pieces if piece.start == 0
    )
    assert max(rows_by_shard.values()) < 250


def test_multi_shard_corpus_is_tokenized_once(spark):
    encoded_count = spark.sparkContext.accumulator(0)

    class CountingEncoder(Encoder):
        def encode(self, texts):
            encoded_count.add(len(texts))
            return super().encode(texts)

    encoder = CountingEncoder(
        Path(os.environ["TOKENIZER_DIR"]) / WORD_BPE, wordwise=True
    )
    df = documents(spark, [(n, generate_text(n, 30)) for n in range(60)])

    pieces = pack_documents(df, encoder, 256, shard_bytes=12_000).collect()

    assert len({piece.sequence_id >> 32 for piece in pieces}) > 1
    assert encoded_count.value == 60


def test_empty_input_returns_no_rows(spark, encoder):
    assert pack_documents(documents(spark, []), encoder).collect() == []


def test_sample_table_is_fully_packed_with_minimal_padding(spark, tiny_dir, encode):
    ids_by_doc = {
        row["doc_id"]: encode(row["text"])
        for row in read_table_rows(tiny_dir, "documents")
    }

    pieces = queries.packed_pieces(spark, tiny_dir).collect()

    for piece in pieces:
        token_bytes = ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_bytes) // 4
        assert piece.ids_crc32 == zlib.crc32(
            token_bytes[4 * piece.start :][: 4 * piece.length]
        )
    total_tokens = sum(piece.length for piece in pieces)
    assert 4 * total_tokens == sum(map(len, ids_by_doc.values()))
    assert len(group_by_sequence(pieces)) == math.ceil(total_tokens / 4096)
