import heapq
import zlib
from collections import Counter, defaultdict

import pytest

from meterlake.llm import queries
from meterlake.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, collect_tuples
from tests.test_lost_work import simulate_executor_loss


def text_size_bytes(text):
    return len((text or "").encode()) + 1


def reference_shard_sizes(groups_and_texts, num_shards):
    group_sizes = Counter()
    for group, text in groups_and_texts:
        group_sizes[group or ""] += text_size_bytes(text)
    heap = [(0, shard) for shard in range(num_shards)]
    for size in sorted(group_sizes.values(), reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return Counter({shard: shard_size for shard_size, shard in heap})


def get_shard_sizes(manifest):
    """Assert that each shard's slots are contiguous and return the shard sizes in bytes."""
    shards = defaultdict(list)
    for row in manifest:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == [*range(len(rows))]
        for rows in shards.values()
    )
    return Counter(
        {shard: sum(row["size"] for row in rows) for shard, rows in shards.items()}
    )


@pytest.fixture(scope="module")
def rows():
    """Rows of varied sizes, with hundreds of equal-sized groups and a third of rows on one hot key."""
    texts = [generate_text(n, n % 60) for n in range(200)] + [
        f"{n:020}" for n in range(400)
    ]
    texts += ["the same"] * 300
    return [
        *((n, text, None, f"s{n % 7}") for n, text in enumerate(texts)),
        *EDGE_CASE_DOCUMENTS,
    ]


def test_shard_sizes_match_greedy_reference_and_all_rows_are_written(
    spark, rows, tmp_path, many_partitions
):
    df = documents(spark, rows)
    path = str(tmp_path / "shards")

    manifest_df = assign_shards(df, 5)
    write_shards(df, manifest_df, path)

    assert get_shard_sizes(manifest_df.collect()) == reference_shard_sizes(
        [(r[1], r[1]) for r in rows], 5
    )
    written = collect_tuples(spark.read.parquet(path), "doc_id", "text", "shard")
    assert_same_rows([row[:2] for row in written], [row[:2] for row in rows])
    assert len({row[1:] for row in written}) == len({row[1] for row in rows})


def test_colocates_rows_by_custom_column_with_more_shards_than_groups(spark, rows):
    manifest = assign_shards(documents(spark, rows), 12, together="source").collect()

    assert get_shard_sizes(manifest) == reference_shard_sizes(
        [(row[3], row[1]) for row in rows], 12
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, [])).collect() == []


def test_sample_shards_are_balanced_and_stable_after_executor_loss(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }

    manifest_df = queries.balanced_shards(spark, sample_dir)
    manifest = manifest_df.collect()
    simulate_executor_loss(spark)

    assert sorted(manifest_df.collect()) == sorted(manifest)
    shard_sizes = get_shard_sizes(manifest).values()
    assert len(shard_sizes) == 16 and max(shard_sizes) <= 1.001 * min(shard_sizes)
    assert {row.doc_id: (row["size"], row.text_crc32) for row in manifest} == {
        doc_id: (text_size_bytes(text), zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }


def test_duplicate_rows_are_distributed_across_tasks(spark, many_partitions):
    manifest_df = assign_shards(documents(spark, [(1, "again and again")] * 800))

    assignments = manifest_df.selectExpr(
        "spark_partition_id() AS task", "shard", "slot"
    ).collect()

    assert sorted((row.shard, row.slot) for row in assignments) == [
        (0, slot) for slot in range(800)
    ]
    assert max(Counter(row.task for row in assignments).values()) < 600
