from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm import mixing, queries
from meterlake.llm.mixing import (
    MixConfig,
    compute_capped_targets,
    mix_sources,
    build_mixed_documents,
    allocate_sainte_lague,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, collect_tuples

ALLOCATION_INPUTS = st.lists(
    st.tuples(st.integers(0, 50), st.integers(0, 90)), min_size=1, max_size=6
)
WEIGHTS = {"hot": 1, "mid": 3, "rare": 4, None: 1}


@settings(deadline=None, database=None, derandomize=True)
@given(parties=ALLOCATION_INPUTS, seats=st.integers(0, 200))
def test_sainte_lague_matches_sequential_allocation(parties, seats):
    votes, limits = zip(*parties)
    allocated = [0] * len(votes)
    for _ in range(seats):
        if eligible := [
            p for p, vote in enumerate(votes) if vote and allocated[p] < limits[p]
        ]:
            allocated[
                max(eligible, key=lambda p: Fraction(votes[p], 2 * allocated[p] + 1))
            ] += 1

    assert allocate_sainte_lague(votes, seats, limits) == allocated


def test_shortfall_from_capped_sources_is_redistributed():
    assert compute_capped_targets([10, 80, 910, 0], [1, 1, 2, 5], 3) == [
        30,
        240,
        730,
        0,
    ]
    assert compute_capped_targets([10, 990], [1, 0], 3) == [30, 0]


@pytest.fixture(scope="module")
def rows():
    sources = (
        ["hot"] * 300
        + ["mid"] * 120
        + ["rare"] * 10
        + [None] * 50
        + ["unweighted"] * 20
    )
    return [
        (n, generate_text(n, 5 + n % 90), None, source)
        for n, source in enumerate(sources)
    ]


def test_each_source_is_balanced_across_shards(spark, rows, many_partitions):
    mixed = mix_sources(documents(spark, rows), MixConfig(WEIGHTS, shards=4)).collect()

    targets = {row.source: row.target for row in mixed}
    word_counts = Counter()
    for row in mixed:
        sampled_positions = [
            (s.epoch, s.first_word + n) for s in row.spans for n in range(s.words)
        ]
        assert row.taken == len(sampled_positions) == len(set(sampled_positions))
        assert all(
            epoch < 3 and offset < row["size"] for epoch, offset in sampled_positions
        )
        for span in row.spans:
            word_counts[row.source, span.shard] += span.words
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in mixed))
    assert targets["rare"] == 3 * sum(
        row["size"] for row in mixed if row.source == "rare"
    )
    for source, target in targets.items():
        assert [word_counts[source, shard] for shard in range(4)] == pytest.approx(
            [target / 4] * 4, 0.03
        )


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, rows):
    def collect_sampled_counts(df, seed):
        return collect_tuples(
            mix_sources(df, MixConfig(WEIGHTS, seed=seed)), "doc_id", "taken"
        )

    baseline = collect_sampled_counts(documents(spark, rows), 0)

    assert baseline == collect_sampled_counts(
        documents(spark, rows[::-1]).repartition(5), 0
    )
    assert baseline != collect_sampled_counts(documents(spark, rows), 1)


def test_document_repeat_counts_match_sampling_plan(spark, rows):
    df = documents(spark, [*rows, *EDGE_CASE_DOCUMENTS[:6]])
    config = MixConfig(queries.cycling_weights)

    result = build_mixed_documents(df, config)

    plan = collect_tuples(
        mix_sources(df, config).filter("size > 0"), "doc_id", "taken", "size"
    )
    assert result.dtypes == df.dtypes
    assert Counter(row[0] for row in collect_tuples(result, "doc_id")) == Counter(
        {doc_id: int(taken / size + 0.5) for doc_id, taken, size in plan}
    )


def test_counts_words_for_every_edge_case_row(spark):
    mixed = mix_sources(
        documents(spark, EDGE_CASE_DOCUMENTS), MixConfig(queries.cycling_weights)
    ).collect()

    expected_sizes = [
        (row[0], len((row[1] or "").encode().split())) for row in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows([(row.doc_id, row["size"]) for row in mixed], expected_sizes)
    assert all(row.taken == 3 * row["size"] for row in mixed if row.source != "books")


def test_duplicate_rows_are_spread_across_partitions(spark, many_partitions):
    df = documents(spark, [(1, "three more words", None, "hot")] * 800)

    mixed = (
        mix_sources(df, MixConfig(WEIGHTS))
        .selectExpr("spark_partition_id()", "taken")
        .collect()
    )

    assert [taken for _, taken in mixed] == [3] * 800
    assert max(Counter(partition_id for partition_id, _ in mixed).values()) < 600


def test_empty_input_returns_no_rows_and_too_many_sources_raises(
    spark, rows, monkeypatch
):
    assert (
        build_mixed_documents(documents(spark, []), MixConfig(WEIGHTS)).collect() == []
    )

    monkeypatch.setattr(mixing, "MAX_SOURCES", 4)
    with pytest.raises(ValueError, match="at most 4 sources"):
        mix_sources(documents(spark, rows), MixConfig(WEIGHTS))


def test_sample_source_word_counts_approximate_targets(spark, sample_dir):
    mixed = queries.source_mix(spark, sample_dir).collect()

    source_by_id = {
        row["doc_id"]: row["source"] for row in read_table_rows(sample_dir, "documents")
    }
    word_counts = Counter()
    for row in mixed:
        word_counts[source_by_id[row.doc_id], row.target] += row.taken
    assert len(mixed) == len(source_by_id)
    assert all(
        count == pytest.approx(target, 0.006)
        for (_, target), count in word_counts.items()
    )
