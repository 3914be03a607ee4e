import random
from functools import partial

import pytest

from meterlake.llm import jaccard_join, queries, statements
from meterlake.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_texts
from meterlake.operators.joins import possible_matches
from meterlake.session import session_settings
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_matches_sql,
    brute_force_components,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, collect_tuples


def shingles(text, size):
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - size + 1)) if words else []
    return {tuple(words[start : start + size]) for start in starts}


def brute_force_jaccard(rows, threshold_pct, shingle_size):
    sets = [shingles(row[1], shingle_size) for row in rows]

    def are_linked(a, b):
        overlap = len(sets[a] & sets[b])
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        )

    shingle_counts = [
        (row[0], len(shingle_set)) for row, shingle_set in zip(rows, sets)
    ]
    return shingle_counts, brute_force_components([row[0] for row in rows], are_linked)


def assert_equals_brute_force(result, rows, threshold_pct=75, shingle_size=5):
    shingle_counts, components = brute_force_jaccard(rows, threshold_pct, shingle_size)
    assert_same_rows(collect_tuples(result, "doc_id", "n_shingles"), shingle_counts)
    assert_same_rows(
        collect_tuples(result, "doc_id", "n_links", "component_id", "kept"), components
    )


@pytest.fixture(scope="module")
def rows():
    """Build clusters straddling the threshold, a hot cluster (a third of rows), and boilerplate."""
    rng = random.Random(8)

    def mutate(text):
        words = text.split()
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 3)] = generate_text(
            rng.random(), rng.randint(0, 3)
        ).split()
        return " ".join(words) or "gone"

    texts = []
    for cluster in range(14):
        members = [generate_text(cluster, 6 + 9 * cluster)]
        for _ in range(11):
            members.append(mutate(rng.choice(members)))
        texts += members
    hot = generate_text("hot", 70)
    boilerplate = generate_text("passage", 60)
    texts += [hot] * 50 + [mutate(hot) for _ in range(70)]
    texts += [mutate(mutate(mutate(mutate(hot)))) for _ in range(30)]
    texts += [
        f"{boilerplate} {generate_text(-suffix_len, suffix_len)}"
        for suffix_len in range(1, 40)
    ]
    texts += [
        "Two Words",
        "two\n\tWORDS ",
        "two words more",
        "É",
        "é",
        "a\u00a0b",
        "a b",
    ]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "x " * 50,
        "x " * 5,
        f"Preface. {LONG_TEXT}",
    ]
    return [
        *zip(rng.sample(range(len(texts)), len(texts)), texts),
        *EDGE_CASE_DOCUMENTS,
        (None, hot),
    ]


def test_links_and_components_match_brute_force(spark, rows):
    assert_equals_brute_force(find_near_duplicate_texts(documents(spark, rows)), rows)


def test_matches_brute_force_with_small_tiles_and_broadcast_disabled(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(
        jaccard_join, "possible_matches", partial(possible_matches, max_keys=0)
    )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = find_near_duplicate_texts(
            documents(spark, rows), 60, 3, orders=2, tile_rows=20
        )

    assert_equals_brute_force(result, rows, 60, 3)


def test_pages_from_same_template_skip_tile_join(spark, monkeypatch):
    template = generate_text("template", 60)
    pages = spark.range(3000).selectExpr(
        "id AS doc_id", f"concat('{template} ', id) AS text"
    )
    monkeypatch.setattr(jaccard_join, "_join_tile", None)

    result = find_near_duplicate_texts(pages)

    assert collect_tuples(result.groupBy("n_links", "component_id").count()) == [
        (2999, 0, 3000)
    ]


def test_deduplication_keeps_one_row_per_component_and_preserves_schema(spark):
    text = generate_text("copied", 200)
    rows = [(5, text), (3, text + " more"), (7, text.upper()), *EDGE_CASE_DOCUMENTS]
    df = documents(spark, rows)

    deduplicated_df = drop_near_duplicates(df)

    assert deduplicated_df.dtypes == df.dtypes
    assert collect_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (None,),
        (3,),
        *zip(range(9001, 9008)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_texts(documents(spark, [])).count() == 0


def test_sample_table_matches_reference_sql(spark, tiny_dir):
    result = queries.text_duplicates(spark, tiny_dir)

    assert_matches_sql(result, statements.JACCARD_CLUSTERS_SQL, tiny_dir, "documents")
