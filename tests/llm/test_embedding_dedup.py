import math

import numpy as np
import pytest

from meterlake.llm import queries, statements
from meterlake.llm.embedding_dedup import find_near_duplicate_vectors
from meterlake.session import create_small_df
from tests.llm.corpus import (
    assert_matches_sql,
    brute_force_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

EMBEDDING_SCHEMA = {"vec_id": "bigint", "embedding": "array<double>"}


def normalize_vector(vector):
    if (
        not vector
        or None in vector
        or not all(map(math.isfinite, vector))
        or not any(vector)
    ):
        return None
    return np.array(vector) / math.hypot(*vector)


@pytest.fixture(scope="module")
def rows():
    """Build clusters with cosines around 0.9, a hot cluster (a third of rows), and edge cases."""
    rng = np.random.default_rng(3)
    hot, *centroids = rng.normal(size=(16, 20))
    vectors = [
        centroid + 0.33 * rng.normal(size=20)
        for centroid in centroids
        for _ in range(16)
    ]
    vectors += [hot + 0.01 * rng.normal(size=20) for _ in range(60)]
    vectors += [hot] * 30 + [hot * 2.0**power for power in range(1, 40)]
    vectors += [hot * 1e300, hot * 1e-300, -hot, hot[:3], 2 * hot[:3], hot[:1]]
    invalid_vectors = [
        [*hot[:-1].tolist(), value] for value in (None, math.nan, math.inf)
    ]
    vectors = [vector.tolist() for vector in vectors] + 2 * [
        None,
        [],
        [0.0] * 20,
        *invalid_vectors,
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    return [*rows, rows[0], (None, hot.tolist())]


@pytest.mark.parametrize(
    "layout",
    [{}, {"blocks": 3, "cell_rows": 25, "sample_rows": 120}],
    ids=["usual", "small cells"],
)
def test_links_and_components_match_brute_force(spark, rows, layout):
    ids = [row[0] for row in rows]
    normalized = [normalize_vector(row[1]) for row in rows]

    def are_linked(a, b):
        both_valid = normalized[a] is not None and normalized[b] is not None
        return (
            both_valid
            and len(normalized[a]) == len(normalized[b])
            and normalized[a] @ normalized[b] >= 0.9
        )

    embeddings = with_conflicting_columns(
        create_small_df(spark, rows, EMBEDDING_SCHEMA)
    )
    result = find_near_duplicate_vectors(embeddings, 0.9, **layout)

    assert_same_rows(collect_tuples(result), brute_force_components(ids, are_linked))


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(
            create_small_df(spark, [], EMBEDDING_SCHEMA)
        ).count()
        == 0
    )


def test_sample_table_matches_reference_sql(spark, tiny_dir):
    result = queries.embedding_duplicates(spark, tiny_dir)

    assert_matches_sql(result, statements.COSINE_CLUSTERS_SQL, tiny_dir, "embeddings")
