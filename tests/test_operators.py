"""Tests for the general-purpose operators against brute-force reference implementations."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from meterlake.analytics.queries import zone_flow_rank
from meterlake.operators.cumulative import exact_percentiles, with_running_totals
from meterlake.operators.joins import possible_matches
from meterlake.operators.pagerank import pagerank
from meterlake.session import create_small_df
from tests.odd_tables import NAN
from tests.support import assert_same_rows, select, collect_tuples

EDGE_SCHEMA = dict.fromkeys(["source", "target", "weight"], "bigint")


def test_running_totals_accumulate_across_partitions_within_group(
    spark, many_partitions
):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), n, rng.randint(-3, 9))
        for n in range(500)
    ]
    df = create_small_df(spark, rows, {"key": "string", "at": "int", "n": "bigint"})

    def sum_for_key(key, max_position=math.inf):
        return sum(
            n
            for row_key, position, n in rows
            if row_key == key and position <= max_position
        )

    result = with_running_totals(df, ["key"], "at", ["n"])

    assert_same_rows(
        collect_tuples(result, "key", "at", "running_n", "total_n"),
        [
            (key, position, sum_for_key(key, position), sum_for_key(key))
            for key, position, _ in rows
        ],
    )


def test_exact_percentiles_use_nearest_rank(spark, many_partitions):
    rng = random.Random(2)
    groups = {
        "single": [5.0],
        "four": [1.0, 2.0, 3.0, 4.0],
        "hundred": [float(n) for n in range(100)],
        "tied": [0.0, -0.0] * 300 + [rng.uniform(-1e300, 1e300) for _ in range(333)],
    }
    percentiles = [1, 7, 25, 50, 99, 100]
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_small_df(spark, rows, {"key": "string", "value": "double"})

    assert_same_rows(
        collect_tuples(exact_percentiles(df, ["key"], "value", percentiles)),
        [
            (
                name,
                len(values),
                *(sorted(values)[(k * len(values) - 1) // 100] for k in percentiles),
            )
            for name, values in groups.items()
        ],
    )


@pytest.mark.parametrize(
    ("max_keys", "expected"), [(3, [None, 0.0, NAN]), (2, [None, 0.0, NAN, 1.0])]
)
def test_possible_matches_filters_only_within_broadcast_limit(
    spark, max_keys, expected
):
    df = create_small_df(spark, zip([None, 0.0, NAN, 1.0]), {"key": "double"})
    keys_df = create_small_df(spark, zip([None, -0.0, NAN]), {"key": "double"})

    assert_same_rows(
        collect_tuples(possible_matches(df, keys_df, ["key"], max_keys)), zip(expected)
    )


def solve_pagerank(edges):
    """Solve PageRank as a linear system and return (node, out weight, in weight, score) tuples."""
    out_weights, in_weights = Counter(), Counter()
    for source, target, weight in edges:
        out_weights[source] += weight
        in_weights[target] += weight
    node_index = {
        node: i for i, node in enumerate(out_weights.keys() | in_weights.keys())
    }
    num_nodes = len(node_index)
    transition_matrix = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        transition_matrix[node_index[target], node_index[source]] += (
            weight / out_weights[source]
        )
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1 / num_nodes
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    return [
        (node, out_weights[node], in_weights[node], float(scores[i]))
        for node, i in node_index.items()
    ]


def test_pagerank_matches_reference_with_dangling_and_source_nodes(spark):
    edges = [(s, t, 20 + s + t) for s in (1, 2, 3) for t in (1, 2, 3)] + [
        (-9, 1, 4),
        (2, 2**40, 1),
    ]

    ranked_df = pagerank(create_small_df(spark, edges, EDGE_SCHEMA))

    assert_same_rows(collect_tuples(ranked_df), solve_pagerank(edges))


def test_pagerank_converges_on_periodic_graph(spark):
    edges = [(1, 2, 1), (2, 1, 1), (3, 1, 1), (4, 4, 1)]

    assert_same_rows(
        collect_tuples(pagerank(create_small_df(spark, edges, EDGE_SCHEMA))),
        solve_pagerank(edges),
    )


def test_zone_flow_rank_matches_trip_weighted_pagerank(spark, any_dir):
    edges = select(
        """SELECT PULocationID, DOLocationID, count(*) FROM valid_trips
           WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY ALL""",
        any_dir,
    ).values.tolist()

    assert_same_rows(
        collect_tuples(zone_flow_rank(spark, any_dir)), edges and solve_pagerank(edges)
    )
