import random

from meterlake.llm.components import connected_components
from meterlake.session import create_small_df
from tests.support import collect_tuples


def test_shuffled_chain_and_star_with_max_id_hub_each_form_one_component(spark):
    chain = random.Random(1).sample(range(60), 60)
    star_edges = [(999, leaf) for leaf in range(100, 400)]
    edges = [*zip(chain, chain[1:]), *star_edges, *star_edges, (2000, 2000)]

    result = connected_components(
        create_small_df(spark, edges, {"a": "bigint", "b": "bigint"})
    )

    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )
    assert collect_tuples(result) == sorted(expected.items())
