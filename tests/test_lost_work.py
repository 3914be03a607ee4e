"""Tests that query results can be recomputed after executor loss."""

import pytest

from meterlake.analytics import queries as analytics
from meterlake.plans import queries as plans
from meterlake.quality import queries as quality
from meterlake.statements import load_statement
from tests.support import assert_matches_sql
from tests.test_queries_against_sql import STATEMENTS


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks to simulate an executor failure."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "query",
    [
        analytics.monthly_percentiles,
        analytics.zone_monthly_amount,
        plans.late_trip_merge,
        plans.resent_month_diff,
        quality.amount_distribution_drift,
        quality.reversal_matching,
    ],
)
def test_queries_with_intermediate_results_recover_from_executor_loss(
    spark, tiny_dir, many_partitions, query
):
    result_df = query(spark, tiny_dir)
    result_df.collect()

    simulate_executor_loss(spark)

    assert_matches_sql(result_df, load_statement(STATEMENTS[query]), tiny_dir)
