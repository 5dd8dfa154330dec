"""Tests that results are unchanged when Spark recomputes them after executor loss."""

import pytest

from cleanmart.plans import identity, sales
from cleanmart.plans.sql import sql_for
from tests.support import assert_same_rows, query


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize(
    "job",
    [sales.customers_without_orders, identity.homoglyph_groups, identity.resolve_ids],
)
def test_recomputation_after_executor_loss_is_deterministic(
    spark, tiny_data, as_if_huge, job
):
    expected = query(tiny_data, sql_for(job.__name__))
    result_df = job(spark, tiny_data)
    for _ in range(2):
        simulate_executor_loss(spark)
        assert_same_rows(result_df, expected)
