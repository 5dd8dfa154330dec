"""Test exact statistics against NumPy, and approximate statistics against exact results."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cleanmart.operators import duplicates
from cleanmart.operators.profiling import (
    correlate,
    describe_columns,
    fill_with_mean,
    profile_columns,
)
from cleanmart.operators.sketches import estimate_distinct, estimate_frequent_values
from cleanmart.plans import profiling
from cleanmart.plans.sql import EXPRESSIONS
from cleanmart.runtime.scratch import stage
from tests.support import assert_same_rows, frame, physical_plan, query


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_null_percentage_rounds_half_to_even(spark):
    df = frame(spark, "a int", [(None,)] + [(i % 3,) for i in range(31)])
    assert_same_rows(profile_columns(df), [("a", "int", 32, 31, 1, 3.12, 3)])
    assert_same_rows(profile_columns(df.limit(0)), [("a", "int", 0, 0, 0, None, 0)])


def test_describe_columns_computes_exact_quartiles_and_ignores_non_finite_values(spark):
    values = [*np.random.default_rng(6).normal(size=2_000), *[0.25] * 1_002]
    records = [(float(value), None, None) for value in values]
    records += [(math.nan, 5, None), (-math.inf, None, None), (None, None, None)]
    df = frame(spark, "many double, one int, none int", records)
    quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
    assert_same_rows(
        describe_columns(df, df.columns),
        [
            ("many", len(values), np.mean(values), np.std(values, ddof=1), *quantiles),
            ("one", 1, 5.0, None, *[5.0] * 5),
            ("none", 0, *[None] * 7),
        ],
    )


def test_correlation_uses_complete_pairs_and_is_null_for_constant_column(spark):
    records = [
        (1.0, 0.1, 9),
        (2.0, 0.1, 7),
        (3.0, 0.1, 5),
        (math.nan, 0.1, 0),
        (8.0, 0.5, None),
    ]
    df = frame(spark, "falling double, constant double, target int", records)
    expected = [("falling", 3, -1.0), ("constant", 4, None)]
    assert_same_rows(correlate(df, ["falling", "constant"], "target"), expected)


def test_fill_with_mean_imputes_group_or_global_mean(spark, any_scale):
    records = [
        (1, 1.0),
        (1, 3.0),
        *[(1, None)] * 4,
        (None, 8.0),
        (None, math.inf),
        (2, math.nan),
    ]
    df = frame(spark, "series int, value double", records)
    unchanged_rows = [(1, 1.0, False), (1, 3.0, False), (None, 8.0, False)]
    assert_same_rows(
        fill_with_mean(df, "value", ["series"]),
        [*unchanged_rows, *[(1, 2.0, True)] * 4, (None, 8.0, True), (2, None, True)],
    )
    assert_same_rows(
        fill_with_mean(df, "value"),
        [*unchanged_rows, *[(1, 4.0, True)] * 4, (None, 4.0, True), (2, 4.0, True)],
    )


def test_estimate_distinct_counts_empty_string_but_not_null(spark):
    df = frame(spark, "a string, b int", [("", None), ("x", None), (None, None)])
    assert_same_rows(estimate_distinct(df), [("a", 2, 2), ("b", 0, 0)])
    assert_same_rows(estimate_distinct(df.limit(0)), [("a", 0, 0), ("b", 0, 0)])


def test_frequent_values_are_detected_in_high_cardinality_column(spark):
    value = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS value"
    )
    frequent_df = estimate_frequent_values(
        spark.range(200_000).selectExpr(value), ["value"], 0.01
    )
    ((_, value, n_non_null, approx_rows),) = frequent_df.collect()
    assert (value, n_non_null) == (-1, 200_000)
    assert approx_rows == pytest.approx(2_000, abs=0.005 * n_non_null)


def test_estimate_frequent_values_prunes_columns_and_excludes_nulls(spark, capsys):
    df = stage(
        frame(spark, "a int, b int, unread int", [(None, 7, 0)] * 5 + [(None, None, 0)])
    )
    frequent_df = estimate_frequent_values(df, ["a", "b"], 0.1)
    assert "unread" not in physical_plan(frequent_df, capsys)
    assert_same_rows(frequent_df, [("b", 7, 5, 5)])


def test_approx_distinct_counts_of_largest_tables_are_within_tolerance(
    spark, sample_data
):
    estimates = profiling.profile_distinct_approx(spark, sample_data).collect()
    assert len(estimates) == 22
    for table, column, n_non_null, estimate in estimates:
        sql = f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        ((exact_non_null, exact_distinct),) = query(sample_data, sql)
        assert n_non_null == exact_non_null and is_within_tolerance(
            estimate, exact_distinct
        )


def test_approx_amount_quantiles_are_observed_values_within_rank_tolerance(
    spark, sample_data
):
    amount = EXPRESSIONS["double"].replace("@", "amount")
    parsed_sql = (
        f"SELECT currency, {amount} AS value FROM shop_payments WHERE value IS NOT NULL"
    )
    exact = dict(
        query(
            sample_data, f"SELECT currency, list(value) FROM ({parsed_sql}) GROUP BY 1"
        )
    )
    estimates = profiling.amount_quartiles_approx(spark, sample_data).collect()
    assert {row.currency for row in estimates} == set(exact)
    for currency, n_values, min_amount, *quantiles, max_amount in estimates:
        values = np.array(exact[currency])
        assert (n_values, min_amount, max_amount) == (
            len(values),
            values.min(),
            values.max(),
        )
        for probability, estimate in zip(
            [0.25, 0.5, 0.75, 0.99], quantiles, strict=True
        ):
            assert estimate in values
            assert np.mean(values < estimate) <= probability + 0.005
            assert np.mean(values <= estimate) >= probability - 0.005


def test_approx_frequent_values_in_logs_are_within_error_bounds(spark, sample_data):
    estimates = profiling.frequent_values_approx(spark, sample_data).collect()
    for column in ("song_id", "customer_id", "product_id"):
        table = "listening_logs" if column == "song_id" else "shop_events"
        values = query(
            sample_data, f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL"
        )
        exact_counts, total = Counter(value for (value,) in values), len(values)
        reported = {row.value: row for row in estimates if row.column_name == column}
        assert {
            value for value, n in exact_counts.items() if n >= 0.001 * total
        } <= set(reported)
        for value, row in reported.items():
            assert row.n_filled == total and exact_counts[value] >= 0.0005 * total
            assert abs(row.approx_rows - exact_counts[value]) <= 0.0005 * total


def test_approx_active_users_per_month_year_and_overall(spark, sample_data):
    timestamp_expr = EXPRESSIONS["time"].replace("@", "event_timestamp")
    sql = f"""
        SELECT period, count(*), count(DISTINCT customer_id)
        FROM (
            SELECT customer_id, unnest([strftime(t, '%Y-%m'), strftime(t, '%Y'), 'all']) AS period
            FROM (SELECT customer_id, {timestamp_expr} AS t FROM shop_events)
            WHERE customer_id IS NOT NULL AND t IS NOT NULL
        )
        GROUP BY period
    """
    estimates = sorted(profiling.monthly_users_approx(spark, sample_data).collect())
    for estimate, exact in zip(estimates, sorted(query(sample_data, sql)), strict=True):
        assert estimate[:2] == exact[:2] and is_within_tolerance(estimate[2], exact[2])


def test_distinct_rows_deduplicates_with_bounded_partition_size(
    spark, any_scale, monkeypatch
):
    monkeypatch.setattr(duplicates, "CELLS_PER_TASK", 200)
    records = [(n, None if n % 3 else "a") for n in range(3_000)] + [
        (None, None),
        (0, "a"),
    ] * 50
    distinct_df = duplicates.distinct_rows(frame(spark, "id int, note string", records))
    assert_same_rows(distinct_df, set(records))
    sizes = Counter(
        part_id for (part_id,) in distinct_df.select(F.spark_partition_id()).collect()
    )
    assert max(sizes.values()) <= 150
