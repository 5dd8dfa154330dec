"""Compare each exact-result job with its reference SQL on small tables with edge-case rows."""

import math
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cleanmart.cli import discover_jobs
from cleanmart.plans import auditing
from cleanmart.plans.sql import has_sql, sql_for
from tests.support import assert_same_rows, connect, physical_plan, query

LARGE_ID = 2**62
DST_GAP_TIMESTAMP = "2024-03-10 02:30:00.999999"

# Synthetic rows with values at and just past the validation limits, plus malformed text.
EDGE_CASE_ROWS = {
    "shop_customers": [
        (
            LARGE_ID,
            "тов.\xa0o'neil  ЁЖ",
            " A@B.CO",
            "8 900 000-00-01",
            "г.спб (центр)",
            DST_GAP_TIMESTAMP,
        ),
        (LARGE_ID + 1, "Ли", "a@b.co", None, "село", "never"),
        (LARGE_ID + 2, "🎁🎁🎁", None, "+79000000001", "N/A", None),
        (-LARGE_ID, "Товарищ", "", "+44 7700 900500", "(", "1500-01-01"),
    ],
    "shop_products": [
        (LARGE_ID, "🎁\xa0x", "Other", "1e7", "CNY", " N "),
        (LARGE_ID + 1, "ЁЖ\xa0A", "other", "10000000.01", "KZT", "2"),
        (LARGE_ID + 2, None, None, "0", "USD", "1"),
        (LARGE_ID + 3, None, None, "0", "USD", "1"),
        (LARGE_ID + 2, "", None, "0", "USD", "1"),
        (LARGE_ID + 3, "", None, "0", "USD", "1"),
    ],
    "shop_orders": [
        (
            LARGE_ID,
            LARGE_ID,
            LARGE_ID,
            "+51.00",
            "1000000",
            "USD",
            DST_GAP_TIMESTAMP,
            "refunded",
        ),
        (LARGE_ID + 1, LARGE_ID, LARGE_ID, "1", "0", "EUR", "2027-01-02", "pending"),
        (
            LARGE_ID + 2,
            LARGE_ID,
            LARGE_ID,
            "1",
            "1",
            "EUR",
            "2027-01-02T00:00:00.000001",
            "pending",
        ),
        (
            LARGE_ID + 3,
            LARGE_ID + 1,
            LARGE_ID + 1,
            "1",
            " 1\r\n",
            "EUR",
            "2020-01-01",
            "pending",
        ),
        (
            LARGE_ID + 4,
            LARGE_ID,
            LARGE_ID,
            "1",
            "1,5",
            "\xa0eur",
            "31.12.2024 23:59:59",
            "Shipped ",
        ),
        (
            LARGE_ID + 5,
            LARGE_ID,
            LARGE_ID,
            'a,"b"\\',
            "1e999",
            "\n",
            "0000-01-01",
            '""',
        ),
    ],
    "shop_payments": [
        (LARGE_ID, LARGE_ID, "card", "50000000", "USD", "2028-01-01"),
        (LARGE_ID + 1, LARGE_ID, "card", "999999.996", "USD", "2010-01-01"),
        (LARGE_ID + 2, LARGE_ID + 1, "crypto", "1", "KZT", DST_GAP_TIMESTAMP),
        (LARGE_ID + 3, LARGE_ID + 3, "card", "1", "EUR", "2025-01-01"),
        (LARGE_ID + 4, LARGE_ID, "card", "N/A", "EUR", "2009-12-31 23:59:59"),
    ],
    "shop_events": [
        (str(2**63 - 1), LARGE_ID, "login", "1582-10-10 00:05:09", None),
        (str(2**63), LARGE_ID, "view", DST_GAP_TIMESTAMP, LARGE_ID),
        ("007", LARGE_ID, "view", "12/31/2024 10:00:00", LARGE_ID),
        ("7.0", LARGE_ID, "view", DST_GAP_TIMESTAMP, LARGE_ID),
        ("8", LARGE_ID, "view", DST_GAP_TIMESTAMP, LARGE_ID + 1),
    ],
    "id_links": [
        (LARGE_ID, -LARGE_ID, datetime(2026, 7, 1)),
        (LARGE_ID, LARGE_ID + 9, None),
        (LARGE_ID + 7, LARGE_ID + 7, datetime(2026, 8, 1)),
        (None, LARGE_ID + 8, datetime(2026, 8, 1)),
    ],
    "monthly_usage": [
        (LARGE_ID, 2199, 12, math.nan, 0, 5),
        (LARGE_ID, 1900, 1, math.inf, 0, 6),
        (LARGE_ID, 2200, 1, 1.5, 0, 7),
        (LARGE_ID, 2**31 - 1, 13, None, 0, 8),
    ],
    "listening_logs": [
        (LARGE_ID, None, ""),
        (None, datetime(2022, 3, 13, 2, 30), None),
    ],
    "songs": [(LARGE_ID, None, None, LARGE_ID, ["Rock", None, "Rock", "Unheard"])],
    "song_artists": [(LARGE_ID, LARGE_ID), (LARGE_ID, LARGE_ID + 1), (LARGE_ID, None)],
    "artists": [(LARGE_ID, None)],
}
TABLES_WITH_REQUIRED_IDS = ("songs", "artists")

JOBS = {name: job for name, job in discover_jobs().items() if has_sql(name)}


@pytest.fixture(scope="module")
def awkward_data(tiny_data, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(f"{tiny_data}/{name}.parquet")
        records = [dict(zip(table.column_names, row, strict=True)) for row in rows]
        null_records = [] if name in TABLES_WITH_REQUIRED_IDS else [{}, {}]
        edge_cases = pa.Table.from_pylist(records + null_records, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def assert_matches_sql(result_df, data_dir: str, job_name: str) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(sql_for(job_name))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, awkward_data, name, capsys):
    result_df = JOBS[name](spark, awkward_data)
    plan = physical_plan(result_df, capsys)
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )
    assert_matches_sql(result_df, awkward_data, name)


@pytest.mark.parametrize(
    "name",
    [
        "fact_events",
        "fk_cascade",
        "repeated_keys",
        "top_artist_by_hits",
        "top_albums_per_genre",
        "homoglyph_groups",
        "match_customers_by_contact",
    ],
)
def test_job_matches_sql_with_salting_and_no_broadcasts(
    spark, awkward_data, as_if_huge, name
):
    assert_matches_sql(JOBS[name](spark, awkward_data), awkward_data, name)


def test_homoglyph_groups_are_sorted_by_name_with_nulls_last(spark, awkward_data):
    names = [
        row.name for row in JOBS["homoglyph_groups"](spark, awkward_data).collect()
    ]
    assert names == sorted(names, key=lambda name: (name is None, name))


def test_scorecard_counts_failures_per_rule(spark, awkward_data):
    sql = f"""SELECT source, f.column_name, f.check_name, count(*), count_if(len(failures) = 1)
        FROM (SELECT *, unnest(failures) AS f FROM ({sql_for("judged_rows")})) GROUP BY ALL"""
    failed_rules_df = auditing.rule_scorecard(spark, awkward_data).filter(
        "n_failed > 0"
    )
    assert_same_rows(failed_rules_df, query(awkward_data, sql))
