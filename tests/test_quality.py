"""Test validation rules and results, foreign keys and quarantine. Invalid values are synthetic."""

import math
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cleanmart.quality import (
    Check,
    Field,
    ForeignKey,
    Quarantine,
    TableRules,
    in_range,
    min_length,
    missing_parents,
    one_of,
    validate,
    validate_each,
)
from cleanmart.retail.rules import shop_rules
from cleanmart.runtime.scratch import stage
from cleanmart.sources.store import Store
from tests.support import assert_same_rows, frame, physical_plan, stop

SCHEMA = "id string, size string, colour string"
RULES = TableRules(
    "boxes",
    "id",
    [
        Field("id", "bigint"),
        Field("size", "double", [in_range(above=0, at_most=10)]),
        Field("colour", "string", [one_of(["red"]), min_length(3)], required=False),
    ],
)
BOXES = [
    ("1", "10", "red"),
    ("1", "10", "red"),
    ("2", "1", "N/A"),
    ("2", "1", None),
    ("3", "1", "red"),
    ("3.0", "0", "red"),
    ("4", "1,5", "red"),
    ("5", "NULL", "x"),
    (None, "1", "red"),
    (None, "2", "red"),
]


@pytest.fixture
def verdicts(spark):
    return validate(frame(spark, SCHEMA, BOXES), RULES)


@pytest.fixture
def quarantine(spark, output):
    return Quarantine(
        Store(spark, output).table("rejects"), frame(spark, SCHEMA, []).schema
    )


def test_validate_splits_accepted_and_rejected_rows(spark, any_scale):
    result = validate(frame(spark, SCHEMA, BOXES + [("3", "1", "red")] * 3), RULES)
    assert_same_rows(result.accepted(), [(1, 10.0, "red"), (2, 1.0, None)])
    assert_same_rows(
        result.rejected(),
        [
            ("3", "1", "red", "id:unique"),
            ("3.0", "0", "red", "id:unique;size:range"),
            ("4", "1,5", "red", "size:type"),
            ("5", None, "x", "size:not_null;colour:allowed;colour:length"),
            (None, "1", "red", "id:not_null"),
            (None, "2", "red", "id:not_null"),
        ],
    )


def test_reports_match_before_and_after_staging(verdicts):
    for result in (verdicts, verdicts.staged()):
        assert_same_rows(result.summary(), [("boxes", 10, 8, 2, 6, 25.0, False)])
        assert_same_rows(
            result.column_report().drop("source"),
            [
                ("id", "string", "bigint", 2, 0),
                ("size", "string", "double", 1, 0),
                ("colour", "string", "string", 1, 1),
            ],
        )
        assert ("boxes", "4", "size", "type", "1,5") in result.failure_cases().collect()
        assert (
            "boxes",
            "id",
            "not_null",
            None,
            2,
        ) in result.distinct_failures().collect()


def test_check_counts_includes_rules_with_no_violations(verdicts):
    assert_same_rows(
        verdicts.check_counts().drop("source"),
        [
            ("id", "unique", 2, 1),
            ("id", "type", 0, 0),
            ("id", "not_null", 2, 2),
            ("size", "type", 1, 1),
            ("size", "not_null", 1, 0),
            ("size", "range", 1, 0),
            ("colour", "allowed", 1, 0),
            ("colour", "length", 1, 0),
        ],
    )


def test_validation_uses_one_shuffle_and_no_python_udfs(verdicts, capsys):
    plan = physical_plan(verdicts.accepted(), capsys)
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_missing_column_rejects_all_rows(spark):
    result = validate(
        frame(spark, "id bigint, size double", [(1, 1.0), (2, 2.0)]), RULES
    )
    assert result.accepted().isEmpty()
    assert [row.failed_checks for row in result.rejected().collect()] == [
        "colour:missing"
    ] * 2


def test_extra_columns_pass_through(spark):
    df = frame(spark, f"{SCHEMA}, note string", [("1", "2", "red", "N/A")])
    assert_same_rows(validate(df, RULES).accepted(), [(1, 2.0, "red", "N/A")])


def test_typed_input_is_validated(spark):
    df = frame(
        spark,
        "id int, size double, colour string",
        [(1, math.inf, "red"), (2, 1.0, "")],
    )
    result = validate(df, RULES)
    assert_same_rows(result.accepted(), [(2, 1.0, None)])
    assert_same_rows(result.rejected(), [(1, math.inf, "red", "size:type")])


def test_validate_raises_on_reserved_column_name(spark):
    with pytest.raises(ValueError, match="delivered"):
        validate(frame(spark, f"{SCHEMA}, delivered boolean", []), RULES)


def test_validate_each_allows_duplicate_rows_and_keys(spark):
    accepted_df = validate_each(frame(spark, SCHEMA, BOXES), RULES).accepted()
    assert sorted(row.id for row in accepted_df.collect()) == [1, 1, 2, 2, 3]


def test_with_checks_does_not_mutate_original_rules(spark):
    stricter_rules = RULES.with_checks(
        {"size": [Check("fits: shelf", lambda size: size < 5)]}
    )
    df = frame(spark, SCHEMA, BOXES[:1])
    failures_df = validate(df, stricter_rules).failure_cases()
    assert_same_rows(failures_df, [("boxes", "1", "size", "fits: shelf", "10")])
    assert validate(df, RULES).rejected().isEmpty()
    with pytest.raises(KeyError):
        RULES.with_checks({"weight": []})


def test_timestamp_bounds_are_relative_to_run_time(spark):
    rules = shop_rules(datetime(2025, 6, 1))["events"]
    timestamps = ["2025-06-02 00:00:00", "2025-06-02 00:00:00.000001", "1970-01-01"]
    schema = ", ".join(f"{name} string" for name in rules.names)
    df = frame(
        spark,
        schema,
        [(str(i), "1", "view", t, None) for i, t in enumerate(timestamps, 1)],
    )
    assert sorted(row.event_id for row in validate(df, rules).accepted().collect()) == [
        1,
        3,
    ]


def test_missing_parents_ignores_nulls_on_both_sides(spark):
    child_df = frame(spark, "parent bigint", [(1,), (2,), (2,), (None,)])
    parent_df = frame(spark, "id bigint", [(1,), (1,), (3,), (None,)])
    assert_same_rows(missing_parents(child_df, "parent", parent_df), [(2, 2)])


def test_add_orphans_appends_rows_with_first_violated_foreign_key(
    spark, verdicts, quarantine
):
    foreign_keys = [
        ForeignKey("colour", "paints", frame(spark, "colour string", [("blue",)])),
        ForeignKey("size", "sizes", frame(spark, "size double", [(1.0,)])),
    ]
    fk_result = verdicts.with_foreign_keys(foreign_keys)
    assert_same_rows(fk_result.accepted(), [(2, 1.0, None)])

    quarantine.replace(verdicts)
    quarantine.add_orphans(fk_result)
    orphan_row = ("1", "10", "red", None, "colour отсутствует в paints (1 записей)")
    rejected_rows = [(*row, None) for row in verdicts.rejected().collect()]
    assert_same_rows(quarantine.read(), [*rejected_rows, orphan_row])


def test_missing_or_header_only_quarantine_reads_as_empty(spark, quarantine):
    assert quarantine.read().isEmpty()
    quarantine.replace(validate(frame(spark, SCHEMA, BOXES[:1]), RULES))
    assert quarantine.table.exists() and quarantine.read().isEmpty()


def test_retrying_interrupted_replay_loads_each_row_exactly_once(
    spark, output, verdicts, quarantine, monkeypatch
):
    clean_table = Store(spark, output).table("clean")
    clean_table.replace(verdicts.accepted())
    quarantine.replace(verdicts)
    repairs = {"size": lambda size: F.translate(size, ",", ".")}

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Quarantine, "write", stop)
        quarantine.replay(RULES, repairs, clean_table)
    assert_same_rows(quarantine.replay(RULES, repairs, clean_table), [(4, 1.5, "red")])

    assert_same_rows(
        clean_table.read(), [(1, 10.0, "red"), (2, 1.0, None), (4, 1.5, "red")]
    )
    still_failing = [
        (*row, None) for row in verdicts.rejected().collect() if row.id != "4"
    ]
    assert_same_rows(quarantine.read(), still_failing)


def test_missing_foreign_key_column_has_no_violations(spark):
    assert missing_parents(spark.range(3), "parent_id", spark.range(1)).isEmpty()


@pytest.mark.parametrize("parent_columns", [["size"], ["size", "size_key"]])
def test_foreign_key_check_by_key_matches_row_level_check(
    spark, verdicts, parent_columns
):
    sizes_df = frame(spark, "size double, size_key int", [(1.0, 7)]).select(
        *parent_columns
    )
    foreign_keys = [
        ForeignKey("colour", "paints", frame(spark, "colour string", [("red",)])),
        ForeignKey("size", "sizes", sizes_df),
    ]
    by_row, by_key = (
        verdicts.with_foreign_keys(foreign_keys, flag) for flag in (False, True)
    )
    assert by_key.rows.columns == by_row.rows.columns
    assert_same_rows(by_key.accepted(), by_row.accepted())
    assert_same_rows(by_key.rows.drop("size_key"), by_row.rows.drop("size_key"))


def test_foreign_key_check_by_key_shuffles_full_rows_only_once(
    spark, as_if_huge, capsys
):
    result = validate(stage(frame(spark, SCHEMA, BOXES)), RULES, hot={})
    size_fk = ForeignKey(
        "size", "sizes", frame(spark, "size double, n int", [(1.0, 7)]), hot={}
    )
    df = result.with_foreign_keys([size_fk], by_key=True).rows
    df.collect()
    plan = physical_plan(df, capsys).partition("== Initial Plan ==")[0]
    shuffle_keys = re.findall(r"- Exchange hashpartitioning\((?:\w+\()*(\w+)#", plan)
    assert sorted(shuffle_keys) == ["id", "record_id", "size", "size"]
