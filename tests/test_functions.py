"""Tests for column functions. All names, addresses and numbers are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cleanmart.functions import contacts, dates, parsing, text
from tests.support import frame

CASES = {
    text.trim: {
        "\t a b\xa0\n": "a b",
        "\N{EM SPACE}x\N{IDEOGRAPHIC SPACE}": "x",
        "": "",
    },
    text.null_sentinels: {
        "N/A": None,
        "": None,
        "nan": None,
        " N/A": " N/A",
        "none": "none",
    },
    text.title_case: {
        "o'NEIL-smith": "O'Neil-Smith",
        "ёлкин  2б": "Ёлкин  2Б",
        " a\tb🎁c": " A\tB🎁C",
        "": "",
    },
    text.fold_homoglyphs: {
        "аррlе": "apple",
        "ТВНМАОСЕ і": "TBHMAOCE i",
        "РХК ж": "РХК ж",
    },
    contacts.normalize_name: {
        "г-н  иванов \n иван": "Иванов Иван",
        "Г-Н Иванов": "Иванов",
        "ТОВ.петров-водкин": "Петров-Водкин",
        "Товарищ Иванов": "Иванов",
        "Товарищев": "Товарищев",
        "тов. тов. Ким": "Тов. Ким",
        "\xa0Анна\xa0Ли ": "Анна Ли",
        "Товарищ": "",
        "Unknown": None,
        "Nan": None,
        " n/a ": None,
        " \t": None,
    },
    contacts.normalize_city: {
        "г. спб": "Санкт-Петербург",
        "Мск": "Москва",
        "с. Мирный (Якут.)": "Мирный",
        "ст.Лесная (а) (б)": "Лесная",
        "ростов-на-дону": "Ростов-На-Дону",
        "Город Тверь": "Тверь",
        "Городец": "Городец",
        "посёлок Яр": "Посёлок Яр",
        "п. клх Печора": "Печора",
        "Новый  Свет (без конца": "Новый  Свет (Без Конца",
        "Село": "",
    },
    contacts.normalize_email: {
        "\xa0A.B+tag@Example.COM\n": "a.b+tag@example.com",
        "a@b": None,
        "a b@example.com": None,
        "я@example.com": None,
        "a@example.com; b@example.com": None,
        "null": None,
    },
    contacts.normalize_phone: {
        "8 (912) 345-67-89": "+79123456789",
        "+7\xa0912.345.67.89": "+79123456789",
        "9123456789": "+79123456789",
        "8123456789": "+78123456789",
        "+1 (202) 555-0145": "+12025550145",
        "+7 112 345 67 89": None,
        "+7 912 345 67 890": None,
        "+012345678": None,
        "12345": None,
        "UNKNOWN": None,
    },
    parsing.to_bigint: {
        " +007.00\xa0": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "2.5": None,
        "1e3": None,
        "٣": None,
    },
    parsing.to_double: {
        "4.5e0": 4.5,
        " -.5 ": -0.5,
        "5.": 5.0,
        "12,5": None,
        "1d": None,
        "0x10": None,
        "NaN": None,
        "Infinity": None,
        "-1e999": None,
    },
    parsing.to_boolean: {
        " YES": True,
        "t": True,
        "False": False,
        "0": False,
        "2": None,
        "да": None,
    },
    parsing.to_time: {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10T02:30:00.25\t": datetime(2024, 3, 10, 2, 30, 0, 250_000),
        "2025-02-29": None,
        "0000-01-01": None,
        "2025-1-1": None,
        "2025-01-01 24:00:00": None,
        "2025-01-01 10:00": None,
        "2025-01-01 10:00:00Z": None,
        "2025-01-01 10:00:00.1234567": None,
        "01.02.2025": None,
    },
    parsing.to_time_in_any_notation: {
        " 01.02.2025 03:04:05": datetime(2025, 2, 1, 3, 4, 5),
        "01/02/2025": datetime(2025, 1, 2),
        "2025-01-02": datetime(2025, 1, 2),
        "13/45/2025": None,
        "01.02.2025T03:04:05": None,
        "01.02.2025 03:04:05.5": None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_functions(spark, function):
    expected = {**CASES[function], None: None}
    input_df = frame(spark, "value string", [(value,) for value in expected])
    assert (
        dict(input_df.select("value", function(F.col("value"))).collect()) == expected
    )


def test_normalizes_long_values_without_truncation(spark):
    spaces, parens = " " * 200_000, "(" * 200_000
    value = F.col("value")
    input_df = frame(spark, "value string", [(f"a{spaces}b{parens}c",)])
    normalized_df = input_df.select(
        contacts.normalize_name(value), contacts.normalize_city(value)
    )
    assert normalized_df.first() == (f"A B{parens}C", f"A{spaces}B{parens}C")


def test_map_aliases_replaces_exact_matches_only(spark):
    input_df = frame(spark, "value string", [("a",), ("ab",), (None,)])
    mapped_df = input_df.select("value", text.map_aliases(F.col("value"), {"a": "z"}))
    assert dict(mapped_df.collect()) == {"a": "z", "ab": "ab", None: None}


def test_calendar_keys_ignore_dst_gap(spark):
    timestamp = dates.time_literal(datetime(2024, 3, 10, 2, 5, 9, 999_999))
    date_parts_df = spark.range(1).select(
        dates.date_key(timestamp),
        dates.time_key(timestamp),
        dates.month_label(dates.month_key(timestamp)),
        dates.truncate_to_month(timestamp),
        dates.weekday_name(timestamp),
        dates.is_weekend(timestamp),
    )
    assert date_parts_df.first() == (
        20240310,
        20509,
        "2024-03",
        date(2024, 3, 1),
        "Sunday",
        True,
    )


def test_month_start_returns_null_for_invalid_month(spark):
    months_df = frame(spark, "month int", [(0,), (2,), (13,), (None,)])
    result_df = months_df.select(
        "month", dates.month_start(F.lit(2024), F.col("month"))
    )
    assert dict(result_df.collect()) == {
        0: None,
        2: date(2024, 2, 1),
        13: None,
        None: None,
    }
