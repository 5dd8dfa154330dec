"""Normalize names, cities, email addresses and phone numbers to a canonical form."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cleanmart.functions.text import (
    SPACE,
    keep_matching,
    map_aliases,
    matches,
    title_case,
    trim,
)

# Placeholders entered for a missing name, and honorifics that precede a name.
NAME_PLACEHOLDERS = ("UNKNOWN", "NaN", "N/A", "")
HONORIFICS = ("г-н", "тов.", "товарищ")

# Settlement types that precede a place name, and aliases mapped to canonical city names.
SETTLEMENT_PREFIXES = (
    "п.",
    "ст.",
    "г.",
    "д.",
    "с.",
    "к.",
    "клх.",
    "клх",
    "поселок",
    "город",
    "станция",
    "деревня",
    "село",
)
CITY_ALIASES = {
    "Питер": "Санкт-Петербург",
    "Спб": "Санкт-Петербург",
    "Мск": "Москва",
    "Клх Печора": "Печора",
}

# Patterns for a lowercase email, a Russian number without its country code, and a foreign number.
EMAIL = r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}"
NATIONAL_NUMBER = r"[34789][0-9]{9}"
FOREIGN_NUMBER = r"\+[1-689][0-9]{7,14}"

# Fast path: most names are already normalized, and checking is much cheaper than rewriting them.
_TITLE_CASE_WORD = "[A-ZА-ЯЁ][a-zа-яё]*+"
_TITLE_CASE_WORDS = f"{_TITLE_CASE_WORD}(?:[ -]{_TITLE_CASE_WORD})*+"


def normalize_name(name: Column) -> Column:
    """Strip a leading honorific, collapse whitespace and title-case. Placeholders become null."""
    placeholder = rf"{SPACE}*+(?i:{'|'.join(NAME_PLACEHOLDERS)}){SPACE}*+\z"
    honorific = _prefix_pattern(HONORIFICS)
    stripped = trim(F.regexp_replace(trim(name), rf"\A{honorific}", ""))
    normalized = title_case(F.regexp_replace(stripped, f"{SPACE}+", " "))
    is_clean = matches(name, f"(?!{placeholder}|{honorific}){_TITLE_CASE_WORDS}")
    return F.when(is_clean, name).when(~matches(name, placeholder), normalized)


def normalize_city(city: Column) -> Column:
    """Strip a settlement prefix and parenthesized text, title-case and resolve aliases."""
    prefix = _prefix_pattern(SETTLEMENT_PREFIXES)
    # The lookbehind, and capturing and restoring an unclosed parenthesis, keep matching linear.
    parenthetical = rf"(?<!{SPACE}){SPACE}*+\([^)]*+\)"
    unclosed = r"\([^)]*+\z"
    stripped = F.regexp_replace(
        trim(city), rf"\A{prefix}|{parenthetical}|({unclosed})", "$1"
    )
    is_clean = matches(city, f"(?!{prefix}){_TITLE_CASE_WORDS}")
    return map_aliases(
        F.when(is_clean, city).otherwise(title_case(trim(stripped))), CITY_ALIASES
    )


def normalize_email(email: Column) -> Column:
    """Trim and lowercase an email. Return null unless it is a single well-formed address."""
    return keep_matching(F.lower(trim(email)), EMAIL)


def normalize_phone(phone: Column) -> Column:
    """Convert a phone number to E.164 format, with Russia as the default country.

    Malformed numbers become null. Does not check whether a number is assigned.
    """
    stripped = F.regexp_replace(phone, rf"[{SPACE}().-]+", "")
    with_country_code = F.regexp_replace(
        stripped, rf"\A(?:\+7|7|8)?({NATIONAL_NUMBER})\z", "+7$1"
    )
    return keep_matching(with_country_code, rf"\+7{NATIONAL_NUMBER}|{FOREIGN_NUMBER}")


def _prefix_pattern(prefixes: Sequence[str]) -> str:
    """Build a case-insensitive regex for `prefixes`. Those not ending in a dot match whole words."""
    alternatives = (
        rf"\Q{prefix}\E" if prefix.endswith(".") else rf"\Q{prefix}\E(?={SPACE}|\z)"
        for prefix in prefixes
    )
    return f"(?iu:{'|'.join(alternatives)})"
