"""General text cleaning functions that support both Cyrillic and Latin scripts."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, and the equivalent regex character class.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"

# Sentinel strings that source systems export for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)

# Cyrillic letters and their Latin homoglyphs, aligned by position.
CYRILLIC_HOMOGLYPHS = "аосерхуікТВНМАОСЕ"
LATIN_HOMOGLYPHS = "aocepxyikTBHMAOCE"


def trim(text: Column) -> Column:
    """Strip Unicode whitespace from both ends; Spark's `trim` strips only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches `pattern`."""
    return text.rlike(rf"\A(?:{pattern})\z")


def keep_matching(text: Column, pattern: str) -> Column:
    """Return the string if it fully matches `pattern`, otherwise null."""
    return F.regexp_substr(text, F.lit(rf"\A(?:{pattern})\z"))


def null_sentinels(text: Column, words: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace values that exactly match a sentinel in `words` with null."""
    return F.when(~text.isin(*words), text)


def title_case(text: Column) -> Column:
    """Uppercase each letter that starts the string or follows a non-letter; lowercase the rest.

    `initcap` only splits words on spaces, so a temporary space is inserted before each word.
    """
    spaced = F.regexp_replace(text, r"(\P{L})(?=\p{L})", "$1 ")
    return F.regexp_replace(F.initcap(spaced), r" (?=\p{L})", "")


def map_aliases(text: Column, aliases: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in `aliases`; leave others unchanged."""
    if not aliases:
        return text
    replacements = F.create_map(*map(F.lit, chain.from_iterable(aliases.items())))
    # Spark evaluates an expensive `text` only once if the condition and both branches use it.
    return F.when(text.isin(*aliases), replacements[text]).otherwise(text)


def fold_homoglyphs(text: Column) -> Column:
    """Replace Cyrillic homoglyphs with their Latin equivalents."""
    return F.translate(text, CYRILLIC_HOMOGLYPHS, LATIN_HOMOGLYPHS)
