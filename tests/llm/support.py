"""Test helpers for synthetic text and edge-case inputs that every operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

DOCS_SCHEMA = "doc_id long, text string"
LETTERS = "abcdefghiklmnoprstuvé"

# The operators' internal column names, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "fields",
    "digest",
    "Found",
    "row",
    "rank",
    "stretch",
    "before",
    "count",
    "spans",
    "id_hash",
    "text_hash",
    "content",
    "node",
    "turn",
    "_salt",
    "_pieces",
    "_hot_key",
    "a.b",
)


def random_text(seed: int, n_words: int) -> str:
    """Generate random words, so that texts with different seeds share no phrases."""
    rng = random.Random(seed)
    words = (rng.choices(LETTERS, k=rng.randint(3, 8)) for _ in range(n_words))
    return " ".join(map("".join, words))


def replace_words(text: str, positions: Iterable[int], suffix: object = "") -> str:
    """Return `text` with the words at `positions` replaced by placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"new{position}x{suffix}"
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return frame(spark, DOCS_SCHEMA, enumerate(texts))


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect `columns` ordered by `doc_id`: values for one column, tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )
