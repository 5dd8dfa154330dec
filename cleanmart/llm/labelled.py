"""Small hand-labelled training sets for classifying text as content or boilerplate.

Each has the columns `example`, `position`, `text` and `is_content`, holding the ordered fragments
of each example and their labels. The rows were written for this library. Append rows from your own
sources to adapt the models to your data.
"""

import re
from importlib.resources import files
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from cleanmart.operators.frames import small_frame

SCHEMA = "example string, position int, text string, is_content boolean"


def load_page_blocks(spark: SparkSession) -> DataFrame:
    """Load labelled web pages, split into HTML fragments that each end with one text block."""
    return _read_examples(spark, "page_blocks.txt")


def load_text_lines(spark: SparkSession) -> DataFrame:
    """Load labelled plain-text documents, one row per line."""
    return _read_examples(spark, "text_lines.txt")


def collect_examples(
    labelled_df: DataFrame, max_rows: int
) -> list[list[tuple[str, bool]]]:
    """Collect the first `max_rows` rows without nulls as `(text, is_content)` lists per example."""
    columns = "example", "position", "text", "is_content"
    rows = labelled_df.select(*columns).dropna().orderBy(*columns).take(max_rows)
    if not rows:
        raise ValueError("The labelled table has no usable row")
    return [
        [row[2:] for row in group]
        for _, group in groupby(rows, lambda row: row.example)
    ]


def _read_examples(spark: SparkSession, filename: str) -> DataFrame:
    """Parse a bundled example file into a DataFrame.

    `= name` starts an example, `+` marks content and `-` marks boilerplate. `{n}` expands to n
    placeholder words.
    """
    rows, example = [], None
    for line in (
        (files(__package__) / "data" / filename)
        .read_text(encoding="utf-8")
        .splitlines()
    ):
        marker, _, text = line.partition(" ")
        if marker == "=":
            example = text
        elif marker:
            expanded = re.sub(
                r"\{(\d+)\}", lambda match: " ".join(["word"] * int(match[1])), text
            )
            rows.append((example, len(rows), expanded, marker == "+"))
    return small_frame(spark, SCHEMA, rows)
