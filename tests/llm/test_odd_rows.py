"""Edge cases for all operators: nulls, empty or long texts, duplicates, name conflicts, no rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cleanmart.llm import bpe, labelled
from cleanmart.llm.decontamination import drop_contaminated, find_leaks
from cleanmart.llm.extraction import extract_text, fit_block_tree
from cleanmart.llm.language import fit_languages, identify_languages, filter_by_language
from cleanmart.llm.line_filter import fit_line_model, classify_lines
from cleanmart.llm.minhash import drop_near_duplicates, group_near_duplicates
from cleanmart.llm.quality import fit_quality_model, score_quality
from cleanmart.llm.repeats import remove_repeats
from cleanmart.llm.secrets import find_secrets, redact_secrets
from cleanmart.llm.sharding import assign_shards, build_uniform_tree
from tests.llm.support import CONFLICTING_COLUMNS, random_text, with_conflicting_columns
from tests.support import frame

BENCHMARK_ITEM = random_text(9, 30)
ROWS = [
    (1, None, "en"),
    (2, "", None),
    (3, " \n\t ", "en"),
    (4, random_text(1, 80), "en"),
    (4, random_text(1, 80), "en"),
    (4, random_text(2, 80), "de"),
    (None, random_text(3, 80), "de"),
    (None, None, None),
    (-(2**63), "\x00\U0001f600\ufeff", "de"),
    (5, random_text(4, 150_000), "en"),
    (6, "x" * 300_000, "de"),
    (7, BENCHMARK_ITEM, "en"),
]


def items(docs):
    rows = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (None, random_text(8, 30)),
        (2, None),
        (3, ""),
    ]
    return with_conflicting_columns(
        frame(docs.sparkSession, "item_id long, text string", rows)
    )


def make_quality_labels(docs):
    return docs.select("doc_id", (F.col("lang") == "en").cast("int").alias("quality"))


def with_line_labels(docs):
    return classify_lines(
        docs, fit_line_model(labelled.load_text_lines(docs.sparkSession))
    )


def as_pages(docs):
    tree = fit_block_tree(labelled.load_page_blocks(docs.sparkSession))
    return extract_text(docs.withColumn("html", F.col("text")), tree)


# Operators that add columns, keyed by one of the added columns.
ANNOTATORS = {
    "lang_pred": lambda docs: identify_languages(docs, fit_languages(docs)),
    "html": as_pages,
    "base_failed": with_line_labels,
    "slot": lambda docs: assign_shards(docs, build_uniform_tree(3)),
    "secrets": find_secrets,
    "remaining": remove_repeats,
    "token_ids": lambda docs: bpe.encode(docs, bpe.Vocabulary.load()),
    "kept": group_near_duplicates,
    "score": lambda docs: score_quality(
        docs, fit_quality_model(docs, make_quality_labels(docs))
    ),
    "leaks": lambda docs: find_leaks(docs, items(docs)),
}

# Schema-preserving operators, each with its expected output row count.
FILTERS = {
    "language": (lambda docs: filter_by_language(docs, fit_languages(docs)), 7),
    "near duplicates": (drop_near_duplicates, 11),
    "contamination": (lambda docs: drop_contaminated(docs, items(docs)), 11),
    "secrets": (redact_secrets, 12),
}


@pytest.fixture(params=[ROWS, []], ids=["odd", "empty"])
def rows(request):
    return request.param


@pytest.fixture
def docs(spark, rows, output):
    frame(spark, "doc_id long, text string, lang string", rows).write.parquet(output)
    return spark.read.parquet(output)


@pytest.mark.parametrize("added", ANNOTATORS)
def test_annotators_populate_every_row_and_preserve_other_columns(docs, rows, added):
    result = ANNOTATORS[added](with_conflicting_columns(docs, added)).toArrow()
    assert len(set(result.column_names)) == result.num_columns
    assert Counter(result["doc_id"].to_pylist()) == Counter(row[0] for row in rows)
    assert all(
        result[name].to_pylist() == ["mine"] * len(rows) for name in CONFLICTING_COLUMNS
    )
    assert result["text" if added == "html" else added].null_count == 0
    assert "mine" not in result[added].to_pylist()


@pytest.mark.parametrize("name", FILTERS)
def test_filters_return_unchanged_rows(docs, rows, name):
    apply_filter, expected_count = FILTERS[name]
    input_df = with_conflicting_columns(docs, "score", "kept", "leaks", "secrets")
    result = apply_filter(input_df)
    output_rows = result.collect()
    assert result.dtypes == input_df.dtypes
    assert len(output_rows) == (expected_count if rows else 0)
    assert set(output_rows) <= set(input_df.collect())
