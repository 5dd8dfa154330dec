import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cleanmart.llm import jobs, labelled
from cleanmart.llm.line_filter import (
    LineModel,
    fit_line_model,
    classify_lines,
    label_marginals,
)
from cleanmart.sources.inputs import read_inputs
from tests.llm.support import collect_by_id, make_documents, random_text

COUNTS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def model(spark):
    return fit_line_model(labelled.load_text_lines(spark))


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def labelling_scores(margins, transitions):
    return {
        labels: np.dot(labels, margins)
        + sum(transitions[pair] for pair in pairwise(labels))
        for labels in product((0, 1), repeat=len(margins))
    }


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("ab  \n\n\r\x0b\x1c\x00é\u00a0😀#|", max_size=60),
        min_size=1,
    )
)
def test_counts_match_reference_implementation(model, texts):
    actual = model.assess(pa.array(texts, pa.string()))
    assert list(zip(*(actual[name] for name in COUNTS))) == list(
        map(plain_counts, texts)
    )


@pytest.mark.parametrize("seed", range(20))
def test_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    margins = rng.normal(size=1 + seed % 7)
    transitions = rng.normal(size=(2, 2))
    scores = labelling_scores(margins, transitions)
    decoded = LineModel(None, transitions).decode(margins.tolist())
    assert tuple(decoded) == max(scores, key=scores.get)

    content_probs, _ = label_marginals(margins, transitions, np.arange(len(margins)))
    assert np.allclose(
        content_probs, np.average(list(scores), 0, np.exp(list(scores.values())))
    )


def test_ambiguous_line_gets_same_label_as_neighbours(spark, model):
    prose_text = f"{random_text(1, 30)}.\nGarden tools\n{random_text(2, 30)}."
    menu_text = "Home | Shop | Help\nGarden tools\nSign in | Basket"
    labels = collect_by_id(
        classify_lines(make_documents(spark, [prose_text, menu_text]), model),
        "is_content",
    )
    assert labels == [[True] * 3, [False] * 3]


def test_filters_by_base_rules_then_content_ratio(spark, model):
    texts = [
        f"{random_text(1, 49)}.",
        f"{random_text(1, 50)}.",
        f"{random_text(1, 15)} {random_text(2, 30)} {random_text(1, 15)}",
        f"{random_text(1, 15)} {random_text(2, 29)} {random_text(1, 15)}",
        f"{random_text(1, 20)}.\n{random_text(2, 60).replace(' ', ' | ')}",
        f"{random_text(1, 90)}.\n{random_text(2, 10).replace(' ', ' | ')}",
        None,
    ]
    base_failed, kept = zip(
        *collect_by_id(
            classify_lines(make_documents(spark, texts), model), "base_failed", "kept"
        )
    )
    assert base_failed == (True, False, False, True, False, False, True)
    assert (*kept[:2], *kept[3:]) == (False, True, False, False, True, False)


def test_job_computes_exact_counts_and_agrees_with_held_out_labels(spark, sample_data):
    docs, labels_df = read_inputs(spark, sample_data, "documents", "labels")
    result_df = jobs.apply_quality_rules(spark, sample_data)
    assert collect_by_id(result_df, *COUNTS) == list(
        map(plain_counts, collect_by_id(docs, "text"))
    )
    labelled_rows = (
        result_df.filter("NOT base_failed").join(labels_df, "doc_id").collect()
    )
    assert np.mean([row.kept for row in labelled_rows if row.quality]) > 0.99
    assert np.mean([row.kept for row in labelled_rows if not row.quality]) < 0.1
