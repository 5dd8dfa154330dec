import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cleanmart.llm import jobs, minhash
from cleanmart.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from cleanmart.llm.statements import NEAR_DUPLICATES_SQL
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_by_id,
    make_documents,
    replace_words,
    random_text,
)
from tests.support import assert_same_rows, frame, query

RESULT_COLUMNS = "n_shingles", "component_id", "kept"


def brute_force_groups(texts, shingle_size):
    """Group near-duplicates by all-pairs Jaccard similarity, using list indices as ids."""

    def extract_shingles(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        n_windows = max(len(words) - shingle_size + 1, bool(words))
        return {
            tuple(words[start : start + shingle_size]) for start in range(n_windows)
        }

    shingle_sets, component_ids = list(map(extract_shingles, texts)), list(
        range(len(texts))
    )
    for (left_id, left_set), (right_id, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        n_common = len(left_set & right_set)
        if n_common and 100 * n_common >= 80 * (
            len(left_set) + len(right_set) - n_common
        ):
            min_id, max_id = sorted((component_ids[left_id], component_ids[right_id]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (len(shingle_sets[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in enumerate(component_ids)
    ]


def test_threshold_is_exact_and_short_texts_form_one_shingle(spark):
    words = random_text(1, 103).split()
    other_words = random_text(2, 104).split()
    texts = [
        *(
            " ".join(part)
            for part in (words, words[:83], other_words, other_words[:83])
        ),
        *("One two", "one\tTWO ", "two one", "É", "é", "a a a a a a", "a a a a"),
        *("", "", " ", None, None),
    ]
    actual = collect_by_id(
        group_near_duplicates(make_documents(spark, texts), MinHashSettings(4)),
        *RESULT_COLUMNS,
    )
    assert actual == brute_force_groups(texts, 4)
    assert [component_id for _, component_id, _ in actual[:7]] == [0, 0, 2, 3, 4, 4, 6]


def test_matches_brute_force_for_chains_large_clusters_and_borderline_pairs(
    spark, monkeypatch, any_scale
):
    monkeypatch.setattr(minhash, "BLOCK_TEXTS", 8)
    monkeypatch.setattr(minhash, "FIRST_PARTNERS", 4)
    rng = random.Random(0)
    base_text = random_text(1, 150)
    shared_prefix = random_text(2, 100)
    texts = [
        replace_words(base_text, rng.sample(range(150), rng.randint(1, 4)), n)
        for n in range(90)
    ]
    texts += [
        f"{shared_prefix} {random_text(seed, rng.randint(8, 30))}"
        for seed in range(10, 60)
    ]
    texts += [
        " ".join(random_text(3, 400).split()[start : start + 100])
        for start in range(0, 300, 9)
    ]
    texts += texts[:1] * 60
    rng.shuffle(texts)
    assert collect_by_id(
        group_near_duplicates(make_documents(spark, texts)), *RESULT_COLUMNS
    ) == brute_force_groups(texts, 5)


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    row_counts, build_tiles = [], minhash._tiles

    def build_and_count_tiles(*args):
        tiles_df = build_tiles(*args)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(minhash, "_tiles", build_and_count_tiles)
    base_text = random_text(1, 200)
    docs = make_documents(
        spark, [replace_words(base_text, [i % 200], i) for i in range(3000)]
    )
    assert collect_by_id(group_near_duplicates(docs), "component_id") == [0] * 3000
    assert sum(row_counts) < 2 * 3000


def test_collisions_at_threshold_match_expected_distribution():
    settings = MinHashSettings(shingle_words=1)
    word_sets = (
        range(100 * pair, 100 * pair + size)
        for pair in range(2000)
        for size in (50, 40)
    )
    texts = [" ".join(map(str, words)) for words in word_sets]
    keys = np.array(settings.sketch(pa.array(texts))["keys"])
    collisions = (keys[::2] == keys[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(0.8 * settings.n_coordinates, rel=0.01)
    assert collisions.var() == pytest.approx(0.16 * settings.n_coordinates, rel=0.15)
    assert collisions.min() >= settings.min_collisions


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    text = random_text(1, 100)
    unrelated_text = random_text(2, 100)
    variant_a = replace_words(text, [99])
    variant_b = replace_words(text, [0])
    rows = [
        (7, text),
        (3, variant_a),
        (3, variant_a),
        (3, variant_b),
        (None, text),
        (None, unrelated_text),
    ]
    deduplicated_rows = drop_near_duplicates(
        frame(spark, DOCS_SCHEMA, [*rows, (8, ""), (9, "")])
    ).collect()
    assert sorted((row.doc_id for row in deduplicated_rows), key=str) == [3, 8, 9, None]


def test_job_matches_brute_force(spark, sample_data):
    texts = collect_by_id(
        spark.read.parquet(f"{sample_data}/documents.parquet"), "text"
    )
    assert collect_by_id(
        jobs.find_near_duplicates(spark, sample_data), *RESULT_COLUMNS
    ) == brute_force_groups(texts, 4)


def test_job_matches_reference_sql(spark, tiny_data):
    assert_same_rows(
        jobs.find_near_duplicates(spark, tiny_data),
        query(tiny_data, NEAR_DUPLICATES_SQL),
    )
