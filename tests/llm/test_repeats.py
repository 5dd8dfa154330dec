import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from cleanmart.llm import jobs, repeats
from cleanmart.llm.repeats import remove_repeats, find_tied_suffixes
from tests.llm.support import DOCS_SCHEMA, collect_by_id, make_documents, random_text
from tests.support import frame


def reference_remove_repeats(texts, size):
    """Yield each text's repeated spans and remaining bytes, using a brute-force window count."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + size]
        for data in encoded_texts
        for i in range(len(data) - size + 1)
    )
    for data in encoded_texts:
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if window_counts[data[i : i + size]] > 1:
                repeat_mask[i : i + size] = b"\1" * size
        remaining = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        yield [match.span() for match in re.finditer(b"\1+", repeat_mask)], remaining


def assert_matches_reference(spark, texts, size):
    actual = collect_by_id(
        remove_repeats(make_documents(spark, texts), size), "repeats", "remaining"
    )
    assert actual == list(reference_remove_repeats(texts, size))


@pytest.mark.parametrize("depth", [1, 7, 8, 17])
def test_radix_sort_ties_match_duplicate_windows(depth):
    data = np.random.default_rng(depth).choice(np.array([0, 255], np.uint8), 700)
    starts = np.arange(len(data) - depth + 1)
    windows = [(i % 2, data[i : i + depth].tobytes()) for i in starts]
    tied = find_tied_suffixes(data, starts, starts % 2, depth)
    assert sorted(tied) == [i for i in starts if windows.count(windows[i]) > 1]


def test_matches_respect_min_length_and_document_boundaries(spark):
    long_text, short_text, split_text = (
        random_text(seed, 60).replace("é", "e") for seed in range(3)
    )
    texts = [
        f"1{long_text[:200]}1",
        f"2{long_text[:200]}2",
        f"3{short_text[:199]}3",
        f"4{short_text[:199]}4",
        split_text[:150],
        split_text[150:300],
        split_text[:300],
        f"{split_text[:150]}\n{split_text[150:300]}",
        "y" * 200,
        "z" * 201,
        None,
        "",
    ]
    assert_matches_reference(spark, texts, 200)


@pytest.mark.parametrize("size", [1, 5, 16, 70, 200])
def test_skewed_passages_with_small_buckets_match_reference(spark, monkeypatch, size):
    monkeypatch.setattr(repeats, "MAX_BUCKET_RUNS", 12)
    monkeypatch.setattr(repeats, "SCAN_SUFFIXES", 333)
    monkeypatch.setattr(repeats, "SORT_SUFFIXES", 500)
    rng = random.Random(size)
    passage = random_text(0, 70)

    def random_fragment():
        start = rng.randrange(len(passage))
        filler = random_text(rng.random(), rng.randint(1, 40))
        return rng.choice(
            [passage, passage[start:], passage[:start], filler, filler, filler[:9] * 40]
        )

    texts = [
        "".join(random_fragment() for _ in range(rng.randint(0, 4))) for _ in range(120)
    ]
    assert_matches_reference(spark, texts + texts[:1] * 40, size)


def test_rows_with_duplicate_or_null_ids_are_separate_documents(spark):
    repeated, unique_a, unique_b = (random_text(seed, 50) for seed in range(3))
    rows = [(1, repeated), (1, repeated), (1, unique_a), (None, unique_b)]
    actual = (
        remove_repeats(frame(spark, DOCS_SCHEMA, rows))
        .select("text", "remaining")
        .collect()
    )
    expected = [
        (repeated, b""),
        (repeated, b""),
        (unique_a, unique_a.encode()),
        (unique_b, unique_b.encode()),
    ]
    assert sorted(actual) == sorted(expected)


def test_job_matches_reference(spark, tiny_data, any_scale):
    texts = collect_by_id(spark.read.parquet(f"{tiny_data}/documents.parquet"), "text")
    sizes = [len(text.encode()) for text in texts]
    expected = [
        (size, size - len(remaining), len(spans), hashlib.sha256(remaining).hexdigest())
        for size, (spans, remaining) in zip(sizes, reference_remove_repeats(texts, 200))
    ]
    result = jobs.remove_repeated_passages(spark, tiny_data)
    assert collect_by_id(result, *result.columns[1:]) == expected
