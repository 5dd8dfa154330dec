"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import math
import random
import re
from collections import Counter
from string import ascii_letters, digits

import pytest
from pyspark.sql import functions as F

from cleanmart.llm import jobs
from cleanmart.llm.secrets import (
    CHARACTER_CLASSES,
    find_secrets,
    max_window_entropy,
    redact_secrets,
)
from tests.llm.support import collect_by_id, make_documents
from tests.support import physical_plan

RANDOM_KEY = "q7Zx2LmP9vKd4RtY8bNw3HsG6cJf"
HEX_KEY = "9f86d081884c7d65"

ASSIGNMENT = (
    r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = {
    "assign": (ASSIGNMENT, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def reference_scan(text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return (
        *map(serialized.count, REFERENCE_RULES),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def test_pattern_rules_match_reference_scan(spark, capsys):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "é",
        "AKIA",
        "QWERTY7",
        "abcdef12",
        "abcdef12",
        "0",
        "token=",
        "secret = '",
        "xyz.",
        RANDOM_KEY,
    ]
    rng = random.Random(0)
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=size)) for size in range(400)),
    ]
    result = jobs.scan_secrets(
        spark, {"documents": make_documents(spark, texts).repartition(4)}
    )
    for (*summary, spans), text in zip(
        collect_by_id(result, *result.columns[1:]), texts, strict=True
    ):
        pattern_spans = ",".join(
            span for span in spans.split(",") if not span.startswith("entropy")
        )
        assert (*summary, pattern_spans) == reference_scan(text)
    assert "Python" not in physical_plan(result, capsys)


def test_assignment_span_starts_at_keyword_and_requires_min_value_length(spark):
    # These credentials are fake.
    texts = ['😀 Token = "exampleexample"', "password = elevenchars"]
    result = jobs.scan_secrets(spark, {"documents": make_documents(spark, texts)})
    assert collect_by_id(result, "n_assign", "spans", "base_sha256") == [
        (1, "assign:2:25", hashlib.sha256(b"assign:2:25").hexdigest()),
        (0, "", hashlib.sha256(b"").hexdigest()),
    ]


@pytest.mark.parametrize("symbols", CHARACTER_CLASSES)
def test_incremental_entropy_matches_brute_force(spark, symbols):
    def entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng, size = random.Random(1), symbols.window
    texts = [
        "".join(rng.choices(symbols.alphabet[: 1 + n], k=size + n)) for n in range(60)
    ]
    windows_per_text = [
        [text[i : i + size] for i in range(len(text) - size + 1)] for text in texts
    ]
    expected = [max(map(entropy, windows)) for windows in windows_per_text]
    result = make_documents(spark, texts).withColumn(
        "peak", max_window_entropy(F.col("text"), symbols)
    )
    assert collect_by_id(result, "peak") == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("symbols", CHARACTER_CLASSES)
def test_entropy_detects_most_random_keys(spark, symbols):
    rng = random.Random(2)
    texts = [f"é {''.join(rng.choices(symbols.alphabet, k=40))}." for _ in range(200)]
    detections = collect_by_id(find_secrets(make_documents(spark, texts)), "secrets")
    assert sum(("entropy", 2, 42) in spans for spans in detections) >= 190


@pytest.mark.parametrize("size", [20, 21, 22, 23])
def test_entropy_detects_most_mixed_case_keys_shorter_than_window(spark, size):
    # These keys are fake.
    rng = random.Random(size)
    texts = [
        f"é {''.join(rng.choices(digits + ascii_letters, k=size))}." for _ in range(400)
    ]
    detections = collect_by_id(find_secrets(make_documents(spark, texts)), "secrets")
    n_detected = sum(("entropy", 2, 2 + size) in spans for spans in detections)
    assert n_detected >= 340


def test_short_token_is_redacted_only_if_it_looks_random(spark):
    # These keys are fake.
    non_secrets = [
        RANDOM_KEY[:19],
        "q7Zx" * 5,
        "parseQuickBrownFoxJump",
        "docs/quick-brown/fox_24",
    ]
    docs = make_documents(spark, [f"use {RANDOM_KEY[:20]} here", *non_secrets])
    assert collect_by_id(redact_secrets(docs), "text") == [
        "use [SECRET] here",
        *non_secrets,
    ]


def test_allow_list_suppresses_false_positives_but_not_pattern_matches(spark):
    non_secrets = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "docs/quick-brown-fox/jumps_over_2024/lazy",
        "3fa85b64-5717-4562-b3dc-2c963e10afa6",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    docs = make_documents(spark, [*non_secrets, "token=exampleexample"])
    assert collect_by_id(find_secrets(docs), "secrets") == [[]] * 5 + [
        [("assign", 6, 20)]
    ]
    unsuppressed = collect_by_id(find_secrets(docs, allow_list=[]), "secrets")
    assert all(unsuppressed[i] for i in (0, 1, 3, 4))


def test_redaction_masks_overlapping_spans_once(spark):
    cases = {
        f'😀 token = "zz{HEX_KEY}zz{HEX_KEY}" and {RANDOM_KEY}': '😀 token = "[SECRET]" and [SECRET]',
        f"{HEX_KEY}\n\ufeffé": "[SECRET]\n\ufeffé",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    assert collect_by_id(redact_secrets(make_documents(spark, cases)), "text") == list(
        cases.values()
    )


def test_redaction_handles_long_text_with_many_secrets(spark):
    docs = make_documents(
        spark, [f"é {HEX_KEY} " * 30_000, "Ab" * 50_000, "a-" * 50_000]
    )
    expected = ["é [SECRET] " * 30_000, "Ab" * 50_000, "a-" * 50_000]
    assert collect_by_id(redact_secrets(docs), "text") == expected
