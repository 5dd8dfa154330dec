"""Detect and redact credentials using regex patterns and entropy.

Three patterns match well-known secret formats. In addition, every long run of characters used in
keys is a candidate. For each character class, a window slides over the candidate's runs of that
class while symbol counts are updated incrementally. The candidate is a secret if any window's
Shannon entropy reaches the class's threshold. A run that meets the minimum candidate length but is
shorter than its window is scored as a single window, against a threshold scaled to its length. An
allow-list suppresses known false positives.

All logic uses built-in per-row expressions, so no shuffle is needed.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SecretPattern(NamedTuple):
    """A regex whose `group` ends the match and is a secret if at least `min_length` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


class CharacterClass(NamedTuple):
    """An alphabet with its window size and entropy threshold in bits per character."""

    alphabet: str
    window: int
    min_entropy: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)
ENTROPY_KIND = "entropy"

CHARACTER_CLASSES = (
    CharacterClass(digits + "abcdefABCDEF", window=24, min_entropy=3.1),
    CharacterClass(digits + ascii_uppercase, window=20, min_entropy=3.6),
    CharacterClass(digits + ascii_lowercase, window=20, min_entropy=3.7),
    CharacterClass(digits + ascii_letters + "+/_-", window=24, min_entropy=4.0),
)

# Candidates that fully match one of these patterns are excluded from entropy detection.
ALLOW_LIST = (
    # Numbers, UUIDs and published checksums.
    "[0-9+/_-]+",
    r"(?:.*[/_-])?\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    "sha(?:1|256|384|512)-.*",
    # Words, camel-case names, and paths or slugs made of those and of numbers.
    r"(?:(?:[A-Z]++(?![a-z])|[a-z]*+(?:[A-Z]{1,5}[a-z]{2,}+)*+)[0-9]*+(?:[+/_-]++|\z))++",
    # Placeholders and sequential letters or digits.
    "(?i).*(?:example|placeholder|redacted|xxxxxx|abcdefgh|01234567).*",
)

_SPANS_TYPE = "array<struct<start: int, rank: int, end: int, kind: string>>"


def find_secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> Column:
    """Return an array of `(kind, start, end)` with 0-based, end-exclusive code point offsets.

    Spans are sorted by start, then by kind in `SECRET_PATTERNS` order, with `entropy` last. Spans
    of the same kind never overlap, but one secret may match several kinds. An assignment's span
    covers its value, or starts at its keyword if `whole_matches` is set. The allow-list doesn't
    apply to `SECRET_PATTERNS`. Null or empty text has no spans.
    """
    min_length = min((char_class.window for char_class in classes), default=0)

    def is_high_entropy_secret(candidate: Column) -> Column:
        allowed = (candidate.rlike(rf"\A(?:{pattern})\z") for pattern in allow_list)
        high_entropy = (
            _has_high_entropy_window(candidate, char_class, min_length)
            for char_class in classes
        )
        return ~reduce(or_, allowed, F.lit(False)) & reduce(or_, high_entropy)

    span_arrays = [
        _match_spans(text, secret_pattern, rank, whole_matches=whole_matches)
        for rank, secret_pattern in enumerate(SECRET_PATTERNS)
    ]
    if classes:
        char_pattern = _char_class_pattern(
            "".join(char_class.alphabet for char_class in classes)
        )
        candidate_pattern = SecretPattern(
            ENTROPY_KIND, f"(?<!{char_pattern}){char_pattern}{{{min_length},}}"
        )
        span_arrays.append(
            _match_spans(
                text, candidate_pattern, len(SECRET_PATTERNS), is_high_entropy_secret
            )
        )
    return F.transform(
        F.sort_array(F.concat(*span_arrays)),
        lambda span: F.struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )


def find_secrets(docs: DataFrame, **options) -> DataFrame:
    """Add `secrets` by applying `find_secret_spans` to each row's `text` independently."""
    return docs.withColumn("secrets", find_secret_spans(F.col("text"), **options))


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]", **options) -> DataFrame:
    """Replace each secret in `text`, or each group of overlapping secrets, with `mask`.

    No rows are dropped. Text without secrets, including null, is unchanged.
    """
    text = F.col("text")

    def apply_mask(spans: Column) -> Column:
        max_ends = _prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)
        inputs = F.struct(
            F.split(text, "").alias("characters"), max_ends.alias("covered")
        )
        return _let(
            inputs,
            lambda bound: _mask_spans(
                bound["characters"], spans, bound["covered"], mask
            ),
        )

    detected_spans = find_secret_spans(text, **options)
    redacted = _let(
        detected_spans,
        lambda spans: F.when(F.size(spans) > 0, apply_mask(spans)).otherwise(text),
    )
    return docs.withColumn("text", redacted)


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum entropy over the sliding windows of `run`.

    `run` must consist of `char_class` characters and is scored whole if shorter than the window.
    For counts c in a window of size w, the entropy is log2(w) - sum(c log2 c) / w. Each step
    changes two counts, so only two terms of the sum need updating.
    """
    window = char_class.window
    terms = F.lit([0.0, *(count * math.log2(count) for count in range(1, window + 2))])

    def term_delta(counts: Column, symbol: Column, step: int) -> Column:
        return F.when(
            symbol >= 0, terms[counts[symbol] + step] - terms[counts[symbol]]
        ).otherwise(0)

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def slide_window(acc: Column, update: Column) -> Column:
        counts = acc["counts"]
        entering = update["entering"]
        leaving = update["leaving"]
        delta = term_delta(counts, entering, 1) + term_delta(counts, leaving, -1)
        total = acc["total"] + F.when(entering != leaving, delta).otherwise(0)
        counts = F.transform(
            counts,
            lambda n, i: n + (i == entering).cast("int") - (i == leaving).cast("int"),
        )
        return build_state(
            counts, total, F.least(acc["lowest"], F.when(update["is_full"], total))
        )

    def build_updates(codes: Column) -> Column:
        return F.transform(
            codes,
            lambda code, i: F.struct(
                code.alias("entering"),
                F.coalesce(F.get(codes, i - window), F.lit(-1)).alias("leaving"),
                (i >= F.least(F.size(codes), F.lit(window)) - 1).alias("is_full"),
            ),
        )

    codes = F.transform(
        F.split(run, ""), lambda char: F.position(char, F.lit(char_class.alphabet)) - 1
    )
    initial = build_state(
        F.array_repeat(F.lit(0), len(char_class.alphabet)), F.lit(0.0), F.lit(math.inf)
    )
    n_chars = F.least(F.length(run), F.lit(window))
    return (
        F.log2(n_chars)
        - F.aggregate(_let(codes, build_updates), initial, slide_window)["lowest"]
        / n_chars
    )


def _has_high_entropy_window(
    candidate: Column, char_class: CharacterClass, min_length: int
) -> Column:
    def meets_threshold(run: Column) -> Column:
        # Entropy over n characters is at most log2(n), so scale the threshold down for short runs.
        scale = F.least(
            F.log2(F.length(run)) / math.log2(char_class.window), F.lit(1.0)
        )
        return (
            max_window_entropy(run, char_class) >= char_class.min_entropy * scale - 1e-9
        )

    run_pattern = F.lit(f"{_char_class_pattern(char_class.alphabet)}{{{min_length},}}")
    return F.exists(F.regexp_extract_all(candidate, run_pattern, 0), meets_threshold)


def _match_spans(
    text: Column,
    secret_pattern: SecretPattern,
    rank: int,
    predicate: Callable[[Column], Column] | None = None,
    whole_matches: bool = False,
) -> Column:
    """Return the spans of accepted secrets among the leftmost non-overlapping matches.

    No built-in function returns all match positions, so they are computed as a prefix sum of match
    and gap lengths. This is only evaluated for texts that contain a match.
    """
    pattern = F.lit(secret_pattern.pattern)

    def build_span(match: Column, end: Column) -> Column:
        secret = match["secret"]
        span_text = match["whole" if whole_matches else "secret"]
        accepted = (F.length(secret) >= secret_pattern.min_length) & (
            predicate(secret) if predicate else True
        )
        fields = end - F.length(span_text), F.lit(rank), end, F.lit(secret_pattern.kind)
        return F.when(accepted, F.struct(*fields))

    def locate_secrets(secrets: Column) -> Column:
        gaps = F.slice(F.split(text, secret_pattern.pattern), 1, F.size(secrets))
        matches = (
            F.regexp_extract_all(text, pattern, 0) if secret_pattern.group else secrets
        )
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        match_structs = F.zip_with(
            matches,
            secrets,
            lambda match, secret: F.struct(
                match.alias("whole"), secret.alias("secret")
            ),
        )
        spans = F.zip_with(
            match_structs,
            _prefix_scan(lengths, lambda left, right: left + right),
            build_span,
        )
        accepted_spans = F.filter(spans, lambda span: span.isNotNull()).cast(
            _SPANS_TYPE
        )
        return F.when(F.size(secrets) > 0, accepted_spans).otherwise(
            F.array().cast(_SPANS_TYPE)
        )

    return _let(
        F.regexp_extract_all(text, pattern, secret_pattern.group), locate_secrets
    )


def _mask_spans(
    characters: Column, spans: Column, max_ends: Column, mask: str
) -> Column:
    """Replace `spans` with `mask`. `max_ends[i]` is the maximum end of the spans before span `i`."""

    def substring(start: Column, end: Column) -> Column:
        return F.array_join(F.slice(characters, start + 1, end - start), "")

    def build_segment(span: Column, i: Column) -> Column:
        gap = substring(max_ends[i], span["start"])
        return F.when(span["start"] >= max_ends[i], F.concat(gap, F.lit(mask)))

    tail = substring(F.element_at(max_ends, -1), F.size(characters))
    return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative values in O(n log n) by stride doubling."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial)).cast("int")),
            initial,
            scan_step,
        )

    return _let(values.cast("array<int>"), scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _char_class_pattern(alphabet: str) -> str:
    """Build a regex character class matching any character in `alphabet`."""
    escaped = (
        char if char.isalnum() else "\\" + char for char in sorted(set(alphabet))
    )
    return f"[{''.join(escaped)}]"
