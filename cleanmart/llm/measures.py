"""Per-line text statistics used to build the features of both quality models."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cleanmart.llm.texts import (
    Texts,
    Words,
    binary_array,
    hash_spans,
    is_run_start,
    group_indices,
    mix64,
)

# A word counts as repeated if it is in an n-gram of this size that recurs within the text.
REPEAT_WINDOW = 3

# Phrases typical of notices, sign-up prompts and social sharing bars.
BOILERPLATE_PHRASES = (
    "©|all rights reserved|cookie|privacy policy|terms of (use|service)|licensed under"
    "|released under|javascript|subscribe|sign (in|up)|log ?in|click here|read more|share (this|on)"
)

# UTF-8 leading bytes for each character class. Outside ASCII, 0xC2, 0xE2 and 0xF0 mostly start
# signs and emoji, while the rest mostly start letters.
_FIRST_BYTES = {
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "symbols": b"#*$%&|<>",
    "exclamations": b"!",
    "stops": b".?",
    "signs": b"+/=@[\\]^_`{}~\xc2\xe2\xf0",
}
_CLASS = np.zeros(256, np.uint8)
for _number, _members in enumerate(_FIRST_BYTES.values(), 1):
    _CLASS[list(_members)] = _number

_SENTENCE_END = r"""[.?!…。？！।؟]["'”’»)]?\s*$"""


class Lines(NamedTuple):
    """Named counts for the non-blank lines in a batch. `text` holds each line's text index."""

    n_texts: int
    text: np.ndarray
    counts: dict[str, np.ndarray]

    @classmethod
    def of(cls, column: pa.Array) -> "Lines":
        """Compute per-line counts for a text column.

        Lines are split on line feeds and words on ASCII whitespace. Characters are code points.
        """
        texts = Texts.of(column)
        words, data = Words.of(texts), texts.data
        line_offsets = np.append(0, np.flatnonzero(data == 0x0A) + 1)
        word_offsets = np.searchsorted(words.starts, line_offsets)
        line_idx = np.flatnonzero(np.diff(word_offsets))
        starts = line_offsets[line_idx]
        first_words = word_offsets[line_idx]
        text_idx = np.searchsorted(texts.offsets, starts, "right") - 1
        strings = binary_array(data, line_offsets).view(pa.large_string())

        def count_per_line(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            return np.diff(
                np.searchsorted(np.flatnonzero(mask), np.append(offsets, len(mask)))
            )

        def match_lines(pattern: str) -> np.ndarray:
            return np.asarray(
                pc.match_substring_regex(strings, pattern, ignore_case=True)
            )[line_idx]

        classes = _CLASS[data]
        word_lengths = words.ends - words.starts
        word_bytes = np.add.reduceat(word_lengths, first_words)
        line_hashes = hash_spans(data, starts, line_offsets[line_idx + 1]) + mix64(
            text_idx
        )
        is_duplicate = np.ones(len(line_idx), bool)
        is_duplicate[np.unique(line_hashes, return_index=True)[1]] = False
        text_salts = mix64(group_indices(np.diff(words.offsets)))
        counts = {
            name: count_per_line(classes == i, starts)
            for i, name in enumerate(_FIRST_BYTES, 1)
        } | {
            "lines": np.ones(len(line_idx), int),
            "words": np.diff(word_offsets)[line_idx],
            "characters": word_bytes - count_per_line(data >> 6 == 0b10, starts),
            "short_words": count_per_line(word_lengths <= 3, first_words),
            "echoed_words": count_per_line(
                ~is_run_start(words.hashes + text_salts), first_words
            ),
            "repeated_words": count_per_line(
                _in_repeated_window(words, text_salts), first_words
            ),
            "duplicates": is_duplicate,
            "sentence_ends": match_lines(_SENTENCE_END),
            "stock_phrases": match_lines(BOILERPLATE_PHRASES),
        }
        return cls(texts.n_texts, text_idx, counts)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line integer values for each text."""
        return np.bincount(self.text, values, self.n_texts).astype(np.int64)


def _in_repeated_window(words: Words, text_salts: np.ndarray) -> np.ndarray:
    window_starts, hashes = words.windows(REPEAT_WINDOW)
    hashes += text_salts[window_starts]
    order = hashes.argsort()
    duplicate_idx = np.flatnonzero(~is_run_start(hashes[order]))
    repeated_starts = window_starts[
        order[np.concatenate([duplicate_idx - 1, duplicate_idx])]
    ]
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_repeated
