"""Identify languages with a string kernel and kernel ridge regression.

The blended-spectrum presence kernel counts the n-grams, up to a maximum length, that two texts
share, normalised so that self-similarity is 1. The Nyström method restricts the regression to
the span of a few landmark texts, and a one-vs-rest regression is fitted for each language. N-grams
are extracted from the lower-cased UTF-8 bytes and hashed to the columns of a presence matrix, so
kernels and predictions can be computed as matrix products.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.llm.sampling import hash_uniform
from cleanmart.llm.texts import SLICE_BYTES, Texts, make_text_udf, with_struct_fields
from cleanmart.runtime.scratch import stage, temporary_stages

UNDETERMINED = "und"

# Maximum number of texts per presence matrix.
MATRIX_ROWS = 16

# Map ASCII digits, punctuation and whitespace to a space, as they carry little language signal.
_SYMBOL = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)], "u4"
)
_MULTIPLIER = np.uint32(0x9E3779B1)


class SpectrumFeatures(NamedTuple):
    """Kernel features: n-grams of 1 to `longest` bytes, hashed to `2 ** bits` columns."""

    longest: int = 4
    bits: int = 16

    def presence(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Yield n-gram presence matrices in batches, with one L2-normalised row per text."""
        for offset in range(0, len(column), MATRIX_ROWS):
            texts = Texts.of(
                self._padded(pc.utf8_lower(column[offset : offset + MATRIX_ROWS]))
            )
            present = np.zeros((texts.n_texts, 1 << self.bits), bool)
            for start in range(0, len(texts.data), SLICE_BYTES):
                self._mark(present.reshape(-1), texts, start)
            scales = np.array(
                [np.count_nonzero(row) ** -0.5 for row in present], np.float32
            )
            yield present * scales[:, None]

    def _padded(self, column: pa.Array) -> pa.Array:
        """Pad each text with spaces so that its n-grams do not extend into the next text."""
        padding = pa.scalar(" " * self.longest, column.type)
        return pc.binary_join_element_wise(padding, padding, column.fill_null(""))

    def _mark(self, flat_presence: np.ndarray, texts: Texts, start: int) -> None:
        sizes = np.diff(np.clip(texts.offsets, start, start + SLICE_BYTES))
        row_starts = np.repeat(np.arange(texts.n_texts) << self.bits, sizes)
        chunk = texts.data[start : start + SLICE_BYTES + self.longest]
        symbols = _SYMBOL.take(
            np.concatenate([chunk, np.zeros(self.longest, np.uint8)])
        )
        hashes = np.zeros(len(row_starts), np.uint32)
        for offset in range(self.longest):
            hashes += symbols[offset : offset + len(hashes)]
            hashes *= _MULTIPLIER
            flat_presence[row_starts + (hashes >> (32 - self.bits))] = True


class LanguageModel(NamedTuple):
    """One-vs-rest regressions in primal form, with one weight per hashed n-gram and language."""

    languages: Sequence[str]
    spectrum: SpectrumFeatures
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> dict:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        scores = np.vstack(
            [batch @ self.weights for batch in self.spectrum.presence(texts)]
        )
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        lang_indices = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(lang_indices),
            "score": np.where(has_letter, scores.max(axis=1), 0)
            .astype(float)
            .clip(0, 1)
            .round(4),
        }


@temporary_stages()
def fit_languages(
    labelled: DataFrame,
    max_examples: int = 4_000,
    n_landmarks: int = 384,
    ridge: float = 0.05,
    spectrum: SpectrumFeatures = SpectrumFeatures(),
) -> LanguageModel:
    """Fit a model that predicts `lang` from `text`.

    Training uses at most `max_examples` full texts, sampled evenly across languages by a hash of
    `doc_id` and `text`; the first `n_landmarks` sampled are the landmarks. Rows with a null `lang`
    or no letters are ignored. If no rows remain, the model predicts `und` for every text.
    """
    labelled_df = labelled.filter(F.col("lang").isNotNull())
    counts = dict(labelled_df.groupBy("lang").count().take(n_landmarks + 1))
    if len(counts) > n_landmarks:
        raise ValueError(f"{n_landmarks} landmarks are too few for the values of lang")
    languages = sorted(counts)
    weights = np.zeros((1 << spectrum.bits, len(languages)), np.float32)
    if (
        not languages
        or (
            train_df := stage(_stratified_sample(labelled_df, counts, max_examples))
        ).isEmpty()
    ):
        return LanguageModel([], spectrum, weights)

    columns, landmarks = _build_landmarks(train_df, n_landmarks, spectrum)

    def compute_kernel_rows(texts: pa.Array) -> dict:
        blocks = [
            batch.take(columns, axis=1) @ landmarks.T
            for batch in spectrum.presence(texts)
        ]
        return {"kernel": list(np.vstack(blocks))}

    kernel_row = make_text_udf(compute_kernel_rows, "kernel array<float>")("text")[
        "kernel"
    ]
    kernel_df = train_df.select("turn", "lang", kernel_row.alias("kernel"))
    sample = kernel_df.orderBy("turn", "lang", "kernel").limit(max_examples).toArrow()
    kernel = (
        pc.list_flatten(sample["kernel"])
        .to_numpy()
        .reshape(len(sample), -1)
        .astype(float)
    )
    targets = np.eye(len(languages))[
        pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    ]

    # Add diagonal jitter because duplicate landmarks make the system singular.
    system = (
        kernel.T @ kernel
        + ridge * (landmarks @ landmarks.T)
        + 1e-6 * np.eye(len(landmarks))
    )
    weights[columns] = landmarks.T @ np.linalg.solve(system, kernel.T @ targets).astype(
        np.float32
    )
    return LanguageModel(languages, spectrum, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the predicted language of the full `text`, and its `score` from 0 to 1.

    Null texts and texts without letters get `und` with score 0. Ties are broken alphabetically.
    Rows, including duplicates, are scored independently without a shuffle.
    """
    return with_struct_fields(docs, _prediction(model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.25,
    wanted: Sequence[str] = (),
) -> DataFrame:
    """Return rows predicted to be in a `wanted` language with a score of at least `min_score`.

    `wanted` defaults to all of the model's languages. If the model has none, only texts without
    letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = _prediction(model)
    is_wanted = prediction["lang_pred"].isin(list(wanted or model.languages))
    return docs.filter(is_wanted & (prediction["score"] >= min_score))


def _prediction(model: LanguageModel) -> Column:
    return make_text_udf(model.predict, "lang_pred string, score double")("text")


def _stratified_sample(rows: DataFrame, counts: dict[str, int], size: int) -> DataFrame:
    """Sample about `size` distinct texts, stratified by language.

    The `turn` column is a sort key. Any range of its values is balanced across languages.
    """
    count_by_lang = F.create_map(
        *(F.lit(value) for entry in counts.items() for value in entry)
    )
    sort_key = hash_uniform("doc_id", "text") * count_by_lang[F.col("lang")]
    sampled_df = rows.filter(
        (sort_key <= size / len(counts)) & F.col("text").rlike(r"\p{L}")
    )
    return sampled_df.groupBy("lang", "text").agg(F.min(sort_key).alias("turn"))


def _build_landmarks(
    train_df: DataFrame, size: int, spectrum: SpectrumFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nonzero columns of the first `size` examples and the presence matrix on them."""

    def find_nonzero_columns(texts: pa.Array) -> dict:
        return {
            "used": [
                np.flatnonzero(row)
                for batch in spectrum.presence(texts)
                for row in batch
            ]
        }

    (cutoff,) = train_df.select("turn").orderBy("turn").take(size)[-1]
    nonzero = make_text_udf(find_nonzero_columns, "used array<int>")("text")["used"]
    landmarks_df = train_df.filter(F.col("turn") <= cutoff).select(
        "turn", nonzero.alias("used")
    )
    column_lists = landmarks_df.toArrow().sort_by("turn")["used"].combine_chunks()
    columns, column_indices = np.unique(
        column_lists.flatten().to_numpy(), return_inverse=True
    )
    matrix = np.zeros((len(column_lists), len(columns)), np.float32)
    matrix[column_lists.value_parent_indices().to_numpy(), column_indices] = 1
    matrix /= np.sqrt(matrix.sum(axis=1, keepdims=True))
    return columns, matrix
