"""Filter documents by labelling lines as content or boilerplate with a conditional random field.

The linear-chain CRF scores each line's features and the label transitions between adjacent lines,
so ambiguous lines are resolved by context. Viterbi decoding finds the most likely label sequence.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.llm.labelled import collect_examples
from cleanmart.llm.measures import Lines
from cleanmart.llm.texts import positions_in_group, make_text_udf, with_struct_fields

BOILERPLATE, CONTENT = 0, 1

# Ratio features as (numerator, denominator) pairs of per-line counts. Values are capped at 1.
_RATIOS = (
    ("symbols", "words"),
    ("exclamations", "words"),
    ("signs", "words"),
    ("capitals", "characters"),
    ("digits", "characters"),
    ("echoed_words", "words"),
    ("repeated_words", "words"),
    ("duplicates", "lines"),
    ("sentence_ends", "lines"),
    ("stock_phrases", "lines"),
)
# Minimum word counts for the indicator features. The first always holds and acts as the intercept.
_WORD_COUNT_THRESHOLDS = (1, 4, 10)

# Maps each document-level output column to the per-line count that it sums.
_TOTALS = {
    "n_words": "words",
    "word_chars": "characters",
    "n_symbols": "symbols",
    "n_dup_lines": "duplicates",
    "n_repeat_words": "repeated_words",
}


class LineModel(NamedTuple):
    """Linear-chain CRF with feature weights for the content label and label transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, margins: list[float]) -> list[bool]:
        """Return the Viterbi path for emission scores of `margins` (content) and 0 (boilerplate)."""
        (stay_boilerplate, enter_content), (leave_content, stay_content) = (
            self.transitions.tolist()
        )
        if not margins:
            return []
        boilerplate_score = 0.0
        content_score = margins[0]
        backpointers = []
        for margin in margins[1:]:
            to_boilerplate = (
                boilerplate_score + stay_boilerplate,
                content_score + leave_content,
            )
            to_content = boilerplate_score + enter_content, content_score + stay_content
            backpointers.append(
                (to_boilerplate[1] >= to_boilerplate[0], to_content[1] >= to_content[0])
            )
            boilerplate_score = max(to_boilerplate)
            content_score = max(to_content) + margin
        reversed_path = [content_score >= boilerplate_score]
        for backpointer in reversed(backpointers):
            reversed_path.append(backpointer[reversed_path[-1]])
        return reversed_path[::-1]

    def assess(self, texts: pa.Array) -> dict:
        lines = Lines.of(texts)
        margins = (line_features(lines) @ self.weights).tolist()
        bounds = pairwise(
            np.searchsorted(lines.text, np.arange(len(texts) + 1)).tolist()
        )
        labels = [self.decode(margins[start:end]) for start, end in bounds]
        is_content = np.array(
            [label for text_labels in labels for label in text_labels], bool
        )
        totals = {
            name: lines.per_text(lines.counts[count]) for name, count in _TOTALS.items()
        }
        content_chars = lines.per_text(lines.counts["characters"] * is_content)
        content_share = content_chars / totals["word_chars"].clip(1)
        return totals | {"is_content": labels, "content_share": content_share}


def line_features(lines: Lines) -> np.ndarray:
    counts = lines.counts
    ratios = [(counts[num] / counts[denom]).clip(max=1) for num, denom in _RATIOS]
    return np.column_stack(
        [*ratios, *(counts["words"] >= length for length in _WORD_COUNT_THRESHOLDS)]
    )


def fit_line_model(
    labelled: DataFrame,
    max_lines: int = 10_000,
    l2_penalty: float = 0.02,
    n_steps: int = 300,
) -> LineModel:
    """Fit the CRF by maximising the L2-regularised log-likelihood.

    The input has one row per line, as returned by `labelled.load_text_lines`. Blank lines are
    ignored, and only the first `max_lines` lines are used.
    """
    single_line = F.translate("text", "\n", " ")
    valid_df = labelled.filter(F.col("text").rlike(r"\S")).withColumn(
        "text", single_line
    )
    examples = collect_examples(valid_df, max_lines)
    lines = Lines.of(
        pa.array(["\n".join(text for text, _ in example) for example in examples])
    )
    labels = np.array([label for example in examples for _, label in example], int)
    features = line_features(lines)
    positions = positions_in_group(np.bincount(lines.text))
    observed = np.zeros((2, 2))
    np.add.at(observed, (labels[:-1][positions[1:] > 0], labels[positions > 0]), 1)

    # Gradient ascent with momentum. Preconditioning with a bound on the Hessian avoids overshooting.
    hessian_bound = features.T @ features / 2 + l2_penalty * np.eye(features.shape[1])
    parameters, velocity = np.zeros((2, features.shape[1] + 4))
    model = LineModel(parameters[:-4], parameters[-4:].reshape(2, 2))
    for _ in range(n_steps):
        probs, expected = label_marginals(
            features @ model.weights, model.transitions, positions
        )
        weight_step = np.linalg.solve(
            hessian_bound, features.T @ (labels - probs) - l2_penalty * model.weights
        )
        transition_step = (observed - expected - l2_penalty * model.transitions) / len(
            labels
        )
        velocity = 0.9 * velocity + np.append(weight_step, transition_step)
        parameters += velocity
    return model


def label_marginals(
    margins: np.ndarray, transitions: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-line content probabilities and expected transition counts by forward-backward.

    `positions` holds each line's index within its text. Each step is vectorised across all texts.
    """

    def normalise(values: np.ndarray, axis: int | tuple = 1) -> np.ndarray:
        return values / values.sum(axis=axis, keepdims=True)

    exp_transitions = np.exp(transitions)
    emissions = np.exp(np.outer(margins, [BOILERPLATE, CONTENT]))
    lines_by_position = [
        np.flatnonzero(positions == pos) for pos in range(1, positions.max() + 1)
    ]
    forward = normalise(emissions)
    backward = np.ones_like(emissions)
    for idx in lines_by_position:
        forward[idx] = normalise(forward[idx - 1] @ exp_transitions * emissions[idx])
    for idx in reversed(lines_by_position):
        backward[idx - 1] = normalise(
            emissions[idx] * backward[idx] @ exp_transitions.T
        )
    idx = np.flatnonzero(positions)
    pair_scores = (
        forward[idx - 1, :, None]
        * exp_transitions
        * (emissions * backward)[idx, None, :]
    )
    return normalise(forward * backward)[:, CONTENT], normalise(
        pair_scores, (1, 2)
    ).sum(axis=0)


def classify_lines(
    docs: DataFrame,
    model: LineModel,
    min_content_share: float = 0.5,
    min_words: int = 50,
    max_repeat_pct: int = 50,
) -> DataFrame:
    """Classify the lines of the full `text` and flag documents that pass the filter as `kept`.

    Adds the counts `n_words`, `word_chars` (code points in words), `n_symbols` (any of `#*$%&|<>`),
    `n_dup_lines` (non-blank lines that duplicate an earlier one) and `n_repeat_words` (words in a
    trigram that repeats within the text). `is_content` holds a label per non-blank line, with ties
    resolved as content, and `content_share` is the fraction of `word_chars` in content lines.

    `base_failed` flags texts that are too short or too repetitive, which are never kept. This
    includes null and empty texts, whose counts are 0. Rows are scored independently without a
    shuffle.
    """
    count_fields = ", ".join(f"{name} long" for name in _TOTALS)
    schema = f"{count_fields}, is_content array<boolean>, content_share double"
    assess_udf = make_text_udf(model.assess, schema)
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_pct * n_words
    )
    is_kept = ~failed & (F.col("content_share") >= min_content_share)
    return with_struct_fields(docs, assess_udf("text")).withColumns(
        {"base_failed": failed, "kept": is_kept}
    )
