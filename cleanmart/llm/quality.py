"""Score text quality with a generalised additive model with pairwise interactions (GA2M).

The log-odds that a text is high quality are a sum of lookups: one table per feature and one per
selected feature pair (Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise
Interactions", 2013). The tables are learned by cyclic gradient boosting of shallow trees, one
feature at a time, and can be inspected to explain a text's score.
"""

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.llm.measures import Lines
from cleanmart.llm.sampling import hash_uniform
from cleanmart.llm.texts import make_text_udf, with_struct_fields

# Apart from the word count, each feature is a ratio of two counts: (numerator, denominator).
RATIOS = (
    ("characters", "words"),
    ("words", "lines"),
    ("short_words", "words"),
    ("symbols", "words"),
    ("exclamations", "words"),
    ("stops", "words"),
    ("signs", "words"),
    ("capitals", "characters"),
    ("digits", "characters"),
    ("echoed_words", "words"),
    ("repeated_words", "words"),
    ("duplicates", "lines"),
    ("sentence_ends", "lines"),
    ("stock_phrases", "lines"),
)
FEATURES = (
    "words",
    *(f"{numerator} / {denominator}" for numerator, denominator in RATIOS),
)

# Maximum bins per feature, and how many are merged into one on each axis of an interaction table.
N_BINS = 256
BINS_PER_PAIR_BIN = 16

TREE_DEPTH = 2

# L2 regularisation added to a leaf's Hessian, so leaves with little data get small updates.
LEAF_PENALTY = 1.0

# The feature indices of a lookup table: one for a main effect, two for an interaction.
Term = tuple[int, ...]


class AdditiveModel(NamedTuple):
    """Upper bin edges for each feature and lookup tables of log-odds contributions."""

    intercept: float
    edges: Sequence[np.ndarray]
    tables: dict[Term, np.ndarray]

    def cells(
        self, features: np.ndarray, terms: Sequence[Term]
    ) -> dict[Term, np.ndarray]:
        """Return each row's index into the flattened lookup table of each term."""
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(self.edges, features.T)]
        )
        return {
            term: np.ravel_multi_index(
                bins[list(term)] * _term_shape(term)[0] // N_BINS, _term_shape(term)
            )
            for term in terms
        }

    def probability(self, features: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(features), self.intercept)
        for term, cell_indices in self.cells(features, list(self.tables)).items():
            log_odds += self.tables[term].take(cell_indices)
        return _sigmoid(log_odds)


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in `FEATURES` order."""
    lines = Lines.of(texts)
    totals = {name: lines.per_text(counts) for name, counts in lines.counts.items()}
    return np.column_stack(
        [totals["words"], *(totals[a] / totals[b].clip(1) for a, b in RATIOS)]
    )


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    n_pairs: int = 4,
    n_cycles: int = 60,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit main effects by boosting, then the interactions that best explain the residuals."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = AdditiveModel(intercept, [_bin_edges(column) for column in features.T], {})
    log_odds = np.full(len(labels), intercept)
    main_effects, pairs = (
        list(combinations(range(features.shape[1]), size)) for size in (1, 2)
    )
    cell_indices = model.cells(features, main_effects + pairs)

    def fit_tree(term: Term) -> tuple[np.ndarray, float]:
        """Fit one tree for `term` and return its per-cell updates and loss reduction."""
        probs = _sigmoid(log_odds)
        shape = _term_shape(term)
        neg_gradient, hessian = (
            np.bincount(cell_indices[term], values, np.prod(shape)).reshape(shape)
            for values in (labels - probs, probs * (1 - probs))
        )
        updates = _fit_shallow_tree(neg_gradient, hessian, TREE_DEPTH)
        return updates, (updates * neg_gradient).sum()

    def boost(terms: Sequence[Term]) -> None:
        for term in list(terms) * n_cycles:
            updates = learning_rate * fit_tree(term)[0]
            model.tables[term] = model.tables.get(term, 0) + updates
            log_odds[:] += updates.take(cell_indices[term])

    boost(main_effects)
    boost(sorted(pairs, key=lambda pair: -fit_tree(pair)[1])[:n_pairs])
    return model


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> AdditiveModel:
    """Train a model to predict the `quality` label (0 or 1) from `text`, joined on `doc_id`.

    Training uses at most `max_examples` labels, sampled by ordering on a hash of the id. Other
    `quality` values and labels with no matching document are ignored. With no training examples,
    every text scores 0.5.
    """
    valid_df = labels.filter(
        F.col("quality").cast("int").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    id_hash = hash_uniform("doc_id")
    candidates = valid_df.filter(id_hash * valid_df.count() <= 1.2 * max_examples + 100)
    ranked = candidates.select("doc_id", F.col("quality").cast("int")).orderBy(
        id_hash, "quality"
    )

    # The limit caps the size of the broadcast.
    examples = docs.select("doc_id", "text").join(
        F.broadcast(ranked.limit(max_examples)), "doc_id"
    )
    feature_udf = make_text_udf(
        lambda texts: {"row": list(text_features(texts))}, "row array<double>"
    )
    features_df = examples.select(
        "doc_id", "quality", feature_udf("text")["row"].alias("row")
    ).distinct()
    sample = (
        features_df.orderBy(id_hash, "quality", "row").limit(max_examples).toArrow()
    )
    features = pc.list_flatten(sample["row"]).to_numpy().reshape(-1, len(FEATURES))
    return fit_additive_model(features, sample["quality"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a `score` column with the probability that the whole `text` is high quality.

    Null text is scored as empty text, whose features are all 0. Rows are scored independently,
    including duplicates, without a shuffle.
    """

    def score_batch(texts: pa.Array) -> dict:
        return {"score": model.probability(text_features(texts))}

    return with_struct_fields(docs, make_text_udf(score_batch, "score double")("text"))


def _fit_shallow_tree(slope: np.ndarray, hessian: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree to derivative histograms and return the Newton step of each cell's leaf.

    `slope` and `hessian` hold the per-cell sums of the loss's negative gradient and Hessian.
    """

    def compute_gain(gradient_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return gradient_sum**2 / (hessian_sum + LEAF_PENALTY)

    totals = slope.sum(), hessian.sum()
    best_gain = compute_gain(*totals)
    best_split = None
    for axis in range(slope.ndim) if depth else ():
        other_axes = tuple(other for other in range(slope.ndim) if other != axis)
        left = [
            values.sum(axis=other_axes).cumsum()[:-1] for values in (slope, hessian)
        ]
        gains = compute_gain(*left) + compute_gain(
            totals[0] - left[0], totals[1] - left[1]
        )
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            best_split = ([gains.argmax() + 1], axis)
    if best_split is None:
        return np.full(slope.shape, totals[0] / (totals[1] + LEAF_PENALTY))
    children = zip(np.split(slope, *best_split), np.split(hessian, *best_split))
    return np.concatenate(
        [_fit_shallow_tree(*child, depth - 1) for child in children], best_split[1]
    )


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return approximate quantile bin edges, each midway between adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    bins = (counts.cumsum() - counts / 2) * N_BINS // max(len(values), 1)
    bin_ends = np.flatnonzero(np.diff(bins))
    return (distinct[bin_ends] + distinct[bin_ends + 1]) / 2


def _term_shape(term: Term) -> tuple[int, ...]:
    return (N_BINS,) if len(term) == 1 else (N_BINS // BINS_PER_PAIR_BIN,) * 2


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
