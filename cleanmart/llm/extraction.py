"""Extract the main text of web pages by classifying their text blocks with a decision tree.

The features of a block are the word count and link density of the block and its two neighbours
(Kohlschütter, Fankhauser and Nejdl, "Boilerplate Detection using Shallow Text Features", 2010).
These cannot distinguish a paragraph from a long advert or comment, so the tree also uses whether
the enclosing markup identifies the block as article or boilerplate, and whether the block is in
the container that holds most of the text.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cleanmart.llm.blocks import ARTICLE, MAIN, UNMARKED, Block, parse_text_blocks
from cleanmart.llm.labelled import collect_examples
from cleanmart.llm.texts import make_text_udf, with_struct_fields

# Block placement: in boilerplate or outside a marked article, in a secondary or the main container
# of a page without article markup, or inside the article.
OUTSIDE, IN_OTHER_BOX, IN_MAIN_BOX, IN_ARTICLE = range(4)

TITLE_WEIGHT = 4

_EMPTY_BLOCK = Block(0, "", 0, 0.0, "", UNMARKED, -1)


class BlockFeatures(NamedTuple):
    placement: int
    n_words: int
    link_density: float
    previous_words: int
    previous_link_density: float
    next_words: int
    next_link_density: float
    is_title: bool
    ends_sentence: bool


class Split(NamedTuple):
    """A decision tree node. Each child is a subtree or a boolean leaf, where True means content."""

    feature: int
    threshold: float
    below: "Tree"
    above: "Tree"


Tree = Split | bool


def block_features(blocks: Sequence[Block]) -> Iterator[BlockFeatures]:
    content_region = _find_content_region(blocks)
    main_container = _find_main_container(blocks)

    def get_placement(block: Block) -> int:
        if block.region == ARTICLE or (block.region == MAIN and block.tag == "h1"):
            return IN_ARTICLE
        if block.region != content_region:
            return OUTSIDE
        if content_region == MAIN:
            return IN_ARTICLE
        return IN_MAIN_BOX if main_container in (block.box, None) else IN_OTHER_BOX

    padded = [_EMPTY_BLOCK, *blocks, _EMPTY_BLOCK]
    for prev_block, block, next_block in zip(padded, blocks, padded[2:]):
        yield BlockFeatures(
            get_placement(block),
            block.n_words,
            block.link_density,
            prev_block.n_words,
            prev_block.link_density,
            next_block.n_words,
            next_block.link_density,
            block.tag == "h1",
            block.text[-1] in '.?!…。"”»',
        )


def fit_block_tree(
    labelled_df: DataFrame, max_blocks: int = 10_000, max_depth: int = 8
) -> Tree:
    """Fit a tree on the first `max_blocks` rows of a table such as `labelled.load_page_blocks`.

    Each example's HTML fragments are concatenated into a page, and a block takes the label of the
    fragment it starts in. The top splits are always on placement: patterns do not generalize across
    placements, and a greedy tree would conflate them on a small training set.
    """
    features, labels = [], []
    for example in collect_examples(labelled_df, max_blocks):
        fragments, fragment_labels = zip(*example)
        blocks, ends = parse_text_blocks("".join(fragments)), list(
            accumulate(map(len, fragments))
        )
        features += block_features(blocks)
        labels += [fragment_labels[bisect_right(ends, block.start)] for block in blocks]
    features, labels = np.array(features, float), np.array(labels, bool)
    masks = (features[:, 0] == placement for placement in range(IN_ARTICLE + 1))
    outside, other, main, article = (
        grow_tree(features[m], labels[m], max_depth) for m in masks
    )
    return Split(0, 1.5, Split(0, 0.5, outside, other), Split(0, 2.5, main, article))


def grow_tree(features: np.ndarray, labels: np.ndarray, max_depth: int) -> Tree:
    """Grow a tree by minimizing Gini impurity. Ties go to the earlier feature, and to content."""
    n_rows = len(labels)
    n_content = labels.sum()
    candidates = []
    for feature in (
        range(features.shape[1]) if max_depth and 0 < n_content < n_rows else ()
    ):
        values, bins = np.unique(features[:, feature], return_inverse=True)
        n_left = np.bincount(bins).cumsum()[:-1]
        content_left = np.bincount(bins, labels).cumsum()[:-1]
        purity = content_left**2 / n_left + (n_content - content_left) ** 2 / (
            n_rows - n_left
        )
        if len(purity):
            best = purity.argmax()
            candidates.append(
                (-purity[best].round(9), feature, float(values[best : best + 2].mean()))
            )
    if not candidates:
        return bool(2 * n_content >= n_rows)
    _, feature, threshold = min(candidates)
    is_below = features[:, feature] < threshold
    masks = is_below, ~is_below
    subtrees = (
        grow_tree(features[mask], labels[mask], max_depth - 1) for mask in masks
    )
    return Split(feature, threshold, *subtrees)


def is_content(tree: Tree, features: BlockFeatures) -> bool:
    while not isinstance(tree, bool):
        tree = tree.below if features[tree.feature] < tree.threshold else tree.above
    return tree


def extract_main_text(html: str | None, tree: Tree, separator: str = " ") -> str:
    blocks = parse_text_blocks(html or "")
    featurized = zip(blocks, block_features(blocks))
    return separator.join(
        block.text for block, features in featurized if is_content(tree, features)
    )


def extract_text(pages: DataFrame, tree: Tree, separator: str = " ") -> DataFrame:
    """Add a `text` column with all content blocks of `html` in page order, joined by `separator`.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    Null or empty pages and pages without content produce an empty string. Malformed HTML is parsed
    on a best-effort basis. Rows are processed independently, without deduplication or a shuffle.
    """

    def extract_batch(column: pa.Array) -> dict:
        return {
            "text": [
                extract_main_text(html, tree, separator) for html in column.to_pylist()
            ]
        }

    return with_struct_fields(
        pages, make_text_udf(extract_batch, "text string")("html")
    )


def _find_content_region(blocks: Sequence[Block]) -> int:
    """Return the most specific content region marked in the page.

    An article with no title and under half of the marked words is treated as a teaser.
    """
    article, main = (
        [block for block in blocks if block.region == region]
        for region in (ARTICLE, MAIN)
    )
    if not (article or main):
        return UNMARKED
    has_most_words = sum(block.n_words for block in article) >= sum(
        block.n_words for block in main
    )
    return (
        ARTICLE
        if has_most_words or any(block.tag == "h1" for block in article)
        else MAIN
    )


def _find_main_container(blocks: Sequence[Block]) -> int | None:
    """Return the container with the most non-link words outside boilerplate regions.

    Containers with a title are weighted higher. Returns None if the best container holds a single
    block, as happens when every paragraph has its own container.
    """
    titled = {block.box for block in blocks if block.tag == "h1"}
    scores = Counter()
    for block in (
        block for block in blocks if block.region in (UNMARKED, MAIN, ARTICLE)
    ):
        weight = TITLE_WEIGHT if block.box in titled else 1
        scores[block.box] += weight * block.n_words * (1 - block.link_density)
    best = max(scores, key=scores.get, default=None)
    return best if sum(block.box == best for block in blocks) > 1 else None
