"""Detect benchmark items in training documents, including edited or loosely paraphrased copies.

Every word n-gram of an item is used as a seed. Frequent n-grams are not pruned, because widely
leaked text is itself frequent. A document containing a seed is joined to all items with that seed,
and the surrounding words of both are aligned with Smith-Waterman, which tolerates substitutions,
insertions and deletions. An upper bound on the score prunes most spurious hits before alignment.
Case and punctuation are ignored throughout.

N-gram frequencies are counted across all items. The items are then indexed in size-bounded blocks,
and each index is shipped to the executors, so the number of blocks does not affect the result.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.llm.texts import (
    Texts,
    Words,
    is_run_start,
    group_indices,
    positions_in_group,
    mix64,
    slice_bounds,
    text_digest,
    make_text_udf,
    with_struct_fields,
)
from cleanmart.operators.frames import union_all, unique_column_name
from cleanmart.operators.skew import lookup_join
from cleanmart.runtime.scratch import stage, staged_result

# Approximate bytes of item text per block. A block's index is about six times larger.
BLOCK_BYTES = 16 << 20

# Alignment scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1

FILTER_BITS = 24

# Approximate number of seed hits processed per batch, to bound task memory.
HITS_PER_BATCH = 1 << 12

_IN_WORD = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


class LeakDetectionSettings(NamedTuple):
    """Seeding parameters and score thresholds for leak detection.

    A seed has `seed_words` words. Alignments extend up to `reach` words past their outermost seeds.

    An alignment is a leak if it scores at least as high as a verbatim copy of `min_share` of the
    item. That length is at least `min_words` (or the whole item) and at most `enough_words`.

    A span shared by more than `max_own_items` items that covers less than `min_share` of an item is
    treated as template text, such as a task instruction. Everything else is item-specific. Template
    text only counts if the alignment contains an item-specific seed, or reaches `min_share` without
    the `enough_words` cap.
    """

    seed_words: int = 3
    max_own_items: int = 8
    reach: int = 48
    min_share: float = 0.45
    min_words: int = 8
    enough_words: int = 13

    def leak_score(
        self, item_words: ArrayLike, is_specific: ArrayLike = True
    ) -> np.ndarray:
        required = np.maximum(
            self.min_share * item_words, np.minimum(self.min_words, item_words)
        )
        return MATCH * np.where(
            is_specific, np.minimum(required, self.enough_words), required
        )


class HashFilter:
    """A fixed-size, single-hash Bloom filter: false positives are possible, false negatives not."""

    def __init__(self, hashes: np.ndarray):
        bitmap = np.zeros(1 << FILTER_BITS, bool)
        bitmap[hashes >> 64 - FILTER_BITS] = True
        self.bits = np.packbits(bitmap, bitorder="little")

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        bit_index = (hashes >> 64 - FILTER_BITS).view(np.int64)
        return (self.bits[bit_index >> 3] >> (bit_index & 7) & 1).astype(bool)


class SeedIndex:
    """An inverted index over a block of items, storing their words and hash-sorted seeds."""

    def __init__(self, items: pa.Table, sensitivity: LeakDetectionSettings):
        words = _words(items["text"].combine_chunks())
        self.sensitivity = sensitivity
        self.item_ids = items["item_id"].to_pylist()
        self.words = words.hashes
        self.offsets = words.offsets
        common_ngrams = (
            items["common"].combine_chunks().flatten().to_numpy().view(np.uint64)
        )
        self.opens_own, self.is_own = _item_specific_masks(
            words, common_ngrams, sensitivity
        )
        item = group_indices(np.diff(words.offsets))
        keys = words.hashes ^ mix64(item)
        self.all_words, self.own_words = HashFilter(keys), HashFilter(keys[self.is_own])

        starts, hashes = words.windows(sensitivity.seed_words)
        order = hashes.argsort(kind="stable")
        # Keep only the first and last occurrence of an n-gram per item, as they span the others.
        is_first = is_run_start(hashes[order]) | is_run_start(item[starts[order]])
        order = order[is_first | np.roll(is_first, -1)]
        self.seeds = hashes[order]
        self.seed_firsts = starts[order]
        self.filter = HashFilter(self.seeds)

    def leaks(self, texts: pa.Array) -> dict:
        """Return the best-scoring passage for each item leaked into each text."""
        words = _words(texts)
        best = [{} for _ in range(len(texts))]
        candidates = (
            match
            for hits in self._hits(words)
            for match in self._passages(words, *hits)
        )
        for doc, item, passage, item_span, specific_hits in candidates:
            n_words = self.offsets[item + 1] - self.offsets[item]
            if leak := self._leak(
                words.hashes[passage], item_span, n_words, specific_hits
            ):
                raw_score, start, end = leak
                score = round(raw_score / (MATCH * n_words), 4)
                if item not in best[doc] or score > best[doc][item][0]:
                    offset = passage.start - words.offsets[doc]
                    best[doc][item] = (
                        score,
                        self.item_ids[item],
                        offset + start,
                        offset + end,
                    )
        return {"leaks": [list(leaks.values()) for leaks in best]}

    def _leak(
        self, passage: np.ndarray, span: slice, n_words: int, specific_hits: np.ndarray
    ) -> tuple[int, int, int] | None:
        """Return `(score, start, end)` of the best qualifying alignment in `passage`, or None.

        Template text can outscore an adjacent leak, so a second attempt masks it out.
        """
        size = self.sensitivity.seed_words
        min_score = self.sensitivity.leak_score
        for mask_template in (False, True):
            query = (
                self.words[span] * self.is_own[span]
                if mask_template
                else self.words[span]
            )
            score, end, item_end = align(passage, query)
            if score < min_score(n_words):
                break
            _, length, _ = align(passage[:end][::-1], query[:item_end][::-1])
            is_specific = np.any(
                (specific_hits >= end - length) & (specific_hits + size <= end)
            )
            if score >= min_score(n_words, mask_template or is_specific):
                return score, end - length, end
        return None

    def _hits(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Join n-grams to seeds and yield their text and item positions, batched by whole items."""
        positions, hashes = words.windows(self.sensitivity.seed_words)
        candidates = np.flatnonzero(self.filter.may_hold(hashes))
        candidates = candidates[hashes[candidates].argsort()]
        ngrams, starts, counts = np.unique(
            hashes[candidates], return_index=True, return_counts=True
        )
        low, high = (
            self.seeds.searchsorted(ngrams, side) for side in ("left", "right")
        )
        item_pos = self.seed_firsts[_concat_ranges(low, high - low)]
        order = item_pos.argsort()
        item_pos = item_pos[order]
        ngram_idx = group_indices(high - low)[order]
        starts = starts[ngram_idx]
        counts = counts[ngram_idx]

        run_starts = np.flatnonzero(
            is_run_start(np.searchsorted(self.offsets, item_pos, "right"))
        )
        bounds = np.append(run_starts, len(item_pos))
        for start, end in slice_bounds(
            np.add.reduceat(counts, run_starts), HITS_PER_BATCH
        ):
            batch = slice(bounds[start], bounds[end])
            doc_pos = positions[
                candidates[_concat_ranges(starts[batch], counts[batch])]
            ]
            yield doc_pos, np.repeat(item_pos[batch], counts[batch])

    def _passages(
        self, words: Words, doc_pos: np.ndarray, item_pos: np.ndarray
    ) -> Iterator[tuple[int, int, slice, slice, np.ndarray]]:
        """Chain nearby hits per document and item, and yield the chains that could be leaks.

        Each result includes the start positions of item-specific seeds, relative to its passage.
        """
        size = self.sensitivity.seed_words
        margin = self.sensitivity.reach
        item = np.searchsorted(self.offsets, item_pos, "right") - 1
        order = np.lexsort((doc_pos, item))
        doc_pos = doc_pos[order]
        item_pos = item_pos[order]
        item = item[order]
        doc = np.searchsorted(words.offsets, doc_pos, "right") - 1
        exceeds_gap = np.diff(doc_pos, prepend=0) > 2 * margin
        chains = np.flatnonzero(is_run_start(item) | is_run_start(doc) | exceeds_gap)
        doc = doc[chains]
        item = item[chains]
        is_specific = self.opens_own[item_pos]

        def extend(
            hits: np.ndarray, offsets: np.ndarray, row: np.ndarray
        ) -> np.ndarray:
            first = np.minimum.reduceat(hits, chains)
            last = np.maximum.reduceat(hits, chains)
            return np.clip(
                [first - margin, last + size + margin], offsets[row], offsets[row + 1]
            )

        passages = extend(doc_pos, words.offsets, doc)
        item_spans = extend(item_pos, self.offsets, item)
        n_words = self.offsets[item + 1] - self.offsets[item]
        min_score = self.sensitivity.leak_score(
            n_words, np.logical_or.reduceat(is_specific, chains)
        )
        max_full, max_specific = self._ceilings(words, item, *passages)
        may_leak = (max_full >= min_score) | (
            max_specific >= self.sensitivity.leak_score(n_words)
        )
        bounds = np.append(chains, len(doc_pos))
        for i in np.flatnonzero(may_leak):
            hits, passage = slice(*bounds[i : i + 2]), slice(*passages[:, i])
            specific_hits = doc_pos[hits][is_specific[hits]] - passage.start
            yield doc[i], item[i], passage, slice(*item_spans[:, i]), specific_hits

    def _ceilings(
        self, words: Words, item: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield score upper bounds per passage: for the full item, then for its item-specific text.

        The bound is the maximum subarray score when every word found in the item counts as a match.
        """
        sizes = ends - starts
        passage_idx = group_indices(sizes)
        keys = words.hashes[_concat_ranges(starts, sizes)] ^ mix64(item)[passage_idx]
        # Penalize passage boundaries enough that no subarray gains by crossing one.
        penalties = passage_idx * (MATCH * sizes.max())
        for word_filter in (self.all_words, self.own_words):
            scores = np.where(word_filter.may_hold(keys), MATCH, max(MISMATCH, GAP))
            prefix_sums = np.cumsum(scores) - penalties
            subarray_scores = prefix_sums - np.minimum.accumulate(prefix_sums - scores)
            yield np.maximum.reduceat(subarray_scores, np.cumsum(sizes) - sizes)


def align(passage: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """Return the best Smith-Waterman score of two word sequences and its earliest end in each.

    Each row of the scoring matrix is vectorized: with a linear gap penalty, gaps along the row
    reduce to a running maximum.
    """
    gaps = GAP * np.arange(len(passage) + 1)
    row, best = np.zeros_like(gaps), (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row - gaps) + gaps
        end = int(row.argmax())
        if row[end] > best[0]:
            best = int(row[end]), end, item_end
    return best


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    sensitivity: LeakDetectionSettings = LeakDetectionSettings(),
) -> DataFrame:
    """Add a `leaks` column of the `items` (`item_id`, `text`) found in `text`, highest score first.

    Each entry is `(score, item_id, first_word, end_word)`, with score 1 for a verbatim copy. An
    item is reported once per document, at its earliest best-scoring passage. Items are deduplicated
    by text, keeping the smallest ID. Null texts and items shorter than a seed never match. If
    `items` is empty, all documents are clean. Each row's result is independent of the other rows.

    `docs` is scanned once per block, and is not shuffled if there is only one block.
    """
    distinct_items = _distinct_items(items, sensitivity)
    (n_bytes,) = distinct_items.agg(F.sum(F.octet_length("text") + 8)).first()
    n_blocks = math.ceil((n_bytes or 1) / BLOCK_BYTES)
    id_type = distinct_items.schema["item_id"].dataType.simpleString()
    leak_type = (
        f"struct<score: double, item_id: {id_type}, first_word: int, end_word: int>"
    )

    def match_block(block: int) -> Column:
        block_items = distinct_items.filter(
            F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block
        )
        index = SeedIndex(block_items.toArrow(), sensitivity)
        return make_text_udf(index.leaks, f"leaks array<{leak_type}>")("text")["leaks"]

    if n_blocks == 1:
        return docs.withColumn("leaks", F.sort_array(match_block(0), asc=False))

    join_key = unique_column_name(docs, "digest")
    leaks_col = unique_column_name(docs, "found")
    per_block = (
        docs.select(text_digest(), F.explode(match_block(n))) for n in range(n_blocks)
    )
    matches = union_all(stage(df.toDF(join_key, "leak")) for df in per_block)
    merged = matches.groupBy(join_key).agg(
        F.sort_array(F.collect_set("leak"), asc=False).alias(leaks_col)
    )
    joined = lookup_join(
        docs.withColumn(join_key, text_digest()), stage(merged), join_key
    )
    return joined.withColumn("leaks", F.coalesce(leaks_col, F.array())).drop(
        join_key, leaks_col
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    sensitivity: LeakDetectionSettings = LeakDetectionSettings(),
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak, preserving the input columns."""
    packed = docs.select("text", F.struct(docs["*"]).alias("row"))
    return (
        find_leaks(packed, items, sensitivity)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


@staged_result
def _distinct_items(items: DataFrame, sensitivity: LeakDetectionSettings) -> DataFrame:
    """Deduplicate items by text and drop those too short to contain an n-gram.

    Returns `(item_id, text, common)`, where `common` lists the item's n-grams that occur in more
    than `max_own_items` items.
    """
    by_text = items.groupBy(F.col("text").cast("string"))
    deduped = by_text.agg(F.min("item_id").alias("item_id")).withColumn(
        "digest", text_digest()
    )
    ngrams_udf = make_text_udf(
        partial(_distinct_ngram_hashes, sensitivity.seed_words), "grams array<long>"
    )
    with_ngrams = with_struct_fields(deduped, ngrams_udf("text"))
    ngrams = stage(with_ngrams.select("digest", F.explode("grams").alias("gram")))
    counts = lookup_join(
        ngrams, ngrams.groupBy("gram").agg(F.count("*").alias("n_items")), "gram"
    )
    is_common = F.col("n_items") > sensitivity.max_own_items
    common_ngrams = F.collect_list(F.when(is_common, F.col("gram"))).alias("common")
    return deduped.join(counts.groupBy("digest").agg(common_ngrams), "digest").drop(
        "digest"
    )


def _distinct_ngram_hashes(size: int, texts: pa.Array) -> dict:
    """Return the distinct n-gram hashes of each text."""
    words = _words(texts)
    starts, hashes = words.windows(size)
    text_idx = np.searchsorted(words.offsets, starts, "right") - 1
    text_idx, ngrams = np.unique([text_idx, hashes.view(np.int64)], axis=1)
    return {
        "grams": np.split(ngrams, np.searchsorted(text_idx, np.arange(1, len(texts))))
    }


def _item_specific_masks(
    words: Words, common_ngrams: np.ndarray, sensitivity: LeakDetectionSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the words that start an item-specific n-gram and of those within one."""
    size = sensitivity.seed_words
    n_words = np.diff(words.offsets)
    starts, hashes = words.windows(size)
    item = group_indices(n_words)[starts]
    is_common = np.isin(hashes, common_ngrams)
    run_id = np.cumsum(is_run_start(item) | is_run_start(is_common))
    is_long = (
        np.bincount(run_id)[run_id] + size - 1 >= sensitivity.min_share * n_words[item]
    )
    specific_starts = starts[~is_common | is_long]
    is_specific_start, is_specific = np.zeros((2, len(words.hashes)), bool)
    is_specific_start[specific_starts] = True
    for offset in range(size):
        is_specific[specific_starts + offset] = True
    return is_specific_start, is_specific


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    return np.repeat(starts, sizes) + positions_in_group(sizes)


def _words(column: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(column), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    texts = Texts.of(normalized)
    return Words.of(texts, _IN_WORD[texts.data])
