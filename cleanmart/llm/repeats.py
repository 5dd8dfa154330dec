"""Remove every repeated substring from a corpus using a depth-limited radix sort of suffixes.

Suffixes are sorted only by their first `min_bytes` bytes, called their window. Starting from the
most significant digit, each pass splits groups of suffixes until a group has one member or the
window is exhausted. The remaining groups are exactly the repeated windows.

Shuffling one row per suffix would cost many times the corpus size, so the leading digit is shared
by neighbouring suffixes: the window's anchor (minimizer), its 32 consecutive bytes with the lowest
hash. Equal windows have equal anchors, and about 85 suffixes are shuffled together as one *run*.

1. A pass over the leading digit alone drops the runs in singleton buckets.
2. The remaining runs are joined to their bytes, and tasks sort each bucket by those bytes.
3. A bucket too large for one task is salted and sorted in parts. The distinct runs of all parts are
   then split into shorter runs whose windows share more bytes, which form their next digit.

Hashes only determine partitioning. Window equality is always checked on the actual bytes.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cleanmart.llm.texts import (
    Texts,
    byte_lengths,
    sliding_uint64,
    flat_bytes,
    hash_ngrams,
    hash_spans,
    is_run_start,
    group_indices,
    positions_in_group,
    mix64,
    slice_bounds,
    true_runs,
    rebatch_by_group,
    with_struct_fields,
)
from cleanmart.operators.frames import union_all, unique_column_name
from cleanmart.operators.skew import lookup_join
from cleanmart.runtime.scratch import short_lived_shuffles, stage, staged_result

ANCHOR_BYTES = 32

# A bucket with more runs than this is salted and sorted in parts.
MAX_BUCKET_RUNS = 500

# Number of suffixes a task holds in memory while scanning for anchors and while sorting.
SCAN_SUFFIXES = 1 << 16
SORT_SUFFIXES = 1 << 17

# Documents are keyed by hashes of both id and text, since ids may be null or duplicated.
_DOCUMENT_KEY = ("id_hash", "text_hash")

# A run is `n_suffixes` consecutive suffixes beginning at `start`. One row represents `copies`
# adjacent runs with identical bytes. The anchor is `lead` bytes after `start`.
_RUN_SCHEMA = "id_hash long, text_hash long, start int, n_suffixes int, lead int, copies int, digit long"

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_RESULT_TYPE = pa.struct({"repeats": _SPANS_TYPE, "remaining": pa.binary()})


def remove_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Find and remove the UTF-8 bytes of `text` covered by a repeated substring of `min_bytes`.

    Adds `repeats`, the maximal covered byte ranges `(start, end)`, and `remaining`, the other
    bytes; a range boundary may split a character. All occurrences are removed, including the first.
    Occurrences may overlap or share a document, but never span documents. Null text is treated as
    empty. Each row is a document regardless of `doc_id`, so duplicate rows lose their text too.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    id_hash, text_hash, spans = (
        unique_column_name(docs, name) for name in (*_DOCUMENT_KEY, "spans")
    )
    keyed = docs.withColumns(
        {id_hash: F.xxhash64("doc_id"), text_hash: F.xxhash64("text")}
    )
    content = F.col("text").cast("binary")
    corpus = keyed.select(id_hash, text_hash, content).toDF(*_DOCUMENT_KEY, "content")
    with short_lived_shuffles(docs.sparkSession):
        spans_by_doc = _find_repeated_spans(corpus, min_bytes).toDF(
            id_hash, text_hash, spans
        )
    join_condition = [
        keyed[name] == spans_by_doc[name] for name in (id_hash, text_hash)
    ]
    with_spans = keyed.join(spans_by_doc, join_condition, "left").drop(
        id_hash, text_hash
    )
    remove_spans_udf = F.arrow_udf(_remove_spans, from_arrow_type(_RESULT_TYPE))
    return with_struct_fields(with_spans, remove_spans_udf(content, spans)).drop(spans)


def find_tied_suffixes(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes of `data` by their first `depth` bytes within each group and return the ties.

    Each radix pass uses as many bytes as fit into a 64-bit key alongside the group number.
    """
    chunks = sliding_uint64(data)
    groups = groups.astype(np.uint64)
    offset = 0
    while offset < depth and len(starts):
        width = min((63 - int(groups.max()).bit_length()) // 8, depth - offset)
        keys = (
            groups << 8 * width | chunks[starts + offset].byteswap() >> 64 - 8 * width
        )
        order = keys.argsort(kind="stable")
        is_start = is_run_start(keys[order])
        is_tied = ~(is_start & np.append(is_start[1:], True))
        starts = starts[order[is_tied]]
        groups = is_start[is_tied].cumsum(dtype=np.uint64)
        offset += width
    return starts


@staged_result
def _find_repeated_spans(corpus: DataFrame, depth: int) -> DataFrame:
    """Return the byte ranges covering repeated windows per affected document, sorted by start."""
    runs = _candidate_runs(corpus, depth)
    pass_results = []
    for widest in chain([math.isqrt(_count_anchor_positions(depth))], repeat(1)):
        by_bucket = runs.repartition("bucket").sortWithinPartitions("bucket")
        sort = partial(_sort_buckets, depth, widest)
        pass_results.append(
            stage(by_bucket.mapInArrow(sort, f"{_RUN_SCHEMA}, content binary"))
        )
        unresolved = pass_results[-1].where(F.col("content").isNotNull())
        if unresolved.isEmpty():
            break
        runs = stage(_assign_buckets(_filter_colliding_runs(unresolved)))

    repeated = union_all(pass_results).where(F.col("content").isNull())
    end = F.col("start") + F.col("n_suffixes") * F.col("copies") + (depth - 1)
    spans = F.sort_array(F.collect_set(F.struct("start", end.alias("end"))))
    return repeated.groupBy(*_DOCUMENT_KEY).agg(spans.alias("spans"))


@staged_result
def _candidate_runs(corpus: DataFrame, depth: int) -> DataFrame:
    """Return the runs that share a leading digit, with their bytes and bucket."""
    with_text = corpus.join(
        _candidate_runs_by_document(corpus, depth), list(_DOCUMENT_KEY)
    )
    schema = f"{_RUN_SCHEMA}, n_parts long, content binary"
    return _assign_buckets(with_text.mapInArrow(partial(_fetch_bytes, depth), schema))


@staged_result
def _candidate_runs_by_document(corpus: DataFrame, depth: int) -> DataFrame:
    runs = stage(corpus.mapInArrow(partial(_find_runs, depth), _RUN_SCHEMA))
    run = F.struct("start", "n_suffixes", "lead", "copies", "digit", "n_parts")
    return (
        _filter_colliding_runs(runs)
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_set(run).alias("runs"))
    )


def _filter_colliding_runs(runs: DataFrame) -> DataFrame:
    """Drop runs with a unique digit and add `n_parts`, the number of parts in each run's bucket."""
    n_parts = F.ceil(F.count("*") / MAX_BUCKET_RUNS).alias("n_parts")
    buckets = runs.groupBy("digit").agg(n_parts, F.sum("copies").alias("n_runs"))
    return lookup_join(
        runs, stage(buckets.where(F.col("n_runs") > 1).drop("n_runs")), "digit", "inner"
    )


def _assign_buckets(runs: DataFrame) -> DataFrame:
    """Bucket runs by salted digit. The salt is non-deterministic, so the result must be staged."""
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), "n_parts")
    return runs.withColumn("bucket", F.xxhash64("digit", salt)).drop("digit")


def _count_anchor_positions(depth: int) -> int:
    """Return the number of possible anchor positions in a window."""
    return depth - min(ANCHOR_BYTES, (depth + 1) // 2) + 1


def _find_runs(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slice_bounds(
            byte_lengths(batch["content"]) + 1, 16 * SCAN_SUFFIXES
        ):
            texts = Texts.of(batch["content"][start:end])
            doc_keys = batch.select(_DOCUMENT_KEY)[start:end]
            for position in range(0, len(texts.data) - depth, SCAN_SUFFIXES):
                text_idx, runs = _scan_runs(position, texts, depth)
                yield pa.record_batch(
                    {name: doc_keys[name].take(text_idx) for name in _DOCUMENT_KEY}
                    | runs
                )


def _scan_runs(position: int, texts: Texts, depth: int) -> tuple[np.ndarray, dict]:
    """Scan the next `SCAN_SUFFIXES` suffixes and return each run's text index and the runs."""
    data = texts.data[position : position + SCAN_SUFFIXES + depth - 1]
    n_positions = _count_anchor_positions(depth)
    hashes = hash_ngrams(data, depth - n_positions + 1)
    anchors = _sliding_argmin(hashes, n_positions, (SCAN_SUFFIXES + depth).bit_length())

    # Runs also break at the start of a text and where windows begin to extend past its end.
    is_start = is_run_start(anchors)
    start_limits = texts.offsets[1:] - depth
    boundaries = np.concatenate([texts.offsets, start_limits]) - position
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(is_start))]] = True
    starts = np.flatnonzero(is_start)
    sizes = np.diff(starts, append=len(is_start))
    text_idx = np.searchsorted(texts.offsets, position + starts, "right") - 1
    in_bounds = position + starts < start_limits[text_idx]
    starts = starts[in_bounds]
    sizes = sizes[in_bounds]
    text_idx = text_idx[in_bounds]

    first_idx = np.flatnonzero(~_is_consecutive_duplicate(data, starts, sizes, depth))
    copies = np.diff(first_idx, append=len(starts))
    starts = starts[first_idx]
    sizes = sizes[first_idx]
    text_idx = text_idx[first_idx]
    runs = {
        "start": position + starts - texts.offsets[text_idx],
        "n_suffixes": sizes,
        "lead": anchors[starts] - starts,
        "copies": copies,
    }
    int32_columns = {name: values.astype(np.int32) for name, values in runs.items()}
    return text_idx, int32_columns | {"digit": hashes[anchors[starts]].view(np.int64)}


def _sliding_argmin(hashes: np.ndarray, width: int, position_bits: int) -> np.ndarray:
    """Return the leftmost argmin of every `width` consecutive hashes, comparing upper bits only."""
    position_mask = np.uint64((1 << position_bits) - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & position_mask).view(np.int64)


def _is_consecutive_duplicate(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
) -> np.ndarray:
    """Flag runs that directly follow a run with identical bytes, as when a word is repeated."""
    is_duplicate = np.zeros(len(starts), bool)
    is_candidate = (
        (sizes[1:] == sizes[:-1])
        & (np.diff(starts) == sizes[1:])
        & (sizes[1:] + depth > 8)
    )
    run_idx = np.flatnonzero(is_candidate) + 1
    chunks = sliding_uint64(data)
    compared = 0
    while len(run_idx):
        last_chunk = sizes[run_idx] + depth - 9
        positions = starts[run_idx] + np.minimum(compared, last_chunk)
        is_equal = chunks[positions] == chunks[positions - sizes[run_idx]]
        is_duplicate[run_idx[is_equal & (compared >= last_chunk)]] = True
        run_idx = run_idx[is_equal & (compared < last_chunk)]
        compared = compared + 8
    return is_duplicate


def _fetch_bytes(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flat_bytes(batch["content"])
        all_runs = batch["runs"].flatten()
        doc_idx = batch["runs"].value_parent_indices().to_numpy()
        lengths = all_runs.field("n_suffixes").to_numpy().astype(np.int64) + (depth - 1)
        starts = offsets[doc_idx] + all_runs.field("start").to_numpy()
        for start, end in slice_bounds(lengths, 1 << 21):
            content = _slice_bytes(data, starts[start:end], lengths[start:end])
            doc_keys = batch.select(_DOCUMENT_KEY).take(doc_idx[start:end])
            yield pa.record_batch(
                [*doc_keys.columns, *all_runs[start:end].flatten(), content],
                [*_DOCUMENT_KEY, *all_runs.type.names, "content"],
            )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    bounds = zip(starts.tolist(), lengths.tolist())
    return pa.array(
        [data[start : start + length].tobytes() for start, length in bounds],
        pa.binary(),
    )


def _sort_buckets(
    depth: int, widest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "bucket"):
        bucket_starts = np.flatnonzero(is_run_start(batch["bucket"].to_numpy()))
        sizes = np.add.reduceat(
            batch["n_suffixes"].to_numpy(), bucket_starts, dtype=np.int64
        )
        row_offsets = [*bucket_starts.tolist(), len(batch)]
        for start, end in slice_bounds(sizes, SORT_SUFFIXES):
            yield from _sort_runs(
                batch[row_offsets[start] : row_offsets[end]], depth, widest
            )


def _sort_runs(
    runs: pa.RecordBatch, depth: int, widest: int
) -> Iterator[pa.RecordBatch]:
    """Yield repeated suffixes as runs with null content, then the runs that need another pass.

    Runs are deduplicated by content before sorting. Later passes also see only the representative.
    """
    content_id = runs["content"].dictionary_encode().indices.to_numpy()
    is_duplicated = np.bincount(content_id, runs["copies"].to_numpy()) > 1
    yield _to_output_batch(runs.filter(is_duplicated[content_id]))

    distinct = runs.take(np.unique(content_id, return_index=True)[1])
    data, offsets = flat_bytes(distinct["content"])
    bucket = is_run_start(distinct["bucket"].to_numpy()).cumsum()
    sizes = distinct["n_suffixes"].to_numpy() * (np.bincount(bucket)[bucket] > 1)
    run_idx = group_indices(sizes)
    is_tied = np.zeros(len(data), bool)
    is_tied[
        find_tied_suffixes(
            data, offsets[run_idx] + positions_in_group(sizes), bucket[run_idx], depth
        )
    ] = True

    # Insert False between runs so that their ranges of tied suffixes are not merged.
    starts, ends = true_runs(np.insert(is_tied, offsets[1:], False))
    padded_offsets = offsets + np.arange(len(offsets))
    run_idx = np.searchsorted(padded_offsets, starts, "right") - 1
    starts_in_doc = (
        distinct["start"].to_numpy()[run_idx] + starts - padded_offsets[run_idx]
    )
    tied = _to_output_batch(
        distinct.take(run_idx), start=starts_in_doc, n_suffixes=ends - starts
    )
    yield tied.filter(~is_duplicated[run_idx])
    yield _split_runs(
        distinct.filter(distinct["n_parts"].to_numpy() > 1), depth, widest
    )


def _split_runs(runs: pa.RecordBatch, depth: int, widest: int) -> pa.RecordBatch:
    """Split sorted runs wherever the lead crosses a multiple of `widest`, and assign new digits.

    Equal windows have equal leads, so they fall in the same band of leads and match on the bytes
    covered by a window with any lead in that band. Identical sub-runs from one bucket have already
    been reported as tied, so they are deduplicated.
    """
    data, offsets = flat_bytes(runs["content"])
    leads = runs["lead"].to_numpy().astype(np.int64)
    last_leads = leads - runs["n_suffixes"].to_numpy() + 1
    n_bands = leads // widest - last_leads // widest + 1
    run_idx = group_indices(n_bands)
    band_min = (last_leads[run_idx] // widest + positions_in_group(n_bands)) * widest
    band_max = np.minimum(band_min + widest, _count_anchor_positions(depth)) - 1
    max_lead = np.minimum(band_max, leads[run_idx])
    min_lead = np.maximum(band_min, last_leads[run_idx])
    anchor = offsets[run_idx] + leads[run_idx]
    digit = hash_spans(data, anchor - band_min, anchor - band_max + depth) + mix64(
        band_min
    )
    sub_runs = _to_output_batch(
        runs.drop_columns("content").take(run_idx),
        start=runs["start"].to_numpy()[run_idx] + leads[run_idx] - max_lead,
        n_suffixes=max_lead - min_lead + 1,
        lead=max_lead,
        copies=np.ones_like(max_lead),
        digit=digit.view(np.int64),
        content=_slice_bytes(data, anchor - max_lead, depth + max_lead - min_lead),
    )
    dedup_keys = (
        runs["bucket"].to_numpy()[run_idx],
        sub_runs["content"].dictionary_encode().indices.to_numpy(),
    )
    return sub_runs.take(np.unique(dedup_keys, axis=1, return_index=True)[1])


def _to_output_batch(
    runs: pa.RecordBatch, **overrides: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Project `runs` to the output schema with `overrides`. Digit and content default to null."""
    projected = runs.select([*_DOCUMENT_KEY, "start", "n_suffixes", "lead", "copies"])
    for name, data_type in {"digit": pa.int64(), "content": pa.binary()}.items():
        projected = projected.append_column(name, pa.nulls(len(runs), data_type))
    columns = [overrides.get(name, projected[name]) for name in projected.schema.names]
    return pa.record_batch(columns, schema=projected.schema)


def _remove_spans(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
    def remove_from_document(content: bytes, spans: list[dict]) -> dict:
        merged: list[dict] = []
        for span in spans:
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        edges = [0, *(edge for span in merged for edge in span.values()), len(content)]
        segments = (content[start:end] for start, end in zip(edges[::2], edges[1::2]))
        return {"repeats": merged, "remaining": b"".join(segments)}

    def remove_from_slice(start: int, end: int) -> pa.Array:
        pairs = zip(contents[start:end].to_pylist(), span_lists[start:end].to_pylist())
        return pa.array(
            [
                remove_from_document(content or b"", spans or [])
                for content, spans in pairs
            ],
            _RESULT_TYPE,
        )

    bounds = slice_bounds(byte_lengths(contents) + 1, 1 << 20)
    return pa.concat_arrays([remove_from_slice(start, end) for start, end in bounds])
