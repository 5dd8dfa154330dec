"""Vectorized text processing on flat NumPy arrays, avoiding Python loops over bytes or words."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cleanmart.operators.frames import unique_column_name

# Texts are processed in slices of about this size to keep temporary arrays in the CPU cache.
SLICE_BYTES = 1 << 18

# An odd hash multiplier with no regular bit pattern: 2^64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Texts(NamedTuple):
    """Concatenated UTF-8 texts, each followed by a line feed. Nulls are treated as empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        filled = column.cast(pa.large_binary()).fill_null(b"")
        empty, line_feed = (
            pa.scalar(value, pa.large_binary()) for value in (b"", b"\n")
        )
        return cls(*flat_bytes(pc.binary_join_element_wise(filled, empty, line_feed)))

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """A tokenized batch of texts. The words of text `i` are at `offsets[i] : offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, in_word: np.ndarray | None = None) -> "Words":
        """Tokenize into runs of bytes flagged by `in_word`; by default, split on ASCII whitespace."""
        if in_word is None:
            in_word = (texts.data != 0x20) & ((texts.data < 0x09) | (texts.data > 0x0D))
        starts, ends = true_runs(in_word)
        hashes = hash_spans(texts.data, starts, ends)
        return cls(starts, ends, hashes, np.searchsorted(starts, texts.offsets))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word's index and the hash of each `size`-word n-gram within a text."""
        text_idx = group_indices(np.diff(self.offsets))
        count = max(len(text_idx) - size + 1, 0)
        hashes = np.zeros(count, np.uint64)
        for offset in range(size):
            hashes = mix64(hashes + self.hashes[offset : offset + count])
        window_starts = np.flatnonzero(text_idx[:count] == text_idx[size - 1 :])
        return window_starts, hashes[window_starts]


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array that has no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of `flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each item, for consecutive groups of the given sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_group(sizes: np.ndarray) -> np.ndarray:
    """Return each item's position within its group, for consecutive groups of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Flag the first value and every value that differs from the previous one."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which each input bit affects all output bits."""
    mixed = values.view(np.uint64) * _GOLDEN_RATIO_64
    mixed ^= mixed >> 32
    mixed *= _GOLDEN_RATIO_64
    mixed ^= mixed >> 29
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def hash_ngrams(data: np.ndarray, size: int) -> np.ndarray:
    """Compute a 64-bit hash of every `size` consecutive bytes."""
    chunks = sliding_uint64(data).copy()
    count = len(data) - size + 1
    hashes = np.zeros(count, np.uint64)
    for offset in range(0, size, 8):
        hashes += (
            chunks[offset : offset + count] & _LOW_BYTE_MASKS[min(size - offset, 8)]
        )
        hashes = mix64(hashes)
    return hashes


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each span."""
    chunks = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_tail_chunks)
    offsets = 8 * (positions_in_group(n_tail_chunks) + 1)
    tail_chunks = (
        chunks[starts[span_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    np.add.at(hashes, span_idx, mix64(tail_chunks + mix64(offsets)))
    return mix64(hashes)


def slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges that may exceed `limit` by less than their last item."""
    starts = np.flatnonzero(is_run_start((np.cumsum(sizes) - sizes) // limit)).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def byte_lengths(column: pa.Array) -> np.ndarray:
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)


def make_text_udf(
    compute: Callable[[pa.Array], dict], schema: str, slice_bytes: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Wrap `compute`, which maps texts to one array per `schema` field, in an Arrow UDF."""
    return_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(return_type))

    def compute_slice(texts: pa.Array) -> pa.StructArray:
        values = compute(texts)
        arrays = [pa.array(values[field.name], field.type) for field in arrow_fields]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        bounds = slice_bounds(byte_lengths(texts) + 1, slice_bytes)
        return pa.concat_arrays(
            [compute_slice(texts[start:end]) for start, end in bounds]
        )

    return lambda text: text_udf(
        (F.col(text) if isinstance(text, str) else text).cast("string")
    )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer `key` so that no group is split across batches.

    The caller must ensure that group sizes are bounded.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_start = int(np.searchsorted(keys, keys[-1]))
        if last_start or (pending and pending[0][key][0].as_py() != keys[-1]):
            yield pa.concat_batches([*pending, batch[:last_start]])
            pending = []
        pending.append(batch[last_start:])
    if pending:
        yield pa.concat_batches(pending)


def text_digest() -> Column:
    """Return a 128-bit hex digest of `text`, treating null as empty."""
    return F.substring(
        F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256), 1, 32
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate `struct` once and add its fields as columns, replacing any with the same name."""
    struct_col = unique_column_name(df, "fields")
    with_struct = df.withColumn(struct_col, struct)
    fields = with_struct.schema[struct_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)
