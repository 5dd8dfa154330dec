"""Parse incoming files into records and validate each file before it is loaded.

Each file is a row with a `file_path`, a `feed`, and either inline `content` or a `uri`. It is
streamed by a single task, using the same code path regardless of its size or origin.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cleanmart.functions.parsing import convert
from cleanmart.runtime.files import TaskFiles
from cleanmart.runtime.scratch import COMPACT_PARQUET, stage
from cleanmart.sources.formats import DECODE_ERRORS, Record

# Signature of the decoder functions in `formats`.
Decoder = Callable[[BinaryIO, Sequence[str], set[str]], Iterator[Record]]

FILE_REPORT = ("file_path", "feed", "status", "n_records", "missing")

RECORDS_PER_BATCH = 2_000

# Records can only be emitted once the whole file has been validated. A task buffers up to this
# many bytes of records, and reads the file a second time if they exceed the limit.
HELD_BYTES = 64 << 20

# Each file produces one report row, plus one row per record.
_DECODED = pa.schema(
    {name: pa.int64() if name == "n_records" else pa.string() for name in FILE_REPORT}
    | {"record": pa.list_(pa.string())}
)


@dataclass(frozen=True)
class Feed:
    """A file feed definition: its name, column names and types, and format decoder."""

    name: str
    columns: Mapping[str, str]
    decode: Decoder

    @property
    def schema(self) -> str:
        """The feed's record schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def read(self, files_df: DataFrame) -> DataFrame:
        """Read records from all readable files, with `file_path` first. Missing columns are null."""
        return self._records(self._decoded(files_df, ("ok", "missing_columns")))

    def load(self, files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Decode the files once and return the records of `ok` files and a report on all files."""
        decoded_df = stage(self._decoded(files_df, ("ok",)), **COMPACT_PARQUET)
        return self._records(decoded_df), decoded_df.where(
            F.isnotnull("status")
        ).select(*FILE_REPORT)

    def _decoded(self, files_df: DataFrame, wanted: Sequence[str]) -> DataFrame:
        return _decode(files_df.where(F.col("feed") == self.name), [self], wanted)

    def _records(self, decoded_df: DataFrame) -> DataFrame:
        def parse_column(index: int, name: str) -> Column:
            raw_value = F.nullif(F.get("record", index), F.lit(""))
            return convert(raw_value, "string", self.columns[name]).alias(name)

        parsed_columns = (
            parse_column(index, name) for index, name in enumerate(self.columns)
        )
        return decoded_df.where(F.isnull("status")).select("file_path", *parsed_columns)


def check_files(files_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return one report row per file, with its record count and any `missing` required columns.

    `status` is ok, empty, missing_columns or broken. Non-empty files from unknown feeds are broken.
    Storage errors don't mark a file as broken; they fail the task so that Spark retries it.
    """
    return _decode(files_df, feeds, wanted=()).select(*FILE_REPORT)


def _decode(
    files_df: DataFrame, feeds: Sequence[Feed], wanted: Sequence[str]
) -> DataFrame:
    """Return a report row for each file, plus the records of files whose status is in `wanted`."""
    formats_by_feed = {feed.name: (feed.decode, list(feed.columns)) for feed in feeds}

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage = TaskFiles()
        for file in (file for batch in batches for file in batch.to_pylist()):
            opener = (
                (storage.open, file["uri"])
                if "uri" in file
                else (io.BytesIO, file["content"])
            )
            report, record_batches = _inspect_file(
                partial(*opener), *formats_by_feed.get(file["feed"], (None, []))
            )
            yield pa.RecordBatch.from_pylist([file | report], _DECODED)
            for records in record_batches if report["status"] in wanted else ():
                null_columns = (
                    pa.nulls(len(records), _DECODED.field(name).type)
                    for name in FILE_REPORT[1:]
                )
                path_column = pa.repeat(file["file_path"], len(records))
                yield pa.record_batch(
                    [path_column, *null_columns, records], schema=_DECODED
                )

    input_df = files_df.select(
        "file_path", "feed", "uri" if "uri" in files_df.columns else "content"
    )
    return input_df.mapInArrow(decode_files, from_arrow_schema(_DECODED))


def _inspect_file(
    open_file: Callable[[], BinaryIO],
    decode: Decoder | None,
    column_names: Sequence[str],
) -> tuple[dict, Iterable[pa.Array]]:
    """Validate a file and return its report and its records in batches."""
    found_columns: set[str] = set()

    def read_batches() -> Iterator[pa.Array]:
        with open_file() as file:
            if not file.read(1):
                return
            if decode is None:
                raise ValueError("unknown feed")
            file.seek(0)
            for records in batched(
                decode(file, column_names, found_columns), RECORDS_PER_BATCH
            ):
                yield pa.array(records, _DECODED.field("record").type)

    buffered_batches, n_records, n_bytes = [], 0, 0
    try:
        for records in read_batches():
            n_records, n_bytes = n_records + len(records), n_bytes + records.nbytes
            if n_bytes <= HELD_BYTES:
                buffered_batches.append(records)
    except DECODE_ERRORS:
        return {"status": "broken", "n_records": 0}, []
    if not n_records:
        return {"status": "empty", "n_records": 0}, []
    missing_columns = ",".join(sorted(set(column_names) - found_columns)) or None
    report = {
        "status": "missing_columns" if missing_columns else "ok",
        "n_records": n_records,
    }
    return report | {"missing": missing_columns}, (
        buffered_batches if n_bytes <= HELD_BYTES else read_batches()
    )
