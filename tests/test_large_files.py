"""Tests that parsed records do not depend on file size. All files are synthetic."""

import csv
import io
import random
import tracemalloc
from functools import partial

import pytest

from cleanmart.plans import ingestion, streams
from cleanmart.retail.feeds import FEEDS, load_source_files
from cleanmart.sources import feeds, formats
from tests.support import assert_same_rows

HEADER = ["city", "remark", "customer_id", "full_name", "email", "phone", "created_at"]
TEXTS = [
    "Анна",
    " a,b ",
    'say "hi"',
    "two\nlines",
    "\r\n\r\n",
    '",\n"',
    "N/A",
    "",
    "🎁",
]


@pytest.fixture
def tiny_chunks(monkeypatch):
    """Lower the size limits so that a few kilobytes exceed a task's in-memory buffer."""
    monkeypatch.setattr(formats, "CHUNK_SIZE", 700)
    monkeypatch.setattr(feeds, "RECORDS_PER_BATCH", 7)
    monkeypatch.setattr(feeds, "HELD_BYTES", 1_000)


def make_customers(n_records: int) -> list[dict]:
    rng = random.Random(n_records)
    return [
        {
            **{column: rng.choice(TEXTS + ["plain"] * 12) for column in HEADER},
            "customer_id": i,
        }
        for i in range(n_records)
    ]


def as_csv(records: list[dict], header=HEADER, line_end: str = "\n") -> bytes:
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, header, extrasaction="ignore", lineterminator=line_end
    )
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue().encode()


def deliver(tmp_path, files: dict[str, bytes]) -> str:
    feed_dir = tmp_path / "приём +1" / "customers"
    feed_dir.mkdir(parents=True)
    for name, content in files.items():
        (feed_dir / name).write_bytes(content)
    return str(feed_dir.parent)


def test_parses_multiline_fields_across_chunk_boundaries(spark, tmp_path, tiny_chunks):
    records_by_file = {
        "a+b %41.csv": make_customers(150),
        "crlf.csv": make_customers(90),
        "small.csv": make_customers(2),
    }
    files = {name: as_csv(records) for name, records in records_by_file.items()}
    files["crlf.csv"] = (
        b"\xef\xbb\xbf\r\n" + as_csv(records_by_file["crlf.csv"], line_end="\r\n")[:-2]
    )
    landing_dir = deliver(tmp_path, files)

    columns = FEEDS["customers"].columns
    expected = [
        (
            name,
            *(None if record[column] == "" else record[column] for column in columns),
        )
        for name, records in records_by_file.items()
        for record in records
    ]
    assert_same_rows(ingestion.read_customer_csv(spark, {}, landing_dir), expected)


def test_large_files_are_validated_at_file_level(spark, tmp_path, tiny_chunks):
    records = make_customers(40)
    unquoted_lines = b"x,,1,name,,,\n" * 150
    landing_dir = deliver(
        tmp_path,
        {
            "sound": as_csv(records),
            "narrow": as_csv(records, HEADER[1:]),
            "bad_last_byte": as_csv(records) + b"\xd0",
            "cut_inside_quotes": as_csv(records) + b'x,"cut',
            "long_field": as_csv([]) + b'"\n' + unquoted_lines + b'"\n',
            "blank": b"\n" * 1_500,
            "no_bytes": b"",
        },
    )
    report_df = ingestion.check_source_files(spark, {}, landing_dir)
    assert_same_rows(
        report_df.drop("feed"),
        [
            ("sound", "ok", 40, None),
            ("narrow", "missing_columns", 40, "city"),
            ("bad_last_byte", "broken", 0, None),
            ("cut_inside_quotes", "broken", 0, None),
            ("long_field", "ok", 1, None),
            ("blank", "empty", 0, None),
            ("no_bytes", "empty", 0, None),
        ],
    )
    loaded_df, load_report_df = FEEDS["customers"].load(
        load_source_files(spark, {}, landing_dir)
    )
    assert_same_rows(loaded_df.select("customer_id"), zip([*range(40), None]))
    assert_same_rows(load_report_df, report_df)


def test_validation_is_consistent_for_small_and_40_mb_files(spark, tmp_path, output):
    header = "^".join(['"two\nlines"', *FEEDS["payments"].columns])
    record = '27" screen' + "." * 1_000 + "^1^1^card^5^EUR^2026-01-01"
    row_counts = {"payments_small.csv": 4, "payments_large.csv": 40_000}
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, n in row_counts.items():
        (landing_dir / name).write_text("\n".join([header, *[record] * n]))

    report_df = ingestion.check_source_files(spark, {}, str(landing_dir))
    assert_same_rows(
        report_df, [(name, "payments", "ok", n, None) for name, n in row_counts.items()]
    )
    stream_report_df = streams.stream_payment_files(
        spark, {}, output, landing=str(landing_dir)
    )
    assert_same_rows(
        stream_report_df, [(name, n, n, 0) for name, n in row_counts.items()]
    )


@pytest.mark.parametrize(
    "decode, start, record, end",
    [
        (formats.delimited_records, b"id\n", b'"%s"\n', b"1"),
        (formats.json_records, b"[", b'{"id": "%s"},', b'{"id": true}]'),
        (
            partial(formats.xml_records, row_tag="r"),
            b"<a>",
            b"<r><id>%s</id></r>",
            b"<r/></a>",
        ),
    ],
    ids=["delimited", "json", "xml"],
)
def test_decoder_memory_usage_is_bounded(decode, start, record, end):
    file = io.BytesIO(start + record % (b"x" * 500) * 40_000 + end)
    tracemalloc.start()
    n_records = sum(1 for _ in decode(file, ["id"], set()))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_records == 40_001 and peak_bytes < 2 << 20
