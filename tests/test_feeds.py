"""Tests for source file ingestion. All files built here, including corrupt ones, are synthetic."""

import csv
import io
import json
import random
from functools import partial
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from zipfile import BadZipFile, ZipFile

import pytest

from cleanmart.plans import ingestion
from cleanmart.retail.feeds import FEEDS
from cleanmart.runtime.files import TaskFiles
from cleanmart.sources import feeds, formats
from cleanmart.sources.feeds import Feed, check_files
from cleanmart.sources.formats import (
    delimited_records,
    json_records,
    workbook_records,
    xml_records,
)
from cleanmart.sources.landing import FILE_SCHEMA, LandingFolder
from tests.support import assert_same_rows, frame, physical_plan, query

COLUMNS = {"id": "bigint", "name": "string"}
TEXT_FEED = Feed("text", COLUMNS, delimited_records)


def read_landing_files(landing: LandingFolder) -> list[tuple]:
    return [
        (*row[:2], TaskFiles().open(row.uri).read())
        for row in landing.files().collect()
    ]


def make_workbook(first_sheet_rows: str, shared_strings: str = "") -> bytes:
    """Build an XLSX workbook whose first sheet is stored as sheet2.xml."""
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f"""<workbook {xmlns} xmlns:r="{rels_ns}"><sheets>
            <sheet sheetId="2" r:id="b"/><sheet sheetId="1" r:id="a"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships>
            <Relationship Id="a" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="b" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>
            <Relationship Id="c" Type="{rels_ns}/sharedStrings" Target="strings.xml"/>
            </Relationships>""",
        "xl/strings.xml": f"<sst {xmlns}>{shared_strings}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {xmlns}/>",
        "xl/worksheets/sheet2.xml": (
            f"<worksheet {xmlns}><sheetData>{first_sheet_rows}</sheetData></worksheet>"
        ),
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


CATALOGUE = make_workbook(
    """<row><c r="B1" t="s"><v>0</v></c><c r="AA1" t="inlineStr"><is><t>name</t></is></c></row>
    <row><c r="B2"><v>1.0</v></c><c r="AA2" t="s"><v>1</v></c></row>
    <row><c r="B3"/><c r="AA3" t="inlineStr"><is><t/></is></c></row>
    <row><c r="Z4"><v>9</v></c><c t="b"><v>0</v></c></row>
    <row><c r="C5"><v>9</v></c></row>""",
    "<si><t>id</t></si><si><r><t> N/</t></r><r><t>A</t></r><rPh><t>hint</t></rPh></si>",
)

# Parser and test cases per format. Each case is (file content, expected status, expected records).
FORMATS = {
    "delimited": (
        delimited_records,
        [
            (
                b'\xef\xbb\xbf\r\n"name",x,id\r\n" a,""b""\r\nc",,7.0,surplus\r\n\r\nN/A\n"",,x',
                "ok",
                [(7, ' a,"b"\r\nc'), (None, "N/A"), (None, None)],
            ),
            (b'id,name\n1,5" disk\n2, b\rc \n', "ok", [(1, '5" disk'), (2, " b\rc ")]),
            (b'id,name\n1,"' + b'a""\n' * 50_000 + b'"', "ok", [(1, 'a"\n' * 50_000)]),
            (b'"two\nlines",id,name\nx,1,a\r', "ok", [(1, "a")]),
            (b'id,name\n1,a\n2,"never closed\n3,b\n', "broken", []),
            (b"id,Name\n1,a\n1,a\n", "missing_columns", [(1, None), (1, None)]),
            (b"id,name\n1,\xd0", "broken", []),
            (b"other\n\n", "empty", []),
            (b"\xef\xbb\xbf", "empty", []),
        ],
    ),
    "caret": (
        partial(delimited_records, separator="^"),
        [(b'id^name\n1^a,b\n2^"^"', "ok", [(1, "a,b"), (2, "^")])],
    ),
    "json": (
        json_records,
        [
            (
                b'[{"name": 2.50, "id": " 7"}, {"id": 8.0, "name": "\\u044f "}, {"name": ""}, {}]',
                "ok",
                [(7, "2.50"), (8, "я "), (None, None), (None, None)],
            ),
            (
                b' [ {"id": null, "name": true} , {"name" : {"a": [1e3, "}"]}} ]',
                "ok",
                [(None, "true"), (None, '{"a": [1e3, "}"]}')],
            ),
            (b'[{"id": 1}]', "missing_columns", [(1, None)]),
            (b'[{"id": 1, "name": "a"}, {"id', "broken", []),
            (b'[{"id": 1, "name": "a"}] trailing', "broken", []),
            (b'[{"id": 1, "name": "\\ud800"}]', "broken", []),
            (b'[{"id": 1}, 2]', "broken", []),
            (b'[{"id": 1},]', "broken", []),
            (b'[{"id": 1} {"id": 2}]', "broken", []),
            (b'[{"id": 1}', "broken", []),
            (b'{"id": 1, "name": "a"}', "broken", []),
            (b"[]", "empty", []),
        ],
    ),
    "xml": (
        partial(xml_records, row_tag="row"),
        [
            (
                b"<r><row><name> a&amp;<![CDATA[<b>]]></name><x/><id>1</id></row>"
                b"<row><name/></row><other><row><id>9</id></row></other></r>",
                "ok",
                [(1, " a&<b>"), (None, None)],
            ),
            (
                b'<r xmlns="urn:x"><row><id>1</id><name>a</name></row></r>',
                "ok",
                [(1, "a")],
            ),
            (b"<r><row><id>1</id></row></r>", "missing_columns", [(1, None)]),
            (b"<r><row><id>1</id><name>a</name></row><row>", "broken", []),
            (b"<r/>", "empty", []),
        ],
    ),
    "workbook": (
        workbook_records,
        [
            (CATALOGUE, "ok", [(1, " N/A"), (None, "false"), (None, None)]),
            (CATALOGUE[:-40], "broken", []),
            (CATALOGUE[40:], "broken", []),
            (b"id", "broken", []),
            (make_workbook('<row><c t="s"><v>5</v></c></row>'), "broken", []),
            (make_workbook(""), "empty", []),
        ],
    ),
}


@pytest.mark.parametrize("name", FORMATS)
@pytest.mark.parametrize("origin", ["archive", "folder", "folder in tiny chunks"])
def test_edge_case_files_produce_expected_records_and_status(
    spark, name, origin, monkeypatch
):
    if origin.endswith("tiny chunks"):
        monkeypatch.setattr(formats, "CHUNK_SIZE", 3)
        monkeypatch.setattr(feeds, "RECORDS_PER_BATCH", 2)
        monkeypatch.setattr(feeds, "HELD_BYTES", 0)
    parser, cases = FORMATS[name]
    cases = dict(enumerate([*cases, (b"", "empty", [])]))
    feed = Feed(name, COLUMNS, parser)
    files = frame(
        spark, FILE_SCHEMA, [(str(i), name, case[0]) for i, case in cases.items()]
    )
    if origin != "archive":
        files = LandingFolder.restore(files).files()

    expected_records = [
        (str(i), *record) for i, case in cases.items() for record in case[2]
    ]
    expected_statuses = [(str(i), case[1], len(case[2])) for i, case in cases.items()]
    assert_same_rows(feed.read(files), expected_records)
    assert_same_rows(
        check_files(files, [feed]).drop("feed", "missing"), expected_statuses
    )

    loaded, report = feed.load(files)
    valid_rows = [
        row for _, status, rows in cases.values() if status == "ok" for row in rows
    ]
    assert_same_rows(loaded.drop("file_path"), valid_rows)
    assert_same_rows(report, check_files(files, [feed]))


@pytest.mark.parametrize("separator", [",", "^"])
def test_random_text_round_trips_through_delimited_file(spark, separator):
    rng, files, expected = random.Random(7), [], []
    for path in map(str, range(300)):
        names = [
            "".join(rng.choices('aя🎁 ,^""\\\r\n', k=rng.randrange(6)))
            for _ in range(8)
        ]
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            delimiter=separator,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        column_order = rng.choice([1, -1])
        writer.writerows(
            row[::column_order] for row in [("id", "name"), *enumerate(names)]
        )
        files.append((path, "text", buffer.getvalue().encode()))
        expected += [(path, row_id, name or None) for row_id, name in enumerate(names)]
    feed = Feed("text", COLUMNS, partial(delimited_records, separator=separator))
    assert_same_rows(feed.read(frame(spark, FILE_SCHEMA, files)), expected)


def test_missing_columns_and_unknown_feeds_are_reported(spark):
    files = [("a", "text", b"x\n1"), ("b", "fax", b"?"), ("c", "fax", b"")]
    assert_same_rows(
        check_files(frame(spark, FILE_SCHEMA, files), [TEXT_FEED]),
        [
            ("a", "text", "missing_columns", 1, "id,name"),
            ("b", "fax", "broken", 0, None),
            ("c", "fax", "empty", 0, None),
        ],
    )


def test_files_are_decoded_once_without_content_column(spark, tmp_path, capsys):
    (tmp_path / "orders.json").write_text("[]")
    plan = physical_plan(ingestion.read_order_json(spark, {}, str(tmp_path)), capsys)
    assert plan.count("decode_files") == 1 and "content" not in plan


def test_landing_folder_lists_all_completed_files(spark, tmp_path):
    root = tmp_path / "приём 1"
    contents = {
        "text/a+b%.csv": b"1",
        "text/2026/empty": b"",
        "fax_1.x": b"2",
        "text/.part": b"3",
    }
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    assert_same_rows(
        read_landing_files(LandingFolder(spark, str(root))),
        [
            ("a+b%.csv", "text", b"1"),
            ("2026/empty", "text", b""),
            ("fax_1.x", "fax", b"2"),
        ],
    )


def test_missing_landing_folder_returns_empty_dataframe(spark, tmp_path):
    missing_dir = str(tmp_path / "missing")
    customers = ingestion.read_customer_csv(spark, {}, landing=missing_dir)
    assert customers.isEmpty() and customers.columns[1:] == list(
        FEEDS["customers"].columns
    )
    assert ingestion.check_source_files(spark, {}, landing=missing_dir).isEmpty()


def test_restore_handles_special_file_names_without_path_traversal(spark, tmp_path):
    names = ["x/_hidden", "../../escape", "/a:b [1]*+%41.gz", "файл,1", "key=value/a"]
    archive = [(name, "text", name.encode()) for name in names] + [
        ("empty", "_odd", b"")
    ]
    landing = LandingFolder.restore(
        frame(spark, FILE_SCHEMA, archive), str(tmp_path / "landing")
    )
    assert_same_rows(read_landing_files(landing), archive)
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]


def plain_csv(content: bytes, delimiter: str) -> list[dict]:
    return list(
        csv.DictReader(
            io.StringIO(content.decode("utf-8-sig"), ""), delimiter=delimiter
        )
    )


def plain_xml(content: bytes) -> list[dict]:
    events = minidom.parseString(content).getElementsByTagName("event")
    return [
        {
            tag.nodeName: "".join(text.data for text in tag.childNodes)
            for tag in event.childNodes
        }
        for event in events
    ]


def plain_workbook(content: bytes) -> list[dict]:
    def read_elements(part: str, tag: str) -> list:
        document = minidom.parseString(ZipFile(io.BytesIO(content)).read(f"xl/{part}"))
        return document.getElementsByTagName(tag)

    def get_text(node) -> str:
        return node.nodeValue or "".join(map(get_text, node.childNodes))

    def parse_cell(cell) -> str:
        lookup = {"s": shared_strings, "b": ["false", "true"]}.get(
            cell.getAttribute("t")
        )
        return lookup[int(get_text(cell))] if lookup else get_text(cell)

    relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
    parts = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheet_path = parts[read_elements("workbook.xml", "sheet")[0].getAttribute("r:id")]
    shared_strings = [
        get_text(item) for item in read_elements("sharedStrings.xml", "si")
    ]
    header, *data_rows = [
        {cell.getAttribute("r")[0]: parse_cell(cell) for cell in row.childNodes}
        for row in read_elements(sheet_path, "row")
    ]
    return [
        {header.get(c): row[c] for c in row} for row in data_rows if any(row.values())
    ]


@pytest.mark.parametrize(
    "feed, job, parse",
    [
        ("customers", ingestion.read_customer_csv, partial(plain_csv, delimiter=",")),
        (
            "payments",
            ingestion.read_payment_delimited,
            partial(plain_csv, delimiter="^"),
        ),
        (
            "orders",
            ingestion.read_order_json,
            partial(json.loads, parse_int=str, parse_float=str),
        ),
        ("events", ingestion.read_event_xml, plain_xml),
        ("products", ingestion.read_product_workbooks, plain_workbook),
    ],
)
def test_readers_match_reference_parsers(spark, sample_data, feed, job, parse):
    def cast_value(text: str | None, data_type: str):
        return int(text) if text and data_type == "bigint" else text or None

    expected = []
    files = query(
        sample_data,
        f"SELECT file_path, content FROM source_files WHERE feed = '{feed}'",
    )
    for path, content in files:
        try:
            records = parse(content)
        except (ValueError, ExpatError, BadZipFile):
            continue
        columns = FEEDS[feed].columns.items()
        for record in records:
            expected.append(
                (
                    path,
                    *(
                        cast_value(record.get(name), data_type)
                        for name, data_type in columns
                    ),
                )
            )
    assert expected
    assert_same_rows(job(spark, sample_data), expected)


def test_file_check_record_counts_match_workbook_reader(spark, sample_data):
    report = ingestion.check_source_files(spark, sample_data)
    source_paths = query(sample_data, "SELECT file_path FROM source_files")
    assert_same_rows(report.select("file_path"), source_paths)
    reported_counts = report.filter("feed = 'products' AND n_records > 0").select(
        "file_path", "n_records"
    )
    products = ingestion.read_product_workbooks(spark, sample_data)
    assert_same_rows(products.groupBy("file_path").count(), reported_counts)
