"""Reading sheet CSV files: quotes, line breaks, CR LF, short and long records."""

from __future__ import annotations

import os

import pytest

from curio.plans.consolidate import consolidate_uploaded
from curio.schemas import SHEET_COLUMNS
from curio.sources import sheets
from curio.sources.sheets import bad_records, read_sheet_records, read_sheets


def header() -> str:
    return ",".join(["accession_no_csv", "Image", *SHEET_COLUMNS[2:]])


def record(*cells: str, n: int = 50) -> str:
    return ",".join(list(cells) + [""] * (n - len(cells)))


def write_files(folder) -> None:
    # Made-up sheet exports: one CR LF file with quoted line breaks and a
    # short record, one LF file without a final line break and with an extra cell.
    crlf = "\r\n".join(
        [
            header(),
            record("2014-00001", "img.tif", '"film, negatives"', '"Cover says ""Guide, Ann"" \r\nline"'),
            record("", "", "", "continued"),
            "2014-00002,short",
            record("2014-00003", "", "", '"back\\""slash"'),
        ]
    ) + "\r\n"
    lf = "\n".join([header().replace("Image", "image"), record("2015-00001", '" sp "', '""', '"t\nx"', n=50) + ",extra", record("2015-00002", n=50)])
    with open(os.path.join(folder, "a.csv"), "w", newline="") as fh:
        fh.write(crlf)
    with open(os.path.join(folder, "b.csv"), "w", newline="") as fh:
        fh.write(lf)


@pytest.mark.parametrize("named", [1000, 0])
def test_read_sheets_exact_cells(spark, tmp_path, monkeypatch, named):
    monkeypatch.setattr(sheets, "NAMED_FILES", named)
    write_files(str(tmp_path))
    rows = {(r.sheet_file, r.record_no): r for r in read_sheets(spark, str(tmp_path)).collect()}
    assert sorted(rows) == [("a.csv", 1), ("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("b.csv", 1), ("b.csv", 2)]
    first = rows[("a.csv", 1)]
    assert first.object_work_type == "film, negatives"
    assert first.title_text == 'Cover says "Guide, Ann" \r\nline'
    assert rows[("a.csv", 2)].accession_no_csv is None and rows[("a.csv", 2)].title_text == "continued"
    assert rows[("a.csv", 3)].image == "short" and rows[("a.csv", 3)].sgcool_label_text is None
    assert rows[("a.csv", 4)].title_text == 'back\\"slash'
    b1 = rows[("b.csv", 1)]
    assert (b1.image, b1.object_work_type, b1.title_text) == (" sp ", None, "t\nx")


def test_bad_records(spark, tmp_path):
    write_files(str(tmp_path))
    got = sorted(tuple(r) for r in bad_records(read_sheet_records(spark, str(tmp_path))).collect())
    assert got == [("a.csv", 3, 2), ("b.csv", 1, 51)]


def test_consolidate_uploaded(spark, tmp_path):
    write_files(str(tmp_path))
    recs = {r.accession_no_csv: r for r in consolidate_uploaded(read_sheets(spark, str(tmp_path))).collect()}
    assert set(recs) == {"2014-00001", "2014-00002", "2014-00003", "2015-00001", "2015-00002"}
    assert recs["2014-00001"].title_text.endswith(" continued")


def test_carriage_returns_and_quotes_inside_records(spark, tmp_path):
    # Made-up LF file with a bare CR outside quotes, quotes inside an unquoted cell, and a long record with quoted commas.
    body = "\n".join(
        [
            header(),
            record("2015-00001", '"a, b"', '"say ""hi"""', '"two\nlines"'),
            record("2015-00002", "one\rcell", '5" disc', "x"),
            record("2015-00003", '"""a, b"""', '"c,\n,d"', '""') + ',"e,f"',
        ]
    )
    with open(tmp_path / "lf.csv", "w", newline="") as fh:
        fh.write(body + "\n")
    rows = [tuple(r)[1:7] for r in read_sheet_records(spark, str(tmp_path)).orderBy("record_no").collect()]
    assert rows == [
        (1, 50, "2015-00001", "a, b", 'say "hi"', "two\nlines"),
        (2, 50, "2015-00002", "one\rcell", '5" disc', "x"),
        (3, 51, "2015-00003", '"a, b"', "c,\n,d", None),
    ]


def test_empty_header_only_and_unterminated_files(spark, tmp_path):
    # Made-up edge files: empty, header only, last record without a line break, blank line inside.
    files = {
        "empty.csv": "",
        "header.csv": header() + "\r\n",
        "tail.csv": header() + "\n" + record("2019-00001", "x") + "\n\n" + record("2019-00002", '"y\r\nz"'),
    }
    for name, body in files.items():
        with open(tmp_path / name, "w", newline="") as fh:
            fh.write(body)
    rows = sorted((r.sheet_file, r.record_no, r.accession_no_csv, r.image) for r in read_sheets(spark, str(tmp_path)).collect())
    assert rows == [("tail.csv", 1, "2019-00001", "x"), ("tail.csv", 2, "2019-00002", "y\r\nz")]
