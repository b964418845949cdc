"""Reading uploads: dirty dates and amounts, file checks and workbooks."""

import io
import re
import zipfile
from xml.sax.saxutils import escape

import pytest

from runoff.sources import payments as src
from runoff.sources.workbooks import ROWS, parse_workbook, read_workbooks

HEADER = ["Claim_No", "Loss_Date", "Paid_Date", "Gross_Paid", "Statutory_Class"]

# Made-up text as users type it, deliberately malformed in places.
DATES = {
    "03/04/2020": "2020-04-03",
    "3-4-2020": "2020-04-03",
    "2020-04-03": "2020-04-03",
    "3 Apr 2020": "2020-04-03",
    "April 3, 2020": "2020-04-03",
    "03042020": "2020-04-03",
    " 3.4.2020 ": "2020-04-03",
    "3 APRIL 2020": "2020-04-03",
    "12/25/2020": "2020-12-25",
    "20111012": "2011-10-12",
    "3/4/99": "1999-04-03",
    "3/4/68": "2068-04-03",
    "31/02/2020": None,
    "29/02/2021": None,
    "29/02/2024": "2024-02-29",
    "unknown": None,
    "NA": None,
    "TBA": None,
    "": None,
    None: None,
}

STRICT_OK = {"03/04/2020": "2020-04-03", "3/4/2020": "2020-04-03", " 12/1/2021 ": "2021-01-12"}

AMOUNTS = {
    "KES 1,234.50": ("1234.50", None),
    "1,234.50": ("1234.50", "1234.50"),
    "-250": ("-250.00", "-250.00"),
    "1e3": ("1000.00", "1000.00"),
    "1.234e+03": ("1234.00", "1234.00"),
    "(300)": ("300.00", None),
    "1,234.50/=": ("1234.50", None),
    " 1,234 ": ("1234.00", "1234.00"),
    "2.675": ("2.68", "2.68"),
    "0.125": ("0.12", "0.12"),
    "n/a": (None, None),
    "NA": (None, None),
    "-": (None, None),
    "": (None, None),
}


def _uploads(spark, dates=None, amounts=None):
    rows = []
    for i, d in enumerate(dates or ["01/01/2020"]):
        for j, a in enumerate(amounts or ["1"]):
            rows.append(("f.csv", 2 + i * 100 + j, "007", d, d, a, " Motor  Private "))
    return spark.createDataFrame(
        rows,
        "source_file string, line_no long, Claim_No string, Loss_Date string, Paid_Date string, "
        "Gross_Paid string, Statutory_Class string",
    )


def test_lenient_dates(spark):
    got = {
        r.line_no: (None if r.loss_date is None else r.loss_date.isoformat())
        for r in src.conform(_uploads(spark, dates=list(DATES))).collect()
    }
    assert [got[2 + i * 100] for i in range(len(DATES))] == list(DATES.values())


def test_strict_dates(spark):
    texts = [*STRICT_OK, "2020-04-03", "3 Apr 2020", "12/25/2020", "03042020", "31/02/2020"]
    out = src.conform(_uploads(spark, dates=texts), strict_dates=True).collect()
    got = {r.line_no: (None if r.loss_date is None else r.loss_date.isoformat()) for r in out}
    assert [got[2 + i * 100] for i in range(len(texts))] == [*STRICT_OK.values(), None, None, None, None, None]


def test_amounts(spark):
    df = _uploads(spark, amounts=list(AMOUNTS))
    got = {r.line_no: r for r in src.clean_amounts(df).collect()}
    for j, (lenient, strict) in enumerate(AMOUNTS.values()):
        r = got[2 + j]
        assert (None if r.gross_paid is None else str(r.gross_paid)) == lenient
        assert (None if r.gross_paid_strict is None else str(r.gross_paid_strict)) == strict


def test_class_and_claim_text(spark):
    r = src.conform(_uploads(spark)).first()
    assert r.statutory_class == "Motor  Private"
    assert r.claim_no == "007"


def test_audit_counts_and_keeps_rows(spark):
    df = _uploads(spark, dates=["03/04/2020", "unknown"], amounts=["1", "n/a"])
    conformed = src.conform(df)
    a = src.ingest_audit(conformed).first()
    assert (a.rows, a.null_loss_date, a.null_paid_date, a.null_gross_paid) == (4, 2, 2, 2)
    assert conformed.count() == 4


def test_missing_columns_are_named(spark):
    df = spark.createDataFrame([("1", "x")], "Claim_No string, Loss_Date string")
    with pytest.raises(ValueError, match="Paid_Date, Gross_Paid, Statutory_Class"):
        src.conform(df)


def test_csv_columns_bind_by_header(spark, tmp_path):
    path = tmp_path / "upload.csv"
    path.write_text(
        "Statutory_Class,Extra,Gross_Paid,Paid_Date,Loss_Date,Claim_No\n"
        'Motor,x,"1,000",01/04/2020,31/03/2020,0001\n'
    )
    r = src.read_payments(spark, str(path)).first()
    assert (r.claim_no, float(r.gross_paid), r.statutory_class) == ("0001", 1000.0, "Motor")
    assert r.loss_date.isoformat() == "2020-03-31"


def test_each_csv_file_has_its_own_column_order(spark, tmp_path):
    folder = tmp_path / "files of may"
    folder.mkdir()
    (folder / "a.csv").write_text("Claim_No,Loss_Date,Paid_Date,Gross_Paid,Statutory_Class\n01,31/03/2020,01/04/2020,100,Motor\n")
    (folder / "b.csv").write_text("Statutory_Class,Gross_Paid,Claim_No,Loss_Date,Paid_Date\nFire,200,3,31/03/2020,01/04/2020\n")
    rows = src.read_payments(spark, str(folder)).collect()
    assert sorted((r.source_file, r.claim_no, float(r.gross_paid), r.statutory_class) for r in rows) == [
        ("a.csv", "01", 100.0, "Motor"), ("b.csv", "3", 200.0, "Fire"),
    ]


def test_parquet_uploads_are_checked_and_conformed(spark, tmp_path):
    upload = spark.sql("SELECT '01' Claim_No, DATE'2020-03-31' Loss_Date, '01/04/2020' Paid_Date, 12.5 Gross_Paid, ' Motor ' Statutory_Class")
    upload.write.parquet(str(tmp_path / "good.parquet"))
    row = src.read_payments(spark, str(tmp_path / "good.parquet")).first()
    assert (row.claim_no, str(row.loss_date), str(row.paid_date), float(row.gross_paid), row.statutory_class) == ("01", "2020-03-31", "2020-04-01", 12.5, "Motor")
    upload.drop("Gross_Paid").write.parquet(str(tmp_path / "bad.parquet"))
    with pytest.raises(ValueError, match="Gross_Paid"):
        src.read_payments(spark, str(tmp_path / "bad.parquet"))


def test_current_upload_may_be_empty(spark, tmp_path):
    full = src.conform(_uploads(spark))
    with pytest.raises(ValueError, match="no conformed upload"):
        src.read_current_upload(spark, str(tmp_path))
    src.write_conformed(full, str(tmp_path))
    assert src.read_current_upload(spark, str(tmp_path)).count() == full.count() > 0
    src.write_conformed(full.limit(0), str(tmp_path))
    assert src.read_current_upload(spark, str(tmp_path)).count() == 0


def test_lines_of_other_files_are_rejected(spark):
    lines = spark.createDataFrame([("a.csv",), ("b.XLSX",), (None,)], "source_file string")
    src.require_known_files(lines)
    with pytest.raises(ValueError, match="c.pdf"):
        src.require_known_files(lines.union(spark.createDataFrame([("c.pdf",)], "source_file string")))


@pytest.mark.parametrize("name", ["upload.txt", "upload.xls"])
def test_other_file_types_are_rejected(spark, tmp_path, name):
    path = tmp_path / name
    path.write_text("x")
    with pytest.raises(ValueError):
        src.read_payments(spark, str(path))


def test_missing_amount_column_raises(spark, tmp_path):
    path = tmp_path / "upload.csv"
    path.write_text("Claim_No,Loss_Date,Paid_Date,Statutory_Class\n1,01/01/2020,01/02/2020,Motor\n")
    with pytest.raises(ValueError, match="Gross_Paid"):
        src.read_payments(spark, str(path))


def _xlsx(rows, shared=False, date1904=False):
    """A minimal workbook: first sheet, header row, then ``rows`` (text or numbers)."""
    strings = []

    def cell(ref, value):
        if value is None:
            return ""
        if isinstance(value, (int, float)):
            return f'<c r="{ref}"><v>{value}</v></c>'
        if shared:
            strings.append(value)
            return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'

    body = []
    for r, values in enumerate([HEADER, *rows], start=1):
        cells = "".join(cell(f"{chr(65 + c)}{r}", v) for c, v in enumerate(values))
        body.append(f'<row r="{r}">{cells}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {ns} {rel}>{pr}<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="worksheet"/></Relationships>',
        )
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{''.join(body)}</sheetData></worksheet>")
        if shared:
            items = "".join(f"<si><t>{escape(s)}</t></si>" for s in strings)
            zf.writestr("xl/sharedStrings.xml", f"<sst {ns}>{items}</sst>")
    return buf.getvalue()


def test_large_sheets_are_read_in_parts():
    rows = [[f"{i}", "31/03/2020", "01/04/2020", "1000", "Motor"] for i in range(2 * ROWS + 1)]
    parts = list(parse_workbook(_xlsx(rows), "large.xlsx"))
    assert [len(p) for p in parts] == [ROWS, ROWS, 1]
    assert [x for p in parts for x in zip(p["line_no"], p["Claim_No"])] == [(i + 2, f"{i}") for i in range(len(rows))]


def test_workbooks_match_csv(spark, tmp_path):
    rows = [
        ["001", "31/03/2020", "01/04/2020", "1000", "Motor"],
        ["001", "31/03/2020", "15/02/2021", "600", "Motor"],
        ["007", "05/06/2021", "05/08/2021", "9000", "Fire"],
        ["008", "12/04/2023", "12/05/2023", None, "Fire"],
    ]
    folder = tmp_path / "books"
    folder.mkdir()
    (folder / "a.xlsx").write_bytes(_xlsx(rows[:2]))
    (folder / "b.xlsx").write_bytes(_xlsx(rows[2:], shared=True))
    (folder / "notes.txt").write_text("not a workbook")
    got = sorted(
        (r.source_file, r.line_no, r.claim_no, str(r.loss_date), str(r.paid_date), r.gross_paid, r.statutory_class)
        for r in read_workbooks(spark, str(folder)).collect()
    )
    assert [g[:3] for g in got] == [("a.xlsx", 2, "001"), ("a.xlsx", 3, "001"), ("b.xlsx", 2, "007"), ("b.xlsx", 3, "008")]
    assert [float(g[5]) if g[5] is not None else None for g in got] == [1000.0, 600.0, 9000.0, None]
    assert got[0][3:5] == ("2020-03-31", "2020-04-01")


def test_workbook_amounts_are_plain_numbers_and_serial_dates(spark, tmp_path):
    rows = [
        ["1", 43921, 43922, "1,234.50", "Motor"],
        ["2", "31/03/2020", "01/04/2020", "(300)", "Motor"],
        ["3", "31/03/2020", "01/04/2020", "1.5e2", "Motor"],
    ]
    folder = tmp_path / "books"
    folder.mkdir()
    (folder / "a.xlsx").write_bytes(_xlsx(rows))
    got = {r.claim_no: r for r in read_workbooks(spark, str(folder)).collect()}
    assert got["1"].gross_paid is None and got["2"].gross_paid is None
    assert float(got["3"].gross_paid) == 150.0
    assert got["1"].loss_date.isoformat() == "2020-03-31"


def test_workbook_rows_without_numbers_count_by_position(spark, tmp_path):
    book = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(_xlsx([["1", "31/03/2020", "01/04/2020", "5", "Motor"]]))) as old, zipfile.ZipFile(book, "w") as new:
        for name in old.namelist():
            new.writestr(name, re.sub(r'<row r="\d+"', "<row", old.read(name).decode()))
    folder = tmp_path / "books"
    folder.mkdir()
    (folder / "a.xlsx").write_bytes(book.getvalue())
    row = src.read_payments(spark, str(folder)).first()
    assert (row.line_no, row.claim_no, float(row.gross_paid)) == (2, "1", 5.0)


def test_workbook_missing_header_and_legacy_files(spark, tmp_path):
    folder = tmp_path / "books"
    folder.mkdir()
    (folder / "old.xls").write_bytes(b"legacy")
    with pytest.raises(ValueError, match="xls"):
        read_workbooks(spark, str(folder))
