"""Reading a folder of ``.xlsx`` payment workbooks in parallel.

There is no Spark Excel source, so each workbook is read by one task: Spark lists and
loads the files (``binaryFile``), and ``mapInPandas`` unpacks each one with the
standard library (``zipfile`` and ``xml.etree``).  Only the first sheet is read, its
first row giving the headers.  Shared and inline strings, skipped cells and numeric
date serials (1900 and 1904 date systems) are handled.  The text is then conformed
like a CSV upload, except that amounts must be plain numbers.
"""

from __future__ import annotations

import datetime as _dt
import io
import re
import sys
import zipfile
from collections.abc import Iterator
from itertools import islice
from typing import IO
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runoff.sources.payments import REQUIRED, conform

# Ship the parser inside the task closure, so executors need not install this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
#: Rows of a sheet that are held at once.
ROWS = 10_000
_DATE_HEADERS = ("Loss_Date", "Paid_Date")
_TEXT_COLUMNS = (*REQUIRED, "Remarks")
_SCHEMA = "source_file string, line_no bigint, " + ", ".join(f"{c} string" for c in _TEXT_COLUMNS)


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node: ElementTree.Element | None) -> str:
    if node is None:
        return ""
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _serial_to_iso(value: str, date1904: bool) -> str:
    try:
        serial = float(value)
    except ValueError:
        return value
    epoch = _dt.date(1904, 1, 1) if date1904 else _dt.date(1899, 12, 30)
    return (epoch + _dt.timedelta(days=int(serial))).isoformat()


def _rows(sheet: IO[bytes], shared: list[str]) -> Iterator[tuple[int, dict[int, tuple[str, str]]]]:
    """Each row's number and its cells' kinds and values, by column; rows that were read are forgotten."""
    r, data = 0, None
    for event, row in ElementTree.iterparse(sheet, ("start", "end")):
        if event == "start":
            data = row if row.tag == f"{{{_NS['m']}}}sheetData" else data
            continue
        if row.tag != f"{{{_NS['m']}}}row":
            continue
        r = int(row.get("r") or r + 1)
        cells = {}
        for pos, c in enumerate(row.findall("m:c", _NS)):
            ref = c.get("r")
            idx = _col_index(ref) if ref else pos
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            if kind == "s":
                value = shared[int(v.text)] if v is not None else ""
            elif kind == "inlineStr":
                value = _text(c.find("m:is", _NS))
            else:
                value = v.text if v is not None and v.text is not None else ""
            cells[idx] = (kind, value)
        yield r, cells
        data.clear()


def parse_workbook(content: bytes, name: str) -> Iterator[pd.DataFrame]:
    """Rows of the first sheet of one workbook, as text under the file's headers, ROWS at a time."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
        pr = wb.find("m:workbookPr", _NS)
        date1904 = pr is not None and pr.get("date1904") in ("1", "true")
        first = wb.find("m:sheets/m:sheet", _NS)
        rid = first.get(f"{{{_NS['r']}}}id")
        rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("rel:Relationship", _NS) if r.get("Id") == rid)
        sheet_path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        with zf.open(sheet_path) as sheet:
            rows = _rows(sheet, shared)
            # Rows come in the order of their numbers.
            number, header_row = next(rows, (0, {}))
            headers = {idx: val for idx, (_, val) in header_row.items()} if number == 1 else {}
            missing = [h for h in REQUIRED if h not in headers.values()]
            if missing:
                raise ValueError(f"{name}: missing required column(s): {', '.join(missing)}")
            where = {h: idx for idx, h in headers.items() if h in _TEXT_COLUMNS}
            while part := list(islice(rows, ROWS)):
                out = {"source_file": [name] * len(part), "line_no": [r for r, _ in part]} | {c: [] for c in _TEXT_COLUMNS}
                for _, cells in part:
                    for col in _TEXT_COLUMNS:
                        kind, value = cells.get(where.get(col), ("", None))
                        if col in _DATE_HEADERS and kind == "n" and value:
                            value = _serial_to_iso(value, date1904)
                        out[col].append(value)
                yield pd.DataFrame(out)


def _parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield from parse_workbook(bytes(content), path.rsplit("/", 1)[-1])


def workbook_text(spark: SparkSession, path: str) -> DataFrame:
    """Every data row of every ``.xlsx`` workbook under ``path``, as text.

    Legacy ``.xls`` files under ``path`` are rejected; other files are not read.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
    legacy = listing.where(F.lower("path").endswith(".xls")).limit(1).collect()
    if legacy:
        raise ValueError(f"{legacy[0]['path']}: legacy .xls workbooks are not supported; save the file as .xlsx")
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content")
    )
    return files.mapInPandas(_parse_files, _SCHEMA)


def read_workbooks(spark: SparkSession, path: str, strict_dates: bool = False) -> DataFrame:
    """Conformed payments from a folder (or a single file) of ``.xlsx`` workbooks."""
    return conform(workbook_text(spark, path), strict_dates=strict_dates, strict_amounts=True)
