"""Store workbooks (.xlsx) as invoice lines.

Spark has no workbook source, so each workbook file is parsed on an executor
inside ``mapInPandas``: the stored bytes are opened with ``zipfile`` and the
sheet XML is streamed with ``iterparse``. A workbook cannot be split, so
parallelism comes from spreading the files over tasks (an explicit
repartition by path that adaptive execution leaves alone).

Two modes:

* by name (:func:`scan_workbooks`) — every sheet is conformed by its own
  header to the eight canonical columns, so sheets with swapped or renamed
  columns line up;
* by position (:func:`workbook_rows_by_position`) — every sheet's rows go
  under the first sheet's header, as a plain sheet-appending converter does.
"""

from __future__ import annotations

import datetime as _dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree.ElementTree import iterparse

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from retailseg.functions import aliases as A

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = frozenset(range(14, 23)) | frozenset(range(27, 37)) | frozenset(range(45, 48)) | frozenset(range(50, 59))
_EXCEL_EPOCH = _dt.datetime(1899, 12, 30)

ROW_SCHEMA = StructType(
    [StructField("path", StringType()), StructField("sheet", StringType()), StructField("row", IntegerType())]
    + [StructField(c, StringType()) for c in A.CANONICAL]
)
ERROR_SCHEMA = StructType([StructField("path", StringType()), StructField("error", StringType())])


class WorkbookError(ValueError):
    """A workbook sheet lacks required columns or cannot be parsed."""


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref)
    n = 0
    for ch in letters.group(0) if letters else "A":
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _is_date_format(code: str) -> bool:
    text = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return bool(re.search(r"[ymdhs]", text))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    custom: dict[int, str] = {}
    styles: set[int] = set()
    in_xfs = False
    idx = 0
    for event, el in iterparse(io.BytesIO(z.read("xl/styles.xml")), events=("start", "end")):
        tag = el.tag
        if event == "start" and tag == _NS + "cellXfs":
            in_xfs = True
        elif event == "end" and tag == _NS + "cellXfs":
            in_xfs = False
        elif event == "end" and tag == _NS + "numFmt":
            custom[int(el.get("numFmtId", "0"))] = el.get("formatCode", "")
        elif event == "end" and tag == _NS + "xf" and in_xfs:
            fid = int(el.get("numFmtId", "0"))
            if fid in _DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])):
                styles.add(idx)
            idx += 1
    return styles


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out: list[str] = []
    for _, el in iterparse(io.BytesIO(z.read("xl/sharedStrings.xml"))):
        if el.tag == _NS + "si":
            out.append("".join(t.text or "" for t in el.iter(_NS + "t")))
            el.clear()
    return out


def _sheets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    rels: dict[str, str] = {}
    if "xl/_rels/workbook.xml.rels" in z.namelist():
        for _, el in iterparse(io.BytesIO(z.read("xl/_rels/workbook.xml.rels"))):
            if el.tag == _PKG_REL_NS + "Relationship":
                target = el.get("Target", "")
                target = target.lstrip("/")
                if not target.startswith("xl/"):
                    target = "xl/" + target
                rels[el.get("Id", "")] = target
    out = []
    for _, el in iterparse(io.BytesIO(z.read("xl/workbook.xml"))):
        if el.tag == _NS + "sheet":
            rid = el.get(_REL_NS + "id", "")
            out.append((el.get("name", ""), rels.get(rid, "")))
    return out


def render_number(text: str) -> str:
    """Shortest decimal text of a stored number; whole numbers have no fraction."""
    try:
        x = float(text)
    except ValueError:
        return text
    if x != x or x in (float("inf"), float("-inf")):
        return text
    if x.is_integer():
        return str(int(x))
    return repr(x)


def render_serial_date(text: str) -> str:
    """A date-styled serial day number as 'yyyy-MM-dd HH:mm:ss', rounded to the second."""
    try:
        x = float(text)
    except ValueError:
        return text
    seconds = round(x * 86400)
    return (_EXCEL_EPOCH + _dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def _sheet_rows(xml: bytes, strings: list[str], date_styles: set[int]) -> Iterator[dict[int, str]]:
    """Rows of a sheet part as {column index: rendered text}; absent cells are missing keys."""
    row: dict[int, str] | None = None
    for event, el in iterparse(io.BytesIO(xml), events=("start", "end")):
        tag = el.tag
        if event == "start" and tag == _NS + "row":
            row = {}
        elif event == "end" and tag == _NS + "c" and row is not None:
            kind = el.get("t", "n")
            ref = el.get("r")
            col = _col_index(ref) if ref else (max(row) + 1 if row else 0)
            v = el.find(_NS + "v")
            value: str | None
            if kind == "inlineStr":
                is_el = el.find(_NS + "is")
                value = "".join(t.text or "" for t in is_el.iter(_NS + "t")) if is_el is not None else None
            elif kind == "s":
                value = strings[int(v.text)] if v is not None and v.text is not None else None
            elif kind in ("str", "e"):
                value = v.text if v is not None else None
            elif kind == "b":
                value = ("TRUE" if v.text == "1" else "FALSE") if v is not None else None
            else:
                if v is None or v.text is None:
                    value = None
                elif int(el.get("s", "0")) in date_styles:
                    value = render_serial_date(v.text)
                else:
                    value = render_number(v.text)
            if value is not None:
                row[col] = value
            el.clear()
        elif event == "end" and tag == _NS + "row":
            if row is not None:
                yield row
            row = None
            el.clear()


def iter_workbook(content: bytes) -> Iterator[tuple[str, list[dict[int, str]]]]:
    """(sheet name, rows) for every sheet that has cells, in workbook order."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        date_styles = _date_styles(z)
        for name, part in _sheets(z):
            if not part or part not in z.namelist():
                continue
            rows = [r for r in _sheet_rows(z.read(part), strings, date_styles)]
            if any(rows):
                yield name, rows


def _header_texts(header: dict[int, str]) -> list[tuple[int, str]]:
    return sorted(header.items())


def sheet_header_map(path: str, sheet: str, header: dict[int, str]) -> dict[str, int]:
    """Column index of each canonical column in a sheet, resolved by header alias."""
    items = _header_texts(header)
    names = [t for _, t in items]
    found = A.resolve_headers(names, A.INVOICE_LINE_ALIASES)
    missing = [k for k, v in found.items() if v is None]
    if missing:
        raise WorkbookError(
            f"workbook {path}, sheet {sheet!r}: missing required columns {missing}; found {names}"
        )
    # the later header wins when two headers share a key
    index_of = {t: i for i, t in items}
    return {k: index_of[v] for k, v in found.items() if v is not None}


def _by_name_frames(path: str, content: bytes, batch: int = 20000) -> Iterator[pd.DataFrame]:
    out: list[tuple] = []
    for sheet, rows in iter_workbook(content):
        cols = sheet_header_map(path, sheet, rows[0])
        for i, r in enumerate(rows[1:], start=1):
            out.append((path, sheet, i) + tuple(r.get(cols[c]) for c in A.CANONICAL))
            if len(out) >= batch:
                yield pd.DataFrame(out, columns=ROW_SCHEMA.fieldNames())
                out = []
    if out:
        yield pd.DataFrame(out, columns=ROW_SCHEMA.fieldNames())


def _parse_by_name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            yield from _by_name_frames(path, bytes(content))


def _parse_by_name_quarantine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """As by-name parsing, but a failing workbook yields one error row instead of rows."""
    names = ROW_SCHEMA.fieldNames() + ["error"]
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                frames = list(_by_name_frames(path, bytes(content)))
            except Exception as e:  # a bad workbook is set aside with its message
                yield pd.DataFrame([(path,) + (None,) * (len(names) - 2) + (f"{type(e).__name__}: {e}",)], columns=names)
                continue
            for f in frames:
                f = f.copy()
                f["error"] = None
                yield f[names]


def _spread(files: DataFrame) -> DataFrame:
    n = max(1, files.sparkSession.sparkContext.defaultParallelism)
    return files.select("path", "content").repartition(n, "path")


def scan_workbooks(files: DataFrame) -> DataFrame:
    """Every sheet row of every workbook, conformed by its own sheet header.

    ``files`` has ``path`` and ``content`` (binary), as ``spark.read.format
    ("binaryFile")`` gives. Output: path, sheet, 1-based data row and the eight
    canonical columns as text. A sheet missing a required column fails the
    job with an error naming workbook, sheet and columns.
    """
    return _spread(files).mapInPandas(_parse_by_name, ROW_SCHEMA)


def scan_workbooks_quarantined(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Like :func:`scan_workbooks`, but workbooks that fail are returned apart.

    Returns (rows, errors); the parse runs once when the caller persists the
    combined result, and both outputs come from it.
    """
    schema = StructType(ROW_SCHEMA.fields + [StructField("error", StringType())])
    both = _spread(files).mapInPandas(_parse_by_name_quarantine, schema)
    rows = both.filter(F.col("error").isNull()).drop("error")
    errors = both.filter(F.col("error").isNotNull()).select("path", "error")
    return rows, errors


def read_workbook_folder(spark: SparkSession, path: str) -> DataFrame:
    """Canonical all-text invoice lines from a folder of .xlsx files."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    return scan_workbooks(files).select(*A.CANONICAL)


POSITIONAL_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("position", IntegerType()),
    StructField("cells", ArrayType(StringType())),
])


def workbook_rows_by_position(files: DataFrame) -> DataFrame:
    """Sheets appended by position under the first sheet's header.

    Output: ``path``, ``position`` (0 for the first sheet's header row, then
    1, 2, ... over the data rows of all sheets in order) and ``cells``, the
    texts of the whole row. All rows of a workbook are as wide as its widest.
    Later sheets' header rows are skipped unchecked.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                sheets = [rows for _, rows in iter_workbook(bytes(content))]
                body = [r for i, rows in enumerate(sheets) for r in (rows[1:] if i else rows)]
                width = 1 + max((c for r in body for c in r), default=-1)
                out = [(path, at, [r.get(i) for i in range(width)]) for at, r in enumerate(body)]
                if out:
                    yield pd.DataFrame(out, columns=POSITIONAL_SCHEMA.fieldNames())

    return _spread(files).mapInPandas(parse, POSITIONAL_SCHEMA)


ALIAS_SCHEMA = StructType(
    [StructField("source", StringType()), StructField("canonical", StringType()), StructField("header", StringType())]
)


def _sheet_aliases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            for sheet, rows in iter_workbook(bytes(content)):
                names = [t for _, t in _header_texts(rows[0])]
                found = A.resolve_headers(names, A.INVOICE_LINE_ALIASES)
                out += [(f"{path}#{sheet}", c, found[c]) for c in A.CANONICAL]
        if out:
            yield pd.DataFrame(out, columns=ALIAS_SCHEMA.fieldNames())


def workbook_header_aliases(files: DataFrame) -> DataFrame:
    """Per non-empty sheet ('<path>#<sheet>') and canonical column, the header supplying it.

    The header is null where no candidate is present; resolution runs on the
    executors next to the workbook bytes.
    """
    return _spread(files).mapInPandas(_sheet_aliases, ALIAS_SCHEMA)
