"""Spreadsheet (XLSX) files as Spark data: export groups of rows, decode folders.

Spark has no XLSX reader or writer, so a small codec on ``zipfile`` and
``xml.etree`` runs inside tasks: decoding reads a folder with the
``binaryFile`` source and turns each file into cell rows with ``mapInPandas``;
exporting groups rows per workbook with ``applyInPandas`` or ``applyInArrow`` and each
task writes its own files to a shared folder. Parallelism is per workbook, and
a sheet is capped at the format's row limit, so oversized groups are rejected
rather than truncated. All text is written as text cells, never as formulas.
"""

from __future__ import annotations

import datetime
import decimal
import functools
import io
import numbers
import re
import uuid
import zipfile
from urllib.parse import unquote
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}

CELL_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("sheet_no", T.IntegerType()),
    T.StructField("sheet", T.StringType()), T.StructField("cell_row", T.IntegerType()),
    T.StructField("cell_col", T.IntegerType()), T.StructField("value", T.StringType()),
])
STATUS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("sheets", T.IntegerType()), T.StructField("cells", T.LongType()),
])
DECODED_SCHEMA = T.StructType(CELL_SCHEMA.fields + [T.StructField("status", T.StringType())])


class SheetTooLarge(ValueError):
    """A sheet would exceed the spreadsheet row limit."""


# ---- encoding ------------------------------------------------------------------

@functools.cache
def column_letters(n: int) -> str:
    """1 -> 'A', 27 -> 'AA'."""
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


# Characters that XML can't hold, in any form.
_FORBIDDEN = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ud800-\udfff\ufffe\uffff]")
# Characters that can't stand in a cell as they are.
_SPECIAL = re.compile(f"[&<>\r]|{_FORBIDDEN.pattern}")
_DAY_ZERO = datetime.datetime(1899, 12, 30)

# Cell styles: 0 plain, 1 date and time, 2 date.
STYLES = (f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><styleSheet xmlns="{NS["m"]}">'
          '<fonts count="1"><font/></fonts><fills count="1"><fill/></fills><borders count="1"><border/></borders>'
          '<cellStyleXfs count="1"><xf/></cellStyleXfs><cellXfs count="3"><xf numFmtId="0"/>'
          '<xf numFmtId="22" applyNumberFormat="1"/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>')


def _text_xml(ref: str, text: str) -> str:
    if _SPECIAL.search(text):
        text = escape(_FORBIDDEN.sub("", text), {"\r": "&#13;"})
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _cell_xml(ref: str, value) -> str:
    if type(value) is str:
        return _text_xml(ref, value)
    if value is None or (isinstance(value, float) and value != value):
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, decimal.Decimal, numbers.Integral)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if isinstance(value, (float, numbers.Real)):
        return f'<c r="{ref}"><v>{float(value)!r}</v></c>'
    if isinstance(value, datetime.datetime):
        return f'<c r="{ref}" s="1"><v>{(value - _DAY_ZERO) / datetime.timedelta(days=1)!r}</v></c>'
    if isinstance(value, datetime.date):
        return f'<c r="{ref}" s="2"><v>{(value - _DAY_ZERO.date()).days}</v></c>'
    return _text_xml(ref, str(value))


def write_workbook(target, sheets) -> None:
    """Writes an XLSX file of ``[(sheet name, rows)]`` to a binary stream, row by row.

    Rows start with the header row and may be any iterable. Dates become date cells;
    characters that the format can't hold are left out.
    """
    names = [escape(n, {'"': "&quot;"}) for n, _ in sheets]
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        overrides = "".join(
            f'<Override PartName="/xl/worksheets/sheet{i}.xml" '
            f'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            for i in range(1, len(sheets) + 1))
        z.writestr("[Content_Types].xml",
                   '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                   '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
                   '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                   '<Default Extension="xml" ContentType="application/xml"/>'
                   '<Override PartName="/xl/workbook.xml" '
                   'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
                   '<Override PartName="/xl/styles.xml" '
                   'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
                   f'{overrides}</Types>')
        z.writestr("_rels/.rels",
                   f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{NS["pr"]}">'
                   '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
                   'relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        sheet_list = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>'
                             for i, n in enumerate(names, start=1))
        z.writestr("xl/workbook.xml",
                   f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><workbook xmlns="{NS["m"]}" '
                   f'xmlns:r="{NS["r"]}"><sheets>{sheet_list}</sheets></workbook>')
        kind = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
        rels = "".join(f'<Relationship Id="rId{i}" Type="{kind}/worksheet" Target="worksheets/sheet{i}.xml"/>'
                       for i in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{NS["pr"]}">{rels}'
                   f'<Relationship Id="styles" Type="{kind}/styles" Target="styles.xml"/></Relationships>')
        z.writestr("xl/styles.xml", STYLES)
        for i, (_, rows) in enumerate(sheets, start=1):
            with z.open(f"xl/worksheets/sheet{i}.xml", "w", force_zip64=True) as part:
                part.write(f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                           f'<worksheet xmlns="{NS["m"]}"><sheetData>'.encode())
                for r, row in enumerate(rows, start=1):
                    cells = "".join(_cell_xml(f"{column_letters(c)}{r}", v) for c, v in enumerate(row, start=1))
                    part.write(f'<row r="{r}">{cells}</row>'.encode())
                part.write(b"</sheetData></worksheet>")


def workbook_bytes(sheets) -> bytes:
    """The XLSX file that ``write_workbook`` writes, in memory."""
    buf = io.BytesIO()
    write_workbook(buf, sheets)
    return buf.getvalue()


def write_file(path: str, write) -> None:
    """Makes the file at ``path`` from what ``write`` puts into a binary stream.

    ``path`` may be local or a URI (``hdfs://``, ``s3://`` and so on). The content goes to a hidden
    name of its own first and is then moved. So readers never see half a file, and of several
    attempts at one task each leaves the same complete file.
    """
    store, target = fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))
    folder, name = target.rsplit("/", 1)
    store.create_dir(folder, recursive=True)
    part = f"{folder}/.{name}.{uuid.uuid4().hex}.part"
    try:
        with store.open_output_stream(part) as out:
            write(out)
        store.move(part, target)
    except BaseException:
        if store.get_file_info(part).type != fs.FileType.NotFound:
            store.delete_file(part)
        raise


# ---- decoding ------------------------------------------------------------------

_REF = re.compile(r"([A-Z]+)(\d+)")


def _col_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n


# Built-in number formats that show a date or a time of day.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), 45, 47, *range(50, 59)}


def _date_styles(z: zipfile.ZipFile, names: set) -> dict:
    """Which cell styles show dates: style number -> whether they show the time too."""
    if "xl/styles.xml" not in names:
        return {}
    root = ET.fromstring(z.read("xl/styles.xml"))
    codes = {int(f.get("numFmtId")): re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", f.get("formatCode", "")).lower()
             for f in root.findall("m:numFmts/m:numFmt", NS)}
    found = {}
    for style, xf in enumerate(root.findall("m:cellXfs/m:xf", NS)):
        number = int(xf.get("numFmtId", 0))
        if number in codes:
            if re.search("[dy]", codes[number]):
                found[style] = "h" in codes[number]
        elif number in _DATE_FORMATS:
            found[style] = number == 22
    return found


def _date_text(serial: float, with_time: bool, first_day: datetime.datetime) -> str:
    moment = first_day + datetime.timedelta(seconds=round(serial * 86400))
    if not with_time and moment.time() == datetime.time():
        return moment.strftime("%Y-%m-%d")
    return moment.strftime("%Y-%m-%d %H:%M:%S" if moment.second else "%Y-%m-%d %H:%M")


def decode_workbook(content: bytes, first_only: bool = False):
    """Sheets of an XLSX file as ``[(sheet_no, name, [(row, col, text)])]``, or its first sheet only.

    Handles shared and inline strings, numbers and booleans; empty cells are
    skipped. Numbers formatted as dates read as ``yyyy-MM-dd`` or
    ``yyyy-MM-dd HH:mm``. Raises on anything that is not a readable workbook.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")))
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        settings = wb.find("m:workbookPr", NS)
        late = settings is not None and settings.get("date1904") in ("1", "true")
        first_day = datetime.datetime(1904, 1, 1) if late else _DAY_ZERO
        dates = _date_styles(z, names)
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", NS)}
        out = []
        for no, sh in enumerate(wb.findall("m:sheets/m:sheet", NS)[:1 if first_only else None], start=1):
            target = targets.get(sh.get(f"{{{NS['r']}}}id"), "")
            target = target.lstrip("/")
            part = target if target.startswith("xl/") else f"xl/{target}"
            cells = []
            if part in names:
                for _, row in ET.iterparse(z.open(part)):
                    if row.tag != f"{{{NS['m']}}}row":
                        continue
                    for c in row.iter(f"{{{NS['m']}}}c"):
                        m = _REF.match(c.get("r", ""))
                        text = _cell_text(c, shared, dates, first_day)
                        if m and text:
                            cells.append((int(m.group(2)), _col_number(m.group(1)), text))
                    row.clear()
            out.append((no, sh.get("name"), cells))
        return out


def _cell_text(c, shared: list, dates: dict, first_day: datetime.datetime) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t"))
    v = c.find("m:v", NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind not in (None, "n"):
        return v.text
    number, style = float(v.text), int(c.get("s", 0))
    if style in dates:
        return _date_text(number, dates[style], first_day)
    return str(int(number)) if number.is_integer() and "e" not in v.text.lower() else v.text


def _decode_batches(batches):
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                sheets = decode_workbook(bytes(content))
                rows = [(path, no, name, r, c, v, "ok") for no, name, cells in sheets for r, c, v in cells]
                rows = rows or [(path, None, None, None, None, None, "no_sheet")]
            except Exception as e:
                rows = [(path, None, None, None, None, None, f"unreadable: {type(e).__name__}")]
            yield pd.DataFrame(rows, columns=[f.name for f in DECODED_SCHEMA.fields])


def workbook_files(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Path, size, time and content of the files under ``folder`` that are not empty."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(folder))


def decode_folder(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Decoded cells of every workbook under ``folder``, with a status per file.

    Each file becomes its cells with status 'ok', or one row with NULL cell
    fields and status 'empty', 'unreadable: ...' or 'no_sheet'. Files are decoded on
    executors, one file per row of the binary-file scan. That scan leaves out
    files of size 0, so the status of those comes from the file listing.
    """
    files = workbook_files(spark, folder, pattern)
    listed = spark.createDataFrame([(unquote(p),) for p in files.inputFiles()], "listed string")
    listed = listed.select(F.regexp_replace("listed", "^file:/+", "file:/").alias("path"))
    empty = listed.join(files.select("path"), "path", "left_anti").select(
        "path", *[F.lit(None).cast(f.dataType).alias(f.name) for f in CELL_SCHEMA.fields[1:]], F.lit("empty").alias("status"))
    return files.select("path", "content").mapInPandas(_decode_batches, DECODED_SCHEMA).unionAll(empty)


def decode_status(decoded: DataFrame) -> DataFrame:
    """One status row per decoded file: status, sheets and cells."""
    return decoded.groupBy("path").agg(
        F.first("status").alias("status"),
        F.count_distinct("sheet_no").cast("int").alias("sheets"),
        F.count("value").alias("cells"),
    )


# ---- exporting groups as workbooks ---------------------------------------------------

def rows_as_sheet(pdf: pd.DataFrame, columns):
    """Header plus data rows of a pandas frame, one at a time, NULLs as empty cells."""
    yield list(columns)
    for row in pdf[list(columns)].itertuples(index=False, name=None):
        yield [None if v is None or v is pd.NaT or v is pd.NA or v != v else v for v in row]


def table_as_sheet(table: pa.Table):
    """Header plus data rows of an Arrow table, one at a time."""
    yield table.column_names
    for batch in table.to_batches(max_chunksize=10_000):
        yield from zip(*(column.to_pylist() for column in batch.columns))
