"""Files as people have them: store exports (CSV) and warehouse invoices (workbooks).

Columns are found by the header of each file, so their order and unknown extra columns
don't matter. The files don't say which store and week they are for; a manifest does.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barledger.functions.dates import file_name
from barledger.sources import tables as T
from barledger.sources.workbooks import decode_workbook, workbook_files

MANIFEST = "file string, store_code string, period_start date"
ROWS_AT_ONCE = 10_000
LONGEST_FIELD = 1 << 30


def csv_rows(content: bytes) -> Iterator[list]:
    """Rows of a CSV file; line breaks and spaces inside fields are kept."""
    csv.field_size_limit(LONGEST_FIELD)
    return (row for row in csv.reader(io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline="")) if row)


def first_sheet_rows(content: bytes) -> Iterator[list]:
    """Rows of a workbook's first sheet; rows without any cell are left out."""
    sheets = decode_workbook(content, first_only=True)
    row, at = [], None
    for r, c, text in sheets[0][2] if sheets else ():
        if r != at and row:
            yield row
            row = []
        at = r
        row += [None] * (c - len(row))
        row[c - 1] = text
    if row:
        yield row


def _records(read_rows, columns: list, required: list):
    """Turns files into rows: path, row number from 1, and the text of each column; empty text is NULL."""
    names = ["path", "row_no", *columns]

    def batch(rows: list) -> pa.RecordBatch:
        kinds = [pa.string(), pa.int64(), *[pa.string()] * len(columns)]
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for path, content in zip(files.column(0), files.column(1)):
                path, rows = path.as_py(), read_rows(content.as_py())
                header = [T.column_key(h or "") for h in next(rows, [])]
                if missing := [c for c in required if c not in header]:
                    raise T.MissingColumnError(f"{path}: missing required column(s) {missing}; found {header}")
                places = [header.index(c) if c in header else None for c in columns]
                found = []
                for number, row in enumerate(rows, start=1):
                    found.append((path, number, *[row[i] or None if i is not None and i < len(row) else None for i in places]))
                    if len(found) == ROWS_AT_ONCE:
                        yield batch(found)
                        found = []
                if found:
                    yield batch(found)
    return read, ", ".join(f"`{n}` {'bigint' if n == 'row_no' else 'string'}" for n in names)


def read_csv_by_header(spark: SparkSession, folder: str, columns, required) -> DataFrame:
    """``path``, ``row_no`` and the named columns as text, of every CSV file at or under ``folder``.

    Fails if a file lacks a required column. One task reads a file, as a quoted field may hold
    line breaks anywhere.
    """
    read, schema = _records(csv_rows, list(columns), list(required))
    return workbook_files(spark, folder, "*.csv").select("path", "content").mapInArrow(read, schema)


def _of_store_weeks(records: DataFrame, manifest: DataFrame, file_col: str) -> DataFrame:
    keys = manifest.select(F.col("file").alias(file_col), "store_code", "period_start").distinct()
    return records.withColumn(file_col, file_name("path")).drop("path").join(keys, file_col)


def _inside(columns, file_col: str) -> list:
    """Columns that the file itself holds."""
    return [c for c in columns if c not in (file_col, "row_no", "store_code", "period_start")]


def read_order_exports(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """Order lines of the exports under ``folder``, with the store and week that the manifest gives each file.

    The manifest has one row per file: its name, store and week. Files that it
    doesn't name are left out.
    """
    found = read_csv_by_header(spark, folder, _inside(T.ORDER_LINES, "export_file"),
                               _inside(T.ORDER_LINES_REQUIRED, "export_file"))
    return T.conform(_of_store_weeks(found, manifest, "export_file"), T.ORDER_LINES, T.ORDER_LINES_REQUIRED, "order exports")


def read_invoice_workbooks(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """Invoice charges from the first sheet of each workbook under ``folder``; see ``read_order_exports``."""
    read, schema = _records(first_sheet_rows, _inside(T.INVOICE_CHARGES, "invoice_file"),
                            _inside(T.INVOICE_CHARGES_REQUIRED, "invoice_file"))
    found = workbook_files(spark, folder).select("path", "content").mapInArrow(read, schema)
    return T.conform(_of_store_weeks(found, manifest, "invoice_file"), T.INVOICE_CHARGES, T.INVOICE_CHARGES_REQUIRED, "invoices")
