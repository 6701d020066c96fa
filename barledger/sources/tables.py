"""Declared schemas of the ledger's input tables and their readers.

Inputs are read with their declared types and checked for required columns
before any job runs, so a renamed or missing column fails early with a clear
message instead of producing silently empty results. Parquet tables are read
directly (the scan prunes columns and takes pushed-down filters); CSV files
are read by the header of each file with every declared column as text, then cast.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

S, L, I, D, DT, TS = "string", "bigint", "int", "double", "date", "timestamp"

# Store order export, one row per order line, numbers kept as exported text.
ORDER_LINES = {
    "export_file": S, "row_no": L, "store_code": S, "period_start": DT, "id": L,
    "name": S, "email": S, "financial_status": S, "paid_at": S, "created_at": S,
    "source": S, "lineitem_quantity": S, "lineitem_name": S, "lineitem_sku": S,
    "lineitem_price": S, "lineitem_fulfillment_status": S, "subtotal": S,
    "discount_amount": S, "shipping": S, "taxes": S, "total": S, "billing_name": S,
    "shipping_city": S, "shipping_zip": S, "shipping_province": S, "notes": S,
}
ORDER_LINES_REQUIRED = (
    "export_file", "row_no", "store_code", "period_start", "name", "email", "paid_at",
    "source", "lineitem_quantity", "lineitem_price", "subtotal", "discount_amount",
    "shipping", "taxes", "total",
)

# Warehouse invoice, one row per charge.
INVOICE_CHARGES = {
    "invoice_file": S, "row_no": L, "store_code": S, "period_start": DT, "type": S,
    "store_order_number": S, "order_code": S, "actual_shipment_date": S,
    "total_quantity": D, "total_price": D, "custom_discount": D, "total_tax": D,
    "description": S, "handling_fee": D, "total_shipping_cost": D, "packaging": D,
    "ltl_freight": D, "label_fee": D, "receiving": D, "returns": D, "storage": D,
}
INVOICE_CHARGES_REQUIRED = (
    "invoice_file", "row_no", "store_code", "period_start", "type", "store_order_number",
    "handling_fee", "total_shipping_cost", "packaging",
)
# Optional invoice columns are filled with NULL when a layout lacks them.

# Numbers typed in per store and week, as text.
PERIOD_INPUTS = {
    "store_code": S, "period_start": DT, "payment_processing_fee": S,
    "starting_inventory": S, "pos_bars": S, "tot_pos_bars": S,
}
PERIOD_INPUTS_REQUIRED = ("store_code", "period_start")

# Who each sample shipment went to.
SAMPLE_RECIPIENTS = {"order_code": S, "store_code": S, "recipient_email": S}
SAMPLE_RECIPIENTS_REQUIRED = tuple(SAMPLE_RECIPIENTS)

# Decoded non-empty cells of saved report workbooks.
REPORT_CELLS = {"path": S, "sheet_no": I, "sheet": S, "cell_row": I, "cell_col": I, "value": S}
REPORT_CELLS_REQUIRED = tuple(REPORT_CELLS)

# Listing of report workbooks.
REPORT_FILES = {"path": S, "size_bytes": L, "modified_at": TS, "decode_error": S}
REPORT_FILES_REQUIRED = ("path", "size_bytes")

# Roll-ups users asked for: ordered report paths per request.
ROLLUP_REQUESTS = {"request_id": L, "file_no": I, "path": S}
ROLLUP_REQUESTS_REQUIRED = tuple(ROLLUP_REQUESTS)

SCHEMAS = {
    "order_lines": (ORDER_LINES, ORDER_LINES_REQUIRED),
    "invoice_charges": (INVOICE_CHARGES, INVOICE_CHARGES_REQUIRED),
    "period_inputs": (PERIOD_INPUTS, PERIOD_INPUTS_REQUIRED),
    "sample_recipients": (SAMPLE_RECIPIENTS, SAMPLE_RECIPIENTS_REQUIRED),
    "report_cells": (REPORT_CELLS, REPORT_CELLS_REQUIRED),
    "report_files": (REPORT_FILES, REPORT_FILES_REQUIRED),
    "rollup_requests": (ROLLUP_REQUESTS, ROLLUP_REQUESTS_REQUIRED),
}


class MissingColumnError(ValueError):
    """A required input column is absent."""


def column_key(header: str) -> str:
    """Column name of a header as exported: 'Lineitem quantity' is 'lineitem_quantity'."""
    return re.sub("[^a-z0-9]+", "_", header.strip().lower()).strip("_")


def conform(df: DataFrame, columns: dict, required, table: str = "input") -> DataFrame:
    """Select the declared columns with their types.

    Column names are matched ignoring case, spaces and punctuation. A missing
    required column raises; a missing optional column becomes a typed NULL.
    """
    by_key = {column_key(c): c for c in df.columns}
    missing = [c for c in required if c.lower() not in by_key]
    if missing:
        raise MissingColumnError(f"{table}: missing required column(s) {missing}; found {df.columns}")
    out = []
    for name, typ in columns.items():
        src = by_key.get(name.lower())
        if src is None:
            out.append(F.lit(None).cast(typ).alias(name))
        elif dict(df.dtypes)[src] == typ:
            # An alias that changes nothing can keep two uses of a table from sharing a shuffle.
            out.append(F.col(f"`{src}`") if src == name else F.col(f"`{src}`").alias(name))
        else:
            out.append(F.col(f"`{src}`").try_cast(typ).alias(name))
    return df.select(*out)


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one input table from Parquet or headed CSV, typed and validated."""
    columns, required = SCHEMAS[table]
    if path.lower().endswith(".parquet"):
        return conform(spark.read.parquet(path), columns, required, table)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).inputFiles()
    if any(f.lower().endswith(".csv") for f in files):
        from barledger.sources.exports import read_csv_by_header

        return conform(read_csv_by_header(spark, path, columns, required), columns, required, table)
    return conform(spark.read.parquet(path), columns, required, table)


def table_path(data_dir: str, table: str) -> str:
    """Location of a table inside a data folder: '<dir>/<table>.parquet'."""
    return os.path.join(data_dir, f"{table}.parquet")


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table`` from the data folder ``data_dir``."""
    return read_table(spark, table_path(data_dir, table), table)
