"""End-to-end roll-up: scan the listed workbooks, combine logs and statements, write one workbook per request.

Every listed path gets a status; only readable workbooks are combined, so a
missing, empty or broken file is skipped instead of failing the run. The
combined log and statement are written as tables partitioned by request and
read back once for both the workbooks and the per-request counts.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barledger.functions.text import escape_formula
from barledger.operators import reports, rollup
from barledger.rules import MAX_SHEET_DATA_ROWS
from barledger.session import checkpointed
from barledger.sources.workbooks import SheetTooLarge, rows_as_sheet, write_file, write_workbook

LOG_SHEET = "Master Log"
SUMMARY_SHEET = "Financial Summary"
LOG_SHEET_HEADER = ["source_period_report"] + rollup.LOG_SHEET_COLUMNS

REPORT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("files_listed", T.LongType()),
    T.StructField("files_used", T.LongType()), T.StructField("log_rows", T.LongType()),
    T.StructField("statement_lines", T.LongType()), T.StructField("written", T.BooleanType()),
])
SHEETS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("sheet_no", T.IntegerType()), T.StructField("sheet", T.StringType()),
    T.StructField("data_rows", T.LongType()),
])


def request_frame(spark: SparkSession, paths, request_id: int = 1) -> DataFrame:
    """A roll-up request from an ordered list of workbook paths (the command-line form)."""
    return spark.createDataFrame([(request_id, i, p) for i, p in enumerate(paths, start=1)],
                                 "request_id bigint, file_no int, path string")


def combined_file_name(request_id) -> str:
    return f"Combined_Report_{request_id}.xlsx"


def _export_request(out_dir: str):
    def export(key, log_pdf, st_pdf):
        (request_id,) = key
        if len(log_pdf) > MAX_SHEET_DATA_ROWS:
            raise SheetTooLarge(f"request {request_id}: {len(log_pdf)} log rows exceed one sheet")
        sheets, out = [], []
        name = combined_file_name(request_id)
        if len(log_pdf):
            log_pdf = log_pdf.sort_values(["file_no", "sheet_row"])
            sheets.append((LOG_SHEET, rows_as_sheet(log_pdf, LOG_SHEET_HEADER)))
            out.append((request_id, name, len(sheets), LOG_SHEET, len(log_pdf)))
        if len(st_pdf):
            st = st_pdf.sort_values("line_no")
            sheets.append((SUMMARY_SHEET, rows_as_sheet(st, ["Metric", "Value", "Note"])))
            out.append((request_id, name, len(sheets), SUMMARY_SHEET, len(st)))
        if sheets:
            write_file(os.path.join(out_dir, name), lambda out: write_workbook(out, sheets))
        return pd.DataFrame(out, columns=[f.name for f in SHEETS_SCHEMA.fields])
    return export


def run_combined_report(spark: SparkSession, rollup_requests: DataFrame, report_files: DataFrame,
                        report_cells: DataFrame, out_dir: str) -> DataFrame:
    """Writes the combined log, statement and one workbook per request under ``out_dir``.

    Returns one row per request: paths listed, paths used, combined log rows,
    statement lines and whether a workbook was written. ``report_status`` has the
    status of every listed path. A request whose log would not fit in one sheet
    gets no workbook and is listed with its row count under
    ``workbook_rejections``; the others go on, and rows are never cut.
    """
    choice = reports.report_sheet_choice_full(report_cells)
    status = checkpointed(reports.report_scan_status(rollup_requests, report_files, report_cells))
    status.write.mode("overwrite").parquet(os.path.join(out_dir, "report_status"))
    metrics = reports.report_metrics(reports.report_metric_map(report_cells, choice))
    usable = checkpointed(rollup.usable_reports(status, metrics, reports.report_periods(choice)))
    inv, pos = rollup.rollup_inventory(usable), rollup.rollup_pos(usable)
    statement = rollup.combined_statement(rollup.rollup_financials(usable), inv, pos,
                                          rollup.rollup_checks(inv, pos))

    log_path, st_path = os.path.join(out_dir, "combined_log"), os.path.join(out_dir, "combined_statement")
    found = rollup.combined_log(status, rollup.saved_log_rows(report_cells, choice))
    # Only partitions that are written get replaced, so each request gets a row of NULLs, left out when
    # reading: a request without readable reports must not keep the rows of an earlier run.
    requests = checkpointed(status.select("request_id").distinct())

    def replaced(df: DataFrame, path: str, number: str) -> DataFrame:
        marks = requests.select(*[F.col("request_id").cast(f.dataType) if f.name == "request_id" else
                                  F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema])
        (df.unionByName(marks).hint("rebalance", "request_id").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("request_id").parquet(path))
        return spark.read.schema(df.schema).parquet(path).where(F.col(number).isNotNull()).join(requests, "request_id", "left_semi")
    log, st = replaced(found, log_path, "file_no"), replaced(statement, st_path, "line_no")

    log_rows = log.groupBy("request_id").agg(F.count(F.lit(1)).alias("log_rows"))
    rejected_path = os.path.join(out_dir, "workbook_rejections")
    log_rows.filter(F.col("log_rows") > MAX_SHEET_DATA_ROWS).write.mode("overwrite").parquet(rejected_path)
    rejected = spark.read.parquet(rejected_path).select("request_id", F.lit(True).alias("rejected"))

    labels = st.join(rejected, "request_id", "left_anti").select("request_id", "line_no", escape_formula("Metric").alias("Metric"), "Value",
                       escape_formula("Note").alias("Note"))
    sheets = (log.join(rejected, "request_id", "left_anti").select("request_id", "file_no", "sheet_row", *LOG_SHEET_HEADER).groupBy("request_id")
              .cogroup(labels.groupBy("request_id"))
              .applyInPandas(_export_request(os.path.join(out_dir, "workbooks")), SHEETS_SCHEMA))
    sheets.write.mode("overwrite").parquet(os.path.join(out_dir, "workbook_sheets"))

    listed = status.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("files_listed"),
        F.count(F.when(F.col("status") == "ok", 1)).alias("files_used"))
    lines = st.groupBy("request_id").agg(F.count(F.lit(1)).alias("statement_lines"))
    j = listed.join(log_rows, "request_id", "left").join(lines, "request_id", "left").join(rejected, "request_id", "left")
    lr, sl = F.coalesce("log_rows", F.lit(0)), F.coalesce("statement_lines", F.lit(0))
    return j.select(F.col("request_id").cast("bigint"), F.col("files_listed").cast("bigint"),
                    F.col("files_used").cast("bigint"), lr.cast("bigint").alias("log_rows"),
                    sl.cast("bigint").alias("statement_lines"), ((lr + sl > 0) & F.col("rejected").isNull()).alias("written"))
