"""Command line: ``python -m barledger weekly ...`` or ``python -m barledger rollup ...``.

weekly  builds ledger, statement and one report workbook per store and week
        from order exports and warehouse invoices.
rollup  combines saved report workbooks, given in order, into one statement.

Paths are read as given (local, HDFS, object store); outputs go under --out.
Nothing is asked interactively.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import functions as F

from barledger.plans import ingest, rollup_report, weekly
from barledger.session import build_session
from barledger.sources.tables import PERIOD_INPUTS, REPORT_CELLS, REPORT_FILES, read_table
from barledger.sources.workbooks import decode_folder, decode_status


def _period_inputs(spark, args):
    if args.inputs:
        return read_table(spark, args.inputs, "period_inputs")
    return spark.createDataFrame([], ", ".join(f"`{c}` {t}" for c, t in PERIOD_INPUTS.items()))


def _weekly(spark, args):
    if args.manifest:
        named = spark.read.parquet(args.manifest) if args.manifest.endswith(".parquet") else spark.read.csv(args.manifest, header=True)
        manifest = named.select("file", "store_code", F.col("period_start").cast("date"))
        return weekly.run_from_files(spark, args.orders, args.invoices, manifest, _period_inputs(spark, args), args.out)
    ol = read_table(spark, args.orders, "order_lines")
    ic = read_table(spark, args.invoices, "invoice_charges")
    return weekly.run_period_report(spark, ol, ic, _period_inputs(spark, args), args.out)


def _orders(spark, args):
    return ingest.store_orders_log(spark, read_table(spark, args.orders, "order_lines"), args.out)


def _uri(path: str) -> str:
    """A local path in the form the binary-file scan reports ('file:/...'); URIs pass unchanged."""
    return path if ":" in path.split("/", 1)[0] else "file:" + os.path.abspath(path)


def _rollup(spark, args):
    decoded = decode_folder(spark, args.reports).cache()
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
               .option("recursiveFileLookup", "true").load(args.reports)
               .select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at")))
    errors = decode_status(decoded).select(
        "path", F.when(F.col("status").startswith("unreadable"), F.col("status")).alias("decode_error"))
    # The scan behind the listing leaves out files of size 0; the statuses cover them.
    files = errors.join(listing, "path", "left").na.fill(0, ["size_bytes"]).select(*REPORT_FILES)
    cells = decoded.filter(F.col("status") == "ok").select(*REPORT_CELLS)
    request = rollup_report.request_frame(spark, [_uri(p) for p in args.paths])
    return rollup_report.run_combined_report(spark, request, files, cells, args.out)


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="barledger")
    sub = p.add_subparsers(dest="command", required=True)
    w = sub.add_parser("weekly", help="weekly ledger, statement and report workbooks")
    w.add_argument("--orders", required=True, help="order export table (Parquet or CSV with header)")
    w.add_argument("--invoices", required=True, help="warehouse invoice table (Parquet or CSV with header)")
    w.add_argument("--inputs", help="typed weekly inputs table")
    w.add_argument("--manifest", help="table of file, store_code and period_start; --orders and --invoices are then folders "
                                      "of store exports (CSV) and invoice workbooks as downloaded")
    w.add_argument("--out", required=True, help="output folder")
    o = sub.add_parser("orders", help="order log of exports whose invoices have not arrived yet")
    o.add_argument("--orders", required=True, help="order export table (Parquet or CSV with header)")
    o.add_argument("--out", required=True, help="output folder")
    r = sub.add_parser("rollup", help="combine saved report workbooks")
    r.add_argument("--reports", required=True, help="folder holding the saved report workbooks")
    r.add_argument("--out", required=True, help="output folder")
    r.add_argument("paths", nargs="+", help="report workbook paths, in the order to combine them")
    p.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = p.parse_args(argv)
    spark = build_session(args.master)
    result = {"weekly": _weekly, "orders": _orders, "rollup": _rollup}[args.command](spark, args)
    result.show(50, truncate=False)


if __name__ == "__main__":
    main()
