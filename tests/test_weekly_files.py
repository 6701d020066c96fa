"""Weekly runs from files and into folders that hold earlier runs. All rows are made up for the tests."""

from __future__ import annotations

import datetime

import pytest

from barledger.plans import rollup_report
from barledger.operators.summary import period_summary
from barledger.sources.exports import MANIFEST, read_invoice_workbooks, read_order_exports
from barledger.sources.tables import MissingColumnError, load, read_table
from barledger.sources.workbooks import write_file, write_workbook

WEEK = datetime.date(2024, 3, 4)
HEADER = "Notes,Name,Email,Paid at,Source,Lineitem quantity,Lineitem price,Subtotal,Discount Amount,Shipping,Taxes,Total,Extra"


def export(path, lines, header=HEADER):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("\r\n".join([header, *lines, ""]).encode())


@pytest.fixture
def files(tmp_path):
    export(tmp_path / "exports" / "a.csv", [
        '"He said ""hi"",\nthen left ",#1,a@x.com,2024-03-05 10:00:00 -0500,web,2,30.00,60.00,0.00,5.00,1.00,66.00,?',
        ',#1,a@x.com,,,1,3.00,,,,,,'])
    shuffled = "﻿Total,Taxes,Shipping,Discount Amount,Subtotal,Lineitem price,Lineitem quantity,Source,Paid at,Email,Name"
    export(tmp_path / "exports" / "b.csv", ["30.00,0.00,0.00,0.00,30.00,30.00,1,web,2024-03-06 10:00:00 -0500, B@x.com ,#1"], shuffled)
    head = ["Type", "Handling Fee", "Store Order Number", "Total Shipping Cost", "Packaging", "Actual Shipment Date", "Storage"]
    write_file(str(tmp_path / "invoices" / "i.xlsx"), lambda out: write_workbook(out, [
        ("Charges", [head, ["Shipment Order", 1.5, "#1", 4.25, None, datetime.datetime(2024, 3, 6, 9, 30), None],
                     ["Storage", None, None, None, None, None, 10]]), ("Other", [["Type"], ["ignored"]])]))
    return tmp_path


@pytest.fixture
def manifest(spark):
    return spark.createDataFrame([("a.csv", "001", WEEK), ("b.csv", "002", WEEK), ("i.xlsx", "001", WEEK)], MANIFEST)


def test_columns_are_found_by_header_and_text_is_kept(spark, files, manifest):
    rows = {(r.export_file, r.row_no): r for r in read_order_exports(spark, str(files / "exports"), manifest).collect()}
    assert len(rows) == 3
    first, other = rows["a.csv", 1], rows["b.csv", 1]
    assert (first.store_code, first.period_start, first.name, first.total) == ("001", WEEK, "#1", "66.00")
    assert first.notes == 'He said "hi",\nthen left ' and rows["a.csv", 2].total is None
    assert (other.store_code, other.email, other.total, other.lineitem_quantity, other.notes) == ("002", " B@x.com ", "30.00", "1", None)


def test_invoices_come_from_the_first_sheet(spark, files, manifest):
    a, b = sorted(read_invoice_workbooks(spark, str(files / "invoices"), manifest).collect(), key=lambda r: r.row_no)
    assert (a.store_code, a.type, a.store_order_number, a.handling_fee, a.packaging) == ("001", "Shipment Order", "#1", 1.5, None)
    assert a.actual_shipment_date == "2024-03-06 09:30" and (b.type, b.storage) == ("Storage", 10.0)


def test_a_missing_required_column_stops_the_run(spark, files, manifest):
    export(files / "exports" / "c.csv", ["#1"], "Name")
    with pytest.raises(Exception, match="c.csv: missing required column"):
        read_order_exports(spark, str(files / "exports"), manifest).collect()
    with pytest.raises(MissingColumnError):
        read_table(spark, load_dir(spark, files), "period_inputs")


def load_dir(spark, files) -> str:
    spark.createDataFrame([("001",)], "store_code string").write.parquet(str(files / "inputs.parquet"))
    return str(files / "inputs.parquet")


@pytest.fixture(scope="module")
def two_weeks(spark, tiny):
    tables = [load(spark, tiny, t) for t in ("order_lines", "invoice_charges", "period_inputs")]
    first, second = (r[0] for r in tables[0].select("period_start").distinct().orderBy("period_start").limit(2).collect())
    of = lambda week, stores=None: [t.where((t.period_start == week) & (t.store_code.isin(stores) if stores else t.store_code.isNotNull()))
                                    for t in tables]
    return first, second, of


def test_a_second_roll_up_counts_only_its_own_rows(spark, tiny, tmp_path):
    files, cells = load(spark, tiny, "report_files"), load(spark, tiny, "report_cells")
    good = files.where("decode_error is null and size_bytes > 0").join(
        cells.where("lower(sheet) like '%master%log%' and cell_row > 1").select("path").distinct(), "path").first().path
    run = lambda path: rollup_report.run_combined_report(
        spark, rollup_report.request_frame(spark, [path]), files, cells, str(tmp_path / "rollup")).first()
    before, after = run(good), run("reports/missing.xlsx")
    assert before.log_rows > 0 and before.written
    assert (after.files_listed, after.files_used, after.log_rows, after.statement_lines, after.written) == (1, 0, 0, 0, False)
