"""Saved reports and their roll-ups, on small workbooks whose answers are worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from barledger import jobs
from barledger.functions.text import with_amount
from barledger.operators import reports

WEEK_1 = "reports/st-001/report_2024-01-01_to_2024-01-07.xlsx"
WEEK_2 = "reports/st-001/second week.xlsx"
UNDATED = "reports/st-002/notes.xlsx"
LOG_ONLY = "reports/st-002/log_2024-02-31_to_2024-03-03.xlsx"

# Every check holds in this statement: 168 + 14 + 3 = 185, 1000 - 185 = 815, 40 - 3 = 37 and 815 - 40 = 775.
STATEMENT_1 = [
    ("Metric", "Value"), ("Revenue", "$1,000.00"), ("+ Shipping collected", " 50 "), ("Gross Revenue", "1050"),
    ("+ Taxes Collected", "20"), ("- COGS", "(200.00)"), ("- Total 3PL Costs", "-100"), ("Gross Profit", "750"),
    ("Gross Margin", "71.4%"), ("Starting Inventory (bars)", "1,000"), ("Cases Sold/Sent Out This Period", "1"),
    ("Boxes Sold/Sent Out This Period", "2"), ("Single Bars Sold/Sent Out This Period", "3"),
    ("Case Bars Sold", "168"), ("+ Box Bars Sold", "14"), ("Total Inventory Sold (bars)", "185"),
    ("Ending Inventory (bars)", "815"), ("Total POS Bars that were given to sales members", "40"),
    ("Bars outstanding (POS)", "37"), ("Bars left at 3PL", "775")]
# Older labels without "this period"; a value under a repeated label counts from its last row.
STATEMENT_2 = [
    ("Metric", "Value"), ("Revenue", "400"), ("Shipping collected", "10"), ("Gross Revenue", "510"), ("Taxes", "5.5"),
    ("COGS", "-100"), ("3PL", "-50"), ("Gross Profit", "360"), ("Starting Inventory", "800"), ("Boxes Sold", "1"),
    ("Single Bars Sold", "2.9"), ("Box Bars Sold", "7"), ("Total Inventory Sold", "10"), ("Ending Inventory", "790"),
    ("Total POS Bars", "40"), ("Bars outstanding", "27"), ("Bars left at 3PL", "750"), (" REVENUE ", "500")]


def sheet(path, number, name, rows):
    """Cells of a sheet; None leaves a cell out."""
    return [(path, number, name, r, c, value) for r, row in enumerate(rows, 1) for c, value in enumerate(row, 1)
            if value is not None]


LOG_1 = [(" Order_ID", "email", "BOX_OR_BAR_OR_CASE", "total", "exclude_from_bars_sold"),
         ("#1", "a@example.com", "box", "21.00", "False"), ("#1", None, "bar", "3.00", "False"), (None, "b@example.com", None, "4"),
         (None, None, None, "5")]
LOG_OLD = [("order_id", "box_or_bar"), ("#9", "case"), (None, None), ("#1", "bar")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two dated reports, an undated one, one with a log only, and files that can't be read."""
    cells = (sheet(WEEK_1, 1, "Master Log", LOG_1) + sheet(WEEK_1, 2, "Financial Summary", STATEMENT_1)
             + sheet(WEEK_2, 1, "financial summary 2024-01-08_to_2024-01-14", STATEMENT_2)
             + sheet(WEEK_2, 2, "Financial Summary (copy)", [("Metric", "Value"), ("Revenue", "9")])
             + sheet(UNDATED, 3, "Sheet3", [("value", "a metric"), ("100", "Gross revenue"), ("-5", "Bars left at 3PL"), ("n/a", "Taxes")])
             + sheet(LOG_ONLY, 4, "log (master)", LOG_OLD))
    files = [(p, 10, None, None) for p in (WEEK_1, WEEK_2, UNDATED, LOG_ONLY, "no sheet.xlsx")]
    files += [("empty.xlsx", 0, None, None), ("broken.xlsx", 10, None, "not a workbook")]
    asked = {1: [WEEK_2, WEEK_1, "gone.xlsx", WEEK_1, UNDATED], 2: [WEEK_1],
             3: ["empty.xlsx", "broken.xlsx", "no sheet.xlsx", LOG_ONLY]}
    out = tmp_path_factory.mktemp("reports")
    for name, rows, schema in [
            ("report_cells", cells, "path string, sheet_no int, sheet string, cell_row int, cell_col int, value string"),
            ("report_files", files, "path string, size_bytes long, modified_at timestamp, decode_error string"),
            ("rollup_requests", [(r, n, p) for r, paths in asked.items() for n, p in enumerate(paths, 1)],
             "request_id long, file_no int, path string")]:
        spark.createDataFrame(rows, schema).write.parquet(str(out / f"{name}.parquet"))
    return str(out)


@pytest.fixture
def run(spark, folder):
    """Rows of a job as tuples, in order."""
    def rows(job, *columns):
        found = job(spark, folder)
        return sorted((tuple(r) for r in (found.select(*columns) if columns else found).collect()), key=str)
    return rows


def test_status_of_every_listed_file(run):
    found = {(r, n): s for r, n, _, s in run(jobs.report_scan_status)}
    assert found == {(1, 1): "ok", (1, 2): "ok", (1, 3): "missing", (1, 4): "ok", (1, 5): "ok", (2, 1): "ok",
                     (3, 1): "empty", (3, 2): "unreadable", (3, 3): "no_sheet", (3, 4): "ok"}


def test_sheets_are_chosen_by_name_then_content(run):
    assert run(jobs.report_sheet_choice) == sorted([
        (WEEK_1, 1, 2, 2), (WEEK_2, None, 1, 1), (UNDATED, None, None, 3), (LOG_ONLY, 4, None, None)], key=str)


def test_periods_come_from_sheet_then_file_and_must_be_real_dates(run):
    assert run(jobs.report_periods) == sorted([
        (WEEK_1, date(2024, 1, 1), date(2024, 1, 7), "01/01/24-01/07/24"),
        (WEEK_2, date(2024, 1, 8), date(2024, 1, 14), "01/08/24-01/14/24"),
        (UNDATED, None, None, "notes.xlsx"), (LOG_ONLY, None, None, "log_2024-02-31_to_2024-03-03.xlsx")], key=str)


def test_labels_and_amounts(run):
    found = {(p, k): (n, v) for p, k, n, v in run(jobs.report_metric_map)}
    assert found[WEEK_1, "revenue"] == (2, 1000.0)
    assert found[WEEK_1, "'+ shipping collected"] == (3, 50.0)
    assert found[WEEK_1, "'- cogs"] == (6, -200.0)
    assert found[WEEK_1, "gross margin"] == (9, pytest.approx(0.714))
    assert found[WEEK_2, "revenue"] == (2, 500.0)  # first row, last value
    assert found[UNDATED, "taxes"] == (4, None)
    assert found[UNDATED, "gross revenue"] == (2, 100.0)  # columns in the other order
    assert len(found) == 19 + 16 + 3


def test_metrics_by_keyword_rules(run):
    found = {r[0]: r[1:] for r in run(jobs.report_metrics)}
    assert found == {
        WEEK_1: (1000, 50, 1050, 20, -200, -100, 750, 1000, 1, 2, 3, 168, 14, 3, 185, 815, 40, 3, 37, 775),
        WEEK_2: (500, 10, 510, 5.5, -100, -50, 360, 800, None, 1, 2.9, None, 7, 2.9, 10, 790, 40, 2.9, 27, 750),
        UNDATED: (None, None, 100, None, None, -5, *[None] * 13, -5)}  # the only label with "3pl" gives both


def test_label_catalogue_counts_reports_and_values(run):
    found = {r[0]: r[1:] for r in run(jobs.report_label_catalog)}
    assert found["gross revenue"] == (3, 3, 2, 4)
    assert found["taxes"] == (2, 1, 4, 5)


def test_gross_checks(run):
    assert run(jobs.report_gross_checks) == sorted([
        (WEEK_1, True, True, 750 / 1050), (WEEK_2, True, True, 360 / 510), (UNDATED, False, False, None)], key=str)


def test_gross_checks_fail_on_wrong_sums(spark):
    rows = [("a", 10.0, 1.0, 12.0, -2.0, -1.0, 9.0), ("b", 10.0, 1.0, 11.0, -2.0, -1.0, 9.0), ("c", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)]
    metrics = spark.createDataFrame(rows, "path string, revenue double, shipping_collected double, gross_revenue double, "
                                          "cogs double, threepl_costs double, gross_profit double")
    assert [tuple(r) for r in reports.report_gross_checks(metrics).orderBy("path").collect()] == [
        ("a", False, True, 0.75), ("b", True, False, 9 / 11), ("c", True, True, None)]


def test_reports_are_ordered_by_period_then_place(run):
    assert run(jobs.rollup_report_order, "request_id", "position", "file_no") == [
        (1, 1, 2), (1, 2, 4), (1, 3, 1), (1, 4, 5), (2, 1, 1)]


def test_financial_sums(run):
    first, second = run(jobs.rollup_financials)
    assert first == (1, 4, 2500, 110, 2710, 45.5, -500, -255, 1860, pytest.approx(1860 / 2710))
    assert second == (2, 1, 1000, 50, 1050, 20, -200, -100, 750, pytest.approx(750 / 1050))


def test_stock_opens_with_the_first_report_and_closes_with_the_last(run):
    assert run(jobs.rollup_inventory) == [(1, 1000, 2, 5, 8, 336, 35, 8, 380, 790), (2, 1000, 1, 2, 3, 168, 14, 3, 185, 815)]


def test_sales_team_balances_are_the_last_report_s(run):
    assert run(jobs.rollup_pos) == [(1, pytest.approx(8.9), 0, 0, 0, -5), (2, 3, 40, 37, 815, 775)]


def test_checks_fail_with_a_note_and_pass_without(run):
    found = {(r, c): (expected, actual, diff, ok, note is not None)
             for r, c, expected, actual, diff, ok, note in run(jobs.rollup_checks)}
    assert found == {
        (1, "bars_sum"): (380, 379, -1, False, True), (1, "inventory_balance"): (790, 620, -170, False, True),
        (1, "pos_balance"): (0, pytest.approx(-8.9), pytest.approx(-8.9), False, True),
        (1, "warehouse_balance"): (-5, 0, 5, False, True), (1, "negative_stock"): (0, -5, -5, False, True),
        (2, "bars_sum"): (185, 185, 0, True, False), (2, "inventory_balance"): (815, 815, 0, True, False),
        (2, "pos_balance"): (37, 37, 0, True, False), (2, "warehouse_balance"): (775, 775, 0, True, False),
        (2, "negative_stock"): (0, 775, 775, True, False)}


def test_stock_gaps_between_consecutive_reports(run):
    assert run(jobs.report_chain_gaps) == [(1, 1, 4, 800, 815, -15), (1, 4, 2, 1000, 815, 185)]


def test_combined_statement_lines(run):
    rows = run(jobs.combined_statement)
    values = {(r, n): v for r, n, _, v, _ in rows if v is not None}
    lines = [2, 3, 5, 6, 7, 8, 10, 11, 14, 16, 17, 18, 20, 21, 22, 24, 26, 27, 29, 32, 33, 35, 39, 40, 42]
    second = [1000, 50, 1050, 20, -200, -100, 750, 750 / 1050, 1000, 1, 2, 3, 168, 14, 3, 185, 1000, -185, 815,
              40, 3, 37, 815, -40, 775]
    assert {n: v for (r, n), v in values.items() if r == 2} == pytest.approx(dict(zip(lines, second)))
    assert sorted(n for r, n in values if r == 1) == lines
    assert {(r, n) for r, n, _, _, note in rows if note} == {(1, 24), (1, 29), (1, 35), (1, 42)}
    assert sorted(n for r, n, *_ in rows if r == 1) == list(range(1, 43))
    assert {r for r, *_ in rows} == {1, 2}


def test_combined_log_merges_layouts_and_keeps_every_row(run):
    found = run(jobs.combined_log, "request_id", "file_no", "sheet_row", "source_period_report", "order_ID",
                "box_or_bar_or_case", "total")
    week, old = "01/01/24-01/07/24", "log_2024-02-31_to_2024-03-03.xlsx"
    once = [(2, "#1", "box", "21.00"), (3, "#1", "bar", "3.00"), (4, None, None, "4"), (5, None, None, "5")]
    assert found == sorted([(r, n, row, week, *rest) for r, n in ((1, 2), (1, 4), (2, 1)) for row, *rest in once]
                           + [(3, 4, 2, old, "#9", "case", None), (3, 4, 4, old, "#1", "bar", None)], key=str)


def test_dedupe_keeps_the_first_row_of_each_order(run):
    assert run(jobs.combined_log_dedupe, "request_id", "file_no", "sheet_row", "order_ID") == sorted([
        (1, 2, 2, "#1"), (1, 2, 4, None), (2, 1, 2, "#1"), (2, 1, 4, None), (3, 4, 2, "#9"), (3, 4, 4, "#1")], key=str)


def test_saved_reports_against_the_ledger(spark, folder):
    choice = reports.report_sheet_choice_full(spark.read.parquet(f"{folder}/report_cells.parquet"))
    ledger = spark.createDataFrame([("st-001", date(2024, 1, 1), 990.0, 185.0, 815.0)],
                                   "store_code string, period_start date, ledger_revenue double, "
                                   "ledger_total_sold double, ledger_ending double")
    found = reports.saved_report_reconciliation(jobs.report_metrics(spark, folder), reports.report_periods(choice), ledger)
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        ("st-001", date(2024, 1, 1), 1000, 990, 10, 185, 185, 0, 815, 815, 0),
        ("st-001", date(2024, 1, 8), 500, None, None, 10, None, None, 790, None, None)]


def test_amounts_as_shown_in_cells(spark):
    shown = {"1,234.50": 1234.5, " $5 ": 5, "(12)": -12, "($1,000.5)": -1000.5, "(5%)": -0.05, "50 %": 0.5, "-3": -3, "1e3": 1000,
             ".5": 0.5, "": None, "  ": None, "n/a": None, "1 2": None, "--1": None, "%": None, "()": None, None: None}
    df = with_amount(spark.createDataFrame([(t,) for t in shown], "text string"), "text", "value")
    assert df.columns == ["text", "value"]
    assert {r.text: r.value for r in df.collect()} == pytest.approx(shown)
