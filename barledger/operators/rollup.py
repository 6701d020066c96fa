"""Multi-period roll-ups of saved reports, per roll-up request.

A request is an ordered list of report paths. Only paths whose workbook
decoded with cells (status 'ok') and whose summary yields metrics take part.
Report order (period start, undated last, then list position) is encoded as
a sortable struct, so "earliest" and "latest" values are ``min_by``/``max_by``
aggregates per request rather than sorted driver-side lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barledger import rules as R
from barledger.functions.dates import file_name, period_label, report_name_period
from barledger.functions.text import python_strip
from barledger.operators.statement import BAR, RULE, layout_lines

FIN_COLUMNS = ["Revenue", "Shipping_Collected", "Gross_Revenue", "Taxes_Collected", "COGS_Total",
               "Shipping_Costs_Total", "Gross_Profit"]
FIN_SOURCES = ["revenue", "shipping_collected", "gross_revenue", "taxes", "cogs", "threepl_costs", "gross_profit"]


def usable_reports(status: DataFrame, metrics: DataFrame, periods: DataFrame) -> DataFrame:
    """Request rows with status 'ok' and metrics, with their period and sort key."""
    ok = status.filter(F.col("status") == "ok").select("request_id", "file_no", "path")
    j = ok.join(metrics, "path", "inner").join(periods, "path", "left")
    order = F.struct(F.col("period_start").isNull().alias("undated"),
                     F.coalesce("period_start", F.lit("9999-12-31").cast("date")).alias("start"),
                     F.col("file_no").alias("file_no"))
    return j.withColumn("ord", order)


def rollup_report_order(usable: DataFrame) -> DataFrame:
    """Position of each usable report within its request."""
    w = Window.partitionBy("request_id").orderBy("ord")
    return usable.select("request_id", "file_no", "path", F.row_number().over(w).cast("int").alias("position"),
                         "period_start", "period_label")


def rollup_financials(usable: DataFrame) -> DataFrame:
    """Summed financial metrics per request; margin from the sums; costs keep their sign."""
    aggs = [F.coalesce(F.sum(src), F.lit(0.0)).alias(out) for out, src in zip(FIN_COLUMNS, FIN_SOURCES)]
    g = usable.groupBy("request_id").agg(F.count(F.lit(1)).alias("reports"), *aggs)
    any_nonzero = F.lit(False)
    for c in FIN_COLUMNS:
        any_nonzero = any_nonzero | (F.col(c) != 0)
    margin = F.when(F.col("Gross_Revenue") != 0, F.col("Gross_Profit") / F.col("Gross_Revenue"))
    return g.filter(any_nonzero).select("request_id", "reports", *FIN_COLUMNS, margin.alias("Gross_Margin"))


def _trunc(c):
    return F.col(c).try_cast("bigint")


def rollup_inventory(usable: DataFrame) -> DataFrame:
    """Units and bars sold per request, opening stock from the earliest report, closing from the latest."""
    sums = {"cases": "cases_sold", "boxes": "boxes_sold", "singles": "singles_sold", "case_bars": "case_bars",
            "box_bars": "box_bars", "single_bars": "single_bars", "total_sold": "total_sold"}
    aggs = [F.coalesce(F.sum(_trunc(src)), F.lit(0)).cast("bigint").alias(out) for out, src in sums.items()]
    g = usable.groupBy("request_id").agg(
        *aggs,
        F.min_by(_trunc("starting_inventory"), F.when(F.col("starting_inventory").isNotNull(), F.col("ord")))
        .alias("first_start"),
        F.max_by(_trunc("ending_inventory"), F.when(F.col("ending_inventory").isNotNull(), F.col("ord")))
        .alias("last_end"),
    )
    opening = F.coalesce("first_start", F.lit(0)).cast("bigint")
    closing = F.when(F.coalesce(F.col("last_end"), F.lit(0)) == 0, opening - F.col("total_sold")) \
        .otherwise(F.col("last_end"))
    return g.select("request_id", opening.alias("opening"), *sums.keys(), closing.cast("bigint").alias("closing"))


def rollup_pos(usable: DataFrame) -> DataFrame:
    """Single bars sold over a request's reports and the latest report's balances."""
    latest = F.max_by(F.struct("pos_given", "pos_outstanding", "ending_inventory", "left_at_3pl"), F.col("ord"))
    g = usable.groupBy("request_id").agg(
        F.coalesce(F.sum("pos_singles_sold"), F.lit(0.0)).alias("singles_sold"), latest.alias("l"))
    return g.select("request_id", "singles_sold",
                    *[F.coalesce(F.col(f"l.{c}"), F.lit(0.0)).alias(c)
                      for c in ("pos_given", "pos_outstanding", "ending_inventory", "left_at_3pl")])


def rollup_checks(inventory: DataFrame, pos: DataFrame) -> DataFrame:
    """Reconciliation checks per request; a failed check adds a note, never an error."""
    j = inventory.join(pos, "request_id", "inner")
    tol = F.lit(R.BARS_TOLERANCE)

    def check(name, expected, actual, ok, note):
        diff = actual - expected
        return F.struct(F.lit(name).alias("check"), expected.cast("double").alias("expected"),
                        actual.cast("double").alias("actual"), diff.cast("double").alias("diff"),
                        ok.alias("ok"), F.when(~ok, note).alias("note"))

    bars_actual = F.col("case_bars") + F.col("box_bars") + F.col("single_bars")
    inv_actual = F.col("opening") - F.col("total_sold")
    pos_actual = F.col("pos_given") - F.col("singles_sold")
    wh_actual = F.col("ending_inventory") - F.col("pos_given")
    note = lambda what, reported, found: F.format_string(f"{what}: reported %s, recomputed %s", reported, found)
    stock_left = F.col("left_at_3pl")
    rows = [check(name, reported, found, F.abs(found - reported) < tol, note(what, reported, found))
            for name, what, reported, found in (
                ("bars_sum", "Bars sold by pack", F.col("total_sold"), bars_actual),
                ("inventory_balance", "Closing stock", F.col("closing"), inv_actual),
                ("pos_balance", "Bars with the sales team", F.col("pos_outstanding"), pos_actual),
                ("warehouse_balance", "Bars left in the warehouse", stock_left, wh_actual))]
    rows.append(check("negative_stock", F.lit(0.0), stock_left, stock_left >= 0,
                      F.format_string("Warehouse stock is below zero: %s", stock_left)))
    return j.select("request_id", F.inline(F.array(*rows)))


def report_chain_gaps(usable: DataFrame) -> DataFrame:
    """Consecutive reports of a request whose starting stock differs from the previous ending."""
    w = Window.partitionBy("request_id").orderBy("ord")
    s = usable.select("request_id", "file_no", "starting_inventory",
                      F.lag("file_no").over(w).alias("prev_file_no"),
                      F.lag("ending_inventory").over(w).alias("previous_ending"))
    s = s.filter(F.col("prev_file_no").isNotNull() & F.col("previous_ending").isNotNull()
                 & F.col("starting_inventory").isNotNull()
                 & (F.col("starting_inventory") != F.col("previous_ending")))
    return s.select("request_id", "file_no", F.col("prev_file_no").cast("int").alias("prev_file_no"),
                    "starting_inventory", "previous_ending",
                    (F.col("starting_inventory") - F.col("previous_ending")).alias("gap"))


# Combined statement layout, 42 lines in three sections: (metric id, label).
FINANCIAL_SECTION = [
    (None, "============== Cumulative Period Financials ====================="),
    ("Revenue", "Revenue"),
    ("Shipping_Collected", "+ Shipping collected"),
    (None, RULE),
    ("Gross_Revenue", "Gross Revenue"),
    ("Taxes_Collected", "+ Taxes Collected"),
    ("COGS_Total", "- COGS"),
    ("Shipping_Costs_Total", "- Total 3PL Costs (shipping, receiving, payment processing fee)"),
    (None, RULE),
    ("Gross_Profit", "Gross Profit"),
    ("Gross_Margin", "Gross Margin"),
]
INVENTORY_SECTION = [
    (None, ""),
    (None, "===============Inventory / Units======================="),
    ("opening", "Starting Inventory (bars)"),
    (None, ""),
    ("cases", "Cases Sold (units)"),
    ("boxes", "Boxes Sold (units)"),
    ("singles", "Single Bars Sold (units)"),
    (None, RULE),
    ("case_bars", "Bars from Cases (168 each)"),
    ("box_bars", "+ Bars from Boxes (7 each)"),
    ("single_bars", "+ Bars from Singles (1 each)"),
    (None, RULE),
    ("total_sold", "Total Inventory Sold (bars)"),
    (None, ""),
    ("opening_2", "Starting Inventory (bars)"),
    ("total_sold_deduction", "- Total Inventory Sold (bars)"),
    (None, RULE),
    ("closing", "Ending Inventory (bars)"),
]
POS_SECTION = [
    (None, ""),
    (None, "=============== POS / Sales Team Inventory ============"),
    ("pos_given", "POS Bars Sent to Sales Team"),
    ("singles_sold", "Single Bars Sold by Sales Team"),
    (None, RULE),
    ("pos_outstanding", "POS Bars Remaining"),
    (None, ""),
    (None, ""),
    (None, "=============== Warehouse Inventory ===================="),
    ("ending_inventory", "Ending Inventory (bars)"),
    ("pos_given_deduction", "- POS Bars Sent to Sales Team"),
    (None, RULE),
    ("left_at_3pl", "Bars Remaining at 3PL"),
]

STATEMENT_COLUMNS = ["request_id", "line_no", "Metric", "Value", "Note"]


def combined_statement(financials: DataFrame, inventory: DataFrame, pos: DataFrame, checks: DataFrame) -> DataFrame:
    """The 42-line combined statement per request; missing sections are left out."""
    notes = checks.groupBy("request_id").agg(
        *[F.max(F.when(F.col("check") == c, F.col("note"))).alias(f"note_{c}")
          for c in ("bars_sum", "inventory_balance", "pos_balance", "warehouse_balance", "negative_stock")])
    none = F.lit(None).cast("string")

    fin_values = {c: (F.col(c), none) for c in FIN_COLUMNS + ["Gross_Margin"]}
    fin = layout_lines(financials, ["request_id"], FINANCIAL_SECTION, fin_values)

    inv = inventory.join(notes, "request_id", "left")
    inv_values = {c: (F.col(c), none) for c in ("opening", "cases", "boxes", "singles", "case_bars", "box_bars",
                                                "single_bars")}
    inv_values["total_sold"] = (F.col("total_sold"), F.col("note_bars_sum"))
    inv_values["opening_2"] = (F.col("opening"), none)
    inv_values["total_sold_deduction"] = (-F.abs(F.col("total_sold")), none)
    inv_values["closing"] = (F.col("closing"), F.col("note_inventory_balance"))
    inv_lines = layout_lines(inv, ["request_id"], INVENTORY_SECTION, inv_values) \
        .withColumn("line_no", F.col("line_no") + len(FINANCIAL_SECTION))

    p = pos.join(notes, "request_id", "left")
    wh_note = F.when(F.col("note_warehouse_balance").isNotNull() & F.col("note_negative_stock").isNotNull(),
                     F.concat_ws(" | ", "note_warehouse_balance", "note_negative_stock")) \
        .otherwise(F.coalesce("note_warehouse_balance", "note_negative_stock"))
    pos_values = {
        "pos_given": (F.col("pos_given"), none),
        "singles_sold": (F.col("singles_sold"), none),
        "pos_outstanding": (F.col("pos_outstanding"), F.col("note_pos_balance")),
        "ending_inventory": (F.col("ending_inventory"), none),
        "pos_given_deduction": (-F.abs(F.col("pos_given")), none),
        "left_at_3pl": (F.col("left_at_3pl"), wh_note),
    }
    pos_lines = layout_lines(p, ["request_id"], POS_SECTION, pos_values) \
        .withColumn("line_no", F.col("line_no") + len(FINANCIAL_SECTION) + len(INVENTORY_SECTION))
    return fin.unionByName(inv_lines).unionByName(pos_lines).select(*STATEMENT_COLUMNS)


# Ledger columns of a saved master log sheet, in output order.
LOG_SHEET_COLUMNS = ["order_ID", "order_date", "email", "box_or_bar_or_case", "source", "line_item_quantity",
                     "total_bars_sold", "line_item_price", "subtotal", "discount", "shipping", "tax", "total",
                     "bar_cogs", "total_shipping_cost"]


def saved_log_rows(report_cells: DataFrame, choice_full: DataFrame) -> DataFrame:
    """Rows of each workbook's master log sheet, columns matched to header text.

    Header text is matched trimmed and ignoring case; the older class column
    'box_or_bar' fills 'box_or_bar_or_case' when the newer one is absent, and
    the exclusion flag is dropped. Cells are pivoted per (path, row) with
    conditional aggregates, one shuffle on the row id.
    """
    logs = choice_full.filter(F.col("log_sheet_no").isNotNull()).select(
        "path", F.col("log_sheet_no").alias("sheet_no"), "log_sheet")
    cells = report_cells.join(logs, ["path", "sheet_no"], "inner")
    heads = cells.filter(F.col("cell_row") == 1).select(
        "path", "cell_col", F.lower(python_strip(F.col("value"))).alias("header"))
    data = cells.filter(F.col("cell_row") >= 2).join(heads, ["path", "cell_col"], "left")
    wanted = [c.lower() for c in LOG_SHEET_COLUMNS] + ["box_or_bar"]
    aggs = [F.max(F.when(F.col("header") == h, F.col("value"))).alias(f"h_{h}") for h in wanted]
    rows = data.groupBy("path", "cell_row", "log_sheet").agg(*aggs)
    fname = file_name("path")
    start, end = report_name_period(F.col("log_sheet"), fname)
    cols = []
    for c in LOG_SHEET_COLUMNS:
        v = F.col(f"h_{c.lower()}")
        if c == "box_or_bar_or_case":
            v = F.coalesce(v, F.col("h_box_or_bar"))
        cols.append(v.alias(c))
    return rows.select("path", F.col("cell_row").cast("int").alias("sheet_row"),
                       period_label(start, end, fname).alias("source_period_report"), *cols)


COMBINED_LOG_COLUMNS = ["request_id", "file_no", "sheet_row", "source_period_report"] + LOG_SHEET_COLUMNS


def combined_log(status: DataFrame, saved_rows: DataFrame) -> DataFrame:
    """Master log rows of every usable report of each request (a path listed twice counts twice)."""
    ok = status.filter(F.col("status") == "ok").select("request_id", "file_no", "path")
    return ok.join(saved_rows, "path", "inner").select(*COMBINED_LOG_COLUMNS)


def combined_log_dedupe(log: DataFrame) -> DataFrame:
    """Keeps the first row per request and order id, by (file_no, sheet_row).

    NULL order ids form one group. The first row is a ``min`` over a struct
    led by the position, an aggregate with map-side pre-aggregation, so a hot
    order id never gathers its rows in one task.
    """
    first = F.min(F.struct("file_no", "sheet_row", "source_period_report", "box_or_bar_or_case",
                           "total_bars_sold", "total")).alias("f")
    g = log.groupBy("request_id", "order_ID").agg(first)
    return g.select("request_id", "f.file_no", "f.sheet_row", "order_ID", "f.source_period_report",
                    "f.box_or_bar_or_case", "f.total_bars_sold", "f.total")
