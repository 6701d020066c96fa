"""Runnable jobs: each takes a Spark session and a data folder and returns a DataFrame.

The data folder holds the input tables as ``<table>.parquet``. Jobs declare
plans; only small intermediate tables that one job reads several times (one
row per saved report) are computed up front and checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barledger.operators import audits, earnings, ledger, orders, reports, rollup, service, statement, summary, trends
from barledger.plans import incremental, ingest, rollup_report, weekly
from barledger.session import checkpointed, work_dir
from barledger.sources.tables import load

ORDER_LOG_COLUMNS = ledger.LOG_COLUMNS
SHORT_LOG_COLUMNS = ["store_code", "period_start", "order_ID", "box_or_bar_or_case", "source",
                     "line_item_quantity", "total_bars_sold", "total", "bar_cogs", "total_shipping_cost",
                     "exclude_from_bars_sold"]


def _tables(spark: SparkSession, data_dir: str, *names):
    return [load(spark, data_dir, n) for n in names]


# ---- ledger -----------------------------------------------------------------

def orders_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-level order log from the order export alone, written by store and week; returns the stored log."""
    (ol,) = _tables(spark, data_dir, "order_lines")
    return ingest.store_orders_log(spark, ol, work_dir(spark, "orders_log"))


def master_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger: order lines joined to shipments, plus samples and send-outs."""
    ol, ic = _tables(spark, data_dir, "order_lines", "invoice_charges")
    return ledger.master_log(ol, ic)


def master_log_shipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older ledger variant with only shipped orders."""
    ol, ic = _tables(spark, data_dir, "order_lines", "invoice_charges")
    return ledger.master_log_shipped(ol, ic)


def master_log_per_order_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger with each order's shipping charged once, on its first line."""
    ol, ic = _tables(spark, data_dir, "order_lines", "invoice_charges")
    return ledger.master_log_per_order_shipping(ol, ic).select(
        "store_code", "period_start", "order_ID", "box_or_bar_or_case", "source", "line_item_quantity",
        "total_bars_sold", "line_item_price", "total", "bar_cogs", "total_shipping_cost",
        "exclude_from_bars_sold")


# ---- weekly summary and statement -------------------------------------------

def period_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed weekly inputs."""
    (pi,) = _tables(spark, data_dir, "period_inputs")
    return summary.period_params(pi)


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly profit and stock summary per store."""
    ol, ic, pi = _tables(spark, data_dir, "order_lines", "invoice_charges", "period_inputs")
    return summary.period_summary(ol, ic, pi)


def pos_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales-team stock position per store."""
    ol, ic, pi = _tables(spark, data_dir, "order_lines", "invoice_charges", "period_inputs")
    return summary.pos_position(ol, ic, pi)


def period_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 47-line weekly statement per store-week."""
    ol, ic, pi = _tables(spark, data_dir, "order_lines", "invoice_charges", "period_inputs")
    return statement.period_statement(ol, ic, pi)


def statement_export_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display form of the weekly statements."""
    return statement.statement_export_cells(period_statement(spark, data_dir))


def period_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly reconciliation checks per store."""
    ol, ic, pi = _tables(spark, data_dir, "order_lines", "invoice_charges", "period_inputs")
    return statement.period_checks(ol, ic, pi)


# ---- audits -------------------------------------------------------------------

def export_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts per order export file."""
    (ol,) = _tables(spark, data_dir, "order_lines")
    return audits.export_quality_audit(ol)


def invoice_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts per invoice file."""
    (ic,) = _tables(spark, data_dir, "invoice_charges")
    return audits.invoice_quality_audit(ic)


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which store-weeks have exports, invoices and typed inputs."""
    ol, ic, pi = _tables(spark, data_dir, "order_lines", "invoice_charges", "period_inputs")
    return audits.period_coverage(ol, ic, pi)


def uncounted_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse charges no weekly report counts."""
    ol, ic = _tables(spark, data_dir, "order_lines", "invoice_charges")
    return audits.uncounted_costs(ol, ic)


def shipment_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double counting caused by the ledger's many-to-many join."""
    ol, ic = _tables(spark, data_dir, "order_lines", "invoice_charges")
    return audits.shipment_fanout(ol, ic)


def unclassified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines in no pack band, by price."""
    return audits.unclassified_lines(ledger.orders_log(*_tables(spark, data_dir, "order_lines")))


def sample_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of free samples and send-outs per store-week."""
    (ic,) = _tables(spark, data_dir, "invoice_charges")
    return audits.sample_cost_summary(ic)


def sendout_description_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample descriptions and the send-out decision for each."""
    (ic,) = _tables(spark, data_dir, "invoice_charges")
    return audits.sendout_description_audit(ic)


def late_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments invoiced in another week than their order's export."""
    ol, ic = _tables(spark, data_dir, "order_lines", "invoice_charges")
    return audits.late_shipments(ol, ic)


def late_exported_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders paid before the week of the export they appear in."""
    (ol,) = _tables(spark, data_dir, "order_lines")
    return audits.late_exported_orders(ol)


def legacy_log_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current against older ledger per store-week."""
    ol, ic = _tables(spark, data_dir, "order_lines", "invoice_charges")
    return audits.legacy_log_delta(ol, ic)


# ---- orders -------------------------------------------------------------------

def order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order with header fields and counts."""
    (ol,) = _tables(spark, data_dir, "order_lines")
    return orders.order_headers(ol)


def unshipped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders no invoice shows as shipped."""
    ol, ic = _tables(spark, data_dir, "order_lines", "invoice_charges")
    return orders.unshipped_orders(ol, ic)


def fulfilment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open orders per store and week."""
    ol, ic = _tables(spark, data_dir, "order_lines", "invoice_charges")
    return orders.fulfilment_backlog(ol, ic)


def order_shipping_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping charged against warehouse shipping cost per shipped order."""
    ol, ic = _tables(spark, data_dir, "order_lines", "invoice_charges")
    return orders.order_shipping_margin(ol, ic)


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly figures per store and sales channel."""
    ol, ic = _tables(spark, data_dir, "order_lines", "invoice_charges")
    return orders.channel_summary(ol, ic)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per store and month."""
    (ol,) = _tables(spark, data_dir, "order_lines")
    return orders.approx_distinct_buyers(ol)


def pack_mix_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of bars, boxes and cases sold per store, week and sales channel."""
    (ol,) = _tables(spark, data_dir, "order_lines")
    return orders.pack_mix_by_channel(ol)


def repeat_buyer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each week's buyers who bought before, per store."""
    (ol,) = _tables(spark, data_dir, "order_lines")
    return orders.repeat_buyer_rate(ol)


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate order-value percentiles per store and month."""
    (ol,) = _tables(spark, data_dir, "order_lines")
    return orders.order_value_quantiles(ol)


# ---- earnings and service -----------------------------------------------------

def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each product earns per store and month after discounts and cost of goods."""
    (ol,) = _tables(spark, data_dir, "order_lines")
    return earnings.product_margin(ol)


def warehouse_fee_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse fees per shipped bar, per store and week."""
    ol, ic = _tables(spark, data_dir, "order_lines", "invoice_charges")
    return earnings.warehouse_fee_rates(ol, ic)


def profit_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly profit without the ledger's double counting and with all warehouse charges."""
    ol, ic, pi = _tables(spark, data_dir, "order_lines", "invoice_charges", "period_inputs")
    return earnings.profit_restatement(ol, ic, pi)


def fulfilment_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from payment to first shipment, per store and order week."""
    ol, ic = _tables(spark, data_dir, "order_lines", "invoice_charges")
    return service.fulfilment_time(ol, ic)


def sample_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-sample recipients who later pay for an order, per store and month."""
    ol, ic, sr = _tables(spark, data_dir, "order_lines", "invoice_charges", "sample_recipients")
    return service.sample_conversion(ol, ic, sr)


# ---- trends -------------------------------------------------------------------

def weekly_sales_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars sold per week and trailing 4-week average per store."""
    return trends.weekly_sales_rate(master_log(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly profit and stock movement per store."""
    return trends.monthly_summary(period_summary(spark, data_dir))


def store_margin_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's ten stores with the highest gross margin."""
    return trends.store_margin_rank(period_summary(spark, data_dir))


def revenue_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week product revenue per store."""
    return trends.revenue_week_over_week(period_summary(spark, data_dir))


def stock_cover_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks of stock left at the trailing sales rate."""
    return trends.stock_cover_weeks(period_summary(spark, data_dir), weekly_sales_rate(spark, data_dir))


def carry_forward_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock and sales-team balances chained across weeks."""
    ol, ic, pi = _tables(spark, data_dir, "order_lines", "invoice_charges", "period_inputs")
    return trends.carry_forward_balances(summary.period_summary_full(ol, ic, pi), summary.period_params(pi))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next weeks' bars sold per store."""
    return trends.demand_forecast(weekly_sales_rate(spark, data_dir))


def combined_totals_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Financial totals per store over all weeks straight from the ledger."""
    ol, ic, pi = _tables(spark, data_dir, "order_lines", "invoice_charges", "period_inputs")
    w = statement.weekly_frame(ol, ic, pi)
    return trends.combined_totals_direct(w, statement.statement_values(w))


# ---- saved reports and roll-ups -------------------------------------------------

def _report_parts(spark: SparkSession, data_dir: str):
    rq, rf, rc = _tables(spark, data_dir, "rollup_requests", "report_files", "report_cells")
    choice = reports.report_sheet_choice_full(rc)
    status = reports.report_scan_status(rq, rf, rc)
    metrics = reports.report_metrics(reports.report_metric_map(rc, choice))
    periods = reports.report_periods(choice)
    return rq, rc, choice, status, metrics, periods


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable reports of every request, one row each, materialised once per job."""
    _, _, _, status, metrics, periods = _report_parts(spark, data_dir)
    return checkpointed(rollup.usable_reports(status, metrics, periods))


def report_scan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every path a roll-up request lists."""
    rq, rf, rc = _tables(spark, data_dir, "rollup_requests", "report_files", "report_cells")
    return reports.report_scan_status(rq, rf, rc)


def report_sheet_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master log and summary sheet of each workbook."""
    (rc,) = _tables(spark, data_dir, "report_cells")
    return reports.report_sheet_choice(rc)


def report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting period and label of each saved report."""
    (rc,) = _tables(spark, data_dir, "report_cells")
    return reports.report_periods(reports.report_sheet_choice_full(rc))


def report_metric_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-to-number map of each saved summary sheet."""
    (rc,) = _tables(spark, data_dir, "report_cells")
    return reports.report_metric_map(rc, reports.report_sheet_choice_full(rc))


def report_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row of metrics per saved report."""
    return reports.report_metrics(report_metric_map(spark, data_dir))


def report_label_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue of normalised statement labels."""
    return reports.report_label_catalog(report_metric_map(spark, data_dir))


def report_gross_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross revenue and gross profit checks per saved report."""
    return reports.report_gross_checks(report_metrics(spark, data_dir))


def rollup_report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading order of each request's usable reports."""
    return rollup.rollup_report_order(_usable(spark, data_dir))


def rollup_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined financial totals per request."""
    return rollup.rollup_financials(_usable(spark, data_dir))


def rollup_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined stock movement per request."""
    return rollup.rollup_inventory(_usable(spark, data_dir))


def rollup_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales-team stock position per request."""
    return rollup.rollup_pos(_usable(spark, data_dir))


def rollup_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation checks per request."""
    u = _usable(spark, data_dir)
    return rollup.rollup_checks(rollup.rollup_inventory(u), rollup.rollup_pos(u))


def report_chain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaks in stock continuity between consecutive reports of a request."""
    return rollup.report_chain_gaps(_usable(spark, data_dir))


def combined_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """42-line combined statement per request."""
    u = _usable(spark, data_dir)
    inv, pos = rollup.rollup_inventory(u), rollup.rollup_pos(u)
    return rollup.combined_statement(rollup.rollup_financials(u), inv, pos, rollup.rollup_checks(inv, pos))


def combined_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union of the requested reports' master log sheets."""
    _, rc, choice, status, _, _ = _report_parts(spark, data_dir)
    return rollup.combined_log(status, rollup.saved_log_rows(rc, choice))


def combined_log_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined log keeping the first row per request and order id."""
    return rollup.combined_log_dedupe(combined_log(spark, data_dir))


def saved_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved weekly reports against the ledger recomputed for the same store and week."""
    _, rc, choice, _, _, periods = _report_parts(spark, data_dir)
    metrics = reports.report_metrics(reports.report_metric_map(rc, choice))
    frame = statement.weekly_frame(*_tables(spark, data_dir, "order_lines", "invoice_charges", "period_inputs"))
    values = statement.statement_values(frame)
    recomputed = frame.select("store_code", "period_start", *[values[line][0].alias(name) for line, name in (
        ("revenue", "ledger_revenue"), ("total_sold", "ledger_total_sold"), ("ending_inventory", "ledger_ending"))])
    return reports.saved_report_reconciliation(metrics, periods, recomputed)


# ---- ingest and end-to-end weekly run -------------------------------------------------

def order_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order lines, written with a quarantine of unreadable rows; returns the stored lines."""
    (ol,) = _tables(spark, data_dir, "order_lines")
    return ingest.ingest_order_exports(spark, ol, work_dir(spark, "order_export_ingest"))


def invoice_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoice charges with a row kind, written partitioned; returns the stored table."""
    (ic,) = _tables(spark, data_dir, "invoice_charges")
    return ingest.ingest_invoices(spark, ic, work_dir(spark, "invoice_ingest"))


def period_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each invoice file's period from its name or shipment dates."""
    (ic,) = _tables(spark, data_dir, "invoice_charges")
    return ingest.period_inference(ic)


def period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end weekly run writing ledger, statement and one workbook per store-week."""
    ol, ic, pi = _tables(spark, data_dir, "order_lines", "invoice_charges", "period_inputs")
    return weekly.run_period_report(spark, ol, ic, pi, work_dir(spark, "period_report"))


def workbook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One spreadsheet per store-week with ledger and statement sheets; one row per sheet."""
    ol, ic, pi = _tables(spark, data_dir, "order_lines", "invoice_charges", "period_inputs")
    return weekly.run_workbook_export(spark, ol, ic, pi, work_dir(spark, "workbook_export"))


# ---- incremental maintenance ------------------------------------------------------

UPSERT_SUMMARY_COLUMNS = ["store_code", "period_start", "Gross_Revenue", "COGS_Total", "Gross_Profit",
                          "Gross_Margin", "Total_Inventory_Sold_Bars", "Weekly_Ending_Inventory_Bars"]


def ledger_partition_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ledger after applying the input in quarterly batches of whole store-weeks."""
    ol, ic = _tables(spark, data_dir, "order_lines", "invoice_charges")
    path = work_dir(spark, "ledger_partition_upsert")
    return incremental.ledger_partition_upsert(spark, ol, ic, path).select(*SHORT_LOG_COLUMNS)


def summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored weekly summary after upserting the input in quarterly batches of store-weeks."""
    ol, ic, pi = _tables(spark, data_dir, "order_lines", "invoice_charges", "period_inputs")
    path = work_dir(spark, "summary_upsert")
    return incremental.summary_upsert(spark, ol, ic, pi, path).select(*UPSERT_SUMMARY_COLUMNS)


def combined_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end roll-up of every request: one combined workbook each, with per-request counts."""
    rq, rf, rc = _tables(spark, data_dir, "rollup_requests", "report_files", "report_cells")
    return rollup_report.run_combined_report(spark, rq, rf, rc, work_dir(spark, "combined_report"))
