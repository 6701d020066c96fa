"""Typed ingest of exports and invoices, and invoice period inference, on rows built here."""

from __future__ import annotations

import datetime

from barledger.operators.ledger import distinct_order_lines
from barledger.sources.tables import INVOICE_CHARGES, INVOICE_CHARGES_REQUIRED, ORDER_LINES, \
    ORDER_LINES_REQUIRED, conform

EXPORT_ROW = "export_file string, row_no bigint, store_code string, period_start date, name string, " \
             "email string, paid_at string, source string, lineitem_quantity string, lineitem_price string, " \
             "subtotal string, discount_amount string, shipping string, taxes string, total string, " \
             "created_at string, lineitem_name string"
WEEK = datetime.date(2024, 1, 1)


def _exports(spark, rows):
    return conform(spark.createDataFrame(rows, EXPORT_ROW), ORDER_LINES, ORDER_LINES_REQUIRED)


INVOICE_ROW = "invoice_file string, row_no bigint, store_code string, period_start date, type string, " \
              "store_order_number string, handling_fee double, total_shipping_cost double, packaging double, " \
              "actual_shipment_date string"


def _invoices(spark, rows):
    return conform(spark.createDataFrame(rows, INVOICE_ROW), INVOICE_CHARGES, INVOICE_CHARGES_REQUIRED)


def test_repeated_rows_are_collapsed_after_the_shuffle_alone(spark):
    rows = spark.range(40).selectExpr("'f' export_file", "id % 20 row_no", "id % 20 other")
    found = distinct_order_lines(rows, ("export_file", "row_no", "other"))
    assert sorted(r.other for r in found.collect()) == list(range(20))
    plan = found._jdf.queryExecution().sparkPlan().toString() + found._jdf.queryExecution().executedPlan().toString()
    # A plan lists its last step first: nothing is aggregated before rows are dealt.
    assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.rindex("Exchange"):]
