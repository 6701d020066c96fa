"""How soon orders are shipped, and what free samples lead to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barledger.functions.dates import month_start
from barledger.functions.text import python_strip
from barledger.operators.ledger import SAMPLE_ROW_COLUMNS, distinct_invoice_rows, is_shipment, sample_rows
from barledger.operators.orders import ORDER_KEY, first_present
from barledger.rules import FREE_SAMPLE_SOURCE


def _day(text: str) -> Column:
    """Date at the start of a time stamp as exported; its time and offset don't matter."""
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def paid_orders(order_lines: DataFrame) -> DataFrame:
    """``store_code``, ``name``, ``order_period`` and ``paid_on`` of every order that was paid."""
    found = order_lines.groupBy(*ORDER_KEY).agg(F.min("period_start").alias("order_period"), first_present("paid_at").alias("paid_at"))
    return found.where("paid_at is not null").select(*ORDER_KEY, "order_period", _day("paid_at").alias("paid_on"))


def fulfilment_time(order_lines: DataFrame, invoice_charges: DataFrame) -> DataFrame:
    """Days from payment to first shipment per store and order week: median, 90th percentile and worst.

    The percentiles are exact. They come from the number of orders per day count and its
    running sum, so no list of orders is sorted or gathered.
    """
    shipped = invoice_charges.where(is_shipment()).groupBy("store_code", F.col("store_order_number").alias("name")).agg(
        F.min(_day("actual_shipment_date")).alias("shipped_on"))
    days = F.datediff("shipped_on", "paid_on").alias("days")
    key = ["store_code", "order_period"]
    counts = paid_orders(order_lines).join(shipped, ORDER_KEY, "left").groupBy(*key, days).agg(F.count("*").alias("orders"))
    week = Window.partitionBy(*key)
    done = F.when(F.col("days").isNotNull(), F.col("orders"))
    ranked = counts.withColumns({"shipped": F.coalesce(F.sum(done).over(week), F.lit(0)),
                                 "so_far": F.sum(done).over(week.orderBy("days"))})
    within = lambda percent: F.min(F.when(100 * F.col("so_far") >= percent * F.col("shipped"), F.col("days")))
    return ranked.groupBy(*key).agg(
        F.sum("orders").alias("paid_orders"), F.max("shipped").alias("shipped"), within(50).alias("p50_days"),
        within(90).alias("p90_days"), F.max("days").alias("slowest_days"))


def sample_conversion(order_lines: DataFrame, invoice_charges: DataFrame, sample_recipients: DataFrame) -> DataFrame:
    """Recipients of free samples who later pay for an order, per store and month of their first sample.

    Recipients are told apart by email within a store. Each has one row with the first
    sample's date when orders are joined, so the join yields at most one row per order and email.
    """
    email = lambda c: F.lower(python_strip(F.col(c))).alias("email")
    samples = sample_rows(distinct_invoice_rows(invoice_charges, SAMPLE_ROW_COLUMNS)).where(F.col("source") == FREE_SAMPLE_SOURCE)
    sent = samples.select("store_code", F.col("order_ID").alias("order_code"),
                          F.coalesce(_day("order_date"), F.col("period_start")).alias("sent_on"))
    recipients = sent.join(sample_recipients.select("store_code", "order_code", email("recipient_email")).where("email <> ''"),
                           ["store_code", "order_code"]).groupBy("store_code", "email").agg(F.min("sent_on").alias("first_sent"))
    bought = order_lines.select(*ORDER_KEY, email("email")).where("email <> ''").distinct().join(
        paid_orders(order_lines), ORDER_KEY).select("store_code", "email", "paid_on").distinct()
    later = recipients.join(bought, ["store_code", "email"]).where("paid_on > first_sent").groupBy("store_code", "email").agg(
        F.min("paid_on").alias("paid_on"))
    found = recipients.join(later, ["store_code", "email"], "left").groupBy("store_code", month_start("first_sent").alias("month")).agg(
        F.count("*").alias("recipients"), F.count("paid_on").alias("converted"),
        F.avg(F.datediff("paid_on", "first_sent")).alias("avg_days"))
    return found.select("store_code", "month", "recipients", "converted",
                        (F.col("converted") / F.col("recipients")).alias("conversion_rate"), "avg_days")
