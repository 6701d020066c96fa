"""Order-level views: headers, fulfilment, channels and order-value statistics.

An order is a distinct ``(store_code, name)``; order numbers repeat across
stores, so the store is always part of the key. Order-level fields sit on one
line of the order and are gathered with ``min_by`` over the file row id, an
aggregate with partial aggregation, instead of a window over the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barledger import rules as R
from barledger.functions.dates import month_start
from barledger.functions.numbers import MONEY, money, plain_double, plain_long, plain_money, sum_zeroed
from barledger.functions.packs import bars_for, classify_price
from barledger.functions.text import python_strip
from barledger.operators.ledger import (
    KEYS, LOG_COLUMNS, SAMPLE_ROW_COLUMNS, SHIPMENT_ROW_COLUMNS, distinct_invoice_rows, distinct_order_lines,
    is_shipment, order_rows, order_shipments, sample_rows,
)
from barledger.operators.summary import product_revenue
from barledger.rules import DEFAULT_RULES, Rules

ORDER_KEY = ["store_code", "name"]


def first_present(c: str) -> Column:
    """Value of ``c`` on the order's line with the smallest file row id where it is not NULL."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct("export_file", "row_no")))


def order_headers(order_lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per order: header fields from the line carrying them, and counts."""
    t = distinct_order_lines(order_lines).withColumn("total_bars_sold", bars_for(
        classify_price(plain_double("lineitem_price"), rules.bands), plain_long("lineitem_quantity"),
        rules.bars_per_pack))
    g = t.groupBy(*ORDER_KEY).agg(
        F.min("period_start").alias("order_period"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(plain_long("lineitem_quantity")), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("total_bars_sold"), F.lit(0)).cast("bigint").alias("bars"),
        first_present("paid_at").alias("paid_at"),
        first_present("source").alias("source"),
        first_present("financial_status").alias("financial_status"),
        first_present("total").alias("total_text"),
    )
    return g.withColumn("total", plain_money("total_text")).drop("total_text")


def _order_shipped_names(invoice_charges: DataFrame) -> DataFrame:
    inv = invoice_charges.filter(is_shipment() & F.col("store_order_number").isNotNull())
    return inv.select("store_code", F.col("store_order_number").alias("name"))


def unshipped_orders(order_lines: DataFrame, invoice_charges: DataFrame) -> DataFrame:
    """Exported orders that no invoice of any week shows as shipped."""
    lines = distinct_order_lines(order_lines)
    shipped = _order_shipped_names(invoice_charges).distinct()
    open_lines = lines.join(shipped, ORDER_KEY, "left_anti")
    g = open_lines.groupBy(*ORDER_KEY).agg(
        F.min("period_start").alias("order_period"),
        F.count(F.lit(1)).alias("lines"),
        first_present("total").alias("total_text"),
        first_present("financial_status").alias("financial_status"),
    )
    return g.select(*ORDER_KEY, "order_period", "lines", plain_money("total_text").alias("total"),
                    "financial_status")


def fulfilment_backlog(order_lines: DataFrame, invoice_charges: DataFrame) -> DataFrame:
    """Week-by-week open orders per store.

    Each order opens in its first export week and closes in the first week an
    invoice shows it shipped. Openings and closings are counted per week and
    accumulated with a running sum over each store's weeks; the per-store
    calendar has one row per week, so the window stays small.
    """
    orders = order_lines.groupBy(*ORDER_KEY).agg(F.min("period_start").alias("order_period"))
    ships = (invoice_charges.filter(is_shipment() & F.col("store_order_number").isNotNull())
             .groupBy("store_code", F.col("store_order_number").alias("name"))
             .agg(F.min("period_start").alias("ship_period")))
    o = orders.join(ships, ORDER_KEY, "left")
    closes_at = F.when(F.col("ship_period").isNotNull(), F.greatest("order_period", "ship_period"))
    event = lambda at, kind: F.struct(at.alias("period_start"), *[
        F.lit(int(k == kind)).alias(k) for k in ("new", "shipped", "closed")])
    # Orders that never shipped have events without a week, which match no week of the calendar.
    events = o.select("store_code", F.inline(F.array(
        event(F.col("order_period"), "new"), event(F.col("ship_period"), "shipped"), event(closes_at, "closed"))))
    per_week = events.groupBy(*KEYS).agg(F.sum("new").alias("new"), F.sum("shipped").alias("shipped"),
                                         F.sum("closed").alias("closed"))
    span = orders.groupBy("store_code").agg(F.min("order_period").alias("first"), F.max("order_period").alias("last"))
    calendar = span.select("store_code", F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS")))
                           .alias("period_start"))
    c = calendar.join(per_week, KEYS, "left").na.fill(0, ["new", "shipped", "closed"])
    w = Window.partitionBy("store_code").orderBy("period_start").rowsBetween(Window.unboundedPreceding, 0)
    # Weeks outside the calendar can hold closings (a shipment after the last
    # export week); they never affect weeks inside it.
    return c.select(
        *KEYS,
        F.col("new").cast("bigint").alias("new_orders"),
        F.col("shipped").cast("bigint").alias("shipped"),
        (F.sum("new").over(w) - F.sum("closed").over(w)).cast("bigint").alias("open_orders"),
    )


def order_shipping_margin(order_lines: DataFrame, invoice_charges: DataFrame) -> DataFrame:
    """Per shipped order: shipping charged to the buyer against the warehouse's charges."""
    inv = distinct_invoice_rows(invoice_charges).filter(is_shipment() & F.col("store_order_number").isNotNull())
    ships = inv.groupBy("store_code", F.col("store_order_number").alias("name")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum(sum_zeroed([money(f) for f in R.SHIPMENT_FEES])).cast(MONEY).alias("shipment_cost"))
    lines = distinct_order_lines(order_lines)
    collected = lines.groupBy(*ORDER_KEY).agg(first_present("shipping").alias("shipping_text"))
    j = collected.join(ships, ORDER_KEY, "inner")
    coll = plain_money("shipping_text")
    return j.select(*ORDER_KEY, F.col("shipments").cast("bigint").alias("shipments"),
                    coll.alias("shipping_collected"), "shipment_cost",
                    (coll - F.col("shipment_cost")).cast(MONEY).alias("margin"))


def ledger_with_channel(order_lines: DataFrame, invoice_charges: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Master log rows with each order's channel filled across its lines.

    The channel is the order's source from its first line that has one; it is
    computed per order before the shipment join, so it adds one aggregate on
    the join key and no extra shuffle of the joined ledger.
    """
    lines = order_rows(distinct_order_lines(order_lines), rules)
    channel = lines.groupBy(*KEYS, "order_ID").agg(first_present("source").alias("channel"))
    lines = lines.join(channel, [*KEYS, "order_ID"], "left")
    ships = order_shipments(distinct_invoice_rows(invoice_charges, SHIPMENT_ROW_COLUMNS))
    joined = lines.join(ships, [*KEYS, "order_ID"], "left")
    orders = joined.select(*[c for c in LOG_COLUMNS if c != "total_shipping_cost"],
                           F.col("ship_cost").alias("total_shipping_cost"),
                           F.lit(False).alias("exclude_from_bars_sold"), "channel")
    samples = sample_rows(distinct_invoice_rows(invoice_charges, SAMPLE_ROW_COLUMNS), rules) \
        .withColumn("channel", F.col("source"))
    return orders.unionByName(samples)


def channel_summary(order_lines: DataFrame, invoice_charges: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Weekly revenue, shipping, cost of goods and bars per store and sales channel."""
    log = ledger_with_channel(order_lines, invoice_charges, rules)
    z = F.lit(0)
    return log.groupBy(*KEYS, "channel").agg(
        F.coalesce(F.sum(product_revenue()), z).cast(MONEY).alias("product_revenue"),
        F.coalesce(F.sum("shipping"), z).cast(MONEY).alias("shipping_collected"),
        F.coalesce(F.sum("bar_cogs"), F.lit(0.0)).alias("cogs"),
        F.coalesce(F.sum(F.when(~F.col("exclude_from_bars_sold"), F.col("total_bars_sold"))), z)
        .cast("bigint").alias("bars_sold"),
        F.count_distinct("order_ID").alias("orders"),
    )


def approx_distinct_buyers(order_lines: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per store and month (HyperLogLog++), and exact orders.

    Emails are compared trimmed and lower-cased. The sketch is merged across
    partitions, so its memory does not grow with the number of buyers. Orders are
    counted apart: in one aggregate, each order would carry a sketch of its own.
    """
    email = F.lower(python_strip(F.col("email")))
    rows = order_lines.select("store_code", month_start("period_start").alias("month"), "name",
                              email.alias("buyer")).filter(F.col("buyer").isNotNull() & (F.col("buyer") != ""))
    buyers = rows.groupBy("store_code", "month").agg(
        F.approx_count_distinct("buyer", relative_error).cast("double").alias("buyers_est"))
    orders = rows.groupBy("store_code", "month").agg(F.count_distinct("name").alias("orders"))
    return buyers.join(orders, ["store_code", "month"])


def pack_mix_by_channel(order_lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Packs sold per store, week and sales channel, and each pack class's share of them.

    All lines of an order take the channel of its first line that names one.
    Orders are summed before channels, so a busy channel is never gathered.
    """
    packs = {"bars": "bar", "boxes": "box", "cases": "case"}
    lines = order_rows(distinct_order_lines(order_lines), rules)
    orders = lines.groupBy(*KEYS, "order_ID").agg(first_present("source").alias("channel"), *[
        F.sum(F.when(F.col("box_or_bar_or_case") == pack, F.col("line_item_quantity"))).alias(c) for c, pack in packs.items()])
    g = orders.groupBy(*KEYS, "channel").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in packs])
    sold = F.nullif(F.col("bars") + F.col("boxes") + F.col("cases"), F.lit(0))
    return g.select("*", *[(F.col(c) / sold).alias(f"{pack}_share") for c, pack in packs.items()])


def repeat_buyer_rate(order_lines: DataFrame) -> DataFrame:
    """Buyers per store and week, and how many of them ordered in an earlier week.

    An order counts once, in its first week, for every email on its lines.
    Buyers are emails within a store, trimmed and lower-cased.
    """
    lines = order_lines.select(*ORDER_KEY, "period_start", F.lower(python_strip(F.col("email"))).alias("buyer"))
    placed = lines.groupBy(*ORDER_KEY).agg(F.min("period_start").alias("period_start"))
    buyers = lines.filter(F.col("buyer") != "").select(*ORDER_KEY, "buyer").distinct().join(placed, ORDER_KEY)
    # A buyer's weeks are at most as many as the calendar has.
    weeks = buyers.groupBy("store_code", "buyer").agg(
        F.min("period_start").alias("first_week"), F.collect_set("period_start").alias("weeks"))
    active = weeks.select("store_code", "first_week", F.explode("weeks").alias("period_start"))
    g = active.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("buyers"),
                                  F.count_if(F.col("period_start") > F.col("first_week")).alias("repeat_buyers"))
    return g.withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))


def order_value_quantiles(order_lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per store and month.

    Each order's value is its total from the line carrying it. Percentiles use
    Spark's mergeable quantile sketch; ``accuracy`` bounds the rank error at
    1/accuracy of the group size.
    """
    lines = order_lines.select("store_code", "name", "period_start", "export_file", "row_no", "total") \
        .filter(F.col("total").rlike(r"^-?[0-9]+(\.[0-9]+)?$"))
    per_order = lines.groupBy(*ORDER_KEY).agg(
        F.min_by(F.struct("total", "period_start"), F.struct("export_file", "row_no")).alias("v"))
    vals = per_order.select("store_code", month_start("v.period_start").alias("month"),
                            F.col("v.total").cast("double").alias("value"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    g = vals.groupBy("store_code", "month").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return g.select("store_code", "month", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))
