"""What products, shipments and weeks really earn and cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barledger import rules as R
from barledger.functions.dates import month_start
from barledger.functions.numbers import MONEY, money, money_sum0, nan_to_null, plain_double, plain_long, plain_money, sum0
from barledger.functions.packs import bars_for, classify_price
from barledger.operators.audits import uncounted_costs
from barledger.operators.ledger import (KEYS, SHIPMENT_ROW_COLUMNS, distinct_invoice_rows, distinct_order_lines, is_shipment,
                                        order_rows, order_shipments)
from barledger.operators.orders import order_headers
from barledger.operators.summary import period_summary, product_revenue
from barledger.rules import DEFAULT_RULES, Rules

PRODUCT_COLUMNS = ("export_file", "row_no", "store_code", "period_start", "name", "lineitem_sku", "lineitem_quantity",
                   "lineitem_price", "discount_amount")


def product_margin(order_lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sales after discounts, cost of goods and margin per store, month and product code.

    An order's discount is spread over its lines in proportion to their values, so a cheap
    product isn't charged for the discount on a dear one. Orders worth nothing have
    nothing to spread it over. Lines without a pack class cost nothing.
    """
    qty, price = plain_long("lineitem_quantity"), plain_double("lineitem_price")
    lines = distinct_order_lines(order_lines, PRODUCT_COLUMNS).select(
        *KEYS, "name", F.col("lineitem_sku").alias("sku"), F.coalesce(qty, F.lit(0)).alias("units"),
        F.coalesce(qty * price, F.lit(0.0)).alias("value"), F.coalesce(plain_money("discount_amount"), F.lit(0)).alias("discount"),
        bars_for(classify_price(price, rules.bands), qty, rules.bars_per_pack).alias("bars"))
    order = Window.partitionBy(*KEYS, "name")
    worth, off = F.sum("value").over(order), F.sum("discount").over(order).cast("double")
    share = F.when(F.round(worth, 2) != 0, off * F.col("value") / worth).otherwise(0.0)
    totals = lines.withColumn("net", F.col("value") - share).groupBy("store_code", month_start("period_start").alias("month"), "sku").agg(
        F.sum("units").alias("units"), F.sum("net").alias("net_sales"), (F.sum("bars") * F.lit(rules.cost_per_bar)).alias("cogs"))
    return totals.withColumn("margin", F.col("net_sales") - F.col("cogs"))


def warehouse_fee_rates(order_lines: DataFrame, invoice_charges: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Warehouse fees per shipped bar of every store and invoice week, and the change since the week before.

    A shipment carries its order's bars, whichever week the order is from. An order shipped in
    parts within a week counts its bars once and all its fees. Shipments without bars are
    left out with their fees.
    """
    shipped = distinct_invoice_rows(invoice_charges, SHIPMENT_ROW_COLUMNS + ("total_quantity",)).where(is_shipment())
    boxes = nan_to_null("total_quantity").try_cast("bigint")
    fees = [F.sum(F.coalesce(money(f), F.lit(0))).alias(f) for f in R.SHIPMENT_FEES]
    orders = (shipped.where(F.col("store_order_number").isNotNull())
              .groupBy(*KEYS, F.col("store_order_number").alias("name")).agg(F.count("*").alias("shipments"), *fees)
              .join(order_headers(order_lines, rules).select("store_code", "name", "bars"), ["store_code", "name"]))
    samples = (shipped.where(F.col("store_order_number").isNull()).withColumn("bars", boxes * rules.bars_per_pack["box"])
               .where("bars > 0").groupBy(*KEYS).agg(F.count("*").alias("shipments"), *fees, F.sum("bars").alias("bars")))
    columns = [*KEYS, "shipments", "bars", *R.SHIPMENT_FEES]
    weeks = orders.where("bars > 0").select(*columns).unionByName(samples.select(*columns)).groupBy(*KEYS).agg(
        *[F.sum(c).alias(c) for c in columns[2:]])
    rate = lambda c: c.cast("double") / F.col("bars")
    cost = rate(sum((F.col(f) for f in R.SHIPMENT_FEES[1:]), F.col(R.SHIPMENT_FEES[0])))
    before = F.lag("cost_per_bar").over(Window.partitionBy("store_code").orderBy("period_start"))
    names = ("handling_per_bar", "shipping_per_bar", "packaging_per_bar")
    return weeks.select(*KEYS, "shipments", "bars", *[rate(F.col(f)).alias(n) for f, n in zip(R.SHIPMENT_FEES, names)],
                        cost.alias("cost_per_bar")).withColumn("change", F.col("cost_per_bar") - before)


def profit_restatement(order_lines: DataFrame, invoice_charges: DataFrame, period_inputs: DataFrame,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Reported weekly profit, what it counts twice or not at all, and the profit without these errors.

    The ledger repeats an order's lines for each of its shipments, and a shipment's cost on
    each line. Lines and shipments are summed per order before they meet, so the repeats are
    computed and never made.

    Orders without a shipment or week stay in the joins and add nothing. If the joins left
    them out, the order lines would be filtered first and couldn't share the reported
    profit's shuffle.
    """
    lines = order_rows(distinct_order_lines(order_lines), rules).groupBy(*KEYS, "order_ID").agg(
        F.count("*").alias("lines"), (sum0(product_revenue()) + sum0("shipping")).alias("sales"),
        F.sum("total_bars_sold").alias("bars"))
    ships = order_shipments(distinct_invoice_rows(invoice_charges, SHIPMENT_ROW_COLUMNS)).groupBy(*KEYS, "order_ID").agg(
        F.count("*").alias("ships"), sum0("ship_cost").alias("cost"))
    repeated = lines.join(ships, [*KEYS, "order_ID"], "left").groupBy(*KEYS).agg(
        money_sum0((F.col("ships") - 1) * F.col("sales")).alias("repeated_sales"),
        (sum0((F.col("ships") - 1) * F.col("bars")) * F.lit(rules.cost_per_bar)).alias("repeated_cogs"),
        money_sum0((F.col("lines") - 1) * F.col("cost")).alias("repeated_shipping"))
    missed = uncounted_costs(order_lines, invoice_charges).select(
        *KEYS, (F.col("unmatched_cost") + F.col("wrong_case_cost") + F.col("ignored_fees")).cast(MONEY).alias("missed_charges"))
    reported = period_summary(order_lines, invoice_charges, period_inputs, rules).select(
        *KEYS, F.col("Gross_Profit").alias("reported_profit"))
    same_week = [F.col(f"week.{k}").eqNullSafe(F.col(f"again.{k}")) for k in KEYS]
    found = reported.alias("week").join(repeated.alias("again"), same_week, "left").select(
        "week.*", "repeated_sales", "repeated_cogs", "repeated_shipping").join(missed, KEYS, "left").na.fill(0.0, ["repeated_cogs"])
    found = found.withColumns({c: F.coalesce(c, F.lit(0)).cast(MONEY) for c in ("repeated_sales", "repeated_shipping", "missed_charges")})
    real = (F.col("reported_profit") - F.col("repeated_sales").cast("double") + F.col("repeated_cogs")
            + F.col("repeated_shipping").cast("double") - F.col("missed_charges").cast("double"))
    return found.select(*KEYS, "reported_profit", "repeated_sales", "repeated_cogs", "repeated_shipping", "missed_charges",
                        real.alias("restated_profit"))
