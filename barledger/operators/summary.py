"""Weekly summary of profit and stock per store, and the sales-team position.

One ``groupBy(store_code, period_start)`` computes every weekly metric: the
ledger rows and the invoice's non-shipment charges are unioned into one
narrow table and aggregated together, so the job has a single shuffle on the
period key after map-side partial aggregation, whatever the number of weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger import rules as R
from barledger.functions.numbers import MONEY, money, plain_long, plain_money, sum_zeroed
from barledger.functions.text import python_strip
from barledger.operators.ledger import FEE_ROW_COLUMNS, KEYS, distinct_invoice_rows, master_log
from barledger.rules import DEFAULT_RULES, Rules

SUMMARY_COLUMNS = [
    "store_code", "period_start", "Gross_Revenue", "Shipping_Collected", "Taxes_Collected",
    "COGS_Total", "Shipping_Costs_Total", "Shipping_Costs_Orders", "3PL_Extra_Costs",
    "Payment_Processing_Fee", "Gross_Profit", "Gross_Margin", "Starting_Inventory_Bars",
    "Cases_Sold_This_Week", "Boxes_Sold_This_Week", "Bars_Sold_This_Week",
    "Total_Inventory_Sold_Bars", "Weekly_Ending_Inventory_Bars",
]


def period_params(period_inputs: DataFrame) -> DataFrame:
    """Typed weekly inputs from what people typed.

    The fee is rounded to cents; stock and bar counts are truncated toward
    zero. Text that is not a plain number gives a NULL fee or starting stock and
    0 sales-team bars. Identical repeated rows collapse.
    """
    return (period_inputs.select(*KEYS, "payment_processing_fee", "starting_inventory", "pos_bars",
                                 "tot_pos_bars").distinct().select(
        *KEYS,
        plain_money("payment_processing_fee").alias("payment_processing_fee"),
        plain_long("starting_inventory").alias("starting_inventory"),
        F.coalesce(plain_long("pos_bars"), F.lit(0)).alias("pos_bars"),
        F.coalesce(plain_long("tot_pos_bars"), F.lit(0)).alias("tot_pos_bars"),
    ))


def product_revenue(total="total", tax="tax", shipping="shipping"):
    """Revenue of a ledger row: total - tax - shipping; NULL if any is NULL."""
    return F.col(total) - F.col(tax) - F.col(shipping)


def extra_costs_expr():
    """All eight fees of an invoice row with NULL and NaN as 0."""
    return sum_zeroed([money(f) for f in R.ALL_FEES])


def is_extra_charge():
    """A non-shipment row: lower-cased type is not 'shipment order', or NULL type."""
    return ~F.lower(F.col("type")).eqNullSafe(F.lit(R.SHIPMENT_TYPE.lower()))


# Ledger units per pack class, send-outs left out, carried for the statement.
PACK_CHECK_COLUMNS = ["master_cases", "master_boxes", "master_singles"]


def ledger_totals_input(log: DataFrame, invoices: DataFrame) -> DataFrame:
    """One narrow table of per-row contributions to weekly totals.

    Ledger rows contribute revenue, shipping, tax, bars and costs; distinct
    invoice rows contribute their non-shipment fees. Aggregating this union once
    gives both halves of the summary in one shuffle.
    """
    flag = F.coalesce(F.col("exclude_from_bars_sold"), F.lit(False))
    counted = ~F.col("source").eqNullSafe(F.lit(R.SALES_TEAM_SOURCE))
    pack = F.col("box_or_bar_or_case")
    qty = F.col("line_item_quantity")
    # Ledger pack units for the statement's cross-check, counted apart from
    # send-outs by their email or source markers (text trimmed, case folded).
    email = F.upper(python_strip(F.col("email")))
    src = F.lower(python_strip(F.col("source")))
    not_sendout = ~email.eqNullSafe(F.lit(R.SALES_TEAM_EMAIL)) & ~src.eqNullSafe(F.lit(R.SALES_TEAM_SOURCE))
    units = F.coalesce(qty, F.lit(0))
    from_log = log.select(
        *KEYS,
        product_revenue().alias("revenue"),
        F.col("shipping").alias("shipping"),
        F.col("tax").alias("tax"),
        F.col("total_shipping_cost").alias("order_ship"),
        F.when((pack == "case") & counted, qty).alias("cases"),
        F.when((pack == "box") & counted, qty).alias("boxes"),
        F.when((pack == "bar") & counted, qty).alias("singles"),
        F.when(~flag, F.col("total_bars_sold")).alias("sold_bars"),
        F.when(flag, F.col("total_bars_sold")).alias("sendout_bars"),
        F.when(not_sendout & (pack == "case"), units).alias("master_cases"),
        F.when(not_sendout & (pack == "box"), units).alias("master_boxes"),
        F.when(not_sendout & (pack == "bar"), units).alias("master_singles"),
        F.lit(None).cast(MONEY).alias("extra"),
        F.lit(1).alias("log_row"),
    )
    from_invoice = invoices.select(
        *KEYS,
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("revenue", MONEY), ("shipping", MONEY), ("tax", MONEY), ("order_ship", MONEY),
            ("cases", "bigint"), ("boxes", "bigint"),
            ("singles", "bigint"), ("sold_bars", "bigint"), ("sendout_bars", "bigint"),
            ("master_cases", "bigint"), ("master_boxes", "bigint"), ("master_singles", "bigint")]],
        F.when(is_extra_charge(), extra_costs_expr()).cast(MONEY).alias("extra"),
        F.lit(0).alias("log_row"),
    )
    return from_log.unionByName(from_invoice)


def weekly_totals(log: DataFrame, invoices: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Raw weekly totals per store and week, before the typed inputs are applied.

    Cost of goods is the bars sold times the unit cost: every row that counts
    as sold is costed at bars x unit cost and send-outs cost nothing, so this
    equals the sum of the rows' costs, without depending on the order in which
    partitions are added.
    """
    z = F.lit(0)
    t = ledger_totals_input(log, invoices).groupBy(*KEYS).agg(
        F.coalesce(F.sum("revenue"), z).cast(MONEY).alias("Gross_Revenue"),
        F.coalesce(F.sum("shipping"), z).cast(MONEY).alias("Shipping_Collected"),
        F.coalesce(F.sum("tax"), z).cast(MONEY).alias("Taxes_Collected"),
        F.coalesce(F.sum("order_ship"), z).cast(MONEY).alias("Shipping_Costs_Orders"),
        F.coalesce(F.sum("extra"), z).cast(MONEY).alias("3PL_Extra_Costs"),
        F.coalesce(F.sum("cases"), z).cast("bigint").alias("Cases_Sold_This_Week"),
        F.coalesce(F.sum("boxes"), z).cast("bigint").alias("Boxes_Sold_This_Week"),
        F.coalesce(F.sum("singles"), z).cast("bigint").alias("Bars_Sold_This_Week"),
        F.coalesce(F.sum("sold_bars"), z).cast("bigint").alias("Total_Inventory_Sold_Bars"),
        F.coalesce(F.sum("sendout_bars"), z).cast("bigint").alias("sendout_bars"),
        *[F.coalesce(F.sum(c), z).cast("bigint").alias(c) for c in PACK_CHECK_COLUMNS],
        F.sum("log_row").cast("bigint").alias("log_rows"),
    )
    cogs = F.col("Total_Inventory_Sold_Bars").cast("double") * F.lit(rules.cost_per_bar)
    return t.withColumn("COGS_Total", cogs)


def summarize(totals: DataFrame, params: DataFrame) -> DataFrame:
    """Applies the typed inputs to weekly totals: fee, profit, margin and stock."""
    p = params.select(*KEYS, "payment_processing_fee", "starting_inventory", "pos_bars", "tot_pos_bars")
    j = totals.join(p, KEYS, "left")
    total_cost = (F.col("Shipping_Costs_Orders") + F.col("payment_processing_fee")
                  + F.col("3PL_Extra_Costs")).cast(MONEY)
    profit = (F.col("Gross_Revenue").cast("double") + F.col("Shipping_Collected").cast("double")
              - F.col("COGS_Total") - total_cost.cast("double"))
    margin = F.when(F.col("Gross_Revenue") != 0, F.try_divide(
        profit, F.col("Gross_Revenue").cast("double") + F.col("Shipping_Collected").cast("double")))
    return j.select(
        *KEYS, "Gross_Revenue", "Shipping_Collected", "Taxes_Collected", "COGS_Total",
        total_cost.alias("Shipping_Costs_Total"), "Shipping_Costs_Orders", "3PL_Extra_Costs",
        F.col("payment_processing_fee").alias("Payment_Processing_Fee"),
        profit.alias("Gross_Profit"), margin.alias("Gross_Margin"),
        F.col("starting_inventory").alias("Starting_Inventory_Bars"),
        "Cases_Sold_This_Week", "Boxes_Sold_This_Week", "Bars_Sold_This_Week",
        "Total_Inventory_Sold_Bars",
        (F.col("starting_inventory") - F.col("Total_Inventory_Sold_Bars")).alias("Weekly_Ending_Inventory_Bars"),
        "sendout_bars", "log_rows", *PACK_CHECK_COLUMNS,
        F.coalesce(F.col("pos_bars"), F.lit(0)).alias("pos_bars"),
        F.coalesce(F.col("tot_pos_bars"), F.lit(0)).alias("tot_pos_bars"),
    )


def period_summary_full(order_lines: DataFrame, invoice_charges: DataFrame, period_inputs: DataFrame,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Weekly summary plus helper columns: send-out bars, ledger rows and sales-team inputs."""
    log = master_log(order_lines, invoice_charges, rules)
    invoices = distinct_invoice_rows(invoice_charges, FEE_ROW_COLUMNS)
    return summarize(weekly_totals(log, invoices, rules), period_params(period_inputs))


def period_summary(order_lines: DataFrame, invoice_charges: DataFrame, period_inputs: DataFrame,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Weekly profit and stock summary per store and week.

    Every store-week present in the order export or the invoice gets a row.
    Without a typed fee the total cost, profit and margin are NULL; without a
    typed starting stock the ending stock is NULL.
    """
    return period_summary_full(order_lines, invoice_charges, period_inputs, rules).select(*SUMMARY_COLUMNS)


def with_pos_columns(full: DataFrame) -> DataFrame:
    """Adds the sales-team position to a full summary (see ``period_summary_full``)."""
    given = F.col("tot_pos_bars") + F.col("sendout_bars")
    to_sell = F.col("pos_bars") + F.col("sendout_bars")
    left = F.col("Weekly_Ending_Inventory_Bars") - given
    return full.withColumns({
        "to_sell": to_sell.cast("bigint"),
        "given": given.cast("bigint"),
        "outstanding": (to_sell - F.col("Bars_Sold_This_Week")).cast("bigint"),
        "left_at_3pl": left.cast("bigint"),
        "negative": left < 0,
    })


POS_COLUMNS = ["store_code", "period_start", "sendout_bars", "to_sell", "given", "singles_sold",
               "outstanding", "left_at_3pl", "negative"]


def pos_position(order_lines: DataFrame, invoice_charges: DataFrame, period_inputs: DataFrame,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Weekly sales-team stock position: given, to sell, outstanding, left at the warehouse.

    Bars sent to the sales team this week are added to both the bars to sell
    and the bars given; every single bar sold counts as a sales-team sale.
    """
    full = with_pos_columns(period_summary_full(order_lines, invoice_charges, period_inputs, rules))
    return full.withColumn("singles_sold", F.col("Bars_Sold_This_Week")).select(*POS_COLUMNS)
