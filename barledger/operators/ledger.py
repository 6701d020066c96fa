"""The line-level ledger: order lines joined to warehouse shipments, plus samples.

All functions take and return DataFrames and work on every store and week at
once; ``store_code`` and ``period_start`` are carried as keys. Repeated file
rows (the same ``(file, row_no)`` delivered twice) are collapsed first, with a
shuffle on the row id, which spreads evenly however skewed stores or weeks are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barledger import rules as R
from barledger.functions.numbers import (
    MONEY, money, nan_to_null, plain_double, plain_long, plain_money, sum_present, sum_zeroed,
)
from barledger.functions.packs import bars_for, classify_price, cogs_for, sales_team_flag
from barledger.rules import DEFAULT_RULES, LEGACY_BANDS, LEGACY_SAMPLE_BANDS, Rules

KEYS = ["store_code", "period_start"]

LOG_COLUMNS = [
    "store_code", "period_start", "order_ID", "order_date", "email", "box_or_bar_or_case", "source",
    "line_item_quantity", "total_bars_sold", "line_item_price", "subtotal", "discount", "shipping",
    "tax", "total", "bar_cogs", "total_shipping_cost",
]
MASTER_LOG_COLUMNS = LOG_COLUMNS + ["exclude_from_bars_sold"]
LEGACY_LOG_COLUMNS = [c if c != "box_or_bar_or_case" else "box_or_bar" for c in LOG_COLUMNS]


# Order-line columns the ledger reads; projecting them before collapsing
# repeats keeps the shuffle narrow and lets every job share one exchange.
LEDGER_ORDER_COLUMNS = (
    "export_file", "row_no", "store_code", "period_start", "name", "paid_at", "email", "source",
    "financial_status", "lineitem_quantity", "lineitem_price", "subtotal", "discount_amount",
    "shipping", "taxes", "total",
)

# Invoice columns the ledger and its audits read.
LEDGER_INVOICE_COLUMNS = (
    "invoice_file", "row_no", "store_code", "period_start", "type", "store_order_number",
    "order_code", "actual_shipment_date", "total_quantity", "total_price", "custom_discount",
    "total_tax", "description", "handling_fee", "total_shipping_cost", "packaging", "ltl_freight",
    "label_fee", "receiving", "returns", "storage",
)

# Narrower invoice column sets, one per use. Each use collapses repeats over
# only what it reads, so its scan and shuffle carry only those columns.
SHIPMENT_ROW_COLUMNS = ("invoice_file", "row_no", "store_code", "period_start", "type", "store_order_number",
                        *R.SHIPMENT_FEES)
SAMPLE_ROW_COLUMNS = SHIPMENT_ROW_COLUMNS + ("order_code", "actual_shipment_date", "total_quantity", "total_price",
                                             "custom_discount", "total_tax", "description")
FEE_ROW_COLUMNS = ("invoice_file", "row_no", "store_code", "period_start", "type", *R.ALL_FEES)


def _distinct_rows(rows: DataFrame, file_col: str) -> DataFrame:
    """Distinct rows, dealt by file row first.

    Nearly all rows differ, so collapsing them before the shuffle too would fill a task's
    memory with the rows of its whole part of the table and save nothing.
    """
    return rows.repartition(file_col, "row_no").distinct()


def distinct_order_lines(order_lines: DataFrame, columns=LEDGER_ORDER_COLUMNS) -> DataFrame:
    """Order lines with repeated export rows collapsed to one.

    A repeated ``(export_file, row_no)`` is a verbatim copy, so a distinct over
    the row id plus the needed columns keeps exactly one row per file row. Rows are
    shuffled on the row id, which spreads evenly however skewed stores or weeks are.
    """
    return _distinct_rows(order_lines.select(*columns), "export_file")


def distinct_invoice_rows(invoice_charges: DataFrame, columns=LEDGER_INVOICE_COLUMNS) -> DataFrame:
    """Invoice rows with repeated sheet rows collapsed to one (see ``distinct_order_lines``)."""
    return _distinct_rows(invoice_charges.select(*columns), "invoice_file")


def typed_order_lines(lines: DataFrame) -> DataFrame:
    """Adds the numeric columns of an order line, parsed from plain-number text."""
    return lines.withColumns({
        "qty": plain_long("lineitem_quantity"),
        "price": plain_double("lineitem_price"),
        "subtotal_m": plain_money("subtotal"),
        "discount_m": plain_money("discount_amount"),
        "shipping_m": plain_money("shipping"),
        "taxes_m": plain_money("taxes"),
        "total_m": plain_money("total"),
    })


def order_rows(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Log rows of distinct order lines (no shipping cost yet), keeping file row ids."""
    t = typed_order_lines(lines)
    pack = classify_price("price", rules.bands)
    bars = bars_for(pack, F.col("qty"), rules.bars_per_pack)
    return t.select(
        "store_code", "period_start", "export_file", "row_no",
        F.col("name").alias("order_ID"),
        F.col("paid_at").alias("order_date"),
        "email",
        pack.alias("box_or_bar_or_case"),
        "source",
        F.col("qty").alias("line_item_quantity"),
        bars.alias("total_bars_sold"),
        F.col("price").alias("line_item_price"),
        F.col("subtotal_m").alias("subtotal"),
        F.col("discount_m").alias("discount"),
        F.col("shipping_m").alias("shipping"),
        F.col("taxes_m").alias("tax"),
        F.col("total_m").alias("total"),
        cogs_for(bars, rules.cost_per_bar).alias("bar_cogs"),
    )


def orders_log(order_lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Line-level log from the order export alone; shipping cost is not known yet."""
    rows = order_rows(distinct_order_lines(order_lines), rules)
    return rows.withColumn("total_shipping_cost", F.lit(None).cast(MONEY)).select(*LOG_COLUMNS)


def is_shipment(type_col: str = "type") -> Column:
    """Row type is exactly the shipment type (case and padding matter)."""
    return F.col(type_col) == F.lit(R.SHIPMENT_TYPE)


def shipment_cost(present_only: bool = True) -> Column:
    """Cost of one shipment: its three per-shipment fees.

    With ``present_only`` the sum of the non-NULL fees, NULL if all are NULL;
    otherwise NULL fees count as 0.
    """
    fees = [money(f) for f in R.SHIPMENT_FEES]
    cost = sum_present(fees) if present_only else sum_zeroed(fees)
    return cost.cast(MONEY)


def order_shipments(invoices: DataFrame, present_only: bool = True) -> DataFrame:
    """Shipment rows that fulfil an order: (keys, order_ID, ship_cost)."""
    return (invoices.filter(is_shipment() & F.col("store_order_number").isNotNull())
            .select(*KEYS, F.col("store_order_number").alias("order_ID"),
                    shipment_cost(present_only).alias("ship_cost")))


def _sample_base(invoices: DataFrame) -> DataFrame:
    return invoices.filter(is_shipment() & F.col("store_order_number").isNull())


def sample_rows(invoices: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Free-sample and sales-team rows of the ledger, from shipments without an order.

    Samples are always boxes. A sample whose description names the sales team
    is a send-out: it keeps its bars and shipping cost but no money, and is
    excluded from bars sold.
    """
    s = _sample_base(invoices)
    qty_raw = nan_to_null(F.col("total_quantity"))
    qty = qty_raw.try_cast("bigint")
    bars = F.coalesce(qty * F.lit(rules.bars_per_pack["box"]), F.lit(0)).cast("bigint")
    price = F.when(qty != 0, nan_to_null(F.col("total_price")) / qty)
    team = sales_team_flag(F.col("description"), rules.sales_team_keywords)
    zero_money = F.lit(0).cast(MONEY)
    return s.select(
        *KEYS,
        F.col("order_code").alias("order_ID"),
        F.col("actual_shipment_date").alias("order_date"),
        F.when(team, F.lit(R.SALES_TEAM_EMAIL)).otherwise(F.lit(R.FREE_SAMPLE_EMAIL)).alias("email"),
        F.lit("box").alias("box_or_bar_or_case"),
        F.when(team, F.lit(R.SALES_TEAM_SOURCE)).otherwise(F.lit(R.FREE_SAMPLE_SOURCE)).alias("source"),
        qty.alias("line_item_quantity"),
        bars.alias("total_bars_sold"),
        F.when(team, F.lit(0.0)).otherwise(price).alias("line_item_price"),
        F.when(team, zero_money).otherwise(F.lit(None).cast(MONEY)).alias("subtotal"),
        F.when(team, zero_money).otherwise(money("custom_discount")).alias("discount"),
        F.when(team, zero_money).otherwise(F.lit(None).cast(MONEY)).alias("shipping"),
        F.when(team, zero_money).otherwise(money("total_tax")).alias("tax"),
        F.when(team, zero_money).otherwise(F.lit(None).cast(MONEY)).alias("total"),
        F.when(team, F.lit(0.0)).otherwise(cogs_for(bars, rules.cost_per_bar)).alias("bar_cogs"),
        shipment_cost(True).alias("total_shipping_cost"),
        team.alias("exclude_from_bars_sold"),
    )


def master_log(order_lines: DataFrame, invoice_charges: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The ledger: each order line joined to every matching shipment, plus samples.

    A line matches shipments of the same store and week whose order number is
    the line's order name. The join is many-to-many on purpose: an order split
    over two shipments repeats its lines, and every line of an order carries
    the whole shipment cost (see ``shipment_fanout`` for the size of that).
    Lines without a shipment keep a NULL shipping cost.
    """
    lines = order_rows(distinct_order_lines(order_lines), rules)
    ships = order_shipments(distinct_invoice_rows(invoice_charges, SHIPMENT_ROW_COLUMNS))
    joined = lines.join(ships, [*KEYS, "order_ID"], "left")
    orders = joined.select(
        *[c for c in LOG_COLUMNS if c != "total_shipping_cost"],
        F.col("ship_cost").alias("total_shipping_cost"),
        F.lit(False).alias("exclude_from_bars_sold"),
    )
    return orders.unionByName(sample_rows(distinct_invoice_rows(invoice_charges, SAMPLE_ROW_COLUMNS), rules))


def master_log_shipped(order_lines: DataFrame, invoice_charges: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Older ledger: only shipped order lines, older price bands, no sales-team rule.

    Lines are inner-joined to their shipments; a sample's class comes from its
    unit price and every sample stays a free sample.
    """
    legacy = Rules(cost_per_bar=rules.cost_per_bar, bars_per_pack={"bar": 1, "box": 7}, bands=LEGACY_BANDS)
    lines = order_rows(distinct_order_lines(order_lines), legacy)
    ships = order_shipments(distinct_invoice_rows(invoice_charges, SHIPMENT_ROW_COLUMNS), present_only=False)
    orders = lines.join(ships, [*KEYS, "order_ID"], "inner").select(
        *[c for c in LOG_COLUMNS if c != "total_shipping_cost"],
        F.col("ship_cost").alias("total_shipping_cost"),
    )
    s = _sample_base(distinct_invoice_rows(invoice_charges, SAMPLE_ROW_COLUMNS))
    qty_raw = nan_to_null(F.col("total_quantity"))
    qty = qty_raw.try_cast("bigint")
    unit = F.when(qty_raw.isNotNull() & (qty_raw != 0), nan_to_null(F.col("total_price")) / qty_raw)
    pack = F.when(qty_raw.isNull() | (qty_raw <= 0), F.lit(None).cast("string")).otherwise(
        classify_price(unit, LEGACY_SAMPLE_BANDS))
    bars = bars_for(pack, qty, legacy.bars_per_pack)
    samples = s.select(
        *KEYS,
        F.col("order_code").alias("order_ID"),
        F.col("actual_shipment_date").alias("order_date"),
        F.lit(R.LEGACY_SAMPLE_EMAIL).alias("email"),
        pack.alias("box_or_bar_or_case"),
        F.lit(R.FREE_SAMPLE_SOURCE).alias("source"),
        qty.alias("line_item_quantity"),
        bars.alias("total_bars_sold"),
        unit.alias("line_item_price"),
        F.lit(None).cast(MONEY).alias("subtotal"),
        money("custom_discount").alias("discount"),
        F.lit(None).cast(MONEY).alias("shipping"),
        money("total_tax").alias("tax"),
        F.lit(None).cast(MONEY).alias("total"),
        cogs_for(bars, legacy.cost_per_bar).alias("bar_cogs"),
        shipment_cost(False).alias("total_shipping_cost"),
    )
    return orders.unionByName(samples).withColumnRenamed("box_or_bar_or_case", "box_or_bar")


def master_log_per_order_shipping(order_lines: DataFrame, invoice_charges: DataFrame,
                                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Ledger without join fan-out: each order's shipments summed and charged once.

    Shipment costs are pre-aggregated per order (partial aggregation before the
    shuffle), then joined to the order's first line only, so revenue and bars
    are never repeated and shipping cost is counted once per order.
    """
    lines = order_rows(distinct_order_lines(order_lines), rules)
    ships = order_shipments(distinct_invoice_rows(invoice_charges, SHIPMENT_ROW_COLUMNS))
    per_order = (ships.groupBy(*KEYS, "order_ID")
                 .agg(F.sum("ship_cost").cast(MONEY).alias("order_ship_cost")))
    first_line = (lines.groupBy(*KEYS, "order_ID")
                  .agg(F.min(F.struct("export_file", "row_no")).alias("first")))
    first_cost = (first_line.join(per_order, [*KEYS, "order_ID"], "inner")
                  .select(*KEYS, "order_ID", F.col("first.export_file").alias("export_file"),
                          F.col("first.row_no").alias("row_no"), "order_ship_cost"))
    orders = lines.join(first_cost, [*KEYS, "order_ID", "export_file", "row_no"], "left").select(
        *[c for c in LOG_COLUMNS if c != "total_shipping_cost"],
        F.col("order_ship_cost").alias("total_shipping_cost"),
        F.lit(False).alias("exclude_from_bars_sold"),
    )
    return orders.unionByName(sample_rows(distinct_invoice_rows(invoice_charges, SAMPLE_ROW_COLUMNS), rules))
