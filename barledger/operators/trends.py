"""Trends over weeks: sales rates, monthly roll-ups, ranks, balances and forecasts.

These run on weekly rows (one per store and week), whose number grows with
stores times weeks, not with order lines. Windows are partitioned by store
(or by week for the rank), so each window partition holds one store's weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barledger import rules as R
from barledger.functions.dates import month_start
from barledger.functions.numbers import MONEY
from barledger.operators.ledger import KEYS



def _day_number(c="period_start"):
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def weekly_sales_rate(log: DataFrame) -> DataFrame:
    """Bars sold per store-week without samples or send-outs, and the trailing 4-week average.

    The average covers this week and the three before it (a 21-day range);
    weeks without ledger rows are not counted.
    """
    src = F.col("source")
    keep = ~src.eqNullSafe(F.lit(R.FREE_SAMPLE_SOURCE)) & ~src.eqNullSafe(F.lit(R.SALES_TEAM_SOURCE))
    weekly = log.groupBy(*KEYS).agg(
        F.coalesce(F.sum(F.when(keep, F.col("total_bars_sold"))), F.lit(0)).cast("bigint").alias("bars"))
    w = Window.partitionBy("store_code").orderBy(_day_number()).rangeBetween(-21, 0)
    return weekly.withColumn("rate_4wk", F.avg("bars").over(w))


def monthly_summary(summary: DataFrame) -> DataFrame:
    """Monthly profit and stock movement per store from weekly summaries."""
    z = F.lit(0)
    g = summary.groupBy("store_code", month_start("period_start").alias("month")).agg(
        F.count(F.lit(1)).alias("weeks"),
        F.count(F.when(F.col("Gross_Profit").isNull(), 1)).alias("weeks_without_profit"),
        F.coalesce(F.sum("Gross_Revenue"), z).cast(MONEY).alias("Gross_Revenue"),
        F.coalesce(F.sum("Shipping_Collected"), z).cast(MONEY).alias("Shipping_Collected"),
        F.coalesce(F.sum("Taxes_Collected"), z).cast(MONEY).alias("Taxes_Collected"),
        F.coalesce(F.sum("COGS_Total"), F.lit(0.0)).alias("COGS_Total"),
        F.coalesce(F.sum("Shipping_Costs_Total"), z).cast(MONEY).alias("Shipping_Costs_Total"),
        F.coalesce(F.sum("Gross_Profit"), F.lit(0.0)).alias("Gross_Profit"),
        F.coalesce(F.sum("Total_Inventory_Sold_Bars"), z).cast("bigint").alias("Total_Inventory_Sold_Bars"),
    )
    denom = F.col("Gross_Revenue").cast("double") + F.col("Shipping_Collected").cast("double")
    margin = F.when(F.col("Gross_Revenue") != 0, F.try_divide(F.col("Gross_Profit"), denom))
    return g.select("store_code", "month", "weeks", "weeks_without_profit", "Gross_Revenue", "Shipping_Collected",
                    "Taxes_Collected", "COGS_Total", "Shipping_Costs_Total", "Gross_Profit",
                    margin.alias("Gross_Margin"), "Total_Inventory_Sold_Bars")


def store_margin_rank(summary: DataFrame, top: int = 10) -> DataFrame:
    """Each week's stores with the highest gross margin (a top-k report).

    Spark applies the rank limit inside each partition before the shuffle
    (window group limit), so only ``top`` rows per week move.
    """
    s = summary.filter(F.col("Gross_Margin").isNotNull())
    w = Window.partitionBy("period_start").orderBy(F.col("Gross_Margin").desc(), F.col("store_code").asc())
    r = s.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return r.select("period_start", F.col("rank").cast("int").alias("rank"), "store_code", "Gross_Margin",
                    "Gross_Profit")


def revenue_week_over_week(summary: DataFrame) -> DataFrame:
    """Product revenue against the same store's week exactly seven days earlier."""
    w = Window.partitionBy("store_code").orderBy("period_start")
    prev_start = F.lag("period_start").over(w)
    prev_rev = F.lag("Gross_Revenue").over(w)
    s = summary.select(*KEYS, F.col("Gross_Revenue").alias("revenue"),
                       F.when(prev_start == F.date_sub("period_start", 7), prev_rev).alias("prev_revenue"))
    change = (F.col("revenue") - F.col("prev_revenue")).cast(MONEY)
    pct = F.when(F.col("prev_revenue") != 0, change.cast("double") / F.col("prev_revenue").cast("double"))
    return s.select(*KEYS, "revenue", "prev_revenue", change.alias("change"), pct.alias("pct_change"))


def stock_cover_weeks(summary: DataFrame, rates: DataFrame) -> DataFrame:
    """Weeks of warehouse stock left at the trailing sales rate."""
    s = summary.filter(F.col("Weekly_Ending_Inventory_Bars").isNotNull()).select(
        *KEYS, F.col("Weekly_Ending_Inventory_Bars").alias("ending"))
    j = s.join(rates.select(*KEYS, "rate_4wk"), KEYS, "left")
    cover = F.when(F.col("rate_4wk") != 0, F.col("ending") / F.col("rate_4wk"))
    return j.select(*KEYS, "ending", "rate_4wk", cover.alias("cover_weeks"))


def carry_forward_balances(summary_full: DataFrame, params: DataFrame) -> DataFrame:
    """Chains each store's stock from week to week instead of retyped numbers.

    The first week opens with its typed starting stock; every later week opens
    with the previous week's ending. Sales-team bars accumulate the same way
    from the first week's typed counts.
    """
    p = params.select(*KEYS, F.col("starting_inventory").alias("typed_start"),
                      F.col("pos_bars").alias("p_pos"), F.col("tot_pos_bars").alias("p_tot"))
    s = summary_full.select(*KEYS, "Total_Inventory_Sold_Bars", "Bars_Sold_This_Week", "sendout_bars") \
        .join(p, KEYS, "left")
    order = Window.partitionBy("store_code").orderBy("period_start")
    run = order.rowsBetween(Window.unboundedPreceding, 0)
    first_start = F.first("typed_start").over(run)
    first_pos = F.coalesce(F.first("p_pos").over(run), F.lit(0))
    first_tot = F.coalesce(F.first("p_tot").over(run), F.lit(0))
    sold_to_date = F.sum("Total_Inventory_Sold_Bars").over(run)
    ending = first_start - sold_to_date
    opening = ending + F.col("Total_Inventory_Sold_Bars")
    given = first_tot + F.sum("sendout_bars").over(run)
    outstanding = first_pos + F.sum(F.col("sendout_bars") - F.col("Bars_Sold_This_Week")).over(run)
    return s.select(*KEYS, opening.cast("bigint").alias("opening"), ending.cast("bigint").alias("ending"),
                    given.cast("bigint").alias("given"), outstanding.cast("bigint").alias("outstanding"),
                    "typed_start")


def demand_forecast(rates: DataFrame, horizon: int = 4, half_life_weeks: float = 8.0) -> DataFrame:
    """Forecast each store's bars sold for the next ``horizon`` weeks.

    Model: a damped linear trend fitted per store by weighted least squares over
    all its weeks of bars sold (samples and send-outs excluded), anchored at the
    trailing 4-week average, and never below zero. A week weighs half as much
    as one ``half_life_weeks`` later. Every store's fit is one grouped
    aggregate, so the cost grows with stores times weeks only.
    """
    w_last = Window.partitionBy("store_code")
    r = rates.withColumn("day", _day_number()).withColumn("last_day", F.max("day").over(w_last))
    x = (F.col("day") - F.col("last_day")) / 7
    weighted = r.withColumn("x", x).withColumn("w", F.pow(F.lit(2.0), x / half_life_weeks))
    total = lambda c: F.sum(F.col("w") * c)
    bars = F.col("bars").cast("double")
    spread = total(F.lit(1.0)) * total(F.col("x") * F.col("x")) - total(F.col("x")) * total(F.col("x"))
    slope = (total(F.lit(1.0)) * total(F.col("x") * bars) - total(F.col("x")) * total(bars)) / F.when(spread > 1e-9, spread)
    fit = weighted.groupBy("store_code").agg(
        F.max("period_start").alias("last_week"),
        F.max_by("rate_4wk", "period_start").alias("level"),
        F.coalesce(slope, F.lit(0.0)).alias("slope"),
        F.count(F.lit(1)).alias("weeks_used"),
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    f = fit.select("*", steps)
    damped = F.col("slope") * F.lit(0.5)
    value = F.greatest(F.lit(0.0), F.col("level") + damped * F.col("horizon"))
    return f.select(
        "store_code",
        F.date_add("last_week", F.col("horizon") * 7).alias("period_start"),
        F.col("horizon").cast("int").alias("horizon"),
        value.alias("forecast_bars"),
        "level", "slope", "weeks_used",
    )


def combined_totals_direct(weekly: DataFrame, values: dict) -> DataFrame:
    """Financial totals per store straight from the weekly statements' values."""
    picks = {"Revenue": "revenue", "Shipping_Collected": "shipping_collected", "Gross_Revenue": "gross_revenue",
             "Taxes_Collected": "taxes_collected", "COGS_Total": "cogs", "Shipping_Costs_Total": "threepl_costs",
             "Gross_Profit": "gross_profit"}
    aggs = [F.coalesce(F.sum(values[m][0]), F.lit(0.0)).alias(out) for out, m in picks.items()]
    g = weekly.groupBy("store_code").agg(F.count(F.lit(1)).alias("periods"), *aggs)
    margin = F.when(F.col("Gross_Revenue") != 0, F.col("Gross_Profit") / F.col("Gross_Revenue"))
    return g.select("store_code", "periods", *picks.keys(), margin.alias("Gross_Margin"))
