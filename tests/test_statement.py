"""Weekly statement lines, their display form, and totals built on them."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pandas as pd
import pytest

from barledger import jobs

WEEK = {
    "store_code": "st-001", "period_start": date(2024, 1, 1), "Gross_Revenue": Decimal("1000.00"),
    "Shipping_Collected": Decimal("50.00"), "Taxes_Collected": Decimal("20.00"), "COGS_Total": 200.0,
    "Shipping_Costs_Total": Decimal("100.00"), "Starting_Inventory_Bars": 300, "Total_Inventory_Sold_Bars": 185,
    "Weekly_Ending_Inventory_Bars": 115, "Cases_Sold_This_Week": 1, "Boxes_Sold_This_Week": 2, "Bars_Sold_This_Week": 3,
    "master_cases": 1, "master_boxes": 1, "master_singles": 3, "given": 120, "to_sell": 50, "outstanding": 47,
    "left_at_3pl": -5}


@pytest.mark.parametrize("folder", ["tiny", "odd_dir"])
def test_totals_per_store_are_sums_of_its_statements(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    names = {2: "Revenue", 3: "Shipping_Collected", 5: "Gross_Revenue", 6: "Taxes_Collected", 7: "COGS_Total",
             8: "Shipping_Costs_Total", 10: "Gross_Profit"}
    rows = jobs.period_statement(spark, data_dir).toPandas()
    want = rows[rows.line_no.isin(names)].pivot_table(index="store_code", columns="line_no", values="Value",
                                                      aggfunc="sum", dropna=False).rename(columns=names)
    want["periods"] = rows[rows.line_no == 1].groupby("store_code").size()
    got = jobs.combined_totals_direct(spark, data_dir).toPandas().set_index("store_code")
    pd.testing.assert_frame_equal(got[sorted(want)].sort_index(), want[sorted(want)].sort_index(),
                                  check_dtype=False, check_names=False)
    margin = (got.Gross_Profit / got.Gross_Revenue).where(got.Gross_Revenue != 0)
    pd.testing.assert_series_equal(got.Gross_Margin, margin, check_names=False)


@pytest.mark.parametrize("folder", ["tiny", "odd_dir"])
def test_channels_match_sums_over_the_ledger(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    week = ["store_code", "period_start"]
    log = jobs.master_log(spark, data_dir).toPandas()
    samples = log.source.isin(["free_sample", "sales_team"])
    named = log[~samples & log.source.notna()].groupby([*week, "order_ID"]).source.first().rename("channel")
    log = log.merge(named.reset_index(), on=[*week, "order_ID"], how="left")
    log["channel"] = log.channel.where(~samples.to_numpy(), log.source).fillna("none")
    amounts = log[["total", "tax", "shipping"]].astype(float)
    log["product_revenue"] = amounts.total - amounts.tax - amounts.shipping
    log["shipping_collected"], log["cogs"] = amounts.shipping, log.bar_cogs
    log["bars_sold"] = log.total_bars_sold.where(log.exclude_from_bars_sold.eq(False))  # null flags count nothing
    sums = ["product_revenue", "shipping_collected", "cogs", "bars_sold"]
    groups = log.groupby([*week, "channel"])
    want = groups[sums].sum().astype(float).assign(orders=groups.order_ID.nunique())
    got = jobs.channel_summary(spark, data_dir).toPandas().fillna({"channel": "none"}).set_index([*week, "channel"])
    pd.testing.assert_frame_equal(got[[*sums, "orders"]].astype(float).sort_index(), want.astype(float).sort_index())
