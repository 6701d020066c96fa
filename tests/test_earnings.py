"""What weeks really earn, on small rows built here."""

from __future__ import annotations

import datetime

from barledger.operators.earnings import profit_restatement
from barledger.sources.tables import (INVOICE_CHARGES, INVOICE_CHARGES_REQUIRED, ORDER_LINES, ORDER_LINES_REQUIRED,
                                      PERIOD_INPUTS, PERIOD_INPUTS_REQUIRED, conform, load)

WEEK = datetime.date(2024, 1, 1)


def test_profit_is_restated_from_one_shuffle_of_the_order_lines(spark, tmp_path):
    lines = [("e", n, "S1", WEEK, name, None, None, "web", "1", "25", "30", "0", shipping, "0", total)
             for n, (name, shipping, total) in enumerate([("#1", "5", "35"), ("#1", None, None), ("#2", "0", "30")])]
    orders = conform(spark.createDataFrame(lines, ", ".join(f"{c} {ORDER_LINES[c]}" for c in ORDER_LINES_REQUIRED)),
                     ORDER_LINES, ORDER_LINES_REQUIRED)
    # Order #1 leaves in two parcels, so the ledger holds its two lines twice; #2 never leaves.
    charges = [("i", n, "S1", WEEK, "Shipment Order", name, 1.0, 2.0, 0.0) for n, name in enumerate(["#1", "#1", "#3"])]
    invoices = conform(spark.createDataFrame(charges, ", ".join(f"{c} {INVOICE_CHARGES[c]}" for c in INVOICE_CHARGES_REQUIRED)),
                       INVOICE_CHARGES, INVOICE_CHARGES_REQUIRED)
    inputs = conform(spark.createDataFrame([("S1", WEEK, "2")], "store_code string, period_start date, payment_processing_fee string"),
                     PERIOD_INPUTS, PERIOD_INPUTS_REQUIRED)
    tables = {"order_lines": orders, "invoice_charges": invoices, "period_inputs": inputs}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    found = profit_restatement(*[load(spark, str(tmp_path), name) for name in tables])
    (week,) = found.collect()
    assert (float(week.repeated_sales), float(week.repeated_shipping), float(week.missed_charges)) == (35.0, 6.0, 3.0)
    bar = 39891.91 / 15848
    assert abs(week.repeated_cogs - 14 * bar) < 1e-6
    # 60 of sales and 5 of shipping, less three boxes of 7, three parcels of 3 and the fee.
    assert abs(week.restated_profit - (60 + 5 - 21 * bar - 9 - 2)) < 1e-6
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    shuffles = [s for s in plan.splitlines() if "Exchange hashpartitioning(export_file" in s and "Reused" not in s]
    assert len(shuffles) == 1
