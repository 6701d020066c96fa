"""Ledger with shipping charged once per order: no fan-out, and each order's cost equals its shipments' sum."""

from __future__ import annotations

import duckdb
import pytest

from barledger import jobs


def _expected_costs(data_dir: str) -> dict:
    rows = duckdb.sql(f"""
        WITH inv AS (SELECT DISTINCT * FROM read_parquet('{data_dir}/invoice_charges.parquet')
                     WHERE type = 'Shipment Order' AND store_order_number IS NOT NULL),
        c AS (SELECT store_code, period_start, store_order_number AS name,
                     CASE WHEN NOT isnan(handling_fee) THEN handling_fee END AS hf,
                     CASE WHEN NOT isnan(total_shipping_cost) THEN total_shipping_cost END AS sc,
                     CASE WHEN NOT isnan(packaging) THEN packaging END AS pk FROM inv),
        orders AS (SELECT DISTINCT store_code, period_start, name FROM read_parquet('{data_dir}/order_lines.parquet'))
        SELECT o.store_code, o.period_start, o.name,
               sum(CASE WHEN coalesce(hf, sc, pk) IS NOT NULL
                        THEN CAST(coalesce(hf, 0) AS DECIMAL(18,2)) + CAST(coalesce(sc, 0) AS DECIMAL(18,2))
                             + CAST(coalesce(pk, 0) AS DECIMAL(18,2)) END) AS cost
        FROM orders o JOIN c ON c.store_code = o.store_code AND c.period_start = o.period_start AND c.name = o.name
        GROUP BY ALL""").fetchall()
    return {(s, p, n): c for s, p, n, c in rows}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_each_order_carries_its_shipments_once(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    log = jobs.master_log_per_order_shipping(spark, data_dir).toPandas()
    orders = log[~log["source"].isin(["free_sample", "sales_team"])]
    n_lines = jobs.orders_log(spark, data_dir).count()
    assert len(orders) == n_lines
    carried = orders[orders["total_shipping_cost"].notna()]
    assert not carried.duplicated(["store_code", "period_start", "order_ID"]).any()
    got = {(r.store_code, r.period_start, r.order_ID): r.total_shipping_cost for r in carried.itertuples()}
    want = {k: v for k, v in _expected_costs(data_dir).items() if v is not None}
    assert got == want
