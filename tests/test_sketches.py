"""Approximate buyer counts and order-value percentiles against exact brute-force answers."""

from __future__ import annotations

import math

import duckdb
import pytest

from barledger import jobs

PLAIN = r"-?[0-9]+(\.[0-9]+)?"


def _exact_buyers(data_dir: str) -> dict:
    rows = duckdb.sql(f"""
        SELECT store_code, CAST(date_trunc('month', period_start) AS DATE) AS month,
               count(DISTINCT lower(trim(email))) AS buyers
        FROM read_parquet('{data_dir}/order_lines.parquet')
        WHERE email IS NOT NULL AND trim(email) <> ''
        GROUP BY ALL""").fetchall()
    return {(s, m): b for s, m, b in rows}


def _order_values(data_dir: str) -> dict:
    rows = duckdb.sql(f"""
        WITH per_order AS (
            SELECT store_code, name,
                   arg_min({{'t': total, 'p': period_start}}, {{'f': export_file, 'r': row_no}}) AS v
            FROM read_parquet('{data_dir}/order_lines.parquet')
            WHERE regexp_full_match(total, '{PLAIN}')
            GROUP BY store_code, name)
        SELECT store_code, CAST(date_trunc('month', v.p) AS DATE) AS month,
               list(CAST(v.t AS DOUBLE) ORDER BY CAST(v.t AS DOUBLE)) AS vals
        FROM per_order GROUP BY ALL""").fetchall()
    return {(s, m): v for s, m, v in rows}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_buyer_estimate_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = _exact_buyers(data_dir)
    got = {(r.store_code, r.month): r.buyers_est for r in jobs.approx_distinct_buyers(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_order_value_percentiles_within_rank_window(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    values = _order_values(data_dir)
    got = {(r.store_code, r.month): r for r in jobs.order_value_quantiles(spark, data_dir).collect()}
    assert set(got) == set(values)
    for key, vals in values.items():
        n = len(vals)
        row = got[key]
        assert row.orders == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = max(1, math.floor((q - 0.01) * n))
            hi = min(n, math.ceil((q + 0.01) * n))
            assert v in vals[lo - 1:hi], (key, q, v, vals[lo - 1:hi])
