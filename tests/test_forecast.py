"""Demand forecasts on series whose answer is known."""

from __future__ import annotations

import datetime

import pytest

from barledger import jobs
from barledger.operators.trends import demand_forecast


def series(store, values):
    """Weekly rates; the level is the average of the last four weeks."""
    first = datetime.date(2024, 1, 1)
    return [(store, first + datetime.timedelta(weeks=i), v, sum(values[max(0, i - 3):i + 1]) / min(4, i + 1))
            for i, v in enumerate(values)]


def test_known_series(spark):
    rising = [100 + 6 * i for i in range(40)]
    rows = series("rising", rising) + series("flat", [50] * 30) + series("new", [8]) + series("ending", [90, 60, 30, 0])
    rates = spark.createDataFrame(rows, "store_code string, period_start date, bars long, rate_4wk double")
    got = {(r.store_code, r.horizon): r for r in demand_forecast(rates).collect()}
    for h in (1, 2, 3, 4):
        assert got["rising", h].forecast_bars == pytest.approx(sum(rising[-4:]) / 4 + 3 * h)
        assert got["flat", h].forecast_bars == pytest.approx(50)
        assert got["new", h].forecast_bars == pytest.approx(8)
        assert got["ending", h].forecast_bars == pytest.approx(max(0, 45 - 15 * h))
        assert got["new", h].period_start == datetime.date(2024, 1, 1) + datetime.timedelta(weeks=h)
    assert got["rising", 1].weeks_used == 40


def test_old_weeks_count_less_but_count(spark):
    turned = series("turned", [200 - 5 * i for i in range(30)] + [55 + 5 * i for i in range(30)])
    rates = spark.createDataFrame(turned, "store_code string, period_start date, bars long, rate_4wk double")
    slope = demand_forecast(rates).first().slope
    assert 0 < slope < 5


def test_every_store_gets_a_forecast(spark, tiny):
    stores = jobs.weekly_sales_rate(spark, tiny).select("store_code").distinct().count()
    assert jobs.demand_forecast(spark, tiny).count() == 4 * stores
