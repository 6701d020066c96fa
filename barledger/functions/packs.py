"""Pack classification, bar counts and cost of goods as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barledger.rules import BARS_PER_PACK, COST_PER_BAR, CURRENT_BANDS, PriceBands


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _inside(p: Column, band) -> Column:
    low, high = band
    cond = F.lit(True)
    if low is not None:
        cond = cond & (p > F.lit(low))
    if high is not None:
        cond = cond & (p < F.lit(high))
    return cond


def classify_price(price, bands: PriceBands = CURRENT_BANDS) -> Column:
    """Pack class of a unit price: 'box', 'case', 'bar' or NULL.

    Bounds are strict; a price in none of the bands, NaN or NULL has no class,
    so such a line earns revenue but no bars or cost of goods.
    """
    p = _col(price)
    p = F.when(~F.isnan(p), p)
    expr = F.when(_inside(p, bands.box), F.lit("box"))
    if bands.case is not None:
        expr = expr.when(_inside(p, bands.case), F.lit("case"))
    return expr.when(p < F.lit(bands.bar_below), F.lit("bar"))


def bars_for(pack, quantity, bars_per_pack: dict = BARS_PER_PACK) -> Column:
    """Quantity times the bars in the pack; 0 when quantity or class is NULL."""
    pack, quantity = _col(pack), _col(quantity)
    size = None
    for name, n in bars_per_pack.items():
        size = F.when(pack == F.lit(name), F.lit(n)) if size is None else size.when(pack == F.lit(name), F.lit(n))
    return F.coalesce(quantity * size, F.lit(0)).cast("bigint")


def cogs_for(bars, cost_per_bar: float = COST_PER_BAR) -> Column:
    """Cost of goods of a bar count, unrounded."""
    return _col(bars).cast("double") * F.lit(cost_per_bar)


def sales_team_flag(description, keywords) -> Column:
    """True when the lower-cased description contains any keyword; false for NULL."""
    d = F.lower(F.coalesce(_col(description), F.lit("")))
    cond = F.lit(False)
    for k in keywords:
        cond = cond | d.contains(k)
    return cond
