"""Business rules of the ledger, gathered in one place.

Every constant that decides a reported number lives here, so a data team can
review or change a rule without reading the jobs that apply it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Cost of goods per bar: the cost of the last production run divided by the
# bars it yielded (39,891.91 over 15,848 bars).
COST_PER_BAR = 39891.91 / 15848

# Bars in each pack class.
BARS_PER_PACK = {"bar": 1, "box": 7, "case": 168}

# Keywords in a sample's description that mark it as a send-out to the sales
# team (matched lower-cased, anywhere in the text).
SALES_TEAM_KEYWORDS = ("gtm", "sales team", "sales_team", "gtm campaign", "marketing")

# Warehouse fees charged per shipment; their sum is a shipment's cost.
SHIPMENT_FEES = ("handling_fee", "total_shipping_cost", "packaging")

# Warehouse fees that are not tied to a shipment.
OTHER_FEES = ("ltl_freight", "label_fee", "receiving", "returns", "storage")

# All eight fee columns of an invoice row.
ALL_FEES = SHIPMENT_FEES + OTHER_FEES

# The invoice row type of a shipment, matched exactly.
SHIPMENT_TYPE = "Shipment Order"

# Markers of sales-team rows in the ledger.
SALES_TEAM_SOURCE = "sales_team"
SALES_TEAM_EMAIL = "SENT TO SALES TEAM"
FREE_SAMPLE_SOURCE = "free_sample"
FREE_SAMPLE_EMAIL = "FREE SAMPLES"
LEGACY_SAMPLE_EMAIL = "FREE SAMPLE BOX"

# Tolerances of the reconciliation checks.
MONEY_TOLERANCE = 0.01
BARS_TOLERANCE = 1.0

# Largest number of data rows a spreadsheet sheet can hold below its header.
MAX_SHEET_DATA_ROWS = 1_048_575


@dataclass(frozen=True)
class PriceBands:
    """Open price intervals that decide a line's pack class.

    ``box`` and ``case`` are (low, high) with both bounds excluded; ``None`` for
    a bound means unbounded. ``bar_below`` is a strict upper bound for singles.
    The classes are tried in the order box, case, bar.
    """

    box: tuple[float | None, float | None]
    case: tuple[float | None, float | None] | None
    bar_below: float


# Current storefront bands: box in (20, 100), case in (250, 500), bar below 6.5.
CURRENT_BANDS = PriceBands(box=(20.0, 100.0), case=(250.0, 500.0), bar_below=6.5)

# Older storefront bands used by the shipped-only ledger: box above 20, bar below 5.
LEGACY_BANDS = PriceBands(box=(20.0, None), case=None, bar_below=5.0)

# Bands on a free sample's unit price in the shipped-only ledger: box above 20,
# bar below 10.
LEGACY_SAMPLE_BANDS = PriceBands(box=(20.0, None), case=None, bar_below=10.0)


@dataclass(frozen=True)
class Rules:
    """Configurable rule set; the defaults are the rules the ledger reports with."""

    cost_per_bar: float = COST_PER_BAR
    bars_per_pack: dict = field(default_factory=lambda: dict(BARS_PER_PACK))
    bands: PriceBands = CURRENT_BANDS
    sales_team_keywords: tuple = SALES_TEAM_KEYWORDS


DEFAULT_RULES = Rules()
