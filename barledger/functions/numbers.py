"""Number parsing and money arithmetic as Spark column expressions.

All parsing is JVM-side (no Python UDF), so it stays inside whole-stage
code generation. Text counts as a number only when it is a *plain number*: an
optional ``-``, digits, and optionally ``.`` and digits. Anything else (``$5``,
``52.84 USD``, ``N/A``, ``1,234.50``, blank) is not a number and becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"

MONEY = "decimal(18,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_number(c) -> Column:
    """True when the text is a plain number, NULL when the text is NULL."""
    return _col(c).rlike(PLAIN_NUMBER)


def is_bad_number(c) -> Column:
    """True when text is present but not a plain number (NULL text is not bad)."""
    c = _col(c)
    return c.isNotNull() & ~c.rlike(PLAIN_NUMBER)


def plain_double(c) -> Column:
    """The plain number as a double, else NULL."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def plain_long(c) -> Column:
    """The plain number truncated toward zero, else NULL (``2.0`` is 2)."""
    c = _col(c)
    whole = F.regexp_extract(c, r"^(-?[0-9]+)", 1)
    return F.when(c.rlike(PLAIN_NUMBER), whole.try_cast("bigint"))


def plain_money(c) -> Column:
    """The plain number as money, rounded half away from zero to cents."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast(MONEY))


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values pass."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def money(c) -> Column:
    """A double amount as money; NaN and NULL become NULL."""
    return nan_to_null(c).try_cast(MONEY)


def sum0(c) -> Column:
    """Sum that gives 0 for no rows or all-NULL input."""
    return F.coalesce(F.sum(c), F.lit(0))


def money_sum0(c) -> Column:
    """Money sum, 0.00 for no rows, as decimal(18,2)."""
    return F.coalesce(F.sum(c), F.lit(0)).try_cast(MONEY)


def sum_present(cols) -> Column:
    """Sum of the non-NULL values among ``cols``; NULL if all are NULL."""
    cols = [_col(c) for c in cols]
    total = sum((F.coalesce(c, F.lit(0)) for c in cols[1:]), F.coalesce(cols[0], F.lit(0)))
    return F.when(F.coalesce(*cols).isNotNull(), total)


def sum_zeroed(cols) -> Column:
    """Sum of ``cols`` with NULL as 0 (0 when all are NULL)."""
    cols = [F.coalesce(_col(c), F.lit(0)) for c in cols]
    return sum(cols[1:], cols[0])


def as_deduction(c) -> Column:
    """Costs and outflows shown as ``-abs(x)``, even credits."""
    return -F.abs(_col(c))
