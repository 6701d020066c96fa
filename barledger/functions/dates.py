"""Periods from file and sheet names, and date helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice names carry their week as 'M.D.YY to M.D.YY'.
INVOICE_PERIOD = r"(?i)(\d{1,2})\.(\d{1,2})\.(\d{2})\s*to\s*(\d{1,2})\.(\d{1,2})\.(\d{2})"

# Report names carry their period as 'YYYY-MM-DD_to_YYYY-MM-DD' (underscores
# and spaces optional).
REPORT_PERIOD = r"(?i)(\d{4}-\d{2}-\d{2})\s*_?to\s*_?(\d{4}-\d{2}-\d{2})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _mdy(m: Column, d: Column, y: Column) -> Column:
    return F.try_make_timestamp_ntz(
        F.lit(2000) + y.try_cast("int"), m.try_cast("int"), d.try_cast("int"),
        F.lit(0), F.lit(0), F.lit(0),
    ).cast("date")


def invoice_name_period(name) -> tuple[Column, Column, Column]:
    """(found, start, end) of the first 'M.D.YY to M.D.YY' in a name.

    Years are 2000 + YY. If either date is not a real date both are NULL while
    ``found`` stays true.
    """
    name = _col(name)
    g = [F.regexp_extract(name, INVOICE_PERIOD, i) for i in range(1, 7)]
    found = F.regexp_extract(name, INVOICE_PERIOD, 0) != F.lit("")
    start = _mdy(g[0], g[1], g[2])
    end = _mdy(g[3], g[4], g[5])
    valid = start.isNotNull() & end.isNotNull()
    return found, F.when(found & valid, start), F.when(found & valid, end)


def report_name_period(*names) -> tuple[Column, Column]:
    """(start, end) from the first name, in order, holding a report period.

    The first name that has the pattern decides; if either of its dates is not
    real, both are NULL.
    """
    found = F.coalesce(*[F.regexp_substr(_col(n), F.lit(REPORT_PERIOD)) for n in names])
    start, end = [F.try_to_date(F.regexp_extract(found, REPORT_PERIOD, i), "yyyy-MM-dd") for i in (1, 2)]
    return F.when(end.isNotNull(), start), F.when(start.isNotNull(), end)


def period_label(start, end, fallback) -> Column:
    """'MM/dd/yy-MM/dd/yy' of a period, else the fallback text."""
    label = F.concat(F.date_format(_col(start), "MM/dd/yy"), F.lit("-"), F.date_format(_col(end), "MM/dd/yy"))
    return F.coalesce(label, _col(fallback))


def file_name(path) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def month_start(d) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def report_file_name(prefix, start, end) -> Column:
    """'<prefix>_<start>_to_<end>.xlsx' in ISO dates, else '<prefix>.xlsx'."""
    prefix = _col(prefix)
    dated = F.concat(prefix, F.lit("_"), F.date_format(_col(start), "yyyy-MM-dd"), F.lit("_to_"),
                     F.date_format(_col(end), "yyyy-MM-dd"), F.lit(".xlsx"))
    return F.coalesce(dated, F.concat(prefix, F.lit(".xlsx")))
