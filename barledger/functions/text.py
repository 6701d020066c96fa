"""Text rules of statements and saved reports as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def escape_formula(c) -> Column:
    """Prefix an apostrophe to text starting with '=', '+' or '-'.

    Spreadsheet programs read such text as a formula; the apostrophe keeps it
    text. Other text, empty text and NULL pass unchanged.
    """
    c = _col(c)
    return F.when(c.rlike(r"^[=+\-]"), F.concat(F.lit("'"), c)).otherwise(c)


def python_strip(c) -> Column:
    """Remove leading and trailing white space (not only spaces)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalize_label(c) -> Column:
    """Key of a statement label: escape, trim, drop one leading sign, trim, lower-case.

    Escaping first keeps a label saved as ``- Total Inventory Sold`` apart from
    ``Total Inventory Sold``, as saved workbooks escape signed labels.
    """
    s = python_strip(escape_formula(c))
    s = F.regexp_replace(s, r"^[+\-]\s*", "")
    return F.lower(python_strip(s))


def with_amount(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the number shown in the cell text column ``text`` as column ``name``, or NULL.

    Trims; empty text is NULL; enclosing parentheses negate; '$', commas and
    no-break spaces are removed; a trailing '%' divides by 100; what is left must
    be a decimal number. Each step is a column of its own: nested in one
    expression, the steps would repeat each other many times over.
    """
    shown, inner, digits = F.col("_shown"), F.col("_inner"), F.col("_digits")
    negative = shown.startswith("(") & shown.endswith(")")
    percent = inner.endswith("%")
    number = F.when(digits.rlike(r"^[+\-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+\-]?[0-9]+)?$"), digits.try_cast("double"))
    return (df.withColumn("_shown", python_strip(text))
            .withColumn("_inner", python_strip(F.regexp_replace(
                F.when(negative, F.regexp_replace(shown, r"^\(+|\)+$", "")).otherwise(shown), "[$,\u00a0]", "")))
            .withColumn("_digits", python_strip(F.regexp_replace(inner, "%+$", "")))
            .withColumn(name, number / F.when(percent, 100.0).otherwise(1.0) * F.when(negative, -1.0).otherwise(1.0))
            .drop("_shown", "_inner", "_digits"))


# Display kind of a statement value by its lower-cased label; the first rule
# that matches wins.
VALUE_KIND_RULES = (
    ("percent", ("margin",)),
    ("currency", ("revenue", "tax", "cogs", "shipping", "profit", "cost", "payment processing fee")),
    ("count", ("inventory", "bars", "boxes", "sold")),
)


def value_kind(label) -> Column:
    """'percent', 'currency', 'count' or NULL, from the words of a label."""
    low = F.lower(_col(label))
    expr = None
    for kind, words in VALUE_KIND_RULES:
        cond = F.lit(False)
        for w in words:
            cond = cond | low.contains(w)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr
