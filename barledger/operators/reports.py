"""Reading saved report workbooks from their decoded cell table.

Saved reports arrive as cells ``(path, sheet_no, sheet, cell_row, cell_col,
value)``. Everything here is a grouped aggregate or an equi-join on ``path``
(and row), so work is spread by workbook and row; no workbook is ever
gathered into one Python process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger.functions.dates import file_name, period_label, report_name_period
from barledger.functions.text import normalize_label, python_strip, with_amount


def report_scan_status(rollup_requests: DataFrame, report_files: DataFrame, report_cells: DataFrame) -> DataFrame:
    """Status of every requested path: missing, empty, unreadable, no_sheet or ok."""
    files = report_files.select("path", "size_bytes", "decode_error", F.lit(True).alias("listed"))
    has_cells = report_cells.select("path").distinct().withColumn("has_cells", F.lit(True))
    j = rollup_requests.join(files, "path", "left").join(has_cells, "path", "left")
    status = (F.when(F.col("listed").isNull(), "missing")
              .when(F.col("size_bytes") == 0, "empty")
              .when(F.col("decode_error").isNotNull(), "unreadable")
              .when(F.col("has_cells").isNull(), "no_sheet")
              .otherwise("ok"))
    return j.select("request_id", "file_no", "path", status.alias("status"))


def report_sheet_choice_full(report_cells: DataFrame) -> DataFrame:
    """Sheet choice per workbook, with the chosen sheets' names, in one aggregate."""
    name = F.lower(F.col("sheet"))
    value = F.lower(F.col("value"))
    is_log = name.contains("master") & name.contains("log")
    is_summary = name.contains("financial") & name.contains("summary")
    sniff = (((F.col("cell_row") == 1) & value.contains("metric"))
             | ((F.col("cell_col") == 1) & F.col("cell_row").between(2, 51) & value.contains("gross revenue")))

    def first_sheet(cond):
        return F.min(F.when(cond, F.col("sheet_no")))

    def first_name(cond):
        return F.min_by(F.col("sheet"), F.when(cond, F.col("sheet_no")))

    g = report_cells.groupBy("path").agg(
        first_sheet(is_log).alias("log_sheet_no"), first_name(is_log).alias("log_sheet"),
        first_sheet(is_summary).alias("summary_sheet_no"), first_name(is_summary).alias("summary_sheet"),
        first_sheet(sniff).alias("sniffed_sheet_no"), first_name(sniff).alias("sniffed_sheet"),
    )
    return g.withColumns({
        "used_sheet_no": F.coalesce("summary_sheet_no", "sniffed_sheet_no"),
        "used_sheet": F.when(F.col("summary_sheet_no").isNotNull(), F.col("summary_sheet"))
        .otherwise(F.col("sniffed_sheet")),
    })


def report_sheet_choice(report_cells: DataFrame) -> DataFrame:
    """Master log sheet and financial summary sheet of each workbook, by name or content."""
    return report_sheet_choice_full(report_cells).select("path", "log_sheet_no", "summary_sheet_no",
                                                         "sniffed_sheet_no")


def report_periods(choice_full: DataFrame) -> DataFrame:
    """Reporting period and label of each saved report, from its summary sheet or file name."""
    fname = file_name("path")
    start, end = report_name_period(F.col("used_sheet"), fname)
    return choice_full.select("path", start.alias("period_start"), end.alias("period_end"),
                              period_label(start, end, fname).alias("period_label"))


def report_metric_map(report_cells: DataFrame, choice_full: DataFrame) -> DataFrame:
    """Label-to-number map of each used summary sheet: first position, last value.

    The label column is the last header containing 'metric' (else column 1)
    and the value column the last containing 'value' (else column 2).
    """
    used = choice_full.filter(F.col("used_sheet_no").isNotNull()).select(
        "path", F.col("used_sheet_no").alias("sheet_no"))
    cells = report_cells.join(used, ["path", "sheet_no"], "inner")
    head = F.lower(python_strip(F.col("value")))
    cols = cells.filter(F.col("cell_row") == 1).groupBy("path").agg(
        F.max(F.when(head.contains("metric"), F.col("cell_col"))).alias("label_col"),
        F.max(F.when(head.contains("value"), F.col("cell_col"))).alias("value_col"))
    c = cells.filter(F.col("cell_row") >= 2).join(cols, "path", "left").withColumns({
        "label_col": F.coalesce("label_col", F.lit(1)), "value_col": F.coalesce("value_col", F.lit(2))})
    rows = c.groupBy("path", "cell_row").agg(
        F.max(F.when(F.col("cell_col") == F.col("label_col"), F.col("value"))).alias("label"),
        F.max(F.when(F.col("cell_col") == F.col("value_col"), F.col("value"))).alias("value_text"),
    ).filter(F.col("label").isNotNull())
    keyed = with_amount(rows, "value_text", "value").withColumn("label_key", normalize_label("label"))
    return keyed.groupBy("path", "label_key").agg(
        F.min("cell_row").alias("first_row"),
        F.max_by("value", "cell_row").alias("value"),
    )


# Keyword rules that read a metric from a saved statement, in output order:
# (metric, keywords, fallback keywords). A rule takes the value of the first
# label (by position) containing all its keywords; the fallback applies when
# nothing matches or the value is NULL. ``EXACT`` rules need the whole label.
EXACT = "exact"
METRIC_RULES = [
    ("revenue", (EXACT, "revenue"), None),
    ("shipping_collected", ("shipping", "collected"), None),
    ("gross_revenue", ("gross revenue",), None),
    ("taxes", ("taxes",), None),
    ("cogs", ("cogs",), None),
    ("threepl_costs", ("3pl",), None),
    ("gross_profit", ("gross profit",), None),
    ("starting_inventory", ("starting inventory",), None),
    ("cases_sold", ("cases sold", "this period"), ("cases sold",)),
    ("boxes_sold", ("boxes sold", "this period"), ("boxes sold",)),
    ("singles_sold", ("single bars sold", "this period"), ("bars sold",)),
    ("case_bars", ("case bars sold",), None),
    ("box_bars", ("box bars sold",), None),
    ("single_bars", ("single bars sold",), "singles_sold if no label matches"),
    ("total_sold", ("total inventory sold",), None),
    ("ending_inventory", ("ending inventory",), None),
    ("pos_given", ("total pos bars", "sales members"), ("total pos bars",)),
    ("pos_singles_sold", ("single bars sold",), ("bars sold", "single")),
    ("pos_outstanding", ("bars outstanding",), ("outstanding", "pos")),
    ("left_at_3pl", ("bars left at 3pl",), ("bars left", "3pl")),
]

METRIC_NAMES = [m for m, _, _ in METRIC_RULES]


def _matches(keywords):
    key = F.col("label_key")
    if keywords[0] == EXACT:
        return key == F.lit(keywords[1])
    cond = F.lit(True)
    for k in keywords:
        cond = cond & key.contains(k)
    return cond


def _pick(keywords):
    return F.min_by(F.col("value"), F.when(_matches(keywords), F.col("first_row")))


def report_metrics(metric_map: DataFrame) -> DataFrame:
    """One typed row of metrics per saved report, by keyword rules on its labels.

    All rules are conditional aggregates of one ``groupBy(path)``, so a report
    is read in one pass however many rules there are.
    """
    aggs = []
    for name, keywords, fallback in METRIC_RULES:
        aggs.append(_pick(keywords).alias(f"_{name}"))
        if isinstance(fallback, tuple):
            aggs.append(_pick(fallback).alias(f"_{name}_fb"))
        elif fallback:
            aggs.append(F.max(_matches(keywords)).alias(f"_{name}_any"))
    g = metric_map.groupBy("path").agg(*aggs)
    cols = {}
    for name, _, fallback in METRIC_RULES:
        v = F.col(f"_{name}")
        if isinstance(fallback, tuple):
            v = F.coalesce(v, F.col(f"_{name}_fb"))
        elif fallback:
            v = F.when(F.coalesce(F.col(f"_{name}_any"), F.lit(False)), v).otherwise(cols["singles_sold"])
        cols[name] = v
    return g.select("path", *[v.alias(k) for k, v in cols.items()])


def report_label_catalog(metric_map: DataFrame) -> DataFrame:
    """Normalised statement labels across saved reports, with how often they carry a value."""
    return metric_map.groupBy("label_key").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count("value").alias("valued"),
        F.min("first_row").alias("min_row"),
        F.max("first_row").alias("max_row"),
    )


def report_gross_checks(metrics: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per saved report: revenue + shipping = gross revenue; gross less costs = gross profit."""
    rev_ok = F.abs(F.col("revenue") + F.col("shipping_collected") - F.col("gross_revenue")) <= tolerance
    profit_ok = F.abs(F.col("gross_revenue") - F.abs("cogs") - F.abs("threepl_costs")
                      - F.col("gross_profit")) <= tolerance
    margin = F.when(F.col("gross_revenue") != 0, F.col("gross_profit") / F.col("gross_revenue"))
    return metrics.select("path", F.coalesce(rev_ok, F.lit(False)).alias("gross_revenue_ok"),
                          F.coalesce(profit_ok, F.lit(False)).alias("gross_profit_ok"), margin.alias("margin"))


def saved_report_reconciliation(metrics: DataFrame, periods: DataFrame, ledger_lines: DataFrame) -> DataFrame:
    """Saved weekly reports against the statement recomputed for their store and week.

    ``ledger_lines`` has one row per (store_code, period_start) with the
    recomputed ``ledger_revenue``, ``ledger_total_sold`` and ``ledger_ending``.
    The store is the path text between its first and second '/'.
    """
    store = F.nullif(F.regexp_extract(F.col("path"), r"^[^/]*/([^/]*)/", 1), F.lit(""))
    m = metrics.join(periods.filter(F.col("period_start").isNotNull()).select("path", "period_start"), "path")
    m = m.select("path", store.alias("store_code"), "period_start", F.col("revenue").alias("saved_revenue"),
                 F.col("total_sold").alias("saved_total_sold"), F.col("ending_inventory").alias("saved_ending"))
    j = m.join(ledger_lines, ["store_code", "period_start"], "left")
    return j.select(
        "path", "store_code", "period_start",
        "saved_revenue", "ledger_revenue", (F.col("saved_revenue") - F.col("ledger_revenue")).alias("revenue_diff"),
        "saved_total_sold", "ledger_total_sold",
        (F.col("saved_total_sold") - F.col("ledger_total_sold")).alias("sold_diff"),
        "saved_ending", "ledger_ending", (F.col("saved_ending") - F.col("ledger_ending")).alias("ending_diff"),
    )
