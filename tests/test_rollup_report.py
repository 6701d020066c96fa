"""Combined workbooks: bad files are skipped, oversized requests are set aside, the rest is written."""

from __future__ import annotations

import glob

from barledger.plans import rollup_report
from barledger.sources.tables import load


def _run(spark, folder, requests, out):
    rows = rollup_report.run_combined_report(spark, requests, load(spark, folder, "report_files"),
                                             load(spark, folder, "report_cells"), out).collect()
    return {r.request_id: r for r in rows}


def test_only_bad_files_give_a_row_without_a_workbook(spark, tiny, tmp_path):
    out = str(tmp_path / "bad")
    found = _run(spark, tiny, rollup_report.request_frame(spark, ["nowhere/a.xlsx"], 7), out)
    assert tuple(found[7]) == (7, 1, 0, 0, 0, False)
    assert [tuple(r) for r in spark.read.parquet(f"{out}/report_status").collect()] == [(7, 1, "nowhere/a.xlsx", "missing")]


def test_an_oversized_request_does_not_stop_the_others(spark, tiny, tmp_path, monkeypatch):
    requests, out = load(spark, tiny, "rollup_requests"), str(tmp_path / "run")
    sizes = sorted(r.log_rows for r in _run(spark, tiny, requests, str(tmp_path / "all")).values())
    assert sizes[0] < sizes[-1]
    monkeypatch.setattr(rollup_report, "MAX_SHEET_DATA_ROWS", sizes[-1] - 1)
    found = _run(spark, tiny, requests, out)
    rejected = {r.request_id: r.log_rows for r in spark.read.parquet(f"{out}/workbook_rejections").collect()}
    assert rejected == {i: r.log_rows for i, r in found.items() if r.log_rows == sizes[-1]}
    written = {i for i, r in found.items() if r.written}
    assert written and not written & set(rejected)
    assert len(glob.glob(f"{out}/workbooks/*.xlsx")) == len(written)
