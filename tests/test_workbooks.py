"""Spreadsheet codec: what is written reads back cell for cell, formula-like text stays text."""

from __future__ import annotations

import datetime
import os

import pyarrow as pa
import pytest

from barledger.sources import workbooks as W


def test_workbook_round_trip_keeps_text_and_numbers(tmp_path):
    sheets = [
        ("Master Log", [["order_ID", "total", "note"], ["#1", 12.5, "=SUM(A1:A2)"], ["#2", 3, None]]),
        ("Financial Summary", [["Metric", "Value"], ["Gross Revenue", 15.5], ["+ adjustment", "-"]]),
    ]
    decoded = W.decode_workbook(W.workbook_bytes(sheets))
    assert [(no, name) for no, name, _ in decoded] == [(1, "Master Log"), (2, "Financial Summary")]
    cells = {(r, c): v for r, c, v in decoded[0][2]}
    assert cells[(1, 1)] == "order_ID" and cells[(2, 2)] == "12.5" and cells[(3, 2)] == "3"
    assert cells[(2, 3)] == "=SUM(A1:A2)"
    assert (3, 3) not in cells
    assert {(r, c): v for r, c, v in decoded[1][2]}[(3, 1)] == "+ adjustment"


def test_dates_and_awkward_text_read_back():
    rows = [[datetime.datetime(2024, 3, 10, 2, 30), datetime.date(2024, 2, 29), 45361.5, " a\r\nb\t", "x\x00\x1fy", "001"]]
    ((_, _, cells),) = W.decode_workbook(W.workbook_bytes([("S", rows)]))
    assert [v for _, _, v in cells] == ["2024-03-10 02:30", "2024-02-29", "45361.5", " a\r\nb\t", "xy", "001"]


def test_custom_formats_tell_dates_from_numbers(monkeypatch):
    formats = ('<numFmts count="2"><numFmt numFmtId="170" formatCode="yyyy\\-mm\\-dd hh:mm:ss"/>'
               '<numFmt numFmtId="171" formatCode="0.00 &quot;days&quot;"/></numFmts><fonts')
    styles = W.STYLES.replace("<fonts", formats, 1).replace('"22"', '"170"').replace('"14"', '"171"')
    monkeypatch.setattr(W, "STYLES", styles)
    ((_, _, cells),) = W.decode_workbook(W.workbook_bytes([("S", [[datetime.datetime(2024, 1, 1, 0, 0, 5), datetime.date(1900, 1, 3)]])]))
    assert [v for _, _, v in cells] == ["2024-01-01 00:00:05", "4"]


def test_decode_folder_gives_every_file_a_status(spark, tmp_path):
    W.write_file(str(tmp_path / "in" / "good one.xlsx"), lambda out: W.write_workbook(out, [("S", [["a", 1]])]))
    W.write_file(str(tmp_path / "blank.xlsx"), lambda out: W.write_workbook(out, [("S", [])]))
    # made up for the test: bytes that are not a workbook
    (tmp_path / "broken.xlsx").write_bytes(b"not a zip file")
    (tmp_path / "empty %41.xlsx").write_bytes(b"")
    status = {r.path.rsplit("/", 1)[-1]: r.status for r in W.decode_status(W.decode_folder(spark, str(tmp_path))).collect()}
    assert status.pop("broken.xlsx").startswith("unreadable")
    assert status == {"good one.xlsx": "ok", "blank.xlsx": "no_sheet", "empty %41.xlsx": "empty"}


def test_repeated_and_failed_attempts_leave_one_complete_file(tmp_path):
    target = tmp_path / "out" / "r.bin"

    def fail(out):
        out.write(b"half")
        raise RuntimeError("made to fail midway")
    with pytest.raises(RuntimeError):
        W.write_file(str(target), fail)
    assert os.listdir(target.parent) == []
    for path in (str(target), f"file:{target}", f"file://{target}"):
        W.write_file(path, lambda out: out.write(path.encode()))
        assert os.listdir(target.parent) == ["r.bin"] and target.read_bytes() == path.encode()


def test_arrow_tables_become_sheets(tmp_path):
    rows = pa.table({"n": pa.array([3, None], pa.int64()), "text": ["a & b", "=1"]})
    sheet, = W.decode_workbook(W.workbook_bytes([("S", W.table_as_sheet(rows))]))
    assert sheet == (1, "S", [(1, 1, "n"), (1, 2, "text"), (2, 1, "3"), (2, 2, "a & b"), (3, 2, "=1")])
