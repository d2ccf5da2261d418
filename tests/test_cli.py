"""The command line runs the batch jobs end to end on files."""

from __future__ import annotations

import os
import tempfile

from orderlake.__main__ import main
from tests.test_bronze import WELL_FORMED


def test_cli_full_refresh_and_report(spark, capsys):
    base = tempfile.mkdtemp(prefix="orderlake-cli-")
    os.makedirs(f"{base}/orders")
    with open(f"{base}/orders/export_1.json", "w", encoding="utf-8") as f:
        f.write("\n".join(WELL_FORMED) + "\n")
    assert main(["full-refresh", "--bronze", f"{base}/orders", "--silver", f"{base}/silver", "--gold", f"{base}/gold"]) == 0
    assert spark.read.parquet(f"{base}/silver").count() == len(WELL_FORMED)
    assert main(["report", "--gold", f"{base}/gold", "--top", "2"]) == 0
    out = capsys.readouterr().out
    assert "desk" in out and "chair" in out and "lamp" not in out


def test_cli_gold_by_time(spark):
    base = tempfile.mkdtemp(prefix="orderlake-cli-time-")
    os.makedirs(f"{base}/orders")
    with open(f"{base}/orders/export_1.json", "w", encoding="utf-8") as f:
        f.write("\n".join(WELL_FORMED) + "\n")
    assert main(["bronze-to-silver", "--bronze", f"{base}/orders", "--silver", f"{base}/silver"]) == 0
    assert main(["gold-by-time", "--silver", f"{base}/silver", "--out", f"{base}/by_day"]) == 0
    got = sorted((r.total_revenue, r.total_orders) for r in spark.read.parquet(f"{base}/by_day").collect())
    assert got == [(300.3, 1), (3300.3, 4)]
