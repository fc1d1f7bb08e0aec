"""The command line lists the reports and writes one out."""

import os
import tempfile

from varejo.__main__ import main, report_names


def test_lists_every_report():
    names = report_names()
    assert "financial_summary" in names and "stream_daily_metrics" in names
    assert "fact_of" not in names and "selection_of" not in names


def test_writes_a_report(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="varejo-cli-"), "summary")
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert main(["financial_summary", base, out, "--format", "csv"]) == 0
    rows = spark.read.option("header", True).csv(out).collect()
    assert len(rows) == 1 and float(rows[0]["revenue"]) > 0
