"""The command line lists jobs and runs one without writing over existing data."""

import datetime as dt
import os
import uuid

import pytest

from feedwatch.__main__ import available_jobs, main
from feedwatch.sources import files
from tests.helpers import delivery_rows
from tests.test_io import xlsx


def test_list_and_run(spark, sf001, scratch, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "late_distributors" in listed and len(available_jobs()) >= 60
    out = os.path.join(scratch, "never")
    assert main(["run", "never_delivered", "--tables", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() >= 0
    with pytest.raises(Exception):
        main(["run", "never_delivered", "--tables", sf001, "--out", out])


def test_daily_command(spark, sf001, scratch, capsys):
    root = os.path.join(scratch, "runs")
    assert main(["daily", "--tables", sf001, "--root", root, "--as-of", "2024-12-31", "--skip", "D00000101"]) == 0
    shown = capsys.readouterr().out
    assert "run-20241231-0700" in shown


def test_daily_command_reads_workbook_csv_and_catalog_table(spark, scratch, capsys):
    cells = "".join(f'<row r="{i}"><c r="A{i}" t="inlineStr"><is><t>{text}</t></is></c></row>'
                    for i, text in enumerate(["distributor_id", "A", "B"], 1))
    book = os.path.join(scratch, "roster.xlsx")
    with open(book, "wb") as fh:
        fh.write(xlsx(cells, []))
    deliveries = delivery_rows(spark, [{"distributor_id": "A", "file_date": dt.date(2024, 5, 6), "row_count": 1},
                                       {"distributor_id": "B", "file_date": dt.date(2024, 5, 16), "row_count": 1}])
    csv, table = os.path.join(scratch, "csv"), f"deliveries_{uuid.uuid4().hex}"
    deliveries.write.options(**files.CSV_OPTIONS).csv(csv)
    deliveries.write.saveAsTable(table)
    for n, source in enumerate((["--deliveries", csv], ["--deliveries-table", table])):
        root = os.path.join(scratch, f"runs-{n}")
        assert main(["daily", "--roster", book, *source, "--root", root, "--as-of", "2024-05-17"]) == 0
        summary = spark.read.parquet(os.path.join(root, "summary")).first()
        assert (summary.monitored, summary.on_time, summary.late, summary.total_payloads) == (2, 1, 1, 1)
    with pytest.raises(SystemExit):
        main(["daily", "--roster", book, "--root", scratch])
