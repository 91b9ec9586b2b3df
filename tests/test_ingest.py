"""Landing CSV line validation. Lines are made up for the tests, dirty on purpose."""

import datetime as dt

from feedwatch.operators import ingest

HEADER = "distributor_id,tax_id,invoice_date,file_date,row_count,file_name"

LINES = [
    (1, "\ufeff" + HEADER),
    (2, "D1,00012345678901,2024-01-02,2024-01-03,00450,d1_20240103.csv"),
    (3, "D1,,,2024-01-03,0,"),
    (4, "   \t"),
    (5, ""),
    (6, "D1,1,2024-01-02,2024-01-03,12.5,f"),
    (7, "D1,1,2024-01-02,2024-01-03,-4,f"),
    (8, "D1,1,2024-01-02,2024-01-03,1e5,f"),
    (9, "D1,1,2024-01-02,2024-01-03, 4500,f"),
    (10, "D1,1,2024-01-02,2024-01-03,2147483648,f"),
    (11, "D1,1,2024-01-02,2024-01-03,2147483647,f"),
    (12, "D1,1,2024-02-30,2024-01-03,1,f"),
    (13, "D1,1,,2024-1-5,1,f"),
    (14, "D1,1,,03/01/2024,1,f"),
    (15, "D1,1,,yesterday,1,f"),
    (16, ",1,,2024-01-03,1,f"),
    (17, "D1,1,,2024-01-03,1,f,extra"),
    (18, "D1,1,2024-01"),
    (19, "D1,1,2024-01-02,2024-01-03,00450,d1_20240103.csv"),
]
REASONS = {2: None, 3: None, 6: "bad_row_count", 7: "bad_row_count", 8: "bad_row_count", 9: "bad_row_count",
           10: "bad_row_count", 11: None, 12: "bad_date", 13: "bad_date", 14: "bad_date", 15: "bad_date",
           16: "missing_id", 17: "field_count", 18: "field_count", 19: None}


def lines(spark, path="drop/a.csv", rows=LINES):
    return spark.createDataFrame([(path, n, t) for n, t in rows], "file_path string, line_no int, line string")


def test_reject_reasons(spark):
    got = {r.line_no: r for r in ingest.parse_landing_lines(lines(spark)).collect()}
    assert {n: r.reject_reason for n, r in got.items()} == REASONS
    ok = got[2]
    assert (ok.tax_id, ok.invoice_date, ok.file_date, ok.row_count) == (
        "00012345678901", dt.date(2024, 1, 2), dt.date(2024, 1, 3), 450)
    empty = got[3]
    assert (empty.tax_id, empty.invoice_date, empty.row_count, empty.file_name) == (None, None, 0, None)
    assert got[11].row_count == 2147483647
    assert all(r.distributor_id is None and r.row_count is None for r in got.values() if not r.accepted)


def test_file_summary(spark):
    bad_header = [(1, HEADER.upper()), (2, "D1,1,,2024-01-03,1,f")]
    df = lines(spark).unionByName(lines(spark, "drop/b.csv", bad_header))
    got = {r.file_path: r for r in ingest.landing_file_summary(df).collect()}
    a = got["drop/a.csv"]
    assert (a.header_ok, a.lines, a.blank, a.accepted, a.rejected) == (True, 19, 2, 4, 12)
    assert a.lines == 1 + a.blank + a.accepted + a.rejected
    b = got["drop/b.csv"]
    assert (b.header_ok, b.lines, b.accepted) == (False, 2, 1)
