"""Round trips through CSV, JSON, catalog tables and workbooks. Rows are made up for the tests."""

import datetime as dt
import io
import json
import os
import zipfile

import pytest

from feedwatch import schemas
from feedwatch.sources import files
from tests.helpers import delivery_rows, rows

DELIVERIES = [
    ("D00000001", "00012345678901", dt.date(2024, 1, 2), dt.date(2024, 1, 3), 450, "a_20240103.csv",
     dt.datetime(2024, 1, 3, 8, 0, 0, 123456)),
    ("D00000002 ", None, None, None, None, None, dt.datetime(2024, 1, 3, 9, 0)),
    (" D3", "00000000000001", dt.date(2024, 1, 2), dt.date(2044, 1, 3), 0, "pasta/ação é.CSV",
     dt.datetime(2024, 1, 3, 10, 0)),
]


def deliveries(spark):
    return spark.createDataFrame(DELIVERIES, schemas.DELIVERIES)


def test_csv_round_trip_replaces_rows(spark, scratch, table_name):
    first = files.sink_delivery_csv(deliveries(spark).limit(1), table_name, scratch)
    files.sink_delivery_csv(deliveries(spark), table_name, scratch)
    back = files.read_delivery_csv_output(spark, table_name)
    assert rows(back) == rows(deliveries(spark)) == rows(spark.table(table_name))
    assert dict(back.dtypes)["tax_id"] == "string"
    # The earlier output is replaced for readers but left on disk.
    assert os.path.isdir(first.removeprefix("file:"))
    files.sink_delivery_csv(deliveries(spark).limit(0), table_name, scratch)
    assert files.read_delivery_csv_output(spark, table_name).count() == spark.table(table_name).count() == 0


def test_csv_keeps_line_breaks_quotes_and_empty_text(spark, scratch, table_name):
    odd = delivery_rows(spark, [{"distributor_id": i, "tax_id": t, "file_name": n, "file_date": dt.date(2024, 1, 3)} for i, t, n in [
        ("two\nlines", "", None), ("", None, 'say "a", b\\'), ("\\", '\\"', "a\n\nb"), ("#x", '"', ","), (None, "", " ")]])
    files.sink_delivery_csv(odd, table_name, scratch)
    assert rows(files.read_delivery_csv_output(spark, table_name)) == rows(odd)


def test_any_reader_finds_only_the_latest_payloads(spark, scratch, table_name):
    payload = lambda to: spark.createDataFrame([(to, "", "s", "b", "high", None)], schemas.PAYLOAD)
    for to in ("first@example.com", "second@example.com"):
        latest = files.sink_payload_json(payload(to), table_name, scratch)
    assert [r.to for r in spark.table(table_name).collect()] == [r.to for r in spark.read.json(latest).collect()] == ["second@example.com"]


def test_csv_with_source_headers(spark, scratch):
    out = f"{scratch}/csv_src"
    original = {v: k for k, v in schemas.DELIVERY_SOURCE_NAMES.items()}
    deliveries(spark).withColumnsRenamed(original).write.option("header", True) \
        .option("timestampNTZFormat", files.TIMESTAMP_FORMAT).option("ignoreTrailingWhiteSpace", False) \
        .option("ignoreLeadingWhiteSpace", False).csv(out)
    back = files.scan_delivery_csv(spark, out, rename=schemas.DELIVERY_SOURCE_NAMES)
    assert back.columns == schemas.DELIVERY_COLUMNS
    assert rows(back) == rows(deliveries(spark))


def test_payload_json_keeps_nulls_and_text(spark, scratch, table_name):
    data = [("a@example.com", None, "Assunto ✓", "linha 1\nlinha 2", None, ("D1", None, "", "test", None)),
            (None, "", None, "b", "high", None)]
    df = spark.createDataFrame(data, schemas.PAYLOAD)
    current = files.sink_payload_json(df, table_name, scratch)
    assert rows(spark.table(table_name)) == rows(df)
    texts = [line for line in spark.read.text(current).collect()]
    assert len(texts) == 2
    for t in texts:
        obj = json.loads(t.value)
        assert set(obj) == {"to", "cc", "subject", "body", "importance", "meta"}
        if obj["meta"] is not None:
            assert set(obj["meta"]) == {"distributor_id", "original_to", "original_cc", "mode", "days_overdue"}
        assert "\\u" not in t.value


def test_payload_json_array_file(spark, scratch):
    folder = os.path.join(scratch, "array")
    os.makedirs(folder)
    doc = [{"to": "a@example.com", "cc": None, "subject": "s", "body": "ç", "importance": "high",
            "meta": {"distributor_id": "D1", "original_to": "x", "original_cc": "", "mode": "test", "days_overdue": 2}},
           {"to": "b@example.com", "subject": None, "body": "b", "meta": None}]
    with open(os.path.join(folder, "payloads.json"), "w", encoding="utf-8") as fh:
        json.dump(doc, fh, ensure_ascii=False, indent=2)
    back = files.scan_payload_json(spark, folder, json_array=True).collect()
    assert len(back) == 2
    assert back[1].meta is None and back[1].cc is None and back[0].meta.days_overdue == 2


def test_audit_partitions_replace_only_their_run(spark, scratch, table_name):
    entry = lambda run, d: (run, d, "t", "", "s", "simulated", None, dt.datetime(2024, 1, 2, 7))
    write = lambda *entries: files.sink_audit_json(spark.createDataFrame(list(entries), schemas.AUDIT_ENTRY), table_name, scratch)
    write(entry("run-a", "D1"), entry("run-b", "D2"))
    write(entry("run-b", "D3"), entry("run-c", "D4"))
    assert sorted((r.run_id, r.distributor_id) for r in spark.table(table_name).collect()) == [("run-a", "D1"), ("run-b", "D3"), ("run-c", "D4")]
    with pytest.raises(ValueError):
        write(entry("../run", "D5"))


def xlsx(sheet_xml: str, shared: list[str], sheet_name="Distributors") -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                    f'<sheet name="Other" sheetId="2" r:id="rId2"/>'
                    f'<sheet name="{sheet_name}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="rId1" Type="x" Target="worksheets/sheet1.xml"/>'
                    '<Relationship Id="rId2" Type="x" Target="worksheets/sheet2.xml"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{sst}</sst>')
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{sheet_xml}</sheetData></worksheet>')
        zf.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData></sheetData></worksheet>')
    return buf.getvalue()
