"""Validate raw landing CSV lines and turn them into typed delivery rows.

Lines arrive as text rows (file_path, line_no, line). Parsing is pure column
expressions: split on every comma, check field count, id, dates and row
count in order, and keep the first failure as the reject reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.functions.dates import strict_date
from feedwatch.functions.text import is_blank

# The header line every landing file must start with.
LANDING_HEADER = "distributor_id,tax_id,invoice_date,file_date,row_count,file_name"
BYTE_ORDER_MARK = "\ufeff"
MAX_INT = "2147483647"

PARSED_COLUMNS = ["file_path", "line_no", "accepted", "reject_reason", "distributor_id", "tax_id",
                  "invoice_date", "file_date", "row_count", "file_name"]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Tag every landing line as header, blank or data (data lines get a parse)."""
    kind = F.when(F.col("line_no") == 1, "header").when(is_blank("line"), "blank").otherwise("data")
    return lines.withColumn("_kind", kind)


def parse_data_lines(classified: DataFrame, keep_line: bool = False) -> DataFrame:
    fields = F.split(F.col("line"), ",", -1)
    f = [fields.getItem(i) for i in range(6)]
    file_date = strict_date(f[3])
    invoice_ok = (f[2] == "") | strict_date(f[2]).isNotNull()
    digits = f[4].rlike(r"^[0-9]+\z")
    stripped = F.regexp_replace(f[4], "^0+", "")
    too_big = (F.length(stripped) > 10) | ((F.length(stripped) == 10) & (stripped > F.lit(MAX_INT)))
    reason = (F.when(F.size(fields) != 6, "field_count")
              .when(f[0] == "", "missing_id")
              .when(file_date.isNull() | ~invoice_ok, "bad_date")
              .when(~digits | too_big, "bad_row_count"))
    ok = reason.isNull()
    row_count = F.when(stripped == "", F.lit(0)).otherwise(stripped).cast("int")

    def keep(c):
        return F.when(ok, c)

    return classified.where(F.col("_kind") == "data").select(
        "file_path", "line_no", ok.alias("accepted"), reason.alias("reject_reason"),
        keep(f[0]).alias("distributor_id"),
        keep(F.nullif(f[1], F.lit(""))).alias("tax_id"),
        keep(strict_date(f[2])).alias("invoice_date"),
        keep(file_date).alias("file_date"),
        keep(row_count).alias("row_count"),
        keep(F.nullif(f[5], F.lit(""))).alias("file_name"),
        *([F.col("line")] if keep_line else []))


def parse_landing_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """One typed row per data line, accepted or rejected with its reason (and its text if asked)."""
    return parse_data_lines(classify_lines(lines), keep_line)


def landing_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: header check and counts of accepted, rejected and blank lines."""
    classified = classify_lines(lines)
    parsed = parse_data_lines(classified).select("file_path", F.col("accepted").alias("_accepted"))
    header_ok = F.regexp_replace(F.col("line"), "^" + BYTE_ORDER_MARK, "") == LANDING_HEADER
    stacked = classified.select(
        "file_path", F.lit(1).alias("_line"), (F.col("_kind") == "blank").alias("_blank"),
        F.when(F.col("_kind") == "header", header_ok).alias("_header_ok"),
        F.lit(None).cast("boolean").alias("_accepted"))
    stacked = stacked.unionByName(parsed.select(
        "file_path", F.lit(0).alias("_line"), F.lit(False).alias("_blank"),
        F.lit(None).cast("boolean").alias("_header_ok"), "_accepted"))
    return stacked.groupBy("file_path").agg(
        F.coalesce(F.bool_or("_header_ok"), F.lit(False)).alias("header_ok"),
        F.sum("_line").cast("long").alias("lines"),
        F.count_if("_blank").alias("blank"),
        F.count_if(F.col("_accepted")).alias("accepted"),
        F.count_if(~F.col("_accepted")).alias("rejected"))


def quarantine_report(lines: DataFrame) -> DataFrame:
    """Rejected landing lines per file and reason, with the first offending line's text.

    The text is what a person sends back to the distributor that dropped the file.
    """
    rejected = parse_landing_lines(lines, keep_line=True).where(~F.col("accepted"))
    return rejected.groupBy("file_path", "reject_reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("line_no").alias("first_line_no"),
        F.min(F.struct("line_no", "line"))["line"].alias("first_line"))


def landing_load_reconciliation(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per landing file: accepted lines already in the delivery log with the same row count
    ('loaded'), in the log under the same distributor, file name and file date but another
    row count ('count_differs'), or not in the log yet ('not_loaded').

    The log is first cut to the landing files' date range (a filter that reaches the Parquet
    scan), then reduced to distinct keys, so both join sides stay small.
    """
    keys = ["distributor_id", "file_name", "file_date"]
    # Lines and log rows without a file name match each other.
    named = F.coalesce("file_name", F.lit("\0"))
    accepted = (parse_landing_lines(lines).where("accepted").select("file_path", "line_no", *keys, "row_count")
                .withColumn("file_name", named))
    lo, hi = accepted.agg(F.min("file_date"), F.max("file_date")).first()
    recent = deliveries.where(F.col("file_date").between(F.lit(lo), F.lit(hi))) if lo is not None \
        else deliveries.where(F.lit(False))
    counts = recent.select(*keys, "row_count").withColumn("file_name", named).distinct()
    with_count = counts.withColumn("_count", F.lit(True))
    with_key = counts.select(*keys).distinct().withColumn("_key", F.lit(True))
    matched = accepted.join(with_key, keys, "left").join(with_count, keys + ["row_count"], "left")
    status = (F.when(F.col("_count").isNotNull(), "loaded")
              .when(F.col("_key").isNotNull(), "count_differs").otherwise("not_loaded"))
    marked = matched.withColumn("status", status)
    return marked.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.count_if(F.col("status") == "loaded").alias("loaded"),
        F.count_if(F.col("status") == "count_differs").alias("count_differs"),
        F.count_if(F.col("status") == "not_loaded").alias("not_loaded"))
