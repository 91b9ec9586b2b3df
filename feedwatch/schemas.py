"""Declared schemas and column rename maps for every input and output.

Inputs are always read under a declared schema; nothing is inferred, so tax
ids keep their leading zeros and the payload metadata column never resolves
to Spark's hidden file-metadata column.
"""

from pyspark.sql import types as T

ROSTER = T.StructType([
    T.StructField("distributor_id", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("distributor_name", T.StringType()),
    T.StructField("roster_tax_id", T.StringType()),
    T.StructField("base_code", T.StringType()),
    T.StructField("key_ref", T.StringType()),
    T.StructField("complete", T.StringType()),
    T.StructField("contact_email", T.StringType()),
    T.StructField("internal_email", T.StringType()),
    T.StructField("extra_email", T.StringType()),
])

DELIVERIES = T.StructType([
    T.StructField("distributor_id", T.StringType()),
    T.StructField("tax_id", T.StringType()),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("file_date", T.DateType()),
    T.StructField("row_count", T.IntegerType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

DELIVERY_COLUMNS = [f.name for f in DELIVERIES.fields]

EXEMPTIONS = T.StructType([
    T.StructField("distributor_id", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("added_on", T.DateType()),
    T.StructField("added_by", T.StringType()),
])

LANDING_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

PAYLOAD_META = T.StructType([
    T.StructField("distributor_id", T.StringType()),
    T.StructField("original_to", T.StringType()),
    T.StructField("original_cc", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("days_overdue", T.IntegerType()),
])

PAYLOAD = T.StructType([
    T.StructField("to", T.StringType()),
    T.StructField("cc", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("importance", T.StringType()),
    T.StructField("meta", PAYLOAD_META),
])

SENT_FIELDS = ["to", "cc", "subject", "body", "importance"]

AUDIT_ENTRY = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("distributor_id", T.StringType()),
    T.StructField("to", T.StringType()),
    T.StructField("cc", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
])

AUDIT_COLUMNS = [f.name for f in AUDIT_ENTRY.fields]

ROLLUP = T.StructType([
    T.StructField("distributor_id", T.StringType()),
    T.StructField("tax_id", T.StringType()),
    T.StructField("last_invoice_date", T.DateType()),
    T.StructField("last_file_date", T.DateType()),
    T.StructField("total_rows", T.LongType()),
])

# Column names used by the original spreadsheet-and-table process, mapped to ours.
DELIVERY_SOURCE_NAMES = {
    "distribuidor_id": "distributor_id",
    "cnpj": "tax_id",
    "data_nota_fiscal": "invoice_date",
    "data_arquivo": "file_date",
    "quantidade_linhas": "row_count",
    "nome_arquivo": "file_name",
}

ROSTER_SOURCE_NAMES = {
    "ID": "distributor_id",
    "DISTRIBUIDOR": "distributor_name",
    "EMAIL DTR": "contact_email",
    "EMAIL MARS": "internal_email",
    "EMAIL EXTRA": "extra_email",
    "CNPJ": "roster_tax_id",
    "BASE CODE": "base_code",
    "Owner": "owner",
    "SAS KEY": "key_ref",
    "Completo": "complete",
}
