"""CSV and JSON readers and writers with declared schemas.

Nothing is inferred: tax ids stay text with their leading zeros, dates and
load times use fixed patterns, and null JSON fields are written out rather
than dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwatch import schemas
from feedwatch.functions.dates import parse_date
from feedwatch.sources import published

DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def scan_delivery_csv(spark: SparkSession, path: str, rename: dict[str, str] | None = None, line_breaks: bool = True) -> DataFrame:
    """Read delivery CSV files with a header line, from any program, as typed deliveries.

    Values with commas, quotes or line breaks stand in double quotes, and their
    own quotes are doubled. All columns are read as text first, since other
    programs write whole numbers with a decimal point and times with a 'T';
    text that doesn't fit its type raises an error. Empty fields are null.
    ``rename`` maps the files' column names to ours. Files without line breaks
    inside values can be split over several tasks: say so with ``line_breaks``.
    """
    back = {v: k for k, v in (rename or {}).items()}
    text = T.StructType([T.StructField(back.get(f.name, f.name), T.StringType()) for f in schemas.DELIVERIES.fields])
    read = (spark.read.schema(text).options(header="true", encoding="UTF-8", escape='"', ignoreLeadingWhiteSpace="false",
                                            ignoreTrailingWhiteSpace="false", mode="FAILFAST")
            .options(**({"multiLine": "true", "lineSep": "\n"} if line_breaks else {})).csv(path))
    typed = {f.name: F.col(back.get(f.name, f.name)) for f in schemas.DELIVERIES.fields}
    typed |= {"row_count": typed["row_count"].cast("double"), **{c: parse_date(typed[c]) for c in ("invoice_date", "file_date")}}
    return read.select(*[typed[f.name].cast(f.dataType).alias(f.name) for f in schemas.DELIVERIES.fields])


CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "dateFormat": DATE_FORMAT,
               "timestampNTZFormat": TIMESTAMP_FORMAT,
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}
#: What quoted empty text is read as at first, to tell it from a missing value.
_EMPTY = "\x00"
#: A text may hold line breaks, so one task reads a whole file; this keeps files small enough for it.
_ROWS_PER_CSV_FILE = 1_000_000


def sink_delivery_csv(deliveries: DataFrame, table: str, folder: str) -> str:
    """Write deliveries as CSV with a header per file, as the whole content of ``table``.

    The files go to a new folder inside ``folder``, whose path is returned.
    Outer white space, line breaks, quotes and the difference between empty and
    missing text survive in ``read_delivery_csv_output``; a plain reader of the
    table gets missing text for both.
    """
    return published.replace_rows(deliveries, table, folder, "csv", CSV_OPTIONS | {
        "maxRecordsPerFile": str(_ROWS_PER_CSV_FILE), "multiLine": "true"})


def read_delivery_csv_output(spark: SparkSession, table: str) -> DataFrame:
    """The current rows of a table written by ``sink_delivery_csv``."""
    read = (spark.read.schema(schemas.DELIVERIES).options(**CSV_OPTIONS, multiLine="true", lineSep="\n", emptyValue=_EMPTY)
            .csv(published.table_folder(spark, table)))
    texts = [f.name for f in schemas.DELIVERIES.fields if isinstance(f.dataType, T.StringType)]
    return read.withColumns({c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in texts})


def scan_payload_json(spark: SparkSession, path: str, json_array: bool = False) -> DataFrame:
    """Read reminder payloads from JSON lines, or from files each holding one JSON array."""
    df = spark.read.schema(schemas.PAYLOAD).option("multiLine", json_array).option("encoding", "UTF-8").json(path)
    return df.select(*[f.name for f in schemas.PAYLOAD.fields])


JSON_OPTIONS = {"ignoreNullFields": "false", "encoding": "UTF-8"}
AUDIT_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def sink_payload_json(payloads: DataFrame, table: str, folder: str) -> str:
    """Write payloads as JSON lines keeping null fields and non-ASCII text, as the whole content of ``table``.

    Every object carries all six top-level keys. The files go to a new folder
    inside ``folder``, whose path is returned.
    """
    return published.replace_rows(payloads, table, folder, "json", JSON_OPTIONS)


def sink_audit_json(entries: DataFrame, table: str, folder: str) -> None:
    """Write audit entries as JSON lines to ``table``, which has one partition per run id.

    Other runs in the table are left alone; a run written again is replaced.
    Rows are range partitioned on (run, distributor, time) first: a normal run
    lands in one task and one file, while a run holding a large share of the log
    is split over several tasks.
    """
    ordered = entries.repartitionByRange("run_id", "distributor_id", "ts")
    published.replace_partitions(ordered, table, folder, "run_id", "json", AUDIT_JSON_OPTIONS)
