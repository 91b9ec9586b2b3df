"""What each distributor delivered in any period, from stored partial results.

Deliveries are added up once for every day, and for every block of 2, 4, 8 ...
days. A period is then put together from the largest blocks that fit, about two
for each size, so its cost grows with the logarithm of its length.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwatch.operators.freshness import roster_ids

#: Blocks of up to 2 ** 14 days, which is 45 years.
SIZES = 15
_FIRST_DAY = dt.date(1970, 1, 1)
_SCHEMA = ("block long, distributor_id string, tax_id string, files long, last_invoice_date date, last_file_date date, "
           "total_rows long, size int")


def _sums() -> list[Column]:
    return [F.sum("files").alias("files"), F.max("last_invoice_date").alias("last_invoice_date"),
            F.max("last_file_date").alias("last_file_date"), F.sum("total_rows").alias("total_rows")]


def store_blocks(deliveries: DataFrame, path: str) -> None:
    """Write the partial results to the new folder ``path``; rows without a file date lie in no period."""
    keys = ["distributor_id", "tax_id"]
    blocks = (deliveries.where("file_date is not null").groupBy(F.unix_date("file_date").cast("long").alias("block"), *keys)
              .agg(F.count("*").alias("files"), F.max("invoice_date").alias("last_invoice_date"), F.max("file_date").alias("last_file_date"),
                   F.sum("row_count").cast("long").alias("total_rows")))
    for size in range(SIZES):
        if size:  # from the blocks half as long, of which there are fewer each time
            blocks = (deliveries.sparkSession.read.schema(_SCHEMA).parquet(f"{path}/size={size - 1}")
                      .groupBy(F.shiftright("block", 1).alias("block"), *keys).agg(*_sums()))
        blocks.sortWithinPartitions("block").write.parquet(f"{path}/size={size}")


def blocks_of(start: dt.date, end: dt.date) -> list[tuple[int, int]]:
    """The fewest blocks (size, number) that make up the days from ``start`` to ``end``."""
    low, high, out = (start - _FIRST_DAY).days, (end - _FIRST_DAY).days + 1, []
    for size in range(SIZES):
        last = size == SIZES - 1
        while low < high and (last or low % 2):
            out.append((size, low))
            low += 1
        if low < high and high % 2:
            high -= 1
            out.append((size, high))
        low, high = low // 2, high // 2
    return out


def rollup_for_periods(spark: SparkSession, path: str, roster: DataFrame, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """The rollup of roster distributors for each period (both days included), from the blocks in ``path`` alone."""
    wanted = spark.createDataFrame([(a, b, *block) for a, b in dict.fromkeys(periods) for block in blocks_of(a, b)],
                                   "from date, to date, size int, block long")
    # About 30 rows for each period that the caller lists.
    return (spark.read.schema(_SCHEMA).parquet(path).join(F.broadcast(wanted), ["size", "block"])
            .groupBy("from", "to", "distributor_id", "tax_id")
            .agg(*_sums())
            .join(roster_ids(roster), "distributor_id", "left_semi")
            .select("from", "to", "distributor_id", "tax_id", "files", "last_invoice_date", "last_file_date", "total_rows"))
