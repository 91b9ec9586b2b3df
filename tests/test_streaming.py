"""Streaming jobs: results equal the batch jobs, and restarts neither lose nor double rows."""

import datetime as dt

from pyspark.sql import functions as F

from feedwatch import schemas
from feedwatch.operators import freshness as fr
from feedwatch.sources import tables as T
from feedwatch.streaming import changelog, jobs as streaming
from tests.helpers import rows

KEYS = ["distributor_id", "tax_id"]


def land(df, folder, parts):
    """Write a table as several Parquet files, one drop per part."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.parquet(f"{folder}/drop-{i}")


def test_rollup_survives_restart(spark, scratch, sf001):
    deliveries, roster = T.deliveries(spark, sf001), T.roster(spark, sf001)
    land(deliveries, f"{scratch}/landing", 3)
    table, ckpt = f"{scratch}/rollup", f"{scratch}/ckpt"
    first = streaming.delivery_stream(spark, f"{scratch}/landing/drop-[01]", max_files_per_trigger=1)
    streaming.start_delivery_rollup(first, roster, table, ckpt).awaitTermination()
    partial = changelog.read_latest(spark, table, schemas.ROLLUP, KEYS)
    assert rows(partial) != rows(fr.delivery_rollup(deliveries, roster))
    # Restart on the same checkpoint with every drop visible: only the new file is read.
    again = streaming.delivery_stream(spark, f"{scratch}/landing/drop-[01]", max_files_per_trigger=1)
    streaming.start_delivery_rollup(again, roster, table, ckpt).awaitTermination()
    assert rows(changelog.read_latest(spark, table, schemas.ROLLUP, KEYS)) == rows(partial)
    resumed = streaming.delivery_stream(spark, f"{scratch}/landing/drop-*", max_files_per_trigger=1)
    streaming.start_delivery_rollup(resumed, roster, table, ckpt).awaitTermination()
    final = changelog.read_latest(spark, table, schemas.ROLLUP, KEYS)
    assert rows(final) == rows(fr.delivery_rollup(deliveries, roster))


def test_replayed_batch_is_idempotent(spark, scratch):
    df = spark.createDataFrame([("D1", "1", None, dt.date(2024, 1, 2), 5)], schemas.ROLLUP)
    sink = changelog.write_batch(f"{scratch}/t")
    sink(df, 0)
    sink(df, 0)
    assert changelog.read_latest(spark, f"{scratch}/t", schemas.ROLLUP, KEYS).count() == 1


def test_folded_batches_read_the_same(spark, scratch):
    table, row = f"{scratch}/t", lambda i, n: spark.createDataFrame([(i, None, None, None, n)], schemas.ROLLUP)
    sink = changelog.write_batch(table)
    current = lambda: {r.distributor_id: r.total_rows for r in changelog.read_latest(spark, table, schemas.ROLLUP, KEYS).collect()}
    changelog.fold_batches(spark, table, schemas.ROLLUP, KEYS)  # nothing there yet
    sink(row("A", 1), 0)
    sink(row("B", 2), 1)
    sink(row("A", 3), 2)
    changelog.fold_batches(spark, table, schemas.ROLLUP, KEYS)
    assert current() == {"A": 3, "B": 2}
    sink(row("C", 9), 2)  # the last batch is written again, in full this time
    assert current() == {"A": 3, "B": 2, "C": 9}
    sink(row("B", 4), 3)
    changelog.fold_batches(spark, table, schemas.ROLLUP, KEYS)
    assert current() == {"A": 3, "B": 4, "C": 9}


def test_load_counts_and_dispatch_stream(spark, scratch, sf001):
    deliveries = T.deliveries(spark, sf001)
    land(deliveries, f"{scratch}/landing", 2)
    q = streaming.start_daily_load_counts(
        streaming.delivery_stream(spark, f"{scratch}/landing/drop-*", 1), f"{scratch}/counts", f"{scratch}/c1")
    q.awaitTermination()
    got = changelog.read_latest(spark, f"{scratch}/counts", streaming.LOAD_COUNT_SCHEMA, ["distributor_id", "load_date"])
    load = F.to_date("loaded_at")
    expected = deliveries.where(F.col("distributor_id").isNotNull()).groupBy("distributor_id", load.alias("load_date")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("row_count").cast("long").alias("total_rows"),
        F.count_if(F.datediff(load, "file_date") > 2).alias("late_files"))
    assert rows(got) == rows(expected)

    outbox = T.outbox(spark, sf001)
    land(outbox, f"{scratch}/outbox", 2)
    audit = f"{scratch}/audit"
    for pattern in ("drop-0", "drop-*", "drop-*"):
        q = streaming.start_dispatch_audit(streaming.outbox_stream(spark, f"{scratch}/outbox/{pattern}", 1),
                                           audit, f"{scratch}/c2", "run-x")
        q.awaitTermination()
    entries = streaming.read_stream_audit(spark, audit)
    assert entries.count() == outbox.count()
    assert entries.where(F.col("ts").isNull()).count() == 0


def test_arriving_file_clears_alert(spark, scratch):
    from feedwatch.sources.inline import inline_rows
    as_of = dt.date(2024, 12, 31)
    roster = inline_rows(spark, [{"distributor_id": "A", "distributor_name": "Alpha"},
                                 {"distributor_id": "B", "distributor_name": "Beta"},
                                 {"distributor_id": "B", "distributor_name": "Beta copy"}], schemas.ROSTER)
    old = [("A", "1", None, dt.date(2024, 12, 2), 5, "a.csv", dt.datetime(2024, 12, 2, 8)),
           ("B", "2", None, dt.date(2024, 12, 3), 5, "b.csv", dt.datetime(2024, 12, 3, 8))]
    spark.createDataFrame(old, schemas.DELIVERIES).coalesce(1).write.parquet(f"{scratch}/in/drop-0")
    table, ckpt = f"{scratch}/alerts", f"{scratch}/ckpt"
    streaming.start_late_alerts(streaming.delivery_stream(spark, f"{scratch}/in/drop-*"), roster, None, table, ckpt,
                                as_of).awaitTermination()
    first = sorted((r.distributor_id, r.distributor_name) for r in streaming.read_late_alerts(roster, table, as_of).collect())
    assert first == [("A", "Alpha"), ("B", "Beta"), ("B", "Beta copy")]
    new = [("A", "1", None, dt.date(2024, 12, 30), 7, "a2.csv", dt.datetime(2024, 12, 30, 8))]
    spark.createDataFrame(new, schemas.DELIVERIES).coalesce(1).write.parquet(f"{scratch}/in/drop-1")
    streaming.start_late_alerts(streaming.delivery_stream(spark, f"{scratch}/in/drop-*"), roster, None, table, ckpt,
                                as_of).awaitTermination()
    left = streaming.read_late_alerts(roster, table, as_of).collect()
    assert sorted(r.distributor_id for r in left) == ["B", "B"]
    assert {r.days_overdue for r in left} == {20}
