"""Curated merges: any split of batches, in any order, gives the same table."""

import datetime as dt

from pyspark.sql import functions as F

from feedwatch.operators import curation, freshness as fr
from tests.helpers import delivery_rows, roster_rows, rows


def sample(spark):
    recs = []
    for i in range(40):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i % 9)
        recs.append({"distributor_id": f"D{i % 5}", "tax_id": None if i % 7 == 0 else str(i % 2),
                     "file_date": day, "invoice_date": day, "row_count": None if i % 11 == 0 else i,
                     "file_name": None if i % 13 == 0 else f"f{i % 6}.csv",
                     "loaded_at": dt.datetime.combine(day + dt.timedelta(days=i % 3), dt.time(i % 24))})
    recs.append(dict(recs[3]))  # an exact repeat
    recs.append({**recs[4], "distributor_id": "Z"})  # not on the roster
    return delivery_rows(spark, recs), roster_rows(spark, [{"distributor_id": f"D{i}"} for i in range(5)])


def test_rollup_merge_equals_full_rollup(spark, scratch, table_name):
    deliveries, roster = sample(spark)
    noon = F.lit(dt.datetime(2024, 1, 4, 12))  # one load day is merged in two parts
    morning, rest = deliveries.where(F.col("loaded_at") < noon), deliveries.where(F.col("loaded_at") >= noon)
    for batch, name in ((morning, "1"), (rest, "2"), (rest, "2")):
        curation.merge_rollup_batch(table_name, scratch, batch, name)
    assert rows(curation.read_rollup(roster, table_name)) == rows(fr.delivery_rollup(deliveries, roster))
    joined = roster.unionByName(roster_rows(spark, [{"distributor_id": "Z"}]))  # listed only after its files came
    assert rows(curation.read_rollup(joined, table_name)) == rows(fr.delivery_rollup(deliveries, joined))


def test_resent_merge_order_does_not_matter(spark, scratch, table_name):
    deliveries, _ = sample(spark)
    half = F.col("row_count").isNull() | (F.col("row_count") % 2 == 0)
    even, odd = (deliveries.where(half), "even"), (deliveries.where(~half), "odd")
    tables = {f"{table_name}_x": [even, odd, odd], f"{table_name}_y": [odd, even], f"{table_name}_z": [(deliveries, "all")]}
    for table, batches in tables.items():
        for batch in batches:
            curation.merge_resent_batch(table, scratch, *batch)
    x, y, z = (rows(curation.read_resent(spark, table)) for table in tables)
    assert x == y == z
    keyed = deliveries.where(F.col("distributor_id").isNotNull() & F.col("file_name").isNotNull())
    assert sum(r[-1] * n for r, n in x.items()) == keyed.count()
