"""Accuracy of the approximate reports, and the shape of the main plans."""

import contextlib
import io

from pyspark.sql import functions as F

from feedwatch.operators import volume
from feedwatch.sources import tables as T


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_distinct_estimates_within_five_percent(spark, sf001):
    d = T.deliveries(spark, sf001)
    est = volume.approx_distributors_per_day(d)
    exact = d.where(F.col("distributor_id").isNotNull() & F.col("file_date").isNotNull()) \
        .groupBy("file_date").agg(F.count_distinct("distributor_id").alias("n"))
    joined = est.join(exact, "file_date").collect()
    assert len(joined) == est.count() == exact.count()
    assert all(abs(r.distributors_est - r.n) <= 0.05 * r.n for r in joined)


def test_quantiles_rank_condition(spark, sf001):
    d = T.deliveries(spark, sf001).where(F.col("distributor_id").isNotNull() & F.col("row_count").isNotNull())
    q = {r.distributor_id: r for r in volume.approx_row_count_quantiles(d).collect()}
    values = {}
    for r in d.select("distributor_id", "row_count").collect():
        values.setdefault(r.distributor_id, []).append(r.row_count)
    for key, vals in values.items():
        n = len(vals)
        assert q[key].files == n
        for p, v in ((0.5, q[key].p50), (0.95, q[key].p95)):
            assert v in vals
            assert sum(x < v for x in vals) <= p * n + 0.01 * n
            assert sum(x <= v for x in vals) >= p * n - 0.01 * n
