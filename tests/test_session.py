"""Work folders come from the session's shared checkpoint folder and are never reused."""

from feedwatch.session import new_work_dir, shared_dir


def test_work_dirs_live_in_the_shared_folder(spark):
    base = shared_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert base == configured.rstrip("/")
    a, b = new_work_dir(spark, "audit"), new_work_dir(spark, "audit")
    assert a != b and a.startswith(base + "/feedwatch/audit/") and b.startswith(base + "/feedwatch/audit/")
