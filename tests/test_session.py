"""Session helpers: the shared work folder and the UTC pin."""

from __future__ import annotations

from tillroll.session import RECOMMENDED_CONF, new_run_dir, use_utc, work_root


def test_work_root_is_the_session_checkpoint_directory(spark):
    root = work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert work_root(spark) == root


def test_each_run_gets_its_own_folder(spark):
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b
    assert a.startswith(work_root(spark) + "/job-") and b.startswith(work_root(spark) + "/job-")


def test_use_utc_pins_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        use_utc(spark)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_recommended_settings_cover_time_zone_and_adaptive_execution():
    assert RECOMMENDED_CONF["spark.sql.session.timeZone"] == "UTC"
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
