"""Plan shape: the flagship job scans once, shuffles twice, never funnels into one task
and runs no Python; range filters on a stored archive reach the Parquet scan."""

import os
import re

from heatspell.operators import records
from heatspell.plans import feed_jobs
from heatspell.sources import archive_store
from tests.support import data_dir


def _plan(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_flagship_plan_shape(spark):
    df = feed_jobs.feed_heatwave_records(spark, data_dir("sf0.001"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert plan.count("Arguments: hashpartitioning") == 2
    assert "SinglePartition" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "partial_max" in plan
    assert "PushedFilters" in plan


def test_range_bounds_are_pushed_to_the_archive_scan(spark, scratch):
    path = os.path.join(scratch, "archive")
    archive_store.write_records(feed_jobs.feed_heatwave_records(spark, data_dir("sf0.001")), path)
    archive = archive_store.read_records(spark, path)
    plan = _plan(records.records_to(records.records_from(archive, "2019-01-01"), "2020-12-31"))
    assert "GreaterThanOrEqual(from_inclusive,2019-01-01)" in plan
    assert "LessThanOrEqual(to_inclusive,2020-12-31)" in plan


def test_raw_parsing_reads_only_the_line_text(spark):
    from heatspell.plans import raw_jobs

    plan = _plan(raw_jobs.raw_daily_max(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<value:string>" in plan
    assert "StringStartsWith(value,#)" in plan


def test_rules_are_applied_without_a_join(spark):
    plan = _plan(feed_jobs.feed_records_by_rule(spark, data_dir("sf0.001")))
    assert "Join" not in plan and "CartesianProduct" not in plan
    assert "Generate" in plan


def test_range_requests_use_equi_joins_only(spark):
    from heatspell.plans import archive_jobs

    for job in (archive_jobs.answer_logged_requests, archive_jobs.logged_request_counts):
        plan = _plan(job(spark, data_dir("sf0.001")))
        assert "NestedLoop" not in plan and "CartesianProduct" not in plan
