"""Batch plans stay in the JVM, and follow their inputs."""

import json

import pytest
from conftest import app_log, topic

from shoplake.operators import applogs, changes
from shoplake.plans import log_reports, logs, order_reports, orders

JOBS = [logs.visitor_stats, logs.detect_bounces, logs.daily_unique_visits, logs.split_app_logs,
        orders.build_order_wide, orders.build_payment_wide, order_reports.cart_to_order_conversion,
        log_reports.display_click_through, log_reports.conversion_funnel_daily, log_reports.session_summary]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_python_or_cartesian(job, spark, sf0001):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scan_prunes_columns(spark, sf0001):
    plan = logs.rejected_logs(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "landed_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_pipelines_rerun_to_same_tables(spark, sf0001):
    import tempfile
    from shoplake.plans import pipelines
    out = tempfile.mkdtemp(prefix="pipelines-")
    first = pipelines.cdc_pipeline(spark, sf0001, out)
    n = spark.read.parquet(first["topics"]).count()
    pipelines.cdc_pipeline(spark, sf0001, out)
    assert spark.read.parquet(first["topics"]).count() == n > 0
    dims = spark.read.parquet(first["dimensions"]).select("sink_table").distinct().count()
    assert dims == 6
    for job in (pipelines.log_pipeline, pipelines.unique_visit_pipeline, pipelines.bounce_pipeline,
                pipelines.order_wide_pipeline, pipelines.payment_wide_pipeline, pipelines.visitor_stats_pipeline):
        assert job(spark, sf0001, out)


def test_validity_filter_reaches_the_layer_scan(spark, sf0001):
    df = logs.detect_bounces(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan and "IsNull(reason)" in plan


def test_changed_table_behind_a_uri_is_read_again(spark, tmp_path):
    root = f"file:{tmp_path}"
    for mids in (["a"], ["a", "b", "c"]):
        topic(spark, [app_log(m, 1772400000000, "home") for m in mids]).write.mode("overwrite").parquet(f"{root}/log_lines.parquet")
        assert logs.split_app_logs(spark, root).select("seq").distinct().count() == len(mids)


def test_only_whole_json_objects_are_logs(spark, tmp_path):
    # made-up lines: valid, repeated key, trailing text, two objects, an extra bracket
    good = json.dumps(app_log("a", 1772400000000, "home"))
    lines = [good, good[:-1] + ', "ts": 1772400000001}', good + " xyz", good + good, good + "," + good, good + "} x"]
    topic(spark, lines).write.parquet(f"{tmp_path}/log_lines.parquet")
    assert sorted(r.seq for r in logs.rejected_logs(spark, str(tmp_path)).collect()) == [3, 4, 5, 6]


def test_filters_do_not_parse_lines_again(spark):
    raw = spark.range(3).selectExpr("id AS seq", "timestamp_seconds(id) AS landed_at", "string(id) AS line")

    def parses(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")

    for parsed in (applogs.parse_app_logs(raw), changes.parse_changes(raw)):
        assert 0 < parses(parsed.where("reason IS NULL")) == parses(parsed.where("reason IS NOT NULL")) == parses(parsed)
