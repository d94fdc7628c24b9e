"""Plan shape: filters reach the scan, no Python UDFs, no Cartesian products."""

import pytest

from orderlens.plans import jobs

JOBS = [jobs.daily_revenue, jobs.referral_rollup, jobs.top_products, jobs.customer_rfm, jobs.cohort_counts,
        jobs.lifecycle_segments, jobs.material_baskets, jobs.top_discount_codes, jobs.order_frequency]


def plan_text(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian_nodes(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_paid_filter_is_pushed_to_the_scan(spark, data_root):
    text = plan_text(jobs.daily_revenue(spark, f"{data_root}/sf0.001"))
    pushed = text.split("PushedFilters: ")[1].split("]")[0]
    assert "EqualTo(financial_status,paid)" in pushed and "IsNotNull(processed_at)" in pushed


def test_scan_reads_only_needed_columns(spark, data_root):
    text = plan_text(jobs.daily_revenue(spark, f"{data_root}/sf0.001"))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "line_items" not in schema and "customer" not in schema
