"""Physical plans: no Python evaluation, pruned scans, one scan per table where promised."""

import re

import pytest

from tidyzone.plans import advanced, quality_reports, raw_reports, retail, sales_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    """The adaptive plan as it ran (without the initial plan that follows it)."""
    df.collect()
    return _plan(df).split("== Initial Plan ==")[0]


PLANS = [
    (raw_reports, "iqr_bounds"),
    (raw_reports, "outlier_report_retail"),
    (raw_reports, "null_profile"),
    (raw_reports, "duplicate_count"),
    (raw_reports, "special_chars"),
    (raw_reports, "distinct_values"),
    (quality_reports, "validate_references"),
    (quality_reports, "cleaning_losses"),
    (sales_reports, "revenue_by_branch_month"),
    (sales_reports, "customer_rfm"),
    (sales_reports, "approx_distinct_customers_month"),
    (advanced, "approx_quartiles_by_product"),
    (advanced, "stratified_sample_venta"),
]


@pytest.mark.parametrize("module,name", PLANS, ids=[n for _, n in PLANS])
def test_no_python_evaluation(spark, sf001, module, name):
    plan = _plan(getattr(module, name)(spark, sf001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(advanced.heavy_hitter_products(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all(s == "struct<IdProducto:bigint>" for s in schemas)
    plan = _plan(raw_reports.iqr_bounds(spark, sf001))
    assert set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan)) == {"struct<IdProducto:bigint,Precio:string>"}


def test_null_profile_scans_each_table_once(spark, sf001):
    plan = _plan(raw_reports.null_profile(spark, sf001))
    assert plan.count("FileScan parquet") == len(retail.RAW_TABLES)


def test_profile_job_scans_each_table_once(spark, sf001):
    plan = _final_plan(advanced.profile_job(spark, sf001))
    assert plan.count("FileScan parquet") == len(retail.RAW_TABLES)


def test_distinct_values_limits_before_the_shuffle(spark, sf001):
    plan = _plan(raw_reports.distinct_values(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_clean_venta_scans_sales_once(spark, sf001):
    plan = _final_plan(retail.clean_table(retail.read_raw(spark, sf001, "venta"), retail.VENTA))
    assert "ReusedExchange" in plan
    assert plan.count("FileScan parquet") == 1
