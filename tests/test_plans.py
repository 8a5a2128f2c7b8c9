"""Physical-plan properties that matter at scale: pruned scans, map-side combines, bounded broadcasts."""

from __future__ import annotations

import contextlib
import io
import re

from shopflow.plans import invoices, sales, sessions, survey


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_weekly_summary_combines_before_each_shuffle(spark, small):
    plan = plan_of(invoices.weekly_sales_trend(spark, small))
    assert plan.count("partial_sum") >= 2
    assert "ReadSchema: struct<invoice_no:string,quantity:bigint,invoice_date:string,unit_price:double,country:string>" in plan


def test_catalog_join_broadcasts_the_catalog(spark, small):
    plan = plan_of(invoices.invoice_product_join(spark, small))
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan
    assert "ReadSchema: struct<stock_code:string,description:string,list_price:double>" in plan


def test_filters_reach_the_scan(spark, small):
    plan = plan_of(survey.survey_under40_by_country(spark, small))
    assert "PushedFilters: [IsNotNull(age), LessThan(age,40)]" in plan


def test_top_products_limits_each_group_before_the_shuffle(spark, small):
    plan = plan_of(invoices.top_products_by_country(spark, small))
    assert "WindowGroupLimit" in plan


def test_session_rollup_is_combined_map_side(spark, small):
    plan = plan_of(sessions.view_time_by_session(spark, small))
    assert "partial_sum" in plan and "partial_count" in plan


def test_top_invoices_never_sorts_everything(spark, small):
    plan = plan_of(invoices.top_invoices_by_value(spark, small))
    assert "TakeOrderedAndProject" in plan


def test_sales_subtotals_shuffle_lines_once(spark, small):
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan_of(sales.sales_subtotals_report(spark, small)))
    by_product = [keys for keys in shuffles if "stock_code" in keys]
    assert by_product and all(re.fullmatch(r"stock_code#\d+", keys) for keys in by_product)
