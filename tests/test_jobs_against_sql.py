"""Tests that compare every job expressible in SQL with its reference query."""

import pytest

from tests.comparison import assert_matches_sql
from tillbook.analysis import jobs as analysis
from tillbook.analysis import sql as analysis_sql
from tillbook.incremental import jobs as incremental
from tillbook.incremental import sql as incremental_sql
from tillbook.plans import jobs as plans
from tillbook.plans import sql as plans_sql
from tillbook.publishing import jobs as publishing
from tillbook.publishing import sql as publishing_sql
from tillbook.quality import jobs as quality
from tillbook.quality import sql as quality_sql
from tillbook.streaming import jobs as streaming
from tillbook.streaming import sql as streaming_sql

SQL_BY_JOB = {
    plans.analytics_transactions: plans_sql.LINE_MODEL,
    plans.customer_orders: plans_sql.ORDER_MODEL,
    plans.adhoc_sql_on_models: plans_sql.SALES_BY_BUYER_TYPE,
    plans.kpi_summary: plans_sql.KPI_SUMMARY,
    plans.monthly_sales: plans_sql.MONTHLY_SALES,
    plans.product_performance: plans_sql.PRODUCT_PERFORMANCE,
    plans.country_performance: plans_sql.COUNTRY_PERFORMANCE,
    plans.customer_monthly: plans_sql.CUSTOMER_MONTHLY,
    plans.data_quality_summary: plans_sql.DATA_QUALITY_SUMMARY,
    plans.run_all_reports: plans_sql.REPORT_SIZES_AND_HEADLINES,
    plans.headline_cards: plans_sql.HEADLINE_CARDS,
    plans.quality_cards: plans_sql.QUALITY_CARDS,
    plans.monthly_gross_series: plans_sql.MONTHLY_GROSS_SERIES,
    plans.country_sales_series: plans_sql.COUNTRY_SALES_SERIES,
    plans.top_products: plans_sql.TOP_PRODUCTS,
    plans.new_vs_repeat_series: plans_sql.NEW_VS_REPEAT_SERIES,
    plans.month_country_cube: plans_sql.MONTH_COUNTRY_CUBE,
    plans.top_products_by_country_month: plans_sql.TOP_PRODUCTS_BY_COUNTRY_MONTH,
    publishing.audit_reports: publishing_sql.RULE_OUTCOMES,
    publishing.check_report_rows: publishing_sql.ROW_CHECK_OUTCOMES,
    publishing.export_reports: publishing_sql.PUBLICATION_SUMMARY,
    publishing.refresh_publication: publishing_sql.PUBLICATION_DIFF,
    publishing.write_report_tables_csv: publishing_sql.PUBLISHED_PRODUCTS,
    publishing.report_catalog: publishing_sql.REPORT_CATALOG,
    publishing.format_report_columns: publishing_sql.RENDERED_CELLS,
    quality.meaning_violations: quality_sql.BUSINESS_RULE_VIOLATIONS,
    quality.repeated_lines_impact: quality_sql.DUPLICATE_LINES_IMPACT,
    quality.inconsistent_invoices: quality_sql.INCONSISTENT_INVOICES,
    quality.adjustment_breakdown: quality_sql.ADJUSTMENT_BREAKDOWN,
    quality.price_outlier_lines: quality_sql.PRICE_OUTLIER_LINES,
    quality.sample_invoices: quality_sql.SAMPLED_INVOICES,
    quality.spelling_variants: quality_sql.SPELLING_VARIANTS,
    quality.invoice_number_gaps: quality_sql.INVOICE_NUMBER_GAPS,
    quality.product_net_bridge: quality_sql.PRODUCT_NET_BRIDGE,
    quality.monthly_grain_bridge: quality_sql.MONTHLY_GRAIN_BRIDGE,
    quality.batch_quality_monitor: quality_sql.BATCH_QUALITY,
    quality.batch_overlap: quality_sql.BATCH_OVERLAP,
    analysis.daily_sales_trend: analysis_sql.DAILY_SALES_TREND,
    analysis.monthly_growth: analysis_sql.MONTHLY_GROWTH,
    analysis.sales_variance_bridge: analysis_sql.SALES_VARIANCE_BRIDGE,
    analysis.kpis_by_delivery_date: analysis_sql.KPIS_BY_DELIVERY_DATE,
    analysis.customer_rfm_scores: analysis_sql.CUSTOMER_RFM_SCORES,
    analysis.cohort_retention: analysis_sql.COHORT_RETENTION,
    analysis.customer_lifecycle_monthly: analysis_sql.CUSTOMER_LIFECYCLE,
    analysis.repeat_order_gaps: analysis_sql.REPEAT_ORDER_GAPS,
    analysis.customer_concentration: analysis_sql.CUSTOMER_CONCENTRATION,
    analysis.match_cancellations_to_sales: analysis_sql.MATCHED_CANCELLATIONS,
    analysis.returns_by_sale_month: analysis_sql.RETURNS_BY_SALE_MONTH,
    analysis.product_abc_classes: analysis_sql.PRODUCT_ABC_CLASSES,
    analysis.description_history: analysis_sql.DESCRIPTION_HISTORY,
    analysis.linked_stock_codes: analysis_sql.LINKED_STOCK_CODES,
    analysis.products_bought_together: analysis_sql.PRODUCTS_BOUGHT_TOGETHER,
    analysis.frequent_product_sets: analysis_sql.FREQUENT_PRODUCT_SETS,
    incremental.merge_monthly_sales: incremental_sql.MONTHLY_SALES_TO_DATE,
    incremental.merge_product_performance: incremental_sql.PRODUCT_PERFORMANCE_TO_DATE,
    incremental.merge_customer_orders: incremental_sql.CUSTOMER_ORDERS_TO_DATE,
    incremental.backfill_customer_monthly: incremental_sql.BACKFILLED_CUSTOMER_MONTHLY,
    incremental.replace_restated_batches: incremental_sql.RESTATED_BATCHES,
    streaming.stream_classify_lines: streaming_sql.CLASSIFIED_DELIVERIES,
    streaming.stream_country_performance: streaming_sql.DELIVERED_COUNTRY_PERFORMANCE,
    streaming.stream_daily_sales_late_lines: streaming_sql.DAILY_SALES_BY_LATENESS,
    streaming.stream_customer_new_repeat: streaming_sql.NEW_REPEAT_BY_CUSTOMER,
    streaming.stream_drop_resent_lines: streaming_sql.FIRST_DELIVERIES,
    streaming.stream_quick_cancellations: streaming_sql.QUICK_CANCELLATIONS,
    streaming.stream_audited_publication: streaming_sql.REPORT_SIZES_TO_DATE,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_job_matches_sql_on_edge_cases_with_large_table_plans(
    spark, as_if_large, awkward_data, job
):
    assert_matches_sql(job(spark, awkward_data), SQL_BY_JOB[job], awkward_data)


@parametrize_jobs
def test_job_matches_sql_on_empty_tables(spark, empty_data, job):
    assert_matches_sql(job(spark, empty_data), SQL_BY_JOB[job], empty_data)
