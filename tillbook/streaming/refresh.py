"""Automatic report refresh: each micro-batch produces a new, reconciled publication."""

from functools import partial
from operator import call

from pyspark.sql import DataFrame

from tillbook.incremental import orders, totals
from tillbook.plans import models
from tillbook.plans.reports import product_totals, quality_totals
from tillbook.publishing.publication import stage_publication
from tillbook.session import run_concurrently
from tillbook.storage.versions import Change
from tillbook.storage.workspace import checkpoint_all


def republish(change: Change, transactions: DataFrame) -> None:
    """Merge transactions into the aggregates for all six reports, and publish the reports if they reconcile.

    The aggregates and publication are committed atomically, so a failed reconciliation leaves both unchanged.
    """
    documents_df, product_entries_df = checkpoint_all(
        models.aggregate_documents(transactions, "transaction_month", "country"),
        models.aggregate_product_entries(transactions),
    )
    merge_tasks = [
        partial(
            totals.PRODUCT_TOTALS.merge,
            change,
            transactions,
            product_totals(product_entries_df),
        ),
        partial(
            totals.QUALITY_TOTALS.merge,
            change,
            transactions,
            quality_totals(product_entries_df),
        ),
        partial(totals.KPI_TOTALS.merge, change, documents_df),
        partial(totals.MONTHLY_TOTALS.merge, change, documents_df),
        partial(totals.COUNTRY_TOTALS.merge, change, documents_df),
        partial(
            orders.merge_customer_totals,
            change,
            models.documents_to_orders(documents_df),
        ),
    ]
    run_concurrently(change.spark, call, merge_tasks)
    reports = {
        "kpi_summary": totals.KPI_TOTALS.read(change),
        "monthly_sales": totals.MONTHLY_TOTALS.read(change),
        "product_performance": totals.PRODUCT_TOTALS.read(change),
        "country_performance": totals.COUNTRY_TOTALS.read(change),
        "customer_monthly": change.read(orders.CUSTOMER_TOTALS),
        "data_quality_summary": totals.QUALITY_TOTALS.read(change),
    }
    stage_publication(change, reports)
